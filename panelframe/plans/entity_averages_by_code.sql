-- entity_averages_by_code: reference result over the panel tables registered as views.
WITH fact AS (
    SELECT DISTINCT country_code, year, gdp_per_capita FROM per_capita
)
SELECT country_code, count(gdp_per_capita) AS n_values,
           CAST(CAST(sign(CAST(sum(gdp_per_capita) * 100 AS HUGEINT)) * ((2 * abs(CAST(sum(gdp_per_capita) * 100 AS HUGEINT)) + count(gdp_per_capita)) // NULLIF(2 * count(gdp_per_capita), 0)) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(38,2)) AS avg_gdp_per_capita
    FROM fact GROUP BY country_code
