-- null_cohort_all_years: reference result over the panel tables registered as views.
WITH fact AS (
    SELECT DISTINCT country_code, year, gdp_per_capita FROM per_capita
)
SELECT n.year AS cohort_year, v.year, count(DISTINCT v.country_code) AS country_count,
           CAST(sum(v.gdp_per_capita) AS DECIMAL(38,2)) AS total
    FROM fact n JOIN fact v ON v.country_code = n.country_code AND v.year < n.year
    WHERE n.gdp_per_capita IS NULL AND v.gdp_per_capita IS NOT NULL
    GROUP BY n.year, v.year
