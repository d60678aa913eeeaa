-- watched_name_averages: reference result over the panel tables registered as views.
WITH fact AS (
    SELECT DISTINCT country_code, year, gdp_per_capita FROM per_capita
)
SELECT rtrim(lower(c.country_name)) AS country_name,
           '$' || coalesce(CAST(CAST(round(CAST(CAST(sign(CAST(sum(f.gdp_per_capita) * 100 AS HUGEINT)) * ((2 * abs(CAST(sum(f.gdp_per_capita) * 100 AS HUGEINT)) + count(f.gdp_per_capita)) // NULLIF(2 * count(f.gdp_per_capita), 0)) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(38,2)), 2) AS DECIMAL(38,2)) AS VARCHAR), '') AS avg_gdp_per_capita
    FROM fact f JOIN countries c ON c.country_code = f.country_code
    WHERE rtrim(lower(c.country_name)) IN ('port selvane', 'amberlan', 'saint oskmar', 'tanvel isles', 'new corandel', 'halmir', 'quinsora')
    GROUP BY 1
