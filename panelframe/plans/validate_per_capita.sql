-- validate_per_capita: reference result over the panel tables registered as views.
WITH distinct_rows AS (
    SELECT DISTINCT country_code, year, gdp_per_capita FROM per_capita
),
checked AS (
    SELECT *, count(*) OVER (PARTITION BY country_code, year) AS variants FROM distinct_rows
)
SELECT country_code, year, gdp_per_capita FROM checked
WHERE country_code IS NOT NULL AND year IS NOT NULL AND year BETWEEN 1900 AND 2100
  AND (gdp_per_capita IS NULL OR gdp_per_capita >= 0) AND variants = 1
