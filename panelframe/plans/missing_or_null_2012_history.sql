-- missing_or_null_2012_history: reference result over the panel tables registered as views.
WITH fact AS (
    SELECT DISTINCT country_code, year, gdp_per_capita FROM per_capita
),
cohort AS (
    SELECT DISTINCT country_code FROM fact
    EXCEPT
    SELECT country_code FROM fact WHERE year = 2012 AND gdp_per_capita IS NOT NULL
)
SELECT year, count(DISTINCT country_code) AS country_count,
           '$' || coalesce(CAST(CAST(round(sum(gdp_per_capita), 2) AS DECIMAL(38,2)) AS VARCHAR), '') AS total
    FROM fact
    WHERE year < 2012 AND gdp_per_capita IS NOT NULL
      AND country_code IN (SELECT country_code FROM cohort)
    GROUP BY year
