-- entity_growth_streaks: reference result over the panel tables registered as views.
WITH fact AS (
    SELECT DISTINCT country_code, year, gdp_per_capita FROM per_capita
),
growing AS (
    SELECT a.country_code, a.year, a.year - row_number() OVER (PARTITION BY a.country_code ORDER BY a.year) AS run
    FROM fact a JOIN fact b ON a.country_code = b.country_code AND b.year = a.year - 1
    WHERE b.gdp_per_capita <> 0 AND (a.gdp_per_capita - b.gdp_per_capita)::DOUBLE / b.gdp_per_capita::DOUBLE > 0
),
runs AS (
    SELECT country_code, count(*) AS n, min(year) AS first_year, max(year) AS last_year FROM growing GROUP BY country_code, run
),
best AS (
    SELECT *, row_number() OVER (PARTITION BY country_code ORDER BY n DESC, first_year) AS place FROM runs
)
SELECT c.country_code, coalesce(n, 0) AS streak_years, first_year, last_year
FROM (SELECT DISTINCT country_code FROM fact) c
LEFT JOIN (SELECT * FROM best WHERE place = 1) b ON b.country_code = c.country_code
