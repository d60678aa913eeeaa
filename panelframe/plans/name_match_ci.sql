-- name_match_ci: reference result over the panel tables registered as views.
WITH fact AS (
    SELECT DISTINCT country_code, year, gdp_per_capita FROM per_capita
)
SELECT count(*) AS count, '$' || coalesce(CAST(CAST(round(sum(f.gdp_per_capita), 2) AS DECIMAL(38,2)) AS VARCHAR), '') AS total_gdp
    FROM fact f JOIN countries c ON c.country_code = f.country_code
    WHERE f.year = 2007 AND contains(lower(c.country_name), 'an')
