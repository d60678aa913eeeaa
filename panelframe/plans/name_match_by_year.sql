-- name_match_by_year: reference result over the panel tables registered as views.
WITH fact AS (
    SELECT DISTINCT country_code, year, gdp_per_capita FROM per_capita
)
SELECT f.year, count(*) AS count, CAST(sum(f.gdp_per_capita) AS DECIMAL(38,2)) AS total_gdp
    FROM fact f JOIN countries c ON c.country_code = f.country_code
    WHERE contains(lower(c.country_name), 'an')
    GROUP BY f.year
