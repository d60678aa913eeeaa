-- name_match_by_continent: reference result over the panel tables registered as views.
WITH fact AS (
    SELECT DISTINCT country_code, year, gdp_per_capita FROM per_capita
),
clean_map AS (
    SELECT country_code, min(continent_code) AS continent_code
    FROM continent_map WHERE country_code IS NOT NULL GROUP BY country_code
),
enriched AS (
    SELECT f.country_code, f.year, f.gdp_per_capita, c.country_name,
           m.continent_code, k.continent_name
    FROM fact f
    JOIN countries c ON c.country_code = f.country_code
    JOIN clean_map m ON m.country_code = f.country_code
    JOIN continents k ON k.continent_code = m.continent_code
)
SELECT continent_name, count(*) AS count, '$' || coalesce(CAST(CAST(round(sum(gdp_per_capita), 2) AS DECIMAL(38,2)) AS VARCHAR), '') AS total_gdp
    FROM enriched
    WHERE year = 2007 AND contains(lower(country_name), 'an')
    GROUP BY continent_name
