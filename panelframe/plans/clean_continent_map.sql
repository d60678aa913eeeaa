-- clean_continent_map: reference result over the panel tables registered as views.
WITH clean_map AS (
    SELECT country_code, min(continent_code) AS continent_code
    FROM continent_map WHERE country_code IS NOT NULL GROUP BY country_code
)
SELECT country_code, continent_code FROM clean_map
