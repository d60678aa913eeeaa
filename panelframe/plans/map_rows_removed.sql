-- map_rows_removed: reference result over the panel tables registered as views.
SELECT country_code, continent_code FROM continent_map WHERE country_code IS NULL
UNION ALL
SELECT country_code, continent_code FROM (
    SELECT country_code, continent_code,
           row_number() OVER (PARTITION BY country_code ORDER BY continent_code) AS rn
    FROM continent_map WHERE country_code IS NOT NULL
) WHERE rn > 1
