-- clean_dated_map: reference result over the panel tables registered as views.
SELECT country_code, continent_code, valid_from, source
FROM dated_map WHERE country_code IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY country_code, valid_from ORDER BY continent_code, source NULLS LAST) = 1
