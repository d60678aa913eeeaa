-- orphan_map_codes: reference result over the panel tables registered as views.
SELECT country_code, count(*) AS map_rows FROM continent_map m
WHERE country_code IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM countries c WHERE c.country_code = m.country_code)
GROUP BY country_code
