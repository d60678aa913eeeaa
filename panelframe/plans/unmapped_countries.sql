-- unmapped_countries: reference result over the panel tables registered as views.
SELECT country_code, country_name FROM countries c
WHERE NOT EXISTS (SELECT 1 FROM continent_map m WHERE m.country_code = c.country_code)
