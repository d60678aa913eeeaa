-- duplicate_map_codes: reference result over the panel tables registered as views.
SELECT coalesce(country_code, 'FOO') AS country_code
FROM continent_map
GROUP BY 1 HAVING count(*) > 1
ORDER BY CASE WHEN coalesce(country_code, 'FOO') = 'FOO' THEN 0 ELSE 1 END, 1
