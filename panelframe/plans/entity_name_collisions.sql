-- entity_name_collisions: reference result over the panel tables registered as views.
SELECT rtrim(lower(country_name)) AS name_key, count(*) AS codes,
       count(DISTINCT country_name) AS spellings
FROM countries GROUP BY 1 HAVING count(*) >= 2
