-- map_conflicts: reference result over the panel tables registered as views.
SELECT country_code, list_sort(list(DISTINCT continent_code)) AS continents,
       min(continent_code) AS kept_code
FROM continent_map WHERE country_code IS NOT NULL
GROUP BY country_code HAVING count(DISTINCT continent_code) >= 2
