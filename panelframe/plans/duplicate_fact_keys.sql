-- duplicate_fact_keys: reference result over the panel tables registered as views.
SELECT country_code, year, count(*) AS copies FROM per_capita
GROUP BY country_code, year HAVING count(*) >= 2
