-- audit_clean_map: reference result over the panel tables registered as views.
WITH clean AS (
    SELECT country_code, min(continent_code) AS clean_continent
    FROM continent_map WHERE country_code IS NOT NULL GROUP BY country_code
),
dated AS (
    SELECT country_code, continent_code AS dated_continent
    FROM dated_map WHERE country_code IS NOT NULL AND valid_from <= 2012
    QUALIFY row_number() OVER (PARTITION BY country_code ORDER BY valid_from DESC, continent_code) = 1
)
SELECT country_code, clean_continent, dated_continent,
       CASE WHEN dated_continent IS NULL THEN 'clean_only'
            WHEN clean_continent IS NULL THEN 'dated_only'
            WHEN clean_continent = dated_continent THEN 'match'
            WHEN (country_code, dated_continent) IN (SELECT (country_code, continent_code) FROM continent_map) THEN 'wrong_pick'
            ELSE 'conflict' END AS status
FROM clean FULL JOIN dated USING (country_code)
