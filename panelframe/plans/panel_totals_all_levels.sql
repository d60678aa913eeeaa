-- panel_totals_all_levels: reference result over the panel tables registered as views.
WITH rows AS (
    SELECT f.country_code, f.year, f.gdp_per_capita AS v, k.continent_name
    FROM (SELECT DISTINCT * FROM per_capita) f
    JOIN countries c ON c.country_code = f.country_code
    LEFT JOIN (SELECT country_code, min(continent_code) AS continent_code FROM continent_map
               WHERE country_code IS NOT NULL GROUP BY country_code) m ON m.country_code = f.country_code
    LEFT JOIN continents k ON k.continent_code = m.continent_code
),
levels AS (
    SELECT 'continent_year' AS level, continent_name, year, country_code, v FROM rows
    UNION ALL SELECT 'continent', continent_name, NULL, country_code, v FROM rows
    UNION ALL SELECT 'year', NULL, year, country_code, v FROM rows
    UNION ALL SELECT 'all', NULL, NULL, country_code, v FROM rows
),
summed AS (
    SELECT level, continent_name, year, count(DISTINCT country_code) AS countries, count(v) AS reported, sum(v) AS total
    FROM levels GROUP BY ALL
)
SELECT *, CAST(CAST((2 * CAST(total * 100 AS HUGEINT) + reported) // NULLIF(2 * reported, 0) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(38,2)) AS average
FROM summed
