-- income_class_transitions: reference result over the panel tables registered as views.
WITH fact AS (
    SELECT DISTINCT country_code, year, gdp_per_capita FROM per_capita
),
clean_map AS (
    SELECT country_code, min(continent_code) AS continent_code
    FROM continent_map WHERE country_code IS NOT NULL GROUP BY country_code
),
enriched AS (
    SELECT f.country_code, f.year, f.gdp_per_capita AS v, k.continent_name
    FROM fact f
    JOIN countries c ON c.country_code = f.country_code
    JOIN clean_map m ON m.country_code = f.country_code
    JOIN continents k ON k.continent_code = m.continent_code
    WHERE f.gdp_per_capita IS NOT NULL
),
placed AS (
    SELECT country_code, year, 1 + (5 * (row_number() OVER (PARTITION BY year ORDER BY v, country_code) - 1))
           // count(*) OVER (PARTITION BY year) AS class
    FROM enriched
)
SELECT b.year, a.class AS from_class, b.class AS to_class, count(*) AS countries
FROM placed a JOIN placed b ON a.country_code = b.country_code AND b.year = a.year + 1 GROUP BY ALL
