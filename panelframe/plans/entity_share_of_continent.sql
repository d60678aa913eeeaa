-- entity_share_of_continent: reference result over the panel tables registered as views.
WITH fact AS (
    SELECT DISTINCT country_code, year, gdp_per_capita FROM per_capita
),
clean_map AS (
    SELECT country_code, min(continent_code) AS continent_code
    FROM continent_map WHERE country_code IS NOT NULL GROUP BY country_code
),
enriched AS (
    SELECT f.country_code, f.year, f.gdp_per_capita, c.country_name,
           m.continent_code, k.continent_name
    FROM fact f
    JOIN countries c ON c.country_code = f.country_code
    JOIN clean_map m ON m.country_code = f.country_code
    JOIN continents k ON k.continent_code = m.continent_code
),
rows_2012 AS (
    SELECT * FROM enriched WHERE year = 2012 AND gdp_per_capita IS NOT NULL
),
totals AS (
    SELECT continent_name, sum(gdp_per_capita) AS total FROM rows_2012 GROUP BY continent_name
)
SELECT r.continent_name, r.country_code, r.gdp_per_capita,
           CASE WHEN t.total <> 0
                THEN CAST(r.gdp_per_capita AS DOUBLE) * 100.0 / CAST(t.total AS DOUBLE) END AS share_percent
    FROM rows_2012 r JOIN totals t ON t.continent_name = r.continent_name
