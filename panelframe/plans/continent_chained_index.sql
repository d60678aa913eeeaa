-- continent_chained_index: reference result over the panel tables registered as views.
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
pairs AS (
    SELECT a.continent_name, a.year, count(*) AS matched, sum(a.v) AS total, sum(b.v) AS base
    FROM enriched a JOIN enriched b ON a.country_code = b.country_code AND b.year = a.year - 1 GROUP BY ALL
),
years AS (
    SELECT continent_name, min(year) AS first, unnest(range(min(year), max(year) + 1))::INT AS year FROM enriched GROUP BY continent_name
),
factors AS (
    SELECT y.continent_name, y.year, coalesce(p.matched, 0) AS matched,
           CASE WHEN y.year = y.first THEN 100 WHEN p.base <> 0 THEN p.total::DOUBLE / p.base::DOUBLE END AS factor
    FROM years y LEFT JOIN pairs p USING (continent_name, year)
)
SELECT continent_name, year, matched, CASE WHEN count(*) OVER w = count(factor) OVER w THEN product(factor) OVER w END AS chained_index
FROM factors WINDOW w AS (PARTITION BY continent_name ORDER BY year)
