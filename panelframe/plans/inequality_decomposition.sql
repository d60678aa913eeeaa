-- inequality_decomposition: reference result over the panel tables registered as views.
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
means AS (
    SELECT year, v::DOUBLE AS v, avg(v::DOUBLE) OVER (PARTITION BY year) AS m,
           avg(v::DOUBLE) OVER (PARTITION BY year, continent_name) AS g
    FROM enriched WHERE v >= 0
),
parts AS (
    SELECT year, count(*) AS n_values,
           CASE WHEN max(m) > 0 THEN avg(CASE WHEN v > 0 THEN v / m * ln(v / m) ELSE 0 END) END AS theil_total,
           CASE WHEN max(m) > 0 THEN avg(CASE WHEN g > 0 THEN g / m * ln(g / m) ELSE 0 END) END AS theil_between
    FROM means GROUP BY year
)
SELECT *, theil_total - theil_between AS theil_within FROM parts
