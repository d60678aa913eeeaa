-- continent_convergence: reference result over the panel tables registered as views.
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
yearly AS (
    SELECT continent_name, year, count(*) AS n_values,
           CASE WHEN avg(v) = 0 THEN NULL WHEN min(v) = max(v) THEN 0 ELSE stddev_pop(v::DOUBLE) / avg(v::DOUBLE) END AS variation
    FROM enriched GROUP BY ALL
),
ends AS (
    SELECT continent_name, count(*) AS years, arg_min(variation, year) AS first, arg_max(variation, year) AS last
    FROM yearly WHERE variation IS NOT NULL GROUP BY ALL
)
SELECT y.*, CASE WHEN e.years > 1 THEN e.last < e.first - 0.000000001 END AS falls
FROM yearly y LEFT JOIN ends e USING (continent_name)
