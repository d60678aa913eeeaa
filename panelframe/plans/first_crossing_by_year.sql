-- first_crossing_by_year: reference result over the panel tables registered as views.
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
keyed AS (
    SELECT *, rtrim(lower(substring(country_name, 2, 4))) AS sort_key FROM enriched
),
totals AS (
    SELECT *,
           row_number() OVER (PARTITION BY year, continent_name ORDER BY sort_key DESC, country_code) AS row_num,
           sum(gdp_per_capita) OVER (PARTITION BY year, continent_name ORDER BY sort_key DESC) AS running_total
    FROM keyed
),
firsts AS (
    SELECT *, row_number() OVER (PARTITION BY year, continent_name ORDER BY row_num) AS pick
    FROM totals WHERE running_total >= 70000
)
SELECT year, continent_name, country_code, gdp_per_capita, CAST(running_total AS DECIMAL(38,2)) AS running_total FROM firsts WHERE pick = 1
