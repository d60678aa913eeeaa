-- continent_year_summary: reference result over the panel tables registered as views.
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
)
SELECT continent_name, year, count(*) AS rows, count(gdp_per_capita) AS reported,
           CAST(sum(gdp_per_capita) AS DECIMAL(38,2)) AS total,
           CAST(CAST(sign(CAST(sum(gdp_per_capita) * 100 AS HUGEINT)) * ((2 * abs(CAST(sum(gdp_per_capita) * 100 AS HUGEINT)) + count(gdp_per_capita)) // NULLIF(2 * count(gdp_per_capita), 0)) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(38,2)) AS average
    FROM enriched GROUP BY continent_name, year
