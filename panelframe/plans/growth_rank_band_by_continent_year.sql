-- growth_rank_band_by_continent_year: reference result over the panel tables registered as views.
WITH fact AS (
    SELECT DISTINCT country_code, year, gdp_per_capita FROM per_capita
),
clean_map AS (
    SELECT country_code, min(continent_code) AS continent_code
    FROM continent_map WHERE country_code IS NOT NULL GROUP BY country_code
),
entities AS (
    SELECT c.country_code, c.country_name, k.continent_name
    FROM countries c
    JOIN clean_map m ON m.country_code = c.country_code
    JOIN continents k ON k.continent_code = m.continent_code
),
yoy AS (
    SELECT cur.country_code, cur.year,
           CAST(CAST(sign((CAST(cur.gdp_per_capita * 100 AS HUGEINT) - CAST(prev.gdp_per_capita * 100 AS HUGEINT))) * sign(CAST(prev.gdp_per_capita * 100 AS HUGEINT)) * ((20000 * abs((CAST(cur.gdp_per_capita * 100 AS HUGEINT) - CAST(prev.gdp_per_capita * 100 AS HUGEINT))) + abs(CAST(prev.gdp_per_capita * 100 AS HUGEINT))) // NULLIF(2 * abs(CAST(prev.gdp_per_capita * 100 AS HUGEINT)), 0)) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(38,2)) AS growth_percent
    FROM fact cur
    JOIN fact prev ON prev.country_code = cur.country_code AND prev.year = cur.year - 1
    WHERE cur.gdp_per_capita IS NOT NULL AND prev.gdp_per_capita IS NOT NULL
      AND prev.gdp_per_capita <> 0
),
banded AS (
    SELECT y.year, e.continent_name,
           row_number() OVER (PARTITION BY y.year, e.continent_name
                              ORDER BY y.growth_percent DESC, y.country_code) AS rank,
           y.country_code, e.country_name, y.growth_percent
    FROM yoy y
    JOIN entities e ON e.country_code = y.country_code
)
SELECT year, continent_name, CAST(rank AS BIGINT) AS rank, country_code, country_name, growth_percent
FROM banded WHERE rank BETWEEN 10 AND 12
