-- growth_rank_band_by_continent: reference result over the panel tables registered as views.
WITH fact AS (
    SELECT DISTINCT country_code, year, gdp_per_capita FROM per_capita
),
aligned AS (
    SELECT country_code,
           max(CASE WHEN year = 2011 THEN gdp_per_capita END) AS v2011,
           max(CASE WHEN year = 2012 THEN gdp_per_capita END) AS v2012
    FROM fact WHERE year IN (2011, 2012) GROUP BY country_code
),
growth AS (
    SELECT country_code, v2011, v2012,
           CAST(CAST(sign((CAST(v2012 * 100 AS HUGEINT) - CAST(v2011 * 100 AS HUGEINT))) * sign(CAST(v2011 * 100 AS HUGEINT)) * ((20000 * abs((CAST(v2012 * 100 AS HUGEINT) - CAST(v2011 * 100 AS HUGEINT))) + abs(CAST(v2011 * 100 AS HUGEINT))) // NULLIF(2 * abs(CAST(v2011 * 100 AS HUGEINT)), 0)) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(38,2)) AS growth_percent
    FROM aligned
    WHERE v2011 IS NOT NULL AND v2011 <> 0 AND v2012 IS NOT NULL
),
clean_map AS (
    SELECT country_code, min(continent_code) AS continent_code
    FROM continent_map WHERE country_code IS NOT NULL GROUP BY country_code
),
ranked AS (
    SELECT g.*, c.country_name, k.continent_name,
           row_number() OVER (PARTITION BY k.continent_name
                              ORDER BY g.growth_percent DESC, g.country_code) AS rnk
    FROM growth g
    JOIN countries c ON c.country_code = g.country_code
    JOIN clean_map m ON m.country_code = g.country_code
    JOIN continents k ON k.continent_code = m.continent_code
)
SELECT CAST(rnk AS BIGINT) AS rank, continent_name, country_code, country_name,
           coalesce(CAST(CAST(growth_percent AS DECIMAL(38,2)) AS VARCHAR), '') || '%' AS growth_percent
    FROM ranked WHERE rnk BETWEEN 10 AND 12
