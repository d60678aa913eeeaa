-- growth_rank_band_deep: reference result over the panel tables registered as views.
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
ranked AS (
    SELECT row_number() OVER (ORDER BY growth_percent DESC, country_code) AS rank_num,
           country_code, growth_percent
    FROM growth WHERE country_code IN (SELECT country_code FROM countries)
)
SELECT CAST(rank_num AS BIGINT) AS rank_num, country_code, growth_percent FROM ranked WHERE rank_num BETWEEN 1001 AND 1010
