-- growth_rank_band_by_year: reference result over the panel tables registered as views.
WITH fact AS (
    SELECT DISTINCT country_code, year, gdp_per_capita FROM per_capita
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
    SELECT year, row_number() OVER (PARTITION BY year ORDER BY growth_percent DESC, country_code) AS rank_num,
           country_code, growth_percent
    FROM yoy
    WHERE year BETWEEN 2002 AND 2012 AND country_code IN (SELECT country_code FROM countries)
)
SELECT year, CAST(rank_num AS BIGINT) AS rank_num, country_code, growth_percent FROM banded WHERE rank_num BETWEEN 10 AND 12
