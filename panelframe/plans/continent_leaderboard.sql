-- continent_leaderboard: reference result over the panel tables registered as views.
WITH fact AS (
    SELECT DISTINCT country_code, year, gdp_per_capita FROM per_capita
),
clean_map AS (
    SELECT country_code, min(continent_code) AS continent_code
    FROM continent_map WHERE country_code IS NOT NULL GROUP BY country_code
),
averages AS (
    SELECT country_code, count(gdp_per_capita) AS n, sum(gdp_per_capita) AS total,
           CASE WHEN count(gdp_per_capita) > 0 THEN CAST(sum(gdp_per_capita) * 100 AS HUGEINT) * 1000000000000 // count(gdp_per_capita) END AS avg_key
    FROM fact GROUP BY country_code
),
ranked AS (
    SELECT a.*, c.country_name, k.continent_name,
           CAST(CAST(sign(CAST(a.total * 100 AS HUGEINT)) * ((2 * abs(CAST(a.total * 100 AS HUGEINT)) + a.n) // NULLIF(2 * a.n, 0)) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(38,2)) AS average,
           row_number() OVER (PARTITION BY k.continent_name
                              ORDER BY a.avg_key DESC NULLS LAST, a.country_code) AS rank_num
    FROM averages a
    JOIN countries c ON c.country_code = a.country_code
    JOIN clean_map m ON m.country_code = a.country_code
    JOIN continents k ON k.continent_code = m.continent_code
)
SELECT CAST(rank_num AS BIGINT) AS rank_num, continent_name, country_code, country_name,
           '$' || coalesce(CAST(CAST(round(average, 2) AS DECIMAL(38,2)) AS VARCHAR), '') AS avg_gdp_per_capita
    FROM ranked WHERE continent_name IN ('Arvelian Coast', 'Boreth Plains')
