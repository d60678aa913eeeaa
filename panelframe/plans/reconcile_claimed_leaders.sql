-- reconcile_claimed_leaders: reference result over the panel tables registered as views.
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
),
leaders AS (
    SELECT continent_name, country_code AS actual_code, average AS actual_value
    FROM ranked WHERE rank_num = 1
),
claims AS (
    SELECT DISTINCT continent_name, country_code AS claimed_code,
           CAST(replace(replace(avg_gdp_per_capita, '$', ''), ',', '') AS DECIMAL(38,2)) AS claimed_value
    FROM claimed_leaders
),
claimed AS (
    SELECT cl.*, CAST(r.rank_num AS BIGINT) AS claimed_true_rank, r.average AS claimed_true_value
    FROM claims cl LEFT JOIN ranked r
      ON r.continent_name = cl.continent_name AND r.country_code = cl.claimed_code
)
SELECT coalesce(cl.continent_name, l.continent_name) AS continent_name,
           cl.claimed_code, cl.claimed_value, l.actual_code, l.actual_value,
           cl.claimed_true_rank, cl.claimed_true_value,
           CASE WHEN l.actual_code IS NULL THEN 'unknown_group'
                WHEN cl.claimed_code IS NULL THEN 'missing_claim'
                WHEN cl.claimed_code <> l.actual_code THEN 'wrong_entity'
                WHEN cl.claimed_value IS DISTINCT FROM l.actual_value THEN 'wrong_value'
                ELSE 'match' END AS status
    FROM claimed cl FULL OUTER JOIN leaders l ON l.continent_name = cl.continent_name
