-- reconcile_year_leaders: reference result over the panel tables registered as views.
WITH clean_map AS (
    SELECT country_code, min(continent_code) AS continent_code
    FROM continent_map WHERE country_code IS NOT NULL GROUP BY country_code
),
ranked AS (
    SELECT f.year, k.continent_name, f.country_code, CAST(f.gdp_per_capita AS DECIMAL(38,2)) AS value,
           row_number() OVER (PARTITION BY f.year, k.continent_name
                              ORDER BY f.gdp_per_capita DESC, f.country_code) AS rank_num
    FROM (SELECT DISTINCT country_code, year, gdp_per_capita FROM per_capita) f
    JOIN countries c ON c.country_code = f.country_code
    JOIN clean_map m ON m.country_code = f.country_code
    JOIN continents k ON k.continent_code = m.continent_code
    WHERE f.gdp_per_capita IS NOT NULL
),
claims AS (
    SELECT DISTINCT year, continent_name, country_code AS claimed_code,
           TRY_CAST(replace(replace(gdp_per_capita, '$', ''), ',', '') AS DECIMAL(38,2)) AS claimed_value
    FROM claimed_year_leaders
),
claimed AS (
    SELECT cl.*, CAST(r.rank_num AS BIGINT) AS claimed_true_rank, r.value AS claimed_true_value
    FROM claims cl LEFT JOIN ranked r
      ON r.year = cl.year AND r.continent_name = cl.continent_name AND r.country_code = cl.claimed_code
)
SELECT coalesce(cl.year, l.year) AS year, coalesce(cl.continent_name, l.continent_name) AS continent_name,
       cl.claimed_code, cl.claimed_value, l.country_code AS actual_code, l.value AS actual_value,
       cl.claimed_true_rank, cl.claimed_true_value,
       CASE WHEN l.country_code IS NULL THEN 'unknown_group'
            WHEN cl.claimed_code IS NULL THEN 'missing_claim'
            WHEN cl.claimed_code <> l.country_code THEN 'wrong_entity'
            WHEN cl.claimed_value IS DISTINCT FROM l.value THEN 'wrong_value'
            ELSE 'match' END AS status
FROM claimed cl
FULL OUTER JOIN (SELECT * FROM ranked WHERE rank_num = 1) l
  ON l.year = cl.year AND l.continent_name = cl.continent_name
