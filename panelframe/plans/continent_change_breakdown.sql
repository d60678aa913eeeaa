-- continent_change_breakdown: reference result over the panel tables registered as views.
WITH counted AS (
    SELECT f.country_code, f.year, f.gdp_per_capita AS v, k.continent_name AS continent
    FROM (SELECT DISTINCT * FROM per_capita) f
    JOIN countries c ON c.country_code = f.country_code
    JOIN dated_map m ON m.country_code = f.country_code AND m.valid_from <= f.year
    LEFT JOIN continents k ON k.continent_code = m.continent_code
    QUALIFY row_number() OVER (PARTITION BY f.country_code, f.year ORDER BY m.valid_from DESC, m.continent_code) = 1
),
usable AS (
    SELECT * FROM counted WHERE v IS NOT NULL AND continent IS NOT NULL
),
pairs AS (
    SELECT coalesce(n.year, t.year + 1) AS year, n.continent AS now_in, t.continent AS then_in, n.v AS now_v, t.v AS then_v
    FROM usable n FULL JOIN usable t ON t.country_code = n.country_code AND t.year + 1 = n.year
),
parts AS (
    SELECT now_in AS continent_name, year,
           CASE WHEN then_in = now_in THEN now_v - then_v END AS growth,
           CASE WHEN then_in <> now_in THEN now_v END AS moved_in, NULL AS moved_out,
           CASE WHEN then_in IS NULL THEN now_v END AS started, NULL AS stopped
    FROM pairs WHERE now_in IS NOT NULL
    UNION ALL
    SELECT then_in, year, NULL, NULL, CASE WHEN now_in <> then_in THEN -then_v END, NULL,
           CASE WHEN now_in IS NULL THEN -then_v END
    FROM pairs WHERE then_in IS NOT NULL
),
summed AS (
    SELECT continent_name, year, coalesce(sum(growth), 0) AS growth, coalesce(sum(moved_in), 0) AS moved_in,
           coalesce(sum(moved_out), 0) AS moved_out, coalesce(sum(started), 0) AS started, coalesce(sum(stopped), 0) AS stopped
    FROM parts
    WHERE year IN (SELECT year FROM per_capita) AND year > (SELECT min(year) FROM per_capita)
    GROUP BY ALL
)
SELECT *, growth + moved_in + moved_out + started + stopped AS change FROM summed
