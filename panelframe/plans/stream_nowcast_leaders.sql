-- stream_nowcast_leaders: reference result over the panel tables registered as views.
WITH known AS (
    SELECT DISTINCT f.*, c.country_name, k.continent_name
    FROM per_capita f JOIN countries c USING (country_code)
    JOIN (SELECT country_code, min(continent_code) AS continent_code FROM continent_map
          WHERE country_code IS NOT NULL GROUP BY country_code) m USING (country_code)
    JOIN continents k USING (continent_code)
),
standing AS (
    SELECT year, continent_name, country_code, country_name, gdp_per_capita, false AS estimated FROM known
    UNION ALL
    SELECT year + 1, continent_name, country_code, country_name, gdp_per_capita, true FROM known k
    WHERE gdp_per_capita IS NOT NULL
      AND NOT EXISTS (SELECT 1 FROM known r WHERE r.country_code = k.country_code AND r.year = k.year + 1)
)
SELECT * FROM standing WHERE gdp_per_capita IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY year, continent_name ORDER BY gdp_per_capita DESC, country_code) = 1
