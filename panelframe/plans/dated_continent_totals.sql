-- dated_continent_totals: reference result over the panel tables registered as views.
WITH fact AS (
    SELECT DISTINCT country_code, year, gdp_per_capita FROM per_capita
),
memberships AS (
    SELECT country_code, valid_from, min(continent_code) AS continent_code
    FROM dated_map WHERE country_code IS NOT NULL GROUP BY ALL
),
placed AS (
    SELECT f.*, (SELECT arg_max(m.continent_code, m.valid_from) FROM memberships m
                 WHERE m.country_code = f.country_code AND m.valid_from <= f.year) AS continent_code
    FROM fact f WHERE f.country_code IN (SELECT country_code FROM countries)
)
SELECT k.continent_name, p.year, count(*) AS countries, count(p.gdp_per_capita) AS reported, sum(p.gdp_per_capita) AS total
FROM placed p JOIN continents k USING (continent_code) GROUP BY ALL
