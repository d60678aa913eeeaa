-- continent_leader_changes: reference result over the panel tables registered as views.
WITH fact AS (
    SELECT DISTINCT country_code, year, gdp_per_capita FROM per_capita
),
clean_map AS (
    SELECT country_code, min(continent_code) AS continent_code
    FROM continent_map WHERE country_code IS NOT NULL GROUP BY country_code
),
enriched AS (
    SELECT f.country_code, f.year, f.gdp_per_capita, c.country_name,
           m.continent_code, k.continent_name
    FROM fact f
    JOIN countries c ON c.country_code = f.country_code
    JOIN clean_map m ON m.country_code = f.country_code
    JOIN continents k ON k.continent_code = m.continent_code
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY year, continent_name
                              ORDER BY gdp_per_capita DESC, country_code) AS rn
    FROM enriched WHERE gdp_per_capita IS NOT NULL
),
leaders AS (
    SELECT year, continent_name, country_code, country_name, gdp_per_capita
    FROM ranked WHERE rn = 1
),
lagged AS (
    SELECT *,
           lag(year) OVER (PARTITION BY continent_name ORDER BY year) AS previous_year,
           lag(country_code) OVER (PARTITION BY continent_name ORDER BY year) AS previous_code,
           lag(gdp_per_capita) OVER (PARTITION BY continent_name ORDER BY year) AS previous_value
    FROM leaders
)
SELECT continent_name, year, previous_year, previous_code, previous_value,
       country_code AS leader_code, country_name AS leader_name, gdp_per_capita AS leader_value
FROM lagged
WHERE previous_code IS NOT NULL AND previous_code <> country_code
