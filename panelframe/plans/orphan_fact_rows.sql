-- orphan_fact_rows: reference result over the panel tables registered as views.
WITH fact AS (
    SELECT DISTINCT country_code, year, gdp_per_capita FROM per_capita
),
orphans AS (
    SELECT country_code, count(*) AS fact_rows FROM fact f
    WHERE NOT EXISTS (SELECT 1 FROM countries c WHERE c.country_code = f.country_code)
    GROUP BY country_code
)
SELECT country_code, fact_rows,
           EXISTS (SELECT 1 FROM continent_map m WHERE m.country_code = o.country_code) AS in_map
    FROM orphans o
