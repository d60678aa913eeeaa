-- entity_year_gaps: reference result over the panel tables registered as views.
WITH fact AS (
    SELECT DISTINCT country_code, year, gdp_per_capita FROM per_capita
),
paired AS (
    SELECT country_code, year, gdp_per_capita,
           lead(year) OVER (PARTITION BY country_code ORDER BY year) AS next_year,
           lead(gdp_per_capita) OVER (PARTITION BY country_code ORDER BY year) AS next_value
    FROM fact
)
SELECT country_code, year + 1 AS gap_start, next_year - 1 AS gap_end,
       CAST(next_year - year - 1 AS INTEGER) AS missing_years,
       gdp_per_capita AS value_before, next_value AS value_after
FROM paired
WHERE next_year - year > 1
