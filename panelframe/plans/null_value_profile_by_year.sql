-- null_value_profile_by_year: reference result over the panel tables registered as views.
WITH pairs AS (
    SELECT country_code, year, count(*) AS copies, count(gdp_per_capita) = 0 AS null_value
    FROM per_capita GROUP BY country_code, year
)
SELECT year, CAST(sum(copies) AS BIGINT) AS raw_rows, count(*) AS distinct_rows,
       CAST(sum(copies) - count(*) AS BIGINT) AS repeated_rows,
       count(*) FILTER (WHERE null_value) AS null_values
FROM pairs GROUP BY year
