-- interpolated_gap_values: reference result over the panel tables registered as views.
WITH fact AS (
    SELECT DISTINCT country_code, year, gdp_per_capita FROM per_capita
),
paired AS (
    SELECT country_code, year, gdp_per_capita,
           lead(year) OVER (PARTITION BY country_code ORDER BY year) AS next_year,
           lead(gdp_per_capita) OVER (PARTITION BY country_code ORDER BY year) AS next_value
    FROM fact
),
filled AS (
    SELECT country_code, year AS year_before, next_year AS year_after,
           CAST(gdp_per_capita * 100 AS HUGEINT) AS before_cents,
           CAST(next_value * 100 AS HUGEINT) AS after_cents,
           unnest(generate_series(year + 1, next_year - 1)) AS year
    FROM paired
    WHERE next_year - year > 1
),
numerators AS (
    SELECT *, before_cents * (year_after - year_before)
              + (after_cents - before_cents) * (year - year_before) AS n,
           year_after - year_before AS span
    FROM filled
)
SELECT country_code, CAST(year AS INTEGER) AS year,
       CAST(CAST(sign(n) * ((2 * abs(n) + span) // (2 * span)) AS DECIMAL(38,0)) * 0.01
            AS DECIMAL(38,2)) AS gdp_per_capita,
       year_before, year_after
FROM numerators
