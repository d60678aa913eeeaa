-- panel_completeness: reference result over the panel tables registered as views.
WITH fact AS (
    SELECT DISTINCT country_code, year, gdp_per_capita FROM per_capita
)
SELECT country_code, min(year) AS first_year, max(year) AS last_year,
           count(DISTINCT year) AS years_present,
           count(DISTINCT CASE WHEN gdp_per_capita IS NULL THEN year END) AS null_years,
           CAST(max(year) - min(year) + 1 - count(DISTINCT year) AS BIGINT) AS missing_years
    FROM fact GROUP BY country_code
