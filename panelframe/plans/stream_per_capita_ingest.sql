-- stream_per_capita_ingest: reference result over the panel tables registered as views.
WITH fact AS (
    SELECT DISTINCT country_code, year, gdp_per_capita FROM per_capita
)
SELECT country_code, year, gdp_per_capita FROM fact
