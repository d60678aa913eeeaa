-- continent_share_2012: reference result over the panel tables registered as views.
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
buckets AS (
    SELECT CASE WHEN continent_name IN ('Arvelian Coast', 'Boreth Plains') THEN continent_name
                ELSE 'Rest of the World' END AS bucket,
           sum(gdp_per_capita) AS total
    FROM enriched WHERE year = 2012 AND gdp_per_capita IS NOT NULL GROUP BY 1
),
shares AS (
    SELECT bucket, CAST(CAST(sign(CAST(total * 100 AS HUGEINT)) * sign(CAST(sum(total) OVER () * 100 AS HUGEINT)) * ((20000 * abs(CAST(total * 100 AS HUGEINT)) + abs(CAST(sum(total) OVER () * 100 AS HUGEINT))) // NULLIF(2 * abs(CAST(sum(total) OVER () * 100 AS HUGEINT)), 0)) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(38,2)) AS share
    FROM buckets
)
SELECT coalesce(CAST(CAST(max(share) FILTER (WHERE bucket = 'Arvelian Coast') AS DECIMAL(38,2)) AS VARCHAR), '') || '%' AS "Arvelian Coast",
           coalesce(CAST(CAST(max(share) FILTER (WHERE bucket = 'Boreth Plains') AS DECIMAL(38,2)) AS VARCHAR), '') || '%' AS "Boreth Plains",
           coalesce(CAST(CAST(max(share) FILTER (WHERE bucket = 'Rest of the World') AS DECIMAL(38,2)) AS VARCHAR), '') || '%' AS "Rest of the World"
    FROM shares
