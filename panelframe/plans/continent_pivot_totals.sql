-- continent_pivot_totals: reference result over the panel tables registered as views.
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
)
SELECT year,
           CAST(sum(gdp_per_capita) FILTER (WHERE continent_code = 'AR') AS DECIMAL(38,2)) AS "AR",
           CAST(sum(gdp_per_capita) FILTER (WHERE continent_code = 'BO') AS DECIMAL(38,2)) AS "BO",
           CAST(sum(gdp_per_capita) FILTER (WHERE continent_code = 'CE') AS DECIMAL(38,2)) AS "CE",
           CAST(sum(gdp_per_capita) FILTER (WHERE continent_code = 'DU') AS DECIMAL(38,2)) AS "DU",
           CAST(sum(gdp_per_capita) FILTER (WHERE continent_code = 'ES') AS DECIMAL(38,2)) AS "ES",
           CAST(sum(gdp_per_capita) FILTER (WHERE continent_code = 'KA') AS DECIMAL(38,2)) AS "KA",
           CAST(sum(gdp_per_capita) FILTER (WHERE continent_code = 'NA') AS DECIMAL(38,2)) AS "NA",
           CAST(sum(gdp_per_capita) FILTER (WHERE continent_code = 'OR') AS DECIMAL(38,2)) AS "OR",
           CAST(sum(gdp_per_capita) FILTER (WHERE continent_code = 'VE') AS DECIMAL(38,2)) AS "VE"
    FROM enriched GROUP BY year
