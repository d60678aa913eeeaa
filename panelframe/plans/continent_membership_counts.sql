-- continent_membership_counts: reference result over the panel tables registered as views.
WITH clean_map AS (
    SELECT country_code, min(continent_code) AS continent_code
    FROM continent_map WHERE country_code IS NOT NULL GROUP BY country_code
)
SELECT k.continent_code, k.continent_name, count(m.country_code) AS members,
           count(c.country_code) AS named_members
    FROM continents k
    LEFT JOIN clean_map m ON m.continent_code = k.continent_code
    LEFT JOIN countries c ON c.country_code = m.country_code
    GROUP BY k.continent_code, k.continent_name
