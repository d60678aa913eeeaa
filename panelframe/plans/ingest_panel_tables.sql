-- ingest_panel_tables: reference result over the panel tables registered as views.
SELECT 'continents' AS table_name, (SELECT count(*) FROM continents) AS rows_read,
       (SELECT count(*) FROM continents) AS rows_written
UNION ALL
SELECT 'countries', (SELECT count(*) FROM countries), (SELECT count(*) FROM countries)
UNION ALL
SELECT 'continent_map', (SELECT count(*) FROM continent_map), (SELECT count(*) FROM continent_map)
UNION ALL
SELECT 'per_capita', (SELECT count(*) FROM per_capita),
       (SELECT count(*) FROM (SELECT DISTINCT * FROM per_capita))
UNION ALL
SELECT 'claimed_leaders', (SELECT count(*) FROM claimed_leaders), (SELECT count(*) FROM claimed_leaders)
