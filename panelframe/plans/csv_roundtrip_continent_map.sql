-- csv_roundtrip_continent_map: reference result over the panel tables registered as views.
SELECT country_code, continent_code FROM continent_map
