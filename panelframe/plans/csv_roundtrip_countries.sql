-- csv_roundtrip_countries: reference result over the panel tables registered as views.
SELECT country_code, country_name FROM countries
