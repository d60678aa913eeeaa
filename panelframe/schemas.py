"""Declared schemas of the five panel tables."""

from pyspark.sql.types import (DecimalType, IntegerType, StringType,
                               StructField, StructType)

MONEY = DecimalType(18, 2)
"""Type of a stored measure value."""

TOTAL = DecimalType(38, 2)
"""Type of sums, rounded averages, shares and growth percentages."""

CONTINENTS = StructType([
    StructField("continent_code", StringType()),
    StructField("continent_name", StringType()),
])

COUNTRIES = StructType([
    StructField("country_code", StringType()),
    StructField("country_name", StringType()),
])

CONTINENT_MAP = StructType([
    StructField("country_code", StringType()),
    StructField("continent_code", StringType()),
])

PER_CAPITA = StructType([
    StructField("country_code", StringType()),
    StructField("year", IntegerType()),
    StructField("gdp_per_capita", MONEY),
])

CLAIMED_LEADERS = StructType([
    StructField("rank", IntegerType()),
    StructField("continent_name", StringType()),
    StructField("country_code", StringType()),
    StructField("country_name", StringType()),
    StructField("avg_gdp_per_capita", StringType()),
])

CLAIMED_YEAR_LEADERS = StructType([
    StructField("year", IntegerType()),
    StructField("continent_name", StringType()),
    StructField("country_code", StringType()),
    StructField("country_name", StringType()),
    StructField("gdp_per_capita", StringType()),
])

TABLES = {
    "continents": CONTINENTS,
    "countries": COUNTRIES,
    "continent_map": CONTINENT_MAP,
    "per_capita": PER_CAPITA,
    "claimed_leaders": CLAIMED_LEADERS,
}
"""Every panel table by name, in the order an ingest reads them."""
