"""Running totals over countries ordered by a slice of their name, and the first
country at which a continent's running total reaches a threshold."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelframe.functions.formatting import money
from panelframe.functions.text import collated_substring_key, substring_key
from panelframe.operators.cumulative import first_crossing, running_totals
from panelframe.plans.summaries import enriched
from panelframe.sources.tables import Panel, load_panel

YEAR = 2009
THRESHOLD = 70000
GROUP = ["continent_name"]
ROW_COLUMNS = ["continent_name", "country_code", "country_name", "gdp_per_capita"]


def _rows_of(panel: Panel, year: int | None) -> DataFrame:
    cols = ROW_COLUMNS if year is not None else ["year", *ROW_COLUMNS]
    return enriched(panel, year).select(*cols)


def _rows(spark: SparkSession, data_dir: str, year: int | None) -> DataFrame:
    return _rows_of(load_panel(spark, data_dir), year)


def _formatted(df: DataFrame) -> DataFrame:
    return df.select("continent_name", "country_code", "country_name",
                     money(F.col("gdp_per_capita")).alias("gdp_per_capita"),
                     money(F.col("running_total")).alias("running_total"))


def running_total_list(spark: SparkSession, data_dir: str, year: int = YEAR) -> DataFrame:
    """The year's rows per continent ordered by name characters 2-5 descending
    (ties by code), with row numbers and shared-key running totals."""
    rows = _rows(spark, data_dir, year)
    listed = running_totals(rows, GROUP, substring_key(F.col("country_name"), 2, 4),
                            "gdp_per_capita", "country_code", "range")
    return listed.select("continent_name", "row_num", "country_code", "country_name",
                         money(F.col("gdp_per_capita")).alias("gdp_per_capita"),
                         money(F.col("running_total")).alias("running_total"))


def first_crossing_range_of(panel: Panel, year: int = YEAR, threshold=THRESHOLD) -> DataFrame:
    """Per continent, the first row in name-slice order (characters 2-5) whose
    running total, shared by tied keys, reaches the threshold."""
    first = first_crossing(_rows_of(panel, year), GROUP,
                           substring_key(F.col("country_name"), 2, 4),
                           "gdp_per_capita", threshold, "country_code", "range")
    return _formatted(first)


def first_crossing_range(spark: SparkSession, data_dir: str, year: int = YEAR,
                         threshold=THRESHOLD) -> DataFrame:
    """The 2009 first crossing of 70,000 per continent, tied keys sharing a total."""
    return first_crossing_range_of(load_panel(spark, data_dir), year, threshold)


def first_crossing_rows(spark: SparkSession, data_dir: str, year: int = YEAR,
                        threshold=THRESHOLD) -> DataFrame:
    """Per continent, the first row in order of name characters 2-4 whose
    row-by-row running total reaches the threshold."""
    rows = _rows(spark, data_dir, year)
    first = first_crossing(rows, GROUP, substring_key(F.col("country_name"), 2, 3),
                           "gdp_per_capita", threshold, "country_code", "rows")
    return _formatted(first)


def first_crossing_by_year(spark: SparkSession, data_dir: str, threshold=THRESHOLD) -> DataFrame:
    """The shared-key first crossing for every year and continent, unformatted."""
    rows = _rows(spark, data_dir, None)
    first = first_crossing(rows, ["year", *GROUP], substring_key(F.col("country_name"), 2, 4),
                           "gdp_per_capita", threshold, "country_code", "range")
    return first.select("year", "continent_name", "country_code", "gdp_per_capita",
                        "running_total")


def first_crossing_server_collation(spark: SparkSession, data_dir: str, year: int = YEAR,
                                    threshold=THRESHOLD) -> DataFrame:
    """The shared-key first crossing with names ordered by a linguistic collation.

    Keys compare under ``UNICODE_CI_RTRIM``: case-insensitive and
    accent-sensitive, trailing spaces ignored, letters ordered by the Unicode
    collation algorithm rather than by code point, as a typical database
    server's default collation orders them.  Keys equal under the collation
    share one total.
    """
    rows = _rows(spark, data_dir, year)
    first = first_crossing(rows, GROUP, collated_substring_key(F.col("country_name"), 2, 4),
                           "gdp_per_capita", threshold, "country_code", "range")
    return _formatted(first)
