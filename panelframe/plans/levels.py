"""Totals of the panel at every level, from one continent and year up to everything."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelframe.functions.numeric import exact_mean
from panelframe.operators import series as S
from panelframe.operators.cleaning import keep_lowest
from panelframe.operators.dimensions import bounded_broadcast
from panelframe.schemas import TOTAL
from panelframe.sources.tables import load_panel

LEVELS = ("continent_year", "continent", "year", "all")
"""Names of the levels, in the order of Spark's grouping ids."""


def panel_totals_all_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Countries, reported values, total and average per continent and year, per continent,
    per year and overall.

    Countries without a continent form a group of their own; ``level`` tells it from
    subtotals.  The fact is summed once, per continent and year.  A country is counted in its
    first year for the levels that span years, so they need no distinct count.
    """
    panel = load_panel(spark, data_dir)
    placed = (keep_lowest(panel.continent_map).join(bounded_broadcast(panel.continents), "continent_code")
              .select(S.CODE, "continent_name"))
    series = (S.entity_series(panel.per_capita).join(panel.countries.select(S.CODE), S.CODE, "left_semi")
              .join(placed, S.CODE, "left"))
    points = series.select("continent_name", F.posexplode(S.SERIES).alias("_place", "_point"))
    yearly = (points.groupBy("continent_name", F.col("_point")[S.YEAR].alias("year"))
              .agg(F.count(F.lit(1)).alias("_present"), F.count_if(F.col("_place") == 0).alias("_first"),
                   F.count(F.col("_point")[S.VALUE]).alias("_reported"), F.sum(F.col("_point")[S.VALUE]).alias("_total")))
    level = F.grouping_id()
    spans_years = level.bitwiseAND(F.lit(1)) == 1
    totals = yearly.cube("continent_name", "year").agg(
        F.element_at(F.array(*map(F.lit, LEVELS)), (level + 1).cast("int")).alias("level"),
        F.when(spans_years, F.sum("_first")).otherwise(F.sum("_present")).alias("countries"),
        F.sum("_reported").alias("reported"), F.sum("_total").cast(TOTAL).alias("total"))
    # Over an empty panel, the level over everything would still give a row.
    return totals.filter("countries > 0").select(
        "level", "continent_name", "year", "countries", "reported", "total",
        exact_mean(F.col("total"), F.col("reported")).alias("average"))
