"""Audit and cleanup of the continent map, and the cross-table integrity checks
that tell which entities drop out of continent reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelframe.functions.text import name_key
from panelframe.operators import series as S
from panelframe.operators.cleaning import (conflicting_keys, drop_null_keys,
                                           duplicate_keys, keep_lowest,
                                           removed_rows, with_row_id)
from panelframe.sources.tables import load_panel

CODE = "country_code"


def duplicate_map_codes(spark: SparkSession, data_dir: str, null_label: str = "FOO") -> DataFrame:
    """Codes occurring more than once in the raw map; null codes show as the label, first."""
    return duplicate_keys(load_panel(spark, data_dir).continent_map, CODE, null_label)


def clean_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean map: one row per non-null code with its alphabetically first continent."""
    return keep_lowest(load_panel(spark, data_dir).continent_map)


def drop_null_key_map_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map rows whose code is not null, repeats kept."""
    return drop_null_keys(load_panel(spark, data_dir).continent_map)


def add_map_row_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw map row with a unique 64-bit ``row_id``."""
    return with_row_id(load_panel(spark, data_dir).continent_map)


def map_rows_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw map rows the cleanup deletes, as a multiset."""
    return removed_rows(load_panel(spark, data_dir).continent_map)


def map_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Codes mapped to several continents, with all of them and the one kept."""
    return conflicting_keys(load_panel(spark, data_dir).continent_map)


def unmapped_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Countries with no row in the map, which drop out of continent reports."""
    panel = load_panel(spark, data_dir)
    mapped = drop_null_keys(panel.continent_map).select(CODE)
    return panel.countries.join(mapped, CODE, "left_anti")


def orphan_map_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map codes without a countries row, with their number of map rows."""
    panel = load_panel(spark, data_dir)
    counts = (drop_null_keys(panel.continent_map).groupBy(CODE)
              .agg(F.count(F.lit(1)).alias("map_rows")))
    return counts.join(panel.countries.select(CODE), CODE, "left_anti")


def orphan_fact_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact codes without a countries row, their distinct row count, and whether
    the map knows them."""
    panel = load_panel(spark, data_dir)
    stats = S.series_stats(S.entity_series(panel.per_capita)).select(CODE, "fact_rows")
    orphans = stats.join(panel.countries.select(CODE), CODE, "left_anti")
    known = (drop_null_keys(panel.continent_map).select(CODE).distinct()
             .withColumn("in_map", F.lit(True)))
    return (orphans.join(known, CODE, "left")
            .select(CODE, "fact_rows", F.coalesce(F.col("in_map"), F.lit(False)).alias("in_map")))


def continent_membership_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per continent: codes the clean map assigns to it and how many are named countries.

    Membership is counted per continent code in a partial aggregation; the
    continents table then lists every continent, empty ones as 0.
    """
    panel = load_panel(spark, data_dir)
    named = panel.countries.select(CODE).withColumn("_named", F.lit(1))
    counts = (keep_lowest(panel.continent_map).join(named, CODE, "left")
              .groupBy("continent_code")
              .agg(F.count(F.lit(1)).alias("members"), F.count("_named").alias("named_members")))
    return (panel.continents.join(counts, "continent_code", "left")
            .select("continent_code", "continent_name",
                    F.coalesce(F.col("members"), F.lit(0)).cast("bigint").alias("members"),
                    F.coalesce(F.col("named_members"), F.lit(0)).cast("bigint")
                    .alias("named_members")))


def entity_name_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Names held by several codes once case and trailing spaces are ignored."""
    countries = load_panel(spark, data_dir).countries
    grouped = countries.groupBy(name_key(F.col("country_name")).alias("name_key")).agg(
        F.count(F.lit(1)).alias("codes"),
        F.count_distinct("country_name").alias("spellings"))
    return grouped.filter(F.col("codes") >= 2)
