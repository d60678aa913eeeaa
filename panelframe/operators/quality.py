"""Checks on the raw fact: repeated keys, null profiles, rule violations and
approximate distinct counts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from panelframe.operators.series import gather_entities

CODE, YEAR, VALUE = "country_code", "year", "gdp_per_capita"
YEAR_RANGE = (1900, 2100)


def key_copies(fact: DataFrame) -> DataFrame:
    """Per (code, year): ``copies`` (raw rows) and ``null_value`` (its value is null).

    Copies collapse inside each task before the shuffle, so a pair repeated
    in a third of all rows still costs one row per task.
    """
    return fact.groupBy(CODE, YEAR).agg(
        F.count(F.lit(1)).alias("copies"),
        (F.count(VALUE) == 0).alias("null_value"))


def year_profile(fact: DataFrame) -> DataFrame:
    """Per year: raw rows, distinct code-year pairs, repeats and null pairs."""
    pairs = key_copies(fact)
    return pairs.groupBy(YEAR).agg(
        F.sum("copies").cast("bigint").alias("raw_rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
        (F.sum("copies") - F.count(F.lit(1))).cast("bigint").alias("repeated_rows"),
        F.count(F.when(F.col("null_value"), 1)).alias("null_values"))


def classify_rows(fact: DataFrame) -> DataFrame:
    """Distinct raw rows with ``copies`` and a ``reason`` (null when the row is good).

    Reasons: ``null_code``, ``null_year``, ``year_out_of_range``,
    ``negative_value`` and ``conflicting_value`` (the code-year pair also
    occurs with another value; every row of such a pair is bad).  Rows are
    counted as distinct rows in the order of their pair's values, so one shuffle
    and one sort serve the copies and the conflict test.
    """
    # Rows without a key conflict with nothing; their values spread them over tasks.
    no_key = F.when(F.col(CODE).isNull() | F.col(YEAR).isNull(), F.hash(VALUE))
    by_value = W.partitionBy(CODE, YEAR, "_no_key").orderBy(VALUE)
    pair = by_value.rowsBetween(W.unboundedPreceding, W.unboundedFollowing)
    copies = F.count(F.lit(1)).over(by_value.rangeBetween(W.currentRow, W.currentRow))
    rows = gather_entities(fact.withColumn("_no_key", no_key), "_no_key").select(
        CODE, YEAR, VALUE, copies.alias("copies"), F.count(F.lit(1)).over(pair).alias("_rows"),
        (F.row_number().over(by_value) == F.rank().over(by_value)).alias("_first"))
    lo, hi = YEAR_RANGE
    reason = (F.when(F.col(CODE).isNull(), "null_code")
              .when(F.col(YEAR).isNull(), "null_year")
              .when(~F.col(YEAR).between(lo, hi), "year_out_of_range")
              .when(F.col(VALUE) < 0, "negative_value")
              .when(F.col("_rows") > F.col("copies"), "conflicting_value"))
    return rows.filter("_first").select(CODE, YEAR, VALUE, "copies", reason.alias("reason"))


def good_rows(classified: DataFrame) -> DataFrame:
    """The rows that pass every rule, one per code-year pair."""
    return classified.filter(F.col("reason").isNull()).select(CODE, YEAR, VALUE)


def bad_rows(classified: DataFrame) -> DataFrame:
    """The quarantined rows with their reason and number of raw copies."""
    return classified.filter(F.col("reason").isNotNull()).select(
        CODE, YEAR, VALUE, "copies", "reason")


def distinct_by(df: DataFrame, by: str, col: str) -> DataFrame:
    """Distinct non-null ``col`` values per ``by`` value, as ``estimate``.

    Pairs are made distinct first, with a partial step in each task, and then
    counted, so no task holds all values of a large group.  The counts are exact.
    """
    return (df.filter(F.col(col).isNotNull()).select(by, col).distinct()
            .groupBy(by).agg(F.count(F.lit(1)).alias("estimate")))
