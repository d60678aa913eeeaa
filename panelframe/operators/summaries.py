"""Grouped summaries: shares of a total, text-match counts and null cohorts.

All of them aggregate with a map-side partial step.  Shares divide by a total
taken over the already aggregated rows (one per group), never over raw rows.
Cohort histories work on entity series: membership in a cohort and the history
of the entity are tested on the same array, so the fact is shuffled once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from panelframe.functions.numeric import percent_of
from panelframe.operators import series as S
from panelframe.schemas import TOTAL

YEAR, VALUE = S.YEAR, S.VALUE


def group_totals(rows: DataFrame, by: Sequence[str], value: str = VALUE) -> DataFrame:
    """Per group: ``rows`` (all rows), ``reported`` (non-null values) and the
    exact ``total`` (null without values)."""
    return rows.groupBy(*by).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(value).alias("reported"),
        F.sum(value).cast(TOTAL).alias("total"))


def share_of_total(totals: DataFrame, within: Sequence[str] = (), total: str = "total",
                   name: str = "share_percent") -> DataFrame:
    """Add each row's percent share of the sum of ``total`` over its ``within`` group.

    ``totals`` is already aggregated (one row per group), so the window holds
    few rows.  Shares are rounded separately, half away from zero.
    """
    w = W.partitionBy(*within) if within else W.partitionBy()
    return totals.withColumn(name, percent_of(F.col(total), F.sum(total).over(w)))


def bucket(label: Column, keep: Sequence[str], other: str) -> Column:
    """``label`` when it is one of ``keep``, else ``other``."""
    return F.when(label.isin(list(keep)), label).otherwise(F.lit(other))


def match_summary(rows: DataFrame, predicate: Column, by: Sequence[str] = (),
                  value: str = VALUE) -> DataFrame:
    """Count of matching rows (null values included) and exact sum of their values.

    Without ``by`` the result is exactly one row, even when nothing matches.
    """
    matched = rows.filter(predicate)
    aggs = [F.count(F.lit(1)).alias("count"), F.sum(value).cast(TOTAL).alias("total")]
    return matched.groupBy(*by).agg(*aggs) if by else matched.agg(*aggs)


def _has(series: Column, year: int, value_is_null: bool) -> Column:
    test = (lambda p: (p[YEAR] == year) & p[VALUE].isNull()) if value_is_null else \
        (lambda p: (p[YEAR] == year) & p[VALUE].isNotNull())
    return F.exists(series, test)


def null_cohort(series_df: DataFrame, year: int, absent_counts: bool = False) -> DataFrame:
    """Entities of the cohort of ``year``.

    The cohort holds the entities whose ``year`` row has a null value.  With
    ``absent_counts`` it holds every entity with no non-null value in ``year``,
    so a missing row counts too.
    """
    s = F.col(S.SERIES)
    member = ~_has(s, year, False) if absent_counts else _has(s, year, True)
    return series_df.filter(member)


def earlier_values(series_df: DataFrame, year: int) -> DataFrame:
    """Non-null points of the entity series before ``year``, one row each."""
    points = S.explode_series(series_df)
    return points.filter((F.col(YEAR) < year) & F.col(VALUE).isNotNull())


def cohort_history(series_df: DataFrame, year: int, by: Sequence[str] = (),
                   absent_counts: bool = False) -> DataFrame:
    """Per earlier year (and ``by`` group): cohort entities with a value and their total."""
    history = earlier_values(null_cohort(series_df, year, absent_counts), year)
    return history.groupBy(*by, YEAR).agg(
        F.count(F.lit(1)).alias("country_count"),
        F.sum(VALUE).cast(TOTAL).alias("total"))


def all_cohort_histories(series_df: DataFrame) -> DataFrame:
    """For every cohort year c and earlier year y: cohort entities with a value in y
    and their total.

    Each entity pairs its null points with its earlier non-null points inside
    its own array (at most one pair per two of its periods), so the pairs never
    cross the network before the final grouped sum.
    """
    s = F.col(S.SERIES)
    nulls = F.filter(s, lambda p: p[VALUE].isNull())
    pairs = F.flatten(F.transform(
        nulls,
        lambda n: F.transform(
            F.filter(s, lambda p: (p[YEAR] < n[YEAR]) & p[VALUE].isNotNull()),
            lambda p: F.struct(n[YEAR].alias("cohort_year"), p[YEAR].alias(YEAR),
                               p[VALUE].alias(VALUE)))))
    exploded = series_df.select(F.explode(pairs).alias("_p")).select("_p.*")
    return exploded.groupBy("cohort_year", YEAR).agg(
        F.count(F.lit(1)).alias("country_count"),
        F.sum(VALUE).cast(TOTAL).alias("total"))
