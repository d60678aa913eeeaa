"""The fact as one time series per entity.

A panel fact is a set of (entity, period, value) rows that may arrive with
whole-row repeats.  Collecting each entity's distinct (period, value) pairs into
one sorted array removes the repeats and gathers the entity in the same
aggregation: the partial step collapses copies inside each task (a group of
copies holding a third of all rows shrinks to one entry per task), and the
result is already partitioned by entity, so joins with entity-keyed dimensions
move only the dimension.  Per-entity statistics are then array expressions,
evaluated in generated code with no further shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelframe.functions.numeric import round_ratio
from panelframe.schemas import TOTAL

CODE = "country_code"
YEAR = "year"
VALUE = "gdp_per_capita"
SERIES = "series"


def gather_entities(fact: DataFrame, *spread: str) -> DataFrame:
    """The fact with each entity's rows in one task, for grouping by entity and any further columns.

    Rows are passed on as they are read.  Pairs of code and year seldom repeat, so grouping
    them before the shuffle would hold, and spill, nearly every row of a task and save little.
    Columns in ``spread`` deal an entity's rows to several tasks.
    """
    return fact.repartition(CODE, *spread)


def distinct_rows(fact: DataFrame) -> DataFrame:
    """The fact with whole-row repeats counted once."""
    return fact.distinct()


def entity_series(fact: DataFrame) -> DataFrame:
    """One row per entity: ``country_code`` and ``series``, its distinct
    (year, value) pairs sorted by year.

    Filter ``fact`` first (for example to one year); the filter reaches the
    scan and the arrays stay short.
    """
    return (fact.groupBy(CODE)
            .agg(F.array_sort(F.collect_set(F.struct(YEAR, VALUE))).alias(SERIES)))


def explode_series(df: DataFrame) -> DataFrame:
    """Back to one row per entity and year, keeping every other column."""
    others = [c for c in df.columns if c != SERIES]
    point = F.explode(SERIES).alias("_point")
    return (df.select(*others, point)
            .select(*others, F.col("_point")[YEAR].alias(YEAR),
                    F.col("_point")[VALUE].alias(VALUE)))


def _values(series: Column) -> Column:
    return F.filter(series, lambda p: p[VALUE].isNotNull())


def value_count(series: Column | None = None) -> Column:
    """Number of non-null values in ``series`` (the ``series`` column by default)."""
    series = F.col(SERIES) if series is None else series
    return F.size(_values(series)).cast("bigint")


def value_total(series: Column | None = None) -> Column:
    """Exact sum of the non-null values as ``decimal(38,2)``; null if there are none."""
    series = F.col(SERIES) if series is None else series
    total = F.aggregate(_values(series), F.lit(0).cast(TOTAL),
                        lambda acc, p: (acc + p[VALUE]).cast(TOTAL))
    return F.when(value_count(series) > 0, total)


def series_stats(df: DataFrame) -> DataFrame:
    """Per-entity counts, span and total computed on the series arrays."""
    s = F.col(SERIES)
    return df.select(
        "*",
        F.size(F.array_distinct(F.transform(s, lambda p: p[YEAR]))).cast("bigint")
        .alias("years_present"),
        value_count(s).alias("n_values"),
        value_total(s).alias("total"),
        F.array_min(F.transform(s, lambda p: p[YEAR])).alias("first_year"),
        F.array_max(F.transform(s, lambda p: p[YEAR])).alias("last_year"),
        F.size(F.filter(s, lambda p: p[VALUE].isNull())).cast("bigint").alias("null_years"),
        F.size(s).cast("bigint").alias("fact_rows"),
    )


def gaps(df: DataFrame) -> DataFrame:
    """One row per run of periods missing inside an entity's span: ``gap_start``,
    ``gap_end``, ``missing_years`` and the values of the periods on either side
    (``value_before``, ``value_after``, null where that period's value is null).

    Each series element is paired with the next one in the same array, so the
    gaps come from the aggregated series with no further shuffle.
    """
    others = [c for c in df.columns if c != SERIES]
    pairs = F.transform(
        F.col(SERIES),
        lambda p, i: F.struct(p[YEAR].alias(YEAR), p[VALUE].alias("v"),
                              F.get(F.col(SERIES), i + 1).alias("next")))
    points = df.select(*others, F.explode(pairs).alias("_p"))
    gap = F.col(f"_p.next.{YEAR}") - F.col(f"_p.{YEAR}") - 1
    return points.filter(gap > 0).select(
        *others,
        (F.col(f"_p.{YEAR}") + 1).alias("gap_start"),
        (F.col(f"_p.next.{YEAR}") - 1).alias("gap_end"),
        gap.cast("int").alias("missing_years"),
        F.col("_p.v").alias("value_before"),
        F.col(f"_p.next.{VALUE}").alias("value_after"))


def interpolate_gaps(gaps_df: DataFrame) -> DataFrame:
    """One row per period missing inside a gap (from ``gaps``), valued on the
    straight line between the gap's neighbouring values, rounded half away from
    zero to cents; null when either neighbour's value is null.

    A gap spans at most the panel's periods, so the expansion per row is
    bounded and stays inside the task.
    """
    others = [c for c in gaps_df.columns
              if c not in ("gap_start", "gap_end", "missing_years", "value_before", "value_after")]
    rows = gaps_df.select("*", F.explode(F.sequence("gap_start", "gap_end")).alias(YEAR))
    before = F.col("gap_start") - 1
    span = F.col("gap_end") + 1 - before
    numerator = (F.col("value_before") * span
                 + (F.col("value_after") - F.col("value_before")) * (F.col(YEAR) - before))
    return rows.select(*others, YEAR, round_ratio(numerator, span).alias(VALUE),
                       before.alias("year_before"), (F.col("gap_end") + 1).alias("year_after"))
