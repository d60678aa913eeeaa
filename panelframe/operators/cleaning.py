"""Auditing and cleaning the entity-to-group bridge.

Every operator here is an aggregation with a map-side partial step, so a key
held by a third of all rows still reduces to one row per task before the
shuffle.  None numbers rows in a window over a key, which would put a hot key
into a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CODE = "country_code"
GROUP = "continent_code"


def drop_null_keys(df: DataFrame, key: str = CODE) -> DataFrame:
    """Rows whose ``key`` is not null, repeats kept.  The filter reaches the scan."""
    return df.filter(F.col(key).isNotNull())


def keep_lowest(df: DataFrame, key: str = CODE, value: str = GROUP) -> DataFrame:
    """One row per non-null ``key``: the one with the lowest ``value``.

    This is the bridge cleanup: null keys go, repeated and conflicting rows
    collapse to the alphabetically first group.  A grouped minimum gives the
    same row as numbering each key's rows and keeping the first, without a
    window, and is idempotent.  Other columns come from the row that is kept;
    rows that tie on ``value`` are ordered by them.
    """
    rest = [c for c in df.columns if c not in (key, value)]
    grouped = drop_null_keys(df, key).groupBy(key)
    if not rest:
        return grouped.agg(F.min(value).alias(value)).select(key, value)
    # A null value is lowest in a struct; it is kept only where a key has no other.
    lowest = F.min(F.struct(F.col(value).isNull().alias("_none"), value, *rest)).alias("_kept")
    return grouped.agg(lowest).select(key, f"_kept.{value}", *[f"_kept.{c}" for c in rest]).select(*df.columns)


def with_row_id(df: DataFrame, name: str = "row_id") -> DataFrame:
    """Prefix a unique 64-bit id to every row, copies of a repeated row included.

    Ids are unique but not consecutive; they depend on how the input is split,
    which is fixed for a given set of files, so a recomputed partition gets its
    ids back.
    """
    return df.select(F.monotonically_increasing_id().alias(name), "*")


def removed_rows(df: DataFrame, key: str = CODE, value: str = GROUP) -> DataFrame:
    """The rows ``keep_lowest`` deletes, as a multiset.

    Every null-key row, every row of a key with a higher ``value``, and every
    copy of the kept row but one.  Rows are told apart by a row id; the kept id
    per key is a grouped minimum, and the removal is an anti-join on the unique
    id, so no key's rows are ever gathered in one task.
    """
    ids = with_row_id(df, "_row_id")
    kept = (ids.filter(F.col(key).isNotNull())
            .groupBy(key)
            .agg(F.min(F.struct(value, "_row_id")).alias("_kept"))
            .select(F.col("_kept._row_id").alias("_row_id")))
    return ids.join(kept, "_row_id", "left_anti").drop("_row_id")


def duplicate_keys(df: DataFrame, key: str = CODE, null_label: str = "FOO") -> DataFrame:
    """Keys occurring in two or more rows, null keys counted under ``null_label``.

    The label sorts first and the other keys follow in ascending order.  A
    single null-key row is not listed, and a real key equal to the label merges
    with the nulls.
    """
    labelled = F.coalesce(F.col(key), F.lit(null_label)).alias(key)
    repeated = (df.groupBy(labelled)
                .agg(F.count(F.lit(1)).alias("_rows"))
                .filter(F.col("_rows") > 1))
    return (repeated
            .orderBy(F.when(F.col(key) == null_label, 0).otherwise(1), F.col(key))
            .select(key))


def conflicting_keys(df: DataFrame, key: str = CODE, value: str = GROUP) -> DataFrame:
    """Keys mapped to two or more distinct values, with all values and the kept one.

    The set of values per key is bounded by the number of groups, so the
    partial sets merge cheaply however many rows repeat a key.
    """
    return (drop_null_keys(df, key)
            .groupBy(key)
            .agg(F.array_sort(F.collect_set(value)).alias("continents"))
            .filter(F.size("continents") >= 2)
            .select(key, "continents", F.element_at("continents", 1).alias("kept_code")))
