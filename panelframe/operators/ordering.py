"""Row numbers, running sums and rank bands that scale past one task per group.

A window partitioned by group sends each group to one task.  When groups are
few and one of them holds a third of all rows (a continent, a year), that task
does a third of the work.  ``number_rows`` instead range-partitions the rows on
(group, order), so a hot group spans many tasks, numbers and sums each slice
where it lies, and adds the counts and sums of the earlier slices of the same
group, taken from a table with one row per slice.

Bounded results use Spark's own limits: a row-number filter of at most
``WINDOW_LIMIT`` rows per group is planned as a partial top-k before the
shuffle, and a global band is a sorted limit.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from panelframe.operators import slices
from panelframe.operators.dimensions import is_bounded
from panelframe.schemas import TOTAL

WINDOW_LIMIT = 1000
"""Deepest rank that Spark keeps per group before a window's shuffle."""

_SLICE = "_slice"


def _cols(names: Sequence) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in names]


def number_rows(df: DataFrame, partition_by: Sequence[str], order_by: Sequence,
                value: str | None = None, row_num: str = "row_num",
                running: str = "running_total") -> DataFrame:
    """Add ``row_num`` (1-based within each ``partition_by`` group, in
    ``order_by`` order) and, when ``value`` is given, ``running`` (the sum of the
    non-null values of this row and every earlier row, to two places; null while there are none).

    ``order_by`` must order each group totally, so end it with a unique key.
    Needs a checkpoint folder (``spark.checkpoint.dir``).
    """
    groups = list(partition_by)
    order = _cols(order_by)
    if value is None:
        return _number_sorted_slices(df, groups, order, row_num)
    sliced = slices.sorted_slices(df, groups, order, value)
    first_valued = F.min(F.when(F.col(value).isNotNull(), F.col(slices.POSITION)))
    offsets = slices.slice_offsets(sliced, groups, value, first_valued.alias("_valued"))
    offsets = offsets.withColumn("_valued", F.min("_valued").over(W.partitionBy(*groups)))
    total = (F.col("_sum_before") + F.col(slices.BEFORE) - F.col("_base") + F.coalesce(F.col(value), F.lit(0)))
    return slices.with_offsets(sliced, offsets, groups).select(
        *df.columns, (F.col("_rows_before") + F.col(slices.POSITION) - F.col("_first") + 1).cast("bigint").alias(row_num),
        F.when(F.col(slices.POSITION) >= F.col("_valued"), total).cast(TOTAL).alias(running))


def _number_sorted_slices(df: DataFrame, groups: list[str], order: list[Column],
                          row_num: str) -> DataFrame:
    """``number_rows`` without running sums, and without a second shuffle.

    Each range slice is sorted in place and every row takes its position in
    the sorted slice from ``monotonically_increasing_id`` (partition-local and
    consecutive).  A row's number is its distance from the first row of its
    group in the slice, plus the rows of the group in earlier slices, taken
    from a table with one row per (group, slice).
    """
    ranged = (df.repartitionByRange(*_cols(groups), *order)
              .sortWithinPartitions(*_cols(groups), *order)
              .withColumn(_SLICE, F.spark_partition_id())
              .withColumn("_pos", F.monotonically_increasing_id())
              .checkpoint(eager=True))
    slices = ranged.groupBy(*groups, _SLICE).agg(F.count(F.lit(1)).alias("_slice_rows"),
                                                 F.min("_pos").alias("_first_pos"))
    before = W.partitionBy(*groups).orderBy(_SLICE).rowsBetween(W.unboundedPreceding, -1)
    offsets = slices.select(
        *groups, _SLICE, "_first_pos",
        F.coalesce(F.sum("_slice_rows").over(before), F.lit(0)).alias("_rows_before"))
    if is_bounded(offsets):
        offsets = F.broadcast(offsets)
    keys = [*groups, _SLICE]
    cond = [ranged[k].eqNullSafe(offsets[k]) for k in keys]
    joined = ranged.join(offsets, cond).drop(*[offsets[k] for k in keys])
    number = F.col("_rows_before") + F.col("_pos") - F.col("_first_pos") + F.lit(1)
    return (joined.withColumn(row_num, number.cast("bigint"))
            .drop("_pos", "_first_pos", "_rows_before", _SLICE))


def rank_band(df: DataFrame, order_by: Sequence, lo: int, hi: int,
              partition_by: Sequence[str] = (), rank: str = "rank_num") -> DataFrame:
    """Rows ranked ``lo`` to ``hi`` (row numbers, 1-based) in ``order_by`` order,
    within each ``partition_by`` group or over all rows.

    ``order_by`` must end with a unique key so the band is deterministic.
    """
    order = _cols(order_by)
    groups = list(partition_by)
    if hi <= WINDOW_LIMIT:
        w = W.partitionBy(*groups).orderBy(*order) if groups else W.orderBy(*order)
        numbered = df.withColumn(rank, F.row_number().over(w).cast("bigint"))
    elif not groups:
        # A global band past the window limit: keep the best ``hi`` rows per task,
        # merge them, and number only those.
        top = df.orderBy(*order).limit(hi)
        numbered = top.withColumn(rank, F.row_number().over(W.orderBy(*order)).cast("bigint"))
    else:
        numbered = number_rows(df, groups, order, row_num=rank)
    return numbered.filter(F.col(rank).between(lo, hi))


def first_reaching(numbered: DataFrame, partition_by: Sequence[str], row_num: str,
                   running: str, threshold) -> DataFrame:
    """Per group, the row with the lowest ``row_num`` whose ``running`` total
    is at least ``threshold``.  Groups that never reach it give no row.

    A grouped minimum over a struct led by the row number: partial per task,
    so it never gathers a group.
    """
    cols = [c for c in numbered.columns if c not in partition_by and c != row_num]
    best = F.min(F.struct(F.col(row_num), *[F.col(c) for c in cols])).alias("_first")
    return (numbered.filter(F.col(running) >= F.lit(threshold))
            .groupBy(*partition_by).agg(best)
            .select(*partition_by, F.col(f"_first.{row_num}").alias(row_num),
                    *[F.col(f"_first.{c}").alias(c) for c in cols]))
