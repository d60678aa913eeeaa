"""Sums over all rows before a row, without a window per group and with one shuffle.

Rows are range-partitioned on (group, order) and sorted within their slice, so
a hot group or a hot key spans many tasks.  A running sum passes over each slice
once, where the rows lie.  A table with one row per (group, slice) then says
what the earlier slices add; it is small enough to reach every task.

Both steps read the rows from the shared checkpoint folder.  Range bounds come
from a sample, so a lost executor's rows could otherwise fall into other slices.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from panelframe.operators.dimensions import bounded_broadcast
from panelframe.schemas import TOTAL

SLICE, POSITION, BEFORE = "_slice", "_position", "_before"

_HALF = 1 << 32
"""Sums are added up in two halves, each of which fits a whole number of 64 bits."""


def _sums_before_runs() -> Callable:
    """A function for sorted batches: for each row the sums of two columns over the rows
    before its run.  A run is the row itself or, given further columns, all neighbours
    that are equal in them.

    It is built here so that it is sent whole: executors need not have this library.
    """
    def begins(run: list[pa.Array], last: list[pa.Array]) -> np.ndarray:
        new = np.zeros(len(run[0]), dtype=bool)
        new[0] = not last
        for i, column in enumerate(run):
            column = pa.concat_arrays([last[i], column]) if last else column
            this, that = column[1:], column[:-1]
            differ = pc.coalesce(pc.not_equal(this, that), pc.not_equal(this.is_null(), that.is_null()))
            new[len(new) - len(differ):] |= differ.to_numpy(zero_copy_only=False)
        return new

    def sums_before(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        total, open_run, last = [0, 0], [0, 0], []
        for high, low, *run in batches:
            sums = [np.zeros(0, np.int64)] * 2
            if len(high):
                new = begins(run, last) if run else np.ones(len(high), dtype=bool)
                last = [column[-1:] for column in run]
                first = np.maximum.accumulate(np.where(new, np.arange(len(high)), -1))
                for i, half in enumerate((high, low)):
                    upto = np.concatenate([[total[i]], total[i] + np.cumsum(half.to_numpy())])
                    sums[i] = np.where(first < 0, open_run[i], upto[first])
                    total[i], open_run[i] = int(upto[-1]), int(sums[i][-1])
            yield pa.StructArray.from_arrays([pa.array(column, pa.int64()) for column in sums], names=["high", "low"])

    return sums_before


def sorted_slices(df: DataFrame, groups: Sequence[str], order: Sequence[Column], value: str,
                  run: Sequence[str] = ()) -> DataFrame:
    """The rows, checkpointed, with their ``SLICE``, their ``POSITION`` (which ascends in
    (group, order) over all slices) and ``BEFORE``: the sum of ``value`` over the earlier
    rows of the slice, of whatever group.  Rows that are equal in ``run`` share one sum."""
    by = [*map(F.col, groups), *order]
    cents = (F.coalesce(F.col(value), F.lit(0)).cast(TOTAL) * 100).cast("decimal(38,0)")
    ranged = (df.withColumn("_cents", cents).repartitionByRange(*by).sortWithinPartitions(*by)
              .withColumn(SLICE, F.spark_partition_id()).withColumn(POSITION, F.monotonically_increasing_id()))
    sums = F.arrow_udf(_sums_before_runs(), "struct<high:bigint,low:bigint>").asNondeterministic()(
        F.expr(f"_cents div {_HALF}"), (F.col("_cents") % _HALF).cast("bigint"), *run)
    before = (F.col("_sums.high").cast("decimal(22,0)") * _HALF + F.col("_sums.low")) * F.expr("0.01BD")
    return (ranged.withColumn("_sums", sums).withColumn(BEFORE, before.cast(TOTAL))
            .drop("_cents", "_sums").checkpoint())


def slice_offsets(sliced: DataFrame, groups: Sequence[str], value: str, *more: Column) -> DataFrame:
    """One row per (group, slice): ``_rows``, ``_first`` (position), ``_sum``, ``_base`` (``BEFORE``
    of the first row), what earlier slices hold (``_rows_before``, ``_sum_before``), and ``more`` aggregates."""
    earlier = W.partitionBy(*groups).orderBy(SLICE).rowsBetween(W.unboundedPreceding, -1)
    held = sliced.groupBy(*groups, SLICE).agg(
        F.count(F.lit(1)).alias("_rows"), F.min(POSITION).alias("_first"),
        F.coalesce(F.sum(value), F.lit(0)).cast(TOTAL).alias("_sum"), F.min_by(BEFORE, POSITION).alias("_base"), *more)
    return (held.withColumn("_rows_before", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)))
            .withColumn("_sum_before", F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).cast(TOTAL)))


def with_offsets(sliced: DataFrame, offsets: DataFrame, groups: Sequence[str]) -> DataFrame:
    """The rows of every (group, slice) in ``offsets`` with its columns; the rows stay where they are."""
    keys = [*groups, SLICE]
    offsets = bounded_broadcast(offsets.select(
        *[F.col(key).alias(f"_of_{key}") for key in keys], *[name for name in offsets.columns if name not in keys]))
    same = [F.col(key).eqNullSafe(F.col(f"_of_{key}")) for key in keys]
    return sliced.join(offsets, same).drop(*[f"_of_{key}" for key in keys])
