"""Running totals in a descending key order and the first row reaching a threshold.

Two frames are supported.  With ``range`` frames, rows with equal sort keys
share one total: the sum over every key at or before theirs.  With ``rows``
frames the total grows one row at a time in (key, tie-break) order.

Rows are sorted in range slices (``slices``) instead of a window per group, and
stay there: totals come from running sums within the slices and a small table
of what the slices hold.  A first crossing reads only the slice that holds it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from panelframe.operators import slices
from panelframe.operators.ordering import first_reaching, number_rows
from panelframe.schemas import TOTAL

KEY = "_sort_key"


def running_totals(rows: DataFrame, group: Sequence[str], key: Column, value: str,
                   tiebreak: str, frame: str = "range") -> DataFrame:
    """Every row with ``row_num`` (key descending, then ``tiebreak`` ascending) and
    ``running_total`` under the given frame; null while no value has been summed.

    Under ``range`` frames, keys are equal when their bytes are.
    """
    keyed = rows.withColumn(KEY, key)
    if frame == "rows":
        return number_rows(keyed, group, [F.col(KEY).desc(), F.col(tiebreak).asc()], value=value).drop(KEY)
    if frame != "range":
        raise ValueError(f"frame must be 'range' or 'rows', not {frame!r}")
    return _shared_totals(keyed, list(group), value, tiebreak).drop(KEY)


def _shared_totals(keyed: DataFrame, group: list[str], value: str, tiebreak: str) -> DataFrame:
    """``range`` totals: what the whole group sums to, less the rows of lower keys.

    Slices are sorted from the lowest key up, so the rows of lower keys are those
    before the key's run.  A key that began in an earlier slice takes the sum from
    there, by way of the table of slices.
    """
    sliced = slices.sorted_slices(keyed, group, [F.col(KEY).asc(), F.col(tiebreak).desc()], value, run=[*group, KEY])
    position = slices.POSITION
    valued = F.when(F.col(value).isNotNull(), F.col(position))
    offsets = slices.slice_offsets(
        sliced, group, value, F.min_by(KEY, position).alias("_first_key"), F.max_by(KEY, position).alias("_last_key"),
        F.max_by(slices.BEFORE, position).alias("_last_before"), F.max(valued).alias("_valued"),
        F.max_by(KEY, valued).alias("_valued_key"))
    whole = W.partitionBy(*group)
    offsets = (offsets.withColumn("_lower", F.col("_sum_before") - F.col("_base"))
               .withColumn("_group_rows", F.sum("_rows").over(whole)).withColumn("_group_sum", F.sum("_sum").over(whole))
               .withColumn("_valued_key", F.max_by("_valued_key", "_valued").over(whole))
               .withColumn("_valued", F.max("_valued").over(whole)).checkpoint())
    begun = offsets.groupBy(*[F.col(name).alias(f"_{name}") for name in group], F.col("_last_key").alias("_begun_key")).agg(
        F.min(slices.SLICE).alias("_since"), F.min_by(F.col("_lower") + F.col("_last_before"), slices.SLICE).alias("_begun"))
    same = [F.col(name).eqNullSafe(F.col(f"_{name}")) for name in group]
    offsets = offsets.join(begun, [*same, F.col("_first_key").eqNullSafe(F.col("_begun_key")),
                                   F.col("_since") < F.col(slices.SLICE)], "left").drop(*[f"_{name}" for name in group])

    lower = F.when(F.col("_begun").isNotNull() & F.col(KEY).eqNullSafe(F.col("_first_key")), F.col("_begun")).otherwise(
        F.col("_lower") + F.col(slices.BEFORE))
    # The last row with a value has the first total; rows of higher keys have none yet.
    summed = (F.col(position) <= F.col("_valued")) | F.col(KEY).eqNullSafe(F.col("_valued_key"))
    from_end = F.col("_rows_before") + F.col(position) - F.col("_first")
    return slices.with_offsets(sliced, offsets, group).select(
        *keyed.columns, (F.col("_group_rows") - from_end).cast("bigint").alias("row_num"),
        F.when(summed & F.col("_valued").isNotNull(), F.col("_group_sum") - lower).cast(TOTAL).alias("running_total"))


def first_crossing(rows: DataFrame, group: Sequence[str], key: Column, value: str,
                   threshold, tiebreak: str, frame: str = "range") -> DataFrame:
    """Per group, the first row in (key descending, ``tiebreak``) order whose
    running total is at least ``threshold``; groups never reaching it give no row.

    With ``range`` frames, values are summed per key first, and the first row of
    each key comes along in the same aggregate, so a key that very many rows
    share costs one row and the rows are never joined back.
    """
    group, order = list(group), [F.col(KEY).desc()]
    if frame == "rows":
        return _first_to_reach(rows.withColumn(KEY, key), group, [*order, F.col(tiebreak).asc()], value, threshold).drop(KEY)
    carry = [name for name in rows.columns if name not in group and name != tiebreak]
    per_key = rows.groupBy(*group, key.alias(KEY)).agg(
        F.sum(value).cast(TOTAL).alias("_key_sum"), F.min(F.struct(tiebreak, *carry)).alias("_first_row"))
    first = _first_to_reach(per_key, group, order, "_key_sum", threshold)
    return first.select(*group, *[F.col(f"_first_row.{name}").alias(name) for name in [tiebreak, *carry]], "running_total")


def _first_to_reach(rows: DataFrame, group: list[str], order: list[Column], value: str, threshold) -> DataFrame:
    """Each group's first row whose running total is at least ``threshold``.

    The highest total in each slice tells which slice of the group holds that row;
    only there do rows get their totals.  A row without a value changes no total,
    so it is never the first.
    """
    sliced = slices.sorted_slices(rows.filter(F.col(value).isNotNull()), group, order, value)
    local = F.col(slices.BEFORE) + F.col(value)
    offsets = slices.slice_offsets(sliced, group, value, F.max(local).alias("_highest"))
    reached = offsets.filter(F.col("_sum_before") + F.col("_highest") - F.col("_base") >= F.lit(threshold))
    holding = reached.groupBy(*group).agg(F.min(F.struct(slices.SLICE, "_sum_before", "_base")).alias("_held")).select(*group, "_held.*")
    total = F.col("_sum_before") + local - F.col("_base")
    numbered = slices.with_offsets(sliced, holding, group).select(
        *rows.columns, slices.POSITION, total.cast(TOTAL).alias("running_total"))
    return first_reaching(numbered, group, slices.POSITION, "running_total", threshold).drop(slices.POSITION)
