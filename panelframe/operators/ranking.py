"""Averages per entity and rankings by them.

Averages are aggregated per entity before any join, so the fact crosses the
network once.  Ranks compare exact averages; the two-place figure is only for
display.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from panelframe.functions.numeric import exact_mean
from panelframe.operators import series as S
from panelframe.operators.dimensions import is_bounded
from panelframe.operators.ordering import number_rows, rank_band

CODE = "country_code"
AVG_KEY = "_avg_exact"
AVERAGE = "average"


def entity_averages(series_df: DataFrame) -> DataFrame:
    """Add ``n_values``, ``average`` (exact mean rounded half away from zero to
    two places, null without values) and a sort key holding the mean to 13 places.

    Two distinct means of at most ten thousand values differ in those places,
    so ranking on the key orders them exactly.
    """
    n = S.value_count()
    total = S.value_total()
    return series_df.select(
        "*",
        n.alias("n_values"),
        exact_mean(total, n).alias(AVERAGE),
        (total.cast("decimal(24,2)") / n.cast("int")).alias(AVG_KEY),
    ).drop(S.SERIES)


def by_average() -> list:
    """Order of a leaderboard: highest exact average first, no average last, then code."""
    return [F.col(AVG_KEY).desc_nulls_last(), F.col(CODE).asc()]


def top_by_average(averages: DataFrame, group: Sequence[str], n: int = 1,
                   rank: str = "rank_num") -> DataFrame:
    """The ``n`` best entities of each group; planned as a partial top-n per task."""
    return rank_band(averages, by_average(), 1, n, partition_by=group, rank=rank)


def leaderboard(averages: DataFrame, group: Sequence[str], rank: str = "rank_num") -> DataFrame:
    """Every entity numbered within its group by average, without gathering a group."""
    return number_rows(averages, group, by_average(), row_num=rank)


def ranks_of(rows: DataFrame, wanted: DataFrame, group: Sequence[str], value: str, rank: str = "rank_num") -> DataFrame:
    """The ``wanted`` entities with their ``value`` and ``rank`` in their group: highest value
    first, ties by code.  Entities without a row are left out.

    ``rows`` has one row per group and code, ``wanted`` distinct ones.  The wanted entities are marks in
    their group's order.  Each row is counted for the mark that it is next above, with a
    partial step in each task, so no ranking of all rows is made and none is sorted.
    Where more are wanted than can be sent to every task, all rows are numbered instead.
    """
    keys = [*group, CODE]
    if not is_bounded(wanted):
        numbered = number_rows(rows, group, [F.col(value).desc(), F.col(CODE).asc()], row_num=rank)
        return numbered.join(wanted.select(keys), keys).select(*keys, value, rank)
    standing = F.struct((-F.col(value)).alias("below"), F.col(CODE).alias("code"))
    found = rows.join(F.broadcast(wanted.select(keys)), keys).select(*keys, value, standing.alias("mark")).checkpoint()
    marks = found.groupBy(*group).agg(F.array_sort(F.collect_list("mark")).alias("marks"))
    passed = F.size(F.filter("marks", lambda mark: mark <= standing))
    counted = (rows.join(F.broadcast(marks), list(group)).select(*group, passed.alias("place"))
               .groupBy(*group, "place").agg(F.count(F.lit(1)).alias("better")))
    upto = W.partitionBy(*group).orderBy("place").rowsBetween(W.unboundedPreceding, W.currentRow)
    placed = marks.select(*group, F.posexplode("marks").alias("place", "mark")).join(counted, [*group, "place"], "left")
    ranked = placed.select(*group, F.col("mark.code").alias(CODE),
                           (F.sum(F.coalesce("better", F.lit(0))).over(upto) + 1).cast("bigint").alias(rank))
    return found.drop("mark").join(ranked, keys)
