"""Splitting a corpus into shards of near equal size.

Records are range-partitioned by a content key.  The splitters come from a
sample in which a record's chance is in proportion to its size, so the ranges
hold near equal bytes.  Ranges that turn out overfull are sampled again, more
densely, and subdivided.  Shards are then cut from the ordered ranges at exact
byte positions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from panelframe.llm.common import read_corpus, share

RECORD_BYTES = 8
"""Bytes that each record takes besides its text."""

RANGES = 96
SAMPLES_PER_RANGE = 64
PASSES = 4
FIRST_ID = 1 - (1 << 63)
WHOLE_GROUP = 0.002
"""Copies of one text stay together up to this part of a shard."""


def _range_of(splitters: list[tuple[int, int]]) -> Column:
    """The number of splitters at or before a record: a balanced tree of
    comparisons, as deep as the logarithm of their number."""
    def tree(lo: int, hi: int) -> str:
        if lo == hi:
            return str(lo)
        mid = (lo + hi) // 2
        key, doc = splitters[mid]
        before = f"key < {key}L OR (key = {key}L AND id < {doc}L)"
        return f"CASE WHEN {before} THEN {tree(lo, mid)} ELSE {tree(mid + 1, hi)} END"

    return F.expr(tree(0, len(splitters)))


def _quantiles(sample: list[tuple[int, int]], parts: int) -> list[tuple[int, int]]:
    """Boundaries that cut the sorted sample into equal parts.  A key is split
    between its records only where it fills more than one part."""
    cuts = [sample[len(sample) * i // parts] for i in range(1, parts)] if sample else []
    keys = [key for key, _ in cuts]
    return sorted({(key, doc if keys.count(key) > 1 else FIRST_ID) for key, doc in cuts})


def size_weighted_splitters(records: DataFrame, ranges: int = RANGES, seed: int = 7) -> list[tuple[int, int]]:
    """Boundaries (key, id) of about ``ranges`` ranges of near equal size.

    ``records`` has ``key``, ``id`` and ``size``.  Each pass samples about
    ``SAMPLES_PER_RANGE`` records for each range that is still overfull, which
    bounds what reaches the driver.
    """
    total = records.agg(F.sum("size")).first()[0] or 0
    splitters: list[tuple[int, int]] = []
    full = [(0, total)] if total else []
    for turn in range(PASSES):
        if not full:
            break
        placed = records.withColumn("range", _range_of(splitters))
        chance = F.col("size") * F.lit(SAMPLES_PER_RANGE * ranges / total)
        drawn = (placed.filter(F.col("range").isin([k for k, _ in full]))
                 .filter(share("key", "id", seed=seed + turn) < chance)
                 .select("range", "key", "id").collect())
        new: list[tuple[int, int]] = []
        for k, size in full:
            sample = sorted((r["key"], r["id"]) for r in drawn if r["range"] == k)
            new += _quantiles(sample, max(2, round(size * ranges / total)))
        if not set(new) - set(splitters):
            break  # what is left repeats one key and id
        splitters = sorted({*splitters, *new})
        sizes = records.groupBy(_range_of(splitters).alias("range")).agg(F.sum("size")).collect()
        full = [(k, size) for k, size in sizes if size > 2 * total / ranges]
    return splitters


def assign_shards(docs: DataFrame, shards: int) -> DataFrame:
    """Every record with its shard and its place there.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored.  A record's
    size is its text in UTF-8 (null: none) plus ``RECORD_BYTES``.  Shards take
    consecutive stretches of the order by content key, so copies of one text
    share a shard unless they fill a large part of it.  Returns ``doc_id``,
    ``size``, ``text_crc32``, ``shard`` (from 0) and ``slot`` (gapless from 0).
    """
    text = F.coalesce("text", F.lit(""))
    records = docs.select(
        "doc_id", F.coalesce("doc_id", F.lit(-1)).cast("bigint").alias("id"), F.xxhash64(text).alias("key"),
        (F.octet_length(text) + F.lit(RECORD_BYTES)).cast("bigint").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32")).checkpoint()
    ranged = records.withColumn("range", _range_of(size_weighted_splitters(records)))

    # One row for each range: how many records and bytes come before it.
    before = W.orderBy("range").rowsBetween(W.unboundedPreceding, -1)
    earlier = (ranged.groupBy("range").agg(F.sum("size").alias("bytes"), F.count(F.lit(1)).alias("rows"))
               .select("range", F.coalesce(F.sum("bytes").over(before), F.lit(0)).alias("bytes_before"),
                       F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("rows_before"),
                       F.sum("bytes").over(W.orderBy(F.lit(1)).rowsBetween(
                           W.unboundedPreceding, W.unboundedFollowing)).alias("total")))
    in_order = W.partitionBy("range").orderBy("key", "id", "size")
    by_key = W.partitionBy("range").orderBy("key").rangeBetween(W.unboundedPreceding, W.currentRow)
    group = F.sum("size").over(W.partitionBy("range", "key"))
    placed = (ranged
              .withColumn("upto", F.sum("size").over(in_order.rowsBetween(W.unboundedPreceding, W.currentRow)))
              .withColumn("row", F.row_number().over(in_order))
              .withColumn("group_end", F.sum("size").over(by_key)).withColumn("group_bytes", group)
              .join(F.broadcast(earlier), "range"))
    whole = F.col("group_bytes") * F.lit(shards) <= F.col("total") * F.lit(WHOLE_GROUP)
    middle = F.col("bytes_before") + F.when(whole, F.col("group_end") - F.col("group_bytes") / 2).otherwise(
        F.col("upto") - F.col("size") / 2)
    placed = placed.select(
        "doc_id", "size", "text_crc32", (F.col("rows_before") + F.col("row")).alias("row"),
        F.least(F.floor(middle * F.lit(shards) / F.col("total")), F.lit(shards - 1)).cast("int").alias("shard"),
    ).checkpoint()
    first = placed.groupBy("shard").agg(F.min("row").alias("first_row"))  # one row for each shard
    return (placed.join(F.broadcast(first), "shard")
            .select("doc_id", "size", "text_crc32", "shard", (F.col("row") - F.col("first_row")).alias("slot")))


def byte_balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in 24 shards of near equal bytes."""
    placed = assign_shards(read_corpus(spark, data_dir, "documents", "doc_id", "text"), shards=24)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))
