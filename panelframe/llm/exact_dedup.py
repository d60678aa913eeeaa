"""Exact deduplication of documents that differ in white space at most.

Copies are combined in three steps, so that no task holds all copies of a
popular text: each task first merges the equal texts it reads, then the copies
within each salted share of a digest are merged, and last the few winners of
the shares.  Every step groups by the full normalised text as well as by its
digest; a digest alone never decides that two texts are equal.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from panelframe.llm.common import WHITE_SPACE, drop_repeated_ids, read_corpus

SALTS = 8
"""Shares into which the copies of one text are split before they meet."""

_WIDTH = 2 ** 65
_SHIFT = 2 ** 63


def normalised(text: Column) -> Column:
    """The text without white space; null counts as empty."""
    whole = F.coalesce(text, F.lit(""))
    common, rare = WHITE_SPACE[:2], WHITE_SPACE[2:]
    # Looking for the rare characters is cheaper than replacing them.
    has_rare = reduce(or_, [F.contains(whole, F.lit(space)) for space in rare])
    without_common = reduce(_without, common, whole)
    return F.when(has_rare, reduce(_without, rare, without_common)).otherwise(without_common)


def _without(text: Column, character: str) -> Column:
    return F.replace(text, F.lit(character), F.lit(""))


def sha256(content: Column) -> Column:
    return F.sha2(content, 256)


def _whole(number: int) -> Column:
    return F.lit(str(number)).cast("decimal(20,0)")


def _preference(length: Column, doc_id: Column) -> Column:
    """One decimal that is larger for longer texts, then for smaller ids (null
    ids last): a maximum that Spark keeps in a hash aggregate."""
    return (length.cast("decimal(10,0)") * _whole(_WIDTH)
            + F.coalesce(_whole(_SHIFT) - doc_id.cast("decimal(20,0)"), F.lit(0))).cast("decimal(38,0)")


def _preferred_id(preference: Column) -> Column:
    rest = preference % _whole(_WIDTH)
    return F.when(rest > 0, (_whole(_SHIFT) - rest).cast("bigint"))


def groups_of_copies(docs: DataFrame, digest: Callable[[Column], Column] = sha256,
                     salts: int = SALTS) -> DataFrame:
    """Each document with the one that stays of its group of equal texts.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored.  Texts are
    equal when they are identical without white space; null counts as empty.
    The longest original text stays, then the smallest id.  Returns ``doc_id``,
    ``keep_id``, ``group_size`` (rows), ``kept`` and ``digest``.  Rows that
    repeat the id and the text of the row that stays are all marked kept.
    """
    content = normalised(F.col("text"))
    keyed = docs.select("doc_id", content.alias("content"),
                        F.length(F.coalesce("text", F.lit(""))).alias("length"))
    keyed = keyed.withColumn("digest", digest(F.col("content")))
    preference = _preference(F.col("length"), F.col("doc_id"))
    shares = (keyed.withColumn("salt", F.pmod(F.xxhash64("doc_id"), F.lit(salts)))
              .groupBy("digest", "salt", "content")
              .agg(F.max(preference).alias("best"), F.count(F.lit(1)).alias("copies")))
    # All contents of one digest meet in one partition, which shows whether the
    # digest is enough to find a document's group.
    contents = F.count(F.lit(1)).over(W.partitionBy("digest"))
    groups = (shares.repartition("digest").groupBy("digest", "content")
              .agg(F.max("best").alias("best"), F.sum("copies").alias("group_size"))
              .withColumn("content", F.when(contents > 1, F.col("content")))
              .checkpoint())

    slim = keyed.select("doc_id", "digest", preference.alias("own"))
    found = slim.join(groups.filter("content IS NULL").drop("content"), "digest")
    clashing = groups.filter("content IS NOT NULL")
    if not clashing.isEmpty():
        whole = keyed.select("doc_id", "digest", "content", preference.alias("own"))
        found = found.unionByName(whole.join(clashing, ["digest", "content"]).drop("content"))
    return found.select("doc_id", _preferred_id(F.col("best")).alias("keep_id"), "group_size",
                        (F.col("own") == F.col("best")).alias("kept"), "digest")


def drop_copies(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that stay, one for each group of equal texts, with
    all their columns.  Of rows that repeat one id, one stays."""
    dropped = groups_of_copies(docs).filter(~F.col("kept")).select("doc_id").distinct()
    kept = docs.join(dropped, docs["doc_id"].eqNullSafe(dropped["doc_id"]), "left_anti")
    return drop_repeated_ids(kept)


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the id that stays of its group of equal texts."""
    found = groups_of_copies(read_corpus(spark, data_dir, "documents", "doc_id", "text"))
    return found.withColumnRenamed("digest", "text_sha256")
