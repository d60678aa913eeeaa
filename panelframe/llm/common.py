"""Helpers shared by the corpus operators."""

from __future__ import annotations

import gc

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

WHITE_SPACE = " \n\t\v\f\r"
"""The characters that separate words (space and U+0009 to U+000D), the most frequent first."""

WORD = r"[^\x20\x09-\x0D]+"

ROWS_PER_PARTITION = 2000
"""Short rows, about, that are worth a partition of their own."""

BROADCAST_ROWS = 10_000
"""Short rows that are sent to every executor rather than shuffled."""


def read_corpus(spark: SparkSession, data_dir: str, name: str, *columns: str) -> DataFrame:
    """The named columns of ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet").select(*columns)


def share(*columns: Column | str, seed: int) -> Column:
    """A number from 0 to 1 that depends on the columns and the seed alone, so
    that a sample is the same on every run and after a lost executor."""
    mask = (1 << 52) - 1
    return F.xxhash64(*columns, F.lit(seed)).bitwiseAND(F.lit(mask)) / F.lit(float(1 << 52))


def drop_repeated_ids(docs: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """One row for each id.  Only rows whose id repeats are shuffled whole."""
    repeated = (docs.groupBy(F.col(id_column).alias("_repeated_id")).count()
                .filter("count > 1").select("_repeated_id").checkpoint())
    if repeated.isEmpty():
        return docs
    same = docs[id_column].eqNullSafe(repeated["_repeated_id"])
    return (docs.join(repeated, same, "left_anti")
            .unionByName(docs.join(repeated, same, "left_semi").dropDuplicates([id_column])))


def in_few_partitions(table: DataFrame, rows: int) -> DataFrame:
    """A table of about ``rows`` short rows (ids and numbers) in no more partitions
    than they are worth, but enough for all cores.

    Each partition costs a task, and that task's files, in every step that reads the
    table.  A job of many small steps would mostly write such files."""
    cores = table.sparkSession.sparkContext.defaultParallelism
    return table.coalesce(max(cores, -(-rows // ROWS_PER_PARTITION)))


def broadcast_if_small(table: DataFrame, rows: int) -> DataFrame:
    """The table of ``rows`` short rows, marked for broadcast if they are few.

    Spark can not tell the size of what a long plan returns, and would shuffle both
    sides of a join before it finds that one is small."""
    return F.broadcast(table) if rows <= BROADCAST_ROWS else table


def release_finished(spark: SparkSession) -> None:
    """Let Spark delete the shuffle files of steps that are over.

    It does so when the driver's JVM collects the steps' plans as garbage, which a
    job of many small steps may put off until the disks are full."""
    gc.collect()  # Python's references keep plans alive in the JVM
    spark.sparkContext._jvm.System.gc()
