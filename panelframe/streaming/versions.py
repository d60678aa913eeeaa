"""A table kept as numbered, immutable versions, one per streaming batch.

A batch's result is written to a staging folder and renamed to
``<root>/v=<batch>`` when complete, so readers never see a partial version.
If a batch is replayed after a restart and its version already exists, the
write is skipped: the replay of a batch over the same input yields the same
rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from panelframe.sources import files

PREFIX = "v="


def version_path(root: str, version: int) -> str:
    return f"{root.rstrip('/')}/{PREFIX}{version:012d}"


def versions(spark: SparkSession, root: str) -> list[int]:
    """Committed version numbers under ``root``, ascending."""
    if not files.exists(spark, root):
        return []
    fs, path = files.fs_path(spark, root)
    found = []
    for status in fs.listStatus(path):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(PREFIX):
            found.append(int(name[len(PREFIX):]))
    return sorted(found)


def latest_before(spark: SparkSession, root: str, version: int) -> int | None:
    """The highest committed version below ``version``, if any."""
    older = [v for v in versions(spark, root) if v < version]
    return older[-1] if older else None


def commit(df: DataFrame, root: str, version: int) -> bool:
    """Write ``df`` as version ``version`` unless it exists; True when written."""
    spark = df.sparkSession
    final = version_path(root, version)
    if files.exists(spark, final):
        return False
    staged = files.staging_path(root, f"{PREFIX}{version}")
    df.write.mode("errorifexists").parquet(staged)
    files.publish(spark, staged, final)
    return True


def read_latest(spark: SparkSession, root: str, schema=None) -> DataFrame | None:
    """The newest committed version, or None before the first commit."""
    found = versions(spark, root)
    if not found:
        return None
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(version_path(root, found[-1]))
