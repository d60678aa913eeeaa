"""Streaming ingest of the fact, continent-year totals, and the clean map by upsert."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelframe import schemas
from panelframe.operators.cleaning import keep_lowest
from panelframe.operators.dimensions import entity_dimension
from panelframe.operators.series import entity_series, explode_series
from panelframe.schemas import TOTAL
from panelframe.session import new_work_dir
from panelframe.sources.files import exists, is_folder
from panelframe.sources.tables import read_table, table_path
from panelframe.streaming import versions


def read_arrivals(spark: SparkSession, source_dir: str, schema, glob: str | None = None,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of the Parquet files arriving in ``source_dir``, with a declared schema.

    ``glob`` restricts the files read (for example one table of a shared
    folder); ``max_files_per_trigger`` bounds the size of a batch.
    """
    reader = spark.readStream.schema(schema)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source_dir)


def arrivals_of(spark: SparkSession, data_dir: str, name: str) -> tuple[str, str | None]:
    """The folder to watch for a table's files, and which of its files count.

    A table stored as a folder of part files is watched itself.  Spark cannot
    watch a single file, so for one the folder around it is watched by name.
    """
    path = table_path(data_dir, name)
    return (path, None) if is_folder(spark, path) else (data_dir, f"{name}.parquet")


def _run(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def unseen(batch: DataFrame, written: DataFrame) -> DataFrame:
    """The rows of ``batch`` whose code-year pair ``written`` lacks; null equals null.

    Only the years of the batch are read from ``written``.
    """
    years = [row["year"] for row in batch.select("year").distinct().collect()]
    known = (written.filter(F.col("year").isin(years) | F.col("year").isNull())
             .select(F.col("country_code").alias("_code"), F.col("year").alias("_year")))
    same = F.col("country_code").eqNullSafe(F.col("_code")) & F.col("year").eqNullSafe(F.col("_year"))
    return batch.join(known, same, "left_anti")


def ingest_fact(spark: SparkSession, source_dir: str, table_dir: str, checkpoint_dir: str,
                glob: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Append every new code-year pair of the arriving fact files to the fact table.

    A pair already written, in this run or an earlier one, is a repeat and is
    dropped: each batch is compared with the table itself, so no list of seen
    pairs has to fit in memory.  Late rows of any year are accepted.  A batch
    that stopped halfway runs again from the progress in ``checkpoint_dir`` and
    adds only what is missing.  The table is partitioned by year.  Runs until the
    files present at start are consumed and returns the fact table.
    """
    def append(batch: DataFrame, batch_id: int) -> None:
        new = batch.dropDuplicates(["country_code", "year"])
        if exists(spark, table_dir):
            new = unseen(new, spark.read.schema(schemas.PER_CAPITA).parquet(table_dir))
        new.write.mode("append").partitionBy("year").parquet(table_dir)

    query = (read_arrivals(spark, source_dir, schemas.PER_CAPITA, glob, max_files_per_trigger)
             .writeStream.foreachBatch(append)
             .option("checkpointLocation", checkpoint_dir)
             .trigger(availableNow=True)
             .start())
    _run(query)
    if not exists(spark, table_dir):
        return spark.createDataFrame([], schemas.PER_CAPITA)
    return spark.read.schema(schemas.PER_CAPITA).parquet(table_dir).select(*schemas.PER_CAPITA.names)


COUNTED = "country_code string, year int, gdp_per_capita decimal(18,2), continent_name string"
TOTALS = "continent_name string, year int, reported bigint, total decimal(38,2)"


def continent_year_totals(spark: SparkSession, source_dir: str, entities: DataFrame,
                          table_dir: str, checkpoint_dir: str, glob: str | None = None,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep per-continent, per-year counts and exact totals of the arriving fact.

    ``entities`` is a fixed lookup.  Each batch adds the pairs that no earlier one
    had to a log beside the totals, and their sums to the totals before it, which
    become a new version of the table in ``table_dir``.  Repeats are found by
    comparing with the log, so no list of seen pairs has to fit in memory.
    Progress is saved in ``checkpoint_dir``.  Returns the latest version.
    """
    log = f"{table_dir.rstrip('/')}/_counted"

    def publish(batch: DataFrame, batch_id: int) -> None:
        known = entity_series(batch).join(entities.select("country_code", "continent_name"), "country_code")
        new = explode_series(known).dropDuplicates(["country_code", "year"])
        earlier = [versions.version_path(log, v) for v in versions.versions(spark, log) if v < batch_id]
        if earlier:
            new = unseen(new, spark.read.schema(COUNTED).parquet(*earlier))
        versions.commit(new.select("country_code", "year", "gdp_per_capita", "continent_name"), log, batch_id)
        totals = (spark.read.schema(COUNTED).parquet(versions.version_path(log, batch_id))
                  .groupBy("continent_name", "year")
                  .agg(F.count("gdp_per_capita").alias("reported"), F.sum("gdp_per_capita").cast(TOTAL).alias("total")))
        previous = versions.latest_before(spark, table_dir, batch_id)
        if previous is not None:
            stored = spark.read.schema(TOTALS).parquet(versions.version_path(table_dir, previous))
            totals = (stored.unionByName(totals).groupBy("continent_name", "year")
                      .agg(F.sum("reported").alias("reported"), F.sum("total").cast(TOTAL).alias("total")))
        versions.commit(totals, table_dir, batch_id)

    query = (read_arrivals(spark, source_dir, schemas.PER_CAPITA, glob, max_files_per_trigger)
             .writeStream.foreachBatch(publish)
             .option("checkpointLocation", checkpoint_dir)
             .trigger(availableNow=True)
             .start())
    _run(query)
    latest = versions.read_latest(spark, table_dir, TOTALS)
    return spark.createDataFrame([], TOTALS) if latest is None else latest


def upsert_clean_map(spark: SparkSession, source_dir: str, table_dir: str, checkpoint_dir: str,
                     glob: str | None = None,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """Maintain the clean map as raw map rows arrive.

    Each batch drops null codes, reduces itself to the lowest continent per
    code, and merges into the previous version: a new code is inserted, a
    known code is replaced only by a lower continent.  The merged map is
    committed as the batch's version.  Whatever the arrival order and batch
    sizes, the final table equals the batch cleanup of all rows.
    """
    raw = read_arrivals(spark, source_dir, schemas.CONTINENT_MAP, glob, max_files_per_trigger)

    def merge(batch: DataFrame, batch_id: int) -> None:
        previous = versions.latest_before(spark, table_dir, batch_id)
        changes = keep_lowest(batch)
        if previous is not None:
            stored = spark.read.schema(schemas.CONTINENT_MAP).parquet(
                versions.version_path(table_dir, previous))
            changes = keep_lowest(stored.unionByName(changes))
        versions.commit(changes, table_dir, batch_id)

    query = (raw.writeStream.foreachBatch(merge)
             .option("checkpointLocation", checkpoint_dir)
             .trigger(availableNow=True)
             .start())
    _run(query)
    latest = versions.read_latest(spark, table_dir, schemas.CONTINENT_MAP)
    if latest is None:
        return spark.createDataFrame([], schemas.CONTINENT_MAP)
    return latest


def stream_per_capita_ingest(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    """Stream the per_capita files of ``data_dir`` into a fact table.

    The table and the progress are kept under ``out_root``, so that a later call with
    the same folder resumes; without it, each call starts afresh.
    """
    root = out_root or new_work_dir(spark, "stream-fact")
    source, glob = arrivals_of(spark, data_dir, "per_capita")
    return ingest_fact(spark, source, f"{root}/table", f"{root}/checkpoint", glob=glob)


def stream_continent_year_totals(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    """Stream per_capita into per-continent, per-year totals; resumes in ``out_root``."""
    root = out_root or new_work_dir(spark, "stream-totals")
    source, glob = arrivals_of(spark, data_dir, "per_capita")
    entities = entity_dimension(read_table(spark, data_dir, "countries"),
                                keep_lowest(read_table(spark, data_dir, "continent_map")),
                                read_table(spark, data_dir, "continents"))
    return continent_year_totals(spark, source, entities, f"{root}/table",
                                 f"{root}/checkpoint", glob=glob)


def stream_clean_continent_map(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    """Stream the raw continent map into the clean map by upsert; resumes in ``out_root``."""
    root = out_root or new_work_dir(spark, "stream-clean-map")
    source, glob = arrivals_of(spark, data_dir, "continent_map")
    return upsert_clean_map(spark, source, f"{root}/table", f"{root}/checkpoint", glob=glob)
