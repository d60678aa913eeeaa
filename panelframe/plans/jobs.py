"""Jobs that write tables: the clean map, CSV exchange, ingest of the panel
tables, export of the leaders report, and the resumable run of all question
reports.

Every job writes under a folder it is given or a fresh folder under the
session's ``spark.checkpoint.dir``, and refuses to overwrite an existing path
or one of its own inputs.
"""

from __future__ import annotations

import json
import logging
from collections.abc import Callable
from dataclasses import replace
from functools import cache, reduce
from operator import add

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from panelframe import schemas
from panelframe.operators.cleaning import duplicate_keys, keep_lowest
from panelframe.operators.ranking import top_by_average
from panelframe.operators.series import gather_entities
from panelframe.plans import crossings, growth, leaders, summaries
from panelframe.session import new_work_dir
from panelframe.sources import files
from panelframe.sources.csv import read_csv, read_delivery, write_csv
from panelframe.sources.tables import (Panel, check_declared_types, load_panel,
                                       read_table, stored, table_path)

log = logging.getLogger(__name__)


def write_clean_map(spark: SparkSession, raw_path: str, out_path: str) -> DataFrame:
    """Clean the raw map at ``raw_path`` and write it to ``out_path`` as a new table.

    The raw table is left as it is.  Writing to the raw path (or into it) is
    refused before anything is written.
    """
    raw = spark.read.schema(schemas.CONTINENT_MAP).parquet(raw_path)
    files.write_new_parquet(keep_lowest(raw), out_path)
    return spark.read.schema(schemas.CONTINENT_MAP).parquet(out_path)


def clean_continent_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the clean continent map as a new table under the work folder and
    return it, read back."""
    return write_clean_map(spark, table_path(data_dir, "continent_map"),
                           new_work_dir(spark, "clean-continent-map"))


def csv_roundtrip(spark: SparkSession, df: DataFrame, schema: StructType, label: str) -> DataFrame:
    """Write ``df`` as CSV with a header to a fresh folder and read it back."""
    path = write_csv(df, new_work_dir(spark, label))
    return read_csv(spark, path, schema)


def csv_roundtrip_continent_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw map through CSV and back: nulls stay null, the code NA stays NA."""
    return csv_roundtrip(spark, read_table(spark, data_dir, "continent_map"),
                         schemas.CONTINENT_MAP, "csv-continent-map")


def csv_roundtrip_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Countries through CSV and back, names unchanged to the last space."""
    return csv_roundtrip(spark, read_table(spark, data_dir, "countries"),
                         schemas.COUNTRIES, "csv-countries")


def export_csv_lines(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as header-less CSV to the new folder ``path`` and return the
    written lines as text."""
    if files.exists(df.sparkSession, path):
        raise FileExistsError(path)
    write_csv(df, path, header=False)
    return df.sparkSession.read.text(path).withColumnRenamed("value", "line")


def export_leaders_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the continent leaders as header-less CSV into a new folder; return its lines."""
    report = leaders.continent_leaders(spark, data_dir)
    return export_csv_lines(report, new_work_dir(spark, "leaders-csv"))


INGEST_SCHEMA = StructType([
    StructField("table_name", StringType()),
    StructField("rows_read", LongType()),
    StructField("rows_written", LongType()),
])


def _require_unique_keys(df: DataFrame, key: str, table: str) -> None:
    dupes = (df.groupBy(key).agg(F.count(F.lit(1)).alias("n"))
             .filter(F.col(key).isNull() | (F.col("n") > 1)).limit(1).collect())
    if dupes:
        raise ValueError(f"{table}.{key} must be non-null and unique; "
                         f"{dupes[0][key]!r} occurs {dupes[0]['n']} times")


def _fact_pairs(fact: DataFrame) -> DataFrame:
    """One row per year and code: its value, and whether its rows ``differ``.  Rows come
    sorted by year, as a table partitioned by year is written, so they need no further sort."""
    value = F.struct("gdp_per_capita")  # so that null is a value like any other
    pairs = gather_entities(fact).groupBy("year", "country_code").agg(F.min(value).alias("low"), F.max(value).alias("high"))
    return pairs.select("country_code", "year", "high.gdp_per_capita", (F.col("low") != F.col("high")).alias("differ"))


def _require_consistent_fact(fact: DataFrame) -> None:
    bad = fact.filter("country_code IS NULL OR year IS NULL").limit(1).collect()
    if not bad:
        bad = _fact_pairs(fact).filter("differ").limit(1).collect()
    if bad:
        raise ValueError(f"per_capita has a null key or a code-year pair with two values: {bad[0].asDict()}")


def ingest_tables(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Load the five panel tables with their declared schemas, validate them, and
    write them under ``out_dir``; the fact goes without repeats, partitioned by year.

    A column of another type, a null or repeated dimension key, a null fact
    key or a code-year pair with two values stops the job before any write.  The
    tables are published together, by a manifest (see ``ingested_table``).
    Returns one row per table with the rows read and written.
    """
    tables = {}
    for name, schema in schemas.TABLES.items():
        check_declared_types(spark, table_path(data_dir, name), schema)
        tables[name] = read_table(spark, data_dir, name)
    return _write_checked(spark, tables, out_dir)


DELIVERY_SCHEMA = StructType([
    *INGEST_SCHEMA.fields,
    StructField("null_fields", LongType()),
    StructField("text_characters", LongType()),
])


def ingest_csv_tables(spark: SparkSession, csv_dir: str, out_dir: str) -> DataFrame:
    """Like ``ingest_tables``, from CSV files or folders ``<csv_dir>/<table>.csv``.

    Unquoted empty fields are null, quoted ones are empty text, and the code ``NA``
    is text.  The files are read once, in full, before any table is written, so a
    malformed line anywhere or a value that does not fit its type stops the job in time
    (see ``read_delivery``).  The report also tells how many fields of each written
    table are null and how many characters its texts have.
    """
    tables = {name: read_delivery(spark, f"{csv_dir.rstrip('/')}/{name}.csv", schema).checkpoint()
              for name, schema in schemas.TABLES.items()}
    report = []
    for row in _write_checked(spark, tables, out_dir).collect():
        written = ingested_table(spark, out_dir, row["table_name"])
        texts = [F.coalesce(F.char_length(field.name), F.lit(0)) for field in written.schema
                 if isinstance(field.dataType, StringType)]
        nulls = [F.col(name).isNull().cast("long") for name in written.columns]
        held = written.agg(F.sum(reduce(add, nulls)), F.sum(reduce(add, texts).cast("long"))).first()
        report.append((*row, held[0] or 0, held[1] or 0))
    return spark.createDataFrame(report, DELIVERY_SCHEMA)


MANIFEST = "_manifest.json"
"""Lists the tables of an ingest.  It is written last and publishes all of them at once."""


def ingested_table(spark: SparkSession, out_dir: str, name: str) -> DataFrame:
    """A table of a finished ingest; an ingest that stopped halfway has published none."""
    root = out_dir.rstrip("/")
    if not files.exists(spark, f"{root}/{MANIFEST}"):
        raise FileNotFoundError(f"{root} holds no finished ingest")
    return spark.read.schema(schemas.TABLES[name]).parquet(f"{root}/{name}")


def _write_checked(spark: SparkSession, tables: dict[str, DataFrame], out_dir: str) -> DataFrame:
    _require_unique_keys(tables["continents"], "continent_code", "continents")
    _require_unique_keys(tables["countries"], "country_code", "countries")
    _require_consistent_fact(tables["per_capita"])
    report = []
    for name, df in tables.items():
        target = f"{out_dir.rstrip('/')}/{name}"
        if name == "per_capita":
            distinct = _fact_pairs(df).select(*df.columns)
            files.write_new_parquet(distinct, target, partition_by=["year"])
        else:
            files.write_new_parquet(df, target)
        written = spark.read.schema(df.schema).parquet(target).count()
        report.append((name, df.count(), written))
    files.write_text(spark, f"{out_dir.rstrip('/')}/{MANIFEST}",
                     json.dumps({name: {"rows_read": read, "rows_written": written} for name, read, written in report}))
    return spark.createDataFrame(report, INGEST_SCHEMA)


def ingest_panel_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate and write the panel tables under a fresh work folder."""
    return ingest_tables(spark, data_dir, new_work_dir(spark, "panel-tables"))


REPORT_ORDER = [
    "duplicate_map_codes",
    "clean_continent_map",
    "growth_rank_band_global",
    "continent_share_2012",
    "name_match_ci",
    "name_match_cs",
    "null_cohort_history",
    "first_crossing_range",
    "continent_leaders",
    "reconcile_claimed_leaders",
]
"""Reports of a full run, in the order they run."""

RUN_SCHEMA = StructType([
    StructField("report_name", StringType()),
    StructField("rows", LongType()),
])


def _question_reports(panel: Panel) -> dict[str, Callable[[], DataFrame]]:
    # Two reports rank the entities' averages, which are computed once, when the first one needs them.
    ranked = cache(lambda: stored(leaders.ranked_entities(panel), "entity-averages"))
    return {
        "growth_rank_band_global": lambda: growth.rank_band_global_of(panel),
        "continent_share_2012": lambda: summaries.share_2012_of(panel),
        "name_match_ci": lambda: summaries.match_report_of(panel, case_sensitive=False),
        "name_match_cs": lambda: summaries.match_report_of(panel, case_sensitive=True),
        "null_cohort_history": lambda: summaries.null_cohort_history_of(panel),
        "first_crossing_range": lambda: crossings.first_crossing_range_of(panel),
        "continent_leaders": lambda: leaders.report_of(top_by_average(ranked(), leaders.GROUP, 1)),
        "reconcile_claimed_leaders": lambda: leaders.reconcile(ranked(), panel.claimed_leaders),
    }


def _write_once(spark: SparkSession, out_root: str, name: str,
                build: Callable[[], DataFrame]) -> str:
    """Write report ``name`` unless a finished copy exists; never leave a partial one."""
    final = f"{out_root}/{name}"
    if files.exists(spark, final):
        log.info("kept finished report %s", final)
        return final
    staged = files.staging_path(out_root, name)
    build().write.mode("errorifexists").parquet(staged)
    files.publish(spark, staged, final)
    log.info("wrote report %s", final)
    return final


def run_reports(spark: SparkSession, data_dir: str, out_root: str) -> DataFrame:
    """Run the audit, the cleanup and the question reports in order, writing each
    to ``<out_root>/<report>``.

    The raw map is audited before cleaning; the clean map is written as a
    report of its own, and the question reports then read it in place of the
    raw map.  Each report is written to a staging folder and moved into place
    when complete, so a stop never leaves a partial report; a rerun with the
    same ``out_root`` keeps finished reports and redoes the rest.  Returns each
    report's row count.
    """
    out_root = out_root.rstrip("/")
    panel = load_panel(spark, data_dir)
    _write_once(spark, out_root, "duplicate_map_codes",
                lambda: duplicate_keys(panel.continent_map))
    clean_path = _write_once(spark, out_root, "clean_continent_map",
                             lambda: keep_lowest(panel.continent_map))
    cleaned = replace(panel, continent_map=spark.read.schema(schemas.CONTINENT_MAP)
                      .parquet(clean_path))
    for name, build in _question_reports(cleaned).items():
        _write_once(spark, out_root, name, build)
    counts = [(name, spark.read.parquet(f"{out_root}/{name}").count()) for name in REPORT_ORDER]
    return spark.createDataFrame(counts, RUN_SCHEMA)


def run_all_reports(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    """Run every question report and list row counts.

    Given the ``out_root`` of an earlier run, its finished reports are kept; without
    it, each call starts in a fresh folder.
    """
    return run_reports(spark, data_dir, out_root or new_work_dir(spark, "reports"))
