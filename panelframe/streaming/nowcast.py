"""Leaders of every continent and year while values arrive, last year's value standing in
until a country reports.

Each batch appends its reported values to a log, from which estimates follow, and compares them with the leaders so far, one row for
each continent and year.  The log is read back only for groups where the batch leaves doubt:
the leader's estimate was replaced, or a new estimate would win if its country has not
reported yet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelframe import schemas
from panelframe.operators.dimensions import bounded_broadcast, panel_entities
from panelframe.operators.series import entity_series, explode_series
from panelframe.session import new_work_dir
from panelframe.sources.tables import load_panel
from panelframe.streaming import versions
from panelframe.streaming.jobs import arrivals_of, read_arrivals

GROUP = ["year", "continent_name"]
REPORTS = "year int, continent_name string, country_code string, country_name string, gdp_per_capita decimal(18,2)"
LEADERS = ("year int, continent_name string, country_code string, country_name string, "
           "gdp_per_capita decimal(18,2), estimated boolean")
COLUMNS = [*GROUP, "country_code", "country_name", "gdp_per_capita", "estimated"]


def values_and_estimates(known: DataFrame) -> DataFrame:
    """Each reported value (null included), and each non-null one again as an estimate for
    the next year."""
    later = known.filter("gdp_per_capita is not null").withColumn("year", F.col("year") + 1)
    return (known.withColumn("estimated", F.lit(False))
            .unionByName(later.withColumn("estimated", F.lit(True))).select(*COLUMNS))


def highest(values: DataFrame) -> DataFrame:
    """The row with the highest value of each group, ties by code.

    The highest values are found first, in memory; only rows that have them are compared whole."""
    best = values.groupBy(F.col("year").alias("_year"), F.col("continent_name").alias("_continent")).agg(
        F.max("gdp_per_capita").alias("_best"))  # a row for each continent and year
    first = ((F.col("gdp_per_capita") == F.col("_best")) & F.col("year").eqNullSafe(F.col("_year"))
             & F.col("continent_name").eqNullSafe(F.col("_continent")))
    order = F.struct("country_code", "estimated", "country_name", "gdp_per_capita")
    return (values.join(F.broadcast(best), first).groupBy(*GROUP).agg(F.min(order).alias("best"))
            .select(*GROUP, "best.country_code", "best.country_name", "best.gdp_per_capita", "best.estimated"))


def standing(values: DataFrame) -> DataFrame:
    """One value for each country and year: the report, null or not, before the estimate."""
    reported, value = ~F.col("estimated"), F.col("gdp_per_capita")
    withheld, report = F.bool_or(reported & value.isNull()), F.min(F.when(reported, value))
    return (values.groupBy(*GROUP, "country_code", "country_name")
            .agg(F.when(withheld, None).otherwise(F.coalesce(report, F.min(value))).alias("gdp_per_capita"),
                 F.bool_and("estimated").alias("estimated")))


def in_doubt(leaders: DataFrame, best: DataFrame, arrived: DataFrame) -> DataFrame:
    """The groups whose new leader the log must decide."""
    reports, estimates = arrived.filter(~F.col("estimated")), highest(arrived.filter("estimated"))
    stand_ins = F.broadcast(leaders.filter("estimated").select(*GROUP, "country_code"))  # few, unlike the reports
    replaced = reports.select("year", "country_code").join(stand_ins, ["year", "country_code"]).select(*GROUP)
    rival = best.select(*GROUP, F.col("gdp_per_capita").alias("value"), F.col("country_code").alias("code"))
    wins = (F.col("value").isNull() | (F.col("gdp_per_capita") > F.col("value"))
            | ((F.col("gdp_per_capita") == F.col("value")) & (F.col("country_code") < F.col("code"))))
    return replaced.unionByName(estimates.join(rival, GROUP, "left").filter(wins).select(*GROUP)).distinct()


def nowcast_leaders(spark: SparkSession, source_dir: str, entities: DataFrame, root: str, glob: str | None = None,
                    max_files_per_trigger: int | None = None) -> DataFrame:
    """Follow the fact files arriving in ``source_dir`` and return the current leaders.

    Every batch commits a version of the leaders under ``root``, where progress is kept too, so
    that a later call resumes.  The order of arrival and the size of batches do not matter."""
    log, table = f"{root}/log", f"{root}/leaders"

    def update(batch: DataFrame, batch_id: int) -> None:
        reports = explode_series(entity_series(batch).join(entities, "country_code"))
        versions.commit(reports.select(*GROUP, "country_code", "country_name", "gdp_per_capita"), log, batch_id)
        arrived = values_and_estimates(spark.read.schema(REPORTS).parquet(versions.version_path(log, batch_id)))
        previous = versions.latest_before(spark, table, batch_id)
        leaders = (spark.createDataFrame([], LEADERS) if previous is None
                   else spark.read.schema(LEADERS).parquet(versions.version_path(table, previous)))
        best = highest(leaders.unionByName(arrived.filter(~F.col("estimated"))))
        doubtful = in_doubt(leaders, best, arrived).checkpoint()
        years = [row["year"] for row in doubtful.select("year").distinct().collect()]
        if years:
            logged = values_and_estimates(spark.read.schema(REPORTS).parquet(
                *[versions.version_path(log, v) for v in versions.versions(spark, log) if v <= batch_id])
                .filter(F.col("year").isin(years + [year - 1 for year in years if year is not None])))
            groups = bounded_broadcast(doubtful)
            decided = highest(standing(logged.filter(F.col("year").isin(years)).join(groups, GROUP, "left_semi")))
            best = best.join(groups, GROUP, "left_anti").unionByName(decided)
        versions.commit(best.coalesce(1), table, batch_id)  # a row for each continent and year

    query = (read_arrivals(spark, source_dir, schemas.PER_CAPITA, glob, max_files_per_trigger)
             .writeStream.foreachBatch(update).option("checkpointLocation", f"{root}/checkpoint")
             .trigger(availableNow=True).start())
    query.awaitTermination()
    latest = versions.read_latest(spark, table, LEADERS)
    return spark.createDataFrame([], LEADERS) if latest is None else latest


def stream_nowcast_leaders(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    """Stream per_capita into the leaders of every year and continent; resumes in ``out_root``."""
    source, glob = arrivals_of(spark, data_dir, "per_capita")
    entities = panel_entities(load_panel(spark, data_dir)).select("country_code", "country_name", "continent_name")
    return nowcast_leaders(spark, source, entities, out_root or new_work_dir(spark, "stream-nowcast"), glob)
