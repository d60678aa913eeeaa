"""Continent totals that follow revised deliveries of the fact.

Every delivery becomes a version under one folder, published whole by one rename: ``rows``
(the delivery), ``changes`` (the log of rows added, restated and withdrawn since the version
before, with old and new values) and ``totals``.  New totals are the stored ones plus the
signed differences in the log, so rows that did not change are compared but not summed again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelframe import schemas
from panelframe.operators.series import gather_entities
from panelframe.schemas import TOTAL
from panelframe.sources import files
from panelframe.streaming.versions import version_path, versions

KEY = ["country_code", "year"]
GROUP = ["continent_name", "year"]
TOTALS = "continent_name string, year int, counted bigint, reported bigint, total decimal(38,2)"
"""Stored totals: rows that count, values among them, and the values' exact sum (0 without any)."""


def delivery_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """The keys whose row differs between two deliveries: ``change`` (``added``, ``restated``
    or ``withdrawn``), ``old_value`` and ``new_value``.

    Repeated rows count once, and null equals null.  Both deliveries go through one shuffle,
    by code, and one grouped aggregate.  It compares structs, so that a missing row and a row
    without a value differ; Spark then sorts the rows, which takes less memory than hashing them.
    """
    sides = (before.select(*KEY, "gdp_per_capita", F.lit(False).alias("new"))
             .unionByName(after.select(*KEY, "gdp_per_capita", F.lit(True).alias("new"))))
    row = lambda side: F.max(F.when(side, F.struct(F.col("gdp_per_capita").alias("value"))))
    keys = gather_entities(sides).groupBy(*KEY).agg(row(~F.col("new")).alias("was"), row(F.col("new")).alias("is"))
    change = F.when(F.col("was").isNull(), "added").when(F.col("is").isNull(), "withdrawn").otherwise("restated")
    return (keys.filter(~F.col("was").eqNullSafe(F.col("is")))
            .select(*KEY, change.alias("change"), F.col("was.value").alias("old_value"), F.col("is.value").alias("new_value")))


def revised_totals(stored: DataFrame, changes: DataFrame, entities: DataFrame) -> DataFrame:
    """Stored totals with the differences of ``changes`` added, and ``changed``, the number of
    codes that differ.  ``entities`` gives the continent of each code that counts; groups that
    lost their last row stay, with ``counted`` 0."""
    has = lambda name: F.col(name).isNotNull().cast("bigint")
    amount = lambda name: F.coalesce(name, F.lit(0)).cast(TOTAL)
    differences = changes.join(entities.select("country_code", "continent_name"), "country_code").select(
        *GROUP, F.when(F.col("change") == "added", 1).when(F.col("change") == "withdrawn", -1).otherwise(0).alias("counted"),
        (has("new_value") - has("old_value")).alias("reported"), (amount("new_value") - amount("old_value")).alias("total"),
        F.lit(1).alias("changed"))
    return (stored.withColumn("changed", F.lit(0)).unionByName(differences).groupBy(*GROUP)
            .agg(F.sum("counted").alias("counted"), F.sum("reported").alias("reported"),
                 F.sum("total").cast(TOTAL).alias("total"), F.sum("changed").alias("changed")))


def apply_delivery(spark: SparkSession, delivery: DataFrame, entities: DataFrame, root: str) -> DataFrame:
    """Make ``delivery`` the latest version under ``root`` and return what it changed.

    The first delivery starts from nothing.  One row per continent and year that counts in the
    version before or in this one: values and total before and after (total null without
    values), and how many codes changed.  A stopped run publishes nothing and can be repeated.
    """
    found = versions(spark, root)
    if found:
        last = version_path(root, found[-1])
        before = spark.read.schema(schemas.PER_CAPITA).parquet(f"{last}/rows")
        stored = spark.read.schema(TOTALS).parquet(f"{last}/totals").filter("counted > 0")
    else:
        before, stored = spark.createDataFrame([], schemas.PER_CAPITA), spark.createDataFrame([], TOTALS)
    number = found[-1] + 1 if found else 0
    staged, final = files.staging_path(root, f"delivery-{number}"), version_path(root, number)
    delivery.write.parquet(f"{staged}/rows")
    rows = spark.read.schema(schemas.PER_CAPITA).parquet(f"{staged}/rows")
    delivery_changes(before, rows).write.parquet(f"{staged}/changes")
    revised_totals(stored, spark.read.parquet(f"{staged}/changes"), entities).write.parquet(f"{staged}/totals")
    files.publish(spark, staged, final)

    shown = lambda side: F.when(F.col(f"{side}.reported") > 0, F.col(f"{side}.total"))
    count = lambda side: F.coalesce(f"{side}.reported", F.lit(0)).cast("bigint")
    totals = spark.read.parquet(f"{final}/totals")
    return (totals.alias("after").join(stored.alias("before"), GROUP, "left")
            .select(*GROUP, count("before").alias("reported_before"), count("after").alias("reported_after"),
                    shown("before").alias("total_before"), shown("after").alias("total_after"), "changed"))
