"""Reports on the raw fact: repeated keys, null profiles, completeness,
averages per code, validation with quarantine, and approximate distinct counts."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelframe.functions.numeric import exact_mean
from panelframe.operators import series as S
from panelframe.operators.quality import (distinct_by, classify_rows,
                                          key_copies, year_profile)
from panelframe.session import new_work_dir
from panelframe.sources.files import write_new_parquet
from panelframe.sources.tables import load_panel

log = logging.getLogger(__name__)


def duplicate_fact_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Code-year pairs delivered more than once, with their copy counts."""
    pairs = key_copies(load_panel(spark, data_dir).per_capita)
    return pairs.filter(F.col("copies") >= 2).select("country_code", "year", "copies")


def null_value_profile_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per year: raw rows, distinct rows, repeated rows and null values."""
    return year_profile(load_panel(spark, data_dir).per_capita)


def panel_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per code: first and last year, years present, null years and gaps inside the span."""
    stats = S.series_stats(S.entity_series(load_panel(spark, data_dir).per_capita))
    missing = F.col("last_year") - F.col("first_year") + 1 - F.col("years_present")
    return stats.select("country_code", "first_year", "last_year", "years_present",
                        "null_years", missing.cast("bigint").alias("missing_years"))


def entity_year_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per code, each run of years missing inside its span of reported years,
    with the values of the years on either side, for deciding what to fill."""
    return S.gaps(S.entity_series(load_panel(spark, data_dir).per_capita))


def interpolated_gap_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per code, a straight-line value for every year missing inside its span,
    from the reported values on either side of the gap."""
    return S.interpolate_gaps(S.gaps(S.entity_series(load_panel(spark, data_dir).per_capita)))


def entity_averages_by_code(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per code in the fact: number of values and their exact mean to two places."""
    stats = S.series_stats(S.entity_series(load_panel(spark, data_dir).per_capita))
    return stats.select("country_code", "n_values",
                        exact_mean(F.col("total"), F.col("n_values")).alias("avg_gdp_per_capita"))


def approx_distinct_codes_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per year, the number of codes reporting a value."""
    fact = load_panel(spark, data_dir).per_capita.filter(F.col("gdp_per_capita").isNotNull())
    return distinct_by(fact, "year", "country_code").select(
        "year", F.col("estimate").alias("reporting_codes"))


def validate_fact(fact: DataFrame, out_dir: str) -> tuple[DataFrame, DataFrame, dict]:
    """Split the raw fact into good distinct rows and quarantined bad rows.

    One pass classifies the distinct rows and writes them under ``out_dir``,
    partitioned by ``status`` (``good`` or ``quarantine``, the latter with its
    reason and copy count).  Returns the good rows (one per code-year pair), the
    quarantine table and the counts of good and bad distinct rows.
    """
    classified = classify_rows(fact).withColumn(
        "status", F.when(F.col("reason").isNull(), "good").otherwise("quarantine"))
    write_new_parquet(classified, out_dir, partition_by=["status"])
    spark = fact.sparkSession
    stored = spark.read.schema(classified.schema).parquet(out_dir)
    good = stored.filter(F.col("status") == "good").select("country_code", "year",
                                                           "gdp_per_capita")
    bad = stored.filter(F.col("status") == "quarantine").drop("status")
    counts = {"good_rows": good.count(), "bad_rows": bad.count()}
    log.info("validated %s: %d good rows, %d quarantined", out_dir,
             counts["good_rows"], counts["bad_rows"])
    return good, bad, counts


def validate_per_capita(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check every fact row, quarantine the bad ones under the work folder, and
    pass the good distinct rows on."""
    fact = load_panel(spark, data_dir).per_capita
    good, _, _ = validate_fact(fact, new_work_dir(spark, "validated-per-capita"))
    return good
