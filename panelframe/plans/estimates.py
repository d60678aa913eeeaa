"""Estimates of values that a year's delivery withholds or lacks."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelframe.operators import series as S
from panelframe.schemas import MONEY
from panelframe.sources.tables import load_panel

log = logging.getLogger(__name__)

GROWTH_DIGITS = 4
"""Growth rates are rounded to this many digits, which bounds what their exact median keeps in memory."""


def estimate_values(fact: DataFrame, year: int) -> DataFrame:
    """Each entity's value in ``year``, estimated from earlier values above 0 alone.

    The latest value grows, for every year since, by the median yearly growth of all
    entities before ``year``.  Growth of one year says nothing about that of the next
    in such panels, so an entity's own past growth is not used.  Returns ``country_code``,
    ``carried`` (the latest value), ``estimate`` and ``actual`` (null if withheld or missing).
    """
    series = S.entity_series(fact.filter(F.col(S.YEAR) <= year))
    usable = F.filter(S.SERIES, lambda p: (p[S.YEAR] < year) & (p[S.VALUE] > 0))
    stored = F.get(F.filter(S.SERIES, lambda p: p[S.YEAR] == year), F.lit(0))
    known = series.select(S.CODE, usable.alias("past"), stored[S.VALUE].cast(MONEY).alias("actual")).filter("size(past) > 0")

    def growth(point, i):
        before = F.get("past", i - 1)
        return F.ln(point[S.VALUE] / before[S.VALUE].cast("double")) / (point[S.YEAR] - before[S.YEAR])

    rates = known.select(F.explode(F.transform("past", growth)).alias("rate")).filter("rate is not null")
    usual = rates.agg(F.coalesce(F.median(F.round("rate", GROWTH_DIGITS)), F.lit(0.0)).alias("usual"))
    latest = F.element_at("past", -1)
    carried = latest[S.VALUE].cast("double")
    return (known.crossJoin(F.broadcast(usual))  # one row
            .select(S.CODE, carried.alias("carried"),
                    (carried * F.exp(F.col("usual") * (F.lit(year) - latest[S.YEAR]))).alias("estimate"), "actual"))


def estimation_error(estimates: DataFrame) -> DataFrame:
    """One row: over the entities with an actual value above 0, their number and the mean
    absolute log error of the estimates and of the latest values carried forward."""
    error = lambda name: F.avg(F.abs(F.ln(F.col(name) / F.col("actual").cast("double"))))
    return estimates.filter("actual > 0").agg(F.count(F.lit(1)).alias("n_values"), error("estimate").alias("estimate_error"),
                                              error("carried").alias("carried_error"))


def estimate_2012_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every country's 2012 value as earlier years suggest it, beside the stored one.

    Logs how far the estimates are from the stored values, compared with carrying the latest
    value forward."""
    estimates = estimate_values(load_panel(spark, data_dir).per_capita, 2012)
    error = estimation_error(estimates).first()
    log.info("mean log error over %s values: %s estimated, %s carried forward", *error)
    return estimates.select(S.CODE, "estimate", "actual")
