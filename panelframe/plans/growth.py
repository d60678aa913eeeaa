"""Growth reports: growth per entity and rank bands by growth."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelframe.functions.formatting import percent
from panelframe.operators import series as S
from panelframe.operators.cleaning import keep_lowest
from panelframe.operators.dimensions import panel_entities
from panelframe.operators.growth import consecutive_growth, period_growth as growth_between
from panelframe.operators.ordering import rank_band
from panelframe.sources.tables import Panel, load_panel

BASE_YEAR, TARGET_YEAR = 2011, 2012
BAND = (10, 12)


def by_growth() -> list:
    """Highest rounded growth first, ties by code."""
    return [F.col("growth_percent").desc(), F.col("country_code").asc()]


def period_growth(spark: SparkSession, data_dir: str,
                  base: int = BASE_YEAR, target: int = TARGET_YEAR) -> DataFrame:
    """Percent growth from ``base`` to ``target`` for every entity in the fact."""
    return growth_between(load_panel(spark, data_dir).per_capita, base, target)


def yoy_growth_all_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Year-over-year growth for every entity and year whose previous year is usable."""
    series = S.entity_series(load_panel(spark, data_dir).per_capita)
    return consecutive_growth(series).select("country_code", "year", "growth_percent")


def _named_growth(panel, base: int, target: int) -> DataFrame:
    return growth_between(panel.per_capita, base, target).join(panel.countries, "country_code")


def rank_band_global_of(panel: Panel, lo: int = BAND[0], hi: int = BAND[1]) -> DataFrame:
    """Ranks ``lo``-``hi`` by growth over all named countries, labelled afterwards.

    The band is cut before the continent lookup, so a ranked code without a
    clean map row drops out and its rank is not reused.  The band is at most
    ``hi - lo + 1`` rows and is broadcast into the lookup.
    """
    band = rank_band(_named_growth(panel, BASE_YEAR, TARGET_YEAR), by_growth(), lo, hi)
    labelled = keep_lowest(panel.continent_map).join(F.broadcast(band), "country_code")
    return labelled.select("rank_num", "continent_code", "country_code", "country_name",
                           percent(F.col("growth_percent")).alias("growth_percent"))


def growth_rank_band_global(spark: SparkSession, data_dir: str, lo: int = BAND[0],
                            hi: int = BAND[1]) -> DataFrame:
    """Ranks 10-12 by 2011-2012 growth over all countries, with continent code, as text."""
    return rank_band_global_of(load_panel(spark, data_dir), lo, hi)


def growth_rank_band_by_continent(spark: SparkSession, data_dir: str, lo: int = BAND[0],
                                  hi: int = BAND[1]) -> DataFrame:
    """Ranks ``lo``-``hi`` by growth within each continent."""
    panel = load_panel(spark, data_dir)
    growth = growth_between(panel.per_capita, BASE_YEAR, TARGET_YEAR).join(
        panel_entities(panel), "country_code")
    band = rank_band(growth, by_growth(), lo, hi, partition_by=["continent_name"], rank="rank")
    return band.select("rank", "continent_name", "country_code", "country_name",
                       percent(F.col("growth_percent")).alias("growth_percent"))


def growth_rank_band_by_year(spark: SparkSession, data_dir: str, lo: int = BAND[0],
                             hi: int = BAND[1]) -> DataFrame:
    """For every year, ranks ``lo``-``hi`` by growth from the year before."""
    panel = load_panel(spark, data_dir)
    named = S.entity_series(panel.per_capita).join(
        panel.countries.select("country_code"), "country_code", "left_semi")
    band = rank_band(consecutive_growth(named), by_growth(), lo, hi, partition_by=["year"])
    return band.select("year", "rank_num", "country_code", "growth_percent")


def growth_rank_band_by_continent_year(spark: SparkSession, data_dir: str, lo: int = BAND[0],
                                       hi: int = BAND[1]) -> DataFrame:
    """For every year and continent, ranks ``lo``-``hi`` by growth from the year before.

    Growth comes from each entity's series in one aggregation; the band is a
    row-number filter per (year, continent), planned as a partial top-``hi``
    per task before the shuffle, so no group is gathered whole.
    """
    panel = load_panel(spark, data_dir)
    named = S.entity_series(panel.per_capita).join(panel_entities(panel), "country_code")
    band = rank_band(consecutive_growth(named), by_growth(), lo, hi,
                     partition_by=["year", "continent_name"], rank="rank")
    return band.select("year", "continent_name", "rank", "country_code", "country_name",
                       "growth_percent")


def growth_rank_band_deep(spark: SparkSession, data_dir: str, lo: int = 1001,
                          hi: int = 1010) -> DataFrame:
    """A deep band of the global growth ranking (ranks 1001 to 1010 by default)."""
    panel = load_panel(spark, data_dir)
    named = growth_between(panel.per_capita, BASE_YEAR, TARGET_YEAR).join(
        panel.countries.select("country_code"), "country_code", "left_semi")
    return rank_band(named, by_growth(), lo, hi).select("rank_num", "country_code", "growth_percent")
