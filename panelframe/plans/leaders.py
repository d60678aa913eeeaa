"""Leaders and leaderboards by average value over all years.

The average of each entity is aggregated once from its series, joined to its
name and group, and ranked within the group.  Bounded rankings (top one, top
three, top twenty) are planned as partial top-n per task; full leaderboards use
the distributed numbering of ``number_rows``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelframe.functions.formatting import money, parse_money
from panelframe.operators import series as S
from panelframe.operators.dimensions import bounded_broadcast, panel_entities
from panelframe.operators.ranking import (AVERAGE, AVG_KEY, entity_averages,
                                          leaderboard, ranks_of, top_by_average)
from panelframe.plans.summaries import enriched
from panelframe.sources.tables import Panel, load_panel, stored, table_path
from panelframe.schemas import CLAIMED_YEAR_LEADERS, TOTAL

GROUP = ["continent_name"]


def ranked_entities(panel: Panel) -> DataFrame:
    """Averages of named, mapped entities with name and group (one row per code)."""
    series = S.entity_series(panel.per_capita)
    return entity_averages(series.join(panel_entities(panel), "country_code"))


def report_of(df: DataFrame) -> DataFrame:
    """A ranking as the leaders report: rank, continent, code, name, money average."""
    return df.select("rank_num", "continent_name", "country_code", "country_name",
                     money(F.col(AVERAGE)).alias("avg_gdp_per_capita"))


def leaders_of(panel: Panel, n: int = 1) -> DataFrame:
    """The ``n`` entities with the highest average in each group, unformatted."""
    return top_by_average(ranked_entities(panel), GROUP, n)


def continent_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per continent, the country with the highest average value over all years.

    Averages skip nulls; an entity with no value ranks last; ties go to the
    lower code.  The average prints as money text.
    """
    return report_of(leaders_of(load_panel(spark, data_dir), 1))


def top3_by_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per continent, the three countries with the highest average value."""
    return report_of(leaders_of(load_panel(spark, data_dir), 3))


def global_rank_by_average(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """The ``n`` countries with the highest average value across all continents."""
    ranked = top_by_average(ranked_entities(load_panel(spark, data_dir)), [], n)
    return report_of(ranked)


def continent_rankings_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every country's rank within its continent by average value."""
    board = leaderboard(ranked_entities(load_panel(spark, data_dir)), GROUP)
    return board.select("continent_name", "rank_num", "country_code",
                        F.col(AVERAGE).alias("avg_gdp_per_capita"))


def group_leaderboard(panel: Panel, groups: Sequence[str]) -> DataFrame:
    """The full ranking of the named groups only (exact name match)."""
    ranked = ranked_entities(panel).filter(F.col("continent_name").isin(list(groups)))
    return leaderboard(ranked, GROUP)


def continent_leaderboard(spark: SparkSession, data_dir: str,
                          groups: Sequence[str] = ("Arvelian Coast", "Boreth Plains")) -> DataFrame:
    """The whole ranking by average value for two continents, formatted."""
    return report_of(group_leaderboard(load_panel(spark, data_dir), groups))


def reconcile(ranked: DataFrame, claims: DataFrame) -> DataFrame:
    """Audit claimed group leaders against the computed ranking.

    ``ranked`` has one row per entity with its group and exact average;
    ``claims`` is a small table of claimed leaders with money-text values;
    a claim repeated as a whole row counts once.
    Statuses: ``unknown_group`` (no leader for the claimed group),
    ``missing_claim`` (a leader without a claim), ``wrong_entity``,
    ``wrong_value`` (same entity, other two-place value) and ``match``.

    The claimed entity's true rank is its number in the group's full ranking,
    which ``number_rows`` computes without gathering a group; claims then meet
    the ranking by an equi-join on (group, entity), so no pairs within a group
    are formed however many claims a group has.
    """
    claims = bounded_broadcast(claims.select(
        "continent_name",
        F.col("country_code").alias("claimed_code"),
        parse_money(F.col("avg_gdp_per_capita")).alias("claimed_value")).distinct())
    board = leaderboard(ranked, GROUP, rank="_rank")
    leaders = board.filter(F.col("_rank") == 1).select(
        "continent_name", F.col("country_code").alias("actual_code"),
        F.col(AVERAGE).cast(TOTAL).alias("actual_value"))
    found = board.join(claims, (board["continent_name"] == claims["continent_name"])
                       & (board["country_code"] == claims["claimed_code"])).select(
        claims["continent_name"], "claimed_code",
        F.col(AVERAGE).cast(TOTAL).alias("claimed_true_value"),
        F.col("_rank").alias("claimed_true_rank"))
    claimed = claims.join(found, ["continent_name", "claimed_code"], "left")
    both = claimed.join(leaders, "continent_name", "full")
    return both.select("continent_name", *AUDIT_COLUMNS, claim_status().alias("status"))


AUDIT_COLUMNS = ["claimed_code", "claimed_value", "actual_code", "actual_value",
                 "claimed_true_rank", "claimed_true_value"]


def claim_status() -> Column:
    """The class of a claim that stands beside its group's actual leader."""
    return (F.when(F.col("actual_code").isNull(), "unknown_group")
            .when(F.col("claimed_code").isNull(), "missing_claim")
            .when(F.col("claimed_code") != F.col("actual_code"), "wrong_entity")
            .when(~F.col("claimed_value").eqNullSafe(F.col("actual_value")), "wrong_value")
            .otherwise("match"))


def reconcile_claimed_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each claimed continent leader, and each leader without a claim."""
    panel = load_panel(spark, data_dir)
    return reconcile(ranked_entities(panel), panel.claimed_leaders)


def reconcile_years(rows: DataFrame, claims: DataFrame) -> DataFrame:
    """Audit claimed leaders of single years against the values of those years.

    ``rows`` has one row per year, country and continent with its value (nulls take no
    part); ``claims`` states year, continent, country and a value as money text.  The
    statuses are those of ``reconcile``; a claim whose value can not be read never
    matches, and a claim made twice counts once.
    """
    period = ["year", "continent_name"]
    valued = rows.select(*period, "country_code", "gdp_per_capita").filter("gdp_per_capita IS NOT NULL")
    rows = stored(valued, "year-values").select(*period, "country_code", F.col("gdp_per_capita").cast(TOTAL).alias("value"))
    claims = claims.select(*period, F.col("country_code").alias("claimed_code"),
                           parse_money(F.col("gdp_per_capita")).alias("claimed_value")).distinct()
    wanted = claims.select(*period, F.col("claimed_code").alias("country_code")).distinct()
    standing = ranks_of(rows, wanted, period, "value").select(
        *period, F.col("country_code").alias("claimed_code"), F.col("rank_num").alias("claimed_true_rank"),
        F.col("value").alias("claimed_true_value"))
    # The highest value of each period is found first, so that only rows holding it are compared by code.
    best = rows.groupBy(*period).agg(F.max("value").alias("best")).alias("best")
    holds = [F.col(f"rows.{name}").eqNullSafe(F.col(f"best.{name}")) for name in period]
    first = (rows.alias("rows").join(F.broadcast(best), [*holds, F.col("value") == F.col("best.best")])
             .groupBy(*[F.col(f"rows.{name}") for name in period])
             .agg(F.min("country_code").alias("actual_code"), F.max("value").alias("actual_value")))
    audited = claims.join(standing, [*period, "claimed_code"], "left").join(first, period, "full")
    return audited.select(*period, *AUDIT_COLUMNS, claim_status().alias("status"))


def reconcile_year_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each claimed leader of a continent in one year, and each such leader without a claim."""
    claims = spark.read.schema(CLAIMED_YEAR_LEADERS).parquet(table_path(data_dir, "claimed_year_leaders"))
    return reconcile_years(enriched(load_panel(spark, data_dir)), claims)
