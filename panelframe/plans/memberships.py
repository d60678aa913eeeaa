"""Reports on the continents that countries belong to, by date and in the clean map."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelframe.operators import series as S
from panelframe.operators.cleaning import drop_null_keys
from panelframe.operators.dimensions import bounded_broadcast
from panelframe.plans.dynamics import memberships
from panelframe.schemas import TOTAL
from panelframe.sources.tables import load_panel

CODE, YEAR, VALUE = S.CODE, S.YEAR, S.VALUE
PARTS = ("growth", "moved_in", "moved_out", "started", "stopped")


def audit_clean_map(spark: SparkSession, data_dir: str, year: int = 2012) -> DataFrame:
    """Each code's continent in the clean map beside its continent in ``year`` by the dated map.

    ``status`` is ``match``, ``clean_only``, ``dated_only``, ``wrong_pick`` (the raw map
    has the dated continent too, but the cleanup kept another) or ``conflict``.
    """
    # A code's set holds at most one entry for each continent.
    clean = (drop_null_keys(load_panel(spark, data_dir).continent_map).groupBy(CODE)
             .agg(F.min("continent_code").alias("clean_continent"), F.collect_set("continent_code").alias("_claimed")))
    dated = (memberships(spark, data_dir).filter(F.col("valid_from") <= year).groupBy(CODE)
             .agg(F.max_by("continent_code", "valid_from").alias("dated_continent")))
    status = (F.when(F.col("dated_continent").isNull(), "clean_only")
              .when(F.col("clean_continent").isNull(), "dated_only")
              .when(F.col("clean_continent") == F.col("dated_continent"), "match")
              .when(F.array_contains("_claimed", F.col("dated_continent")), "wrong_pick")
              .otherwise("conflict"))
    return clean.join(dated, CODE, "full").select(CODE, "clean_continent", "dated_continent", status.alias("status"))


def continent_change_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each continent's change in total value from one year to the next, split into the growth
    of countries that stay, those that move in or out, and those that start or stop reporting.

    A country's years and memberships are two short arrays, so every comparison is made
    in place; only its parts are shuffled, already summed within each task.
    """
    panel = load_panel(spark, data_dir)
    history = (memberships(spark, data_dir).join(bounded_broadcast(panel.continents), "continent_code", "left")
               .groupBy(CODE).agg(F.collect_list(F.struct("valid_from", "continent_name")).alias("history")))
    known = (S.entity_series(panel.per_capita).join(panel.countries.select(CODE), CODE, "left_semi").join(history, CODE))

    def placed(point):
        current = F.array_max(F.filter("history", lambda m: m["valid_from"] <= point[YEAR]))
        return F.struct(point[YEAR].alias(YEAR), point[VALUE].alias("value"), current["continent_name"].alias("continent"))

    counted = known.select(F.filter(F.transform(S.SERIES, placed),
                                    lambda p: p["value"].isNotNull() & p["continent"].isNotNull()).alias("points"))

    def event(point, year, value, **when):
        return F.struct(point["continent"].alias("continent_name"), year.alias(YEAR),
                        *[F.when(when[part], value).alias(part) if part in when else F.lit(None).cast(TOTAL).alias(part)
                          for part in PARTS])

    def events(point, i):
        before, after = F.get("points", i - 1), F.get("points", i + 1)
        reported = F.coalesce(before[YEAR] == point[YEAR] - 1, F.lit(False))
        reports = F.coalesce(after[YEAR] == point[YEAR] + 1, F.lit(False))
        stayed, stays = before["continent"] == point["continent"], after["continent"] == point["continent"]
        rise = point["value"] - F.when(reported & stayed, before["value"]).otherwise(0)
        return F.array(event(point, point[YEAR], rise.cast(TOTAL), growth=reported & stayed, moved_in=reported & ~stayed,
                             started=~reported),
                       event(point, point[YEAR] + 1, (-point["value"]).cast(TOTAL), moved_out=reports & ~stays,
                             stopped=~reports))

    parts = (counted.select(F.inline(F.flatten(F.transform("points", events)))).groupBy("continent_name", YEAR)
             .agg(*[F.coalesce(F.sum(part), F.lit(0)).cast(TOTAL).alias(part) for part in PARTS]))
    years = panel.per_capita.select(YEAR).distinct()
    later = years.join(years.agg(F.min(YEAR).alias("_first")), F.col(YEAR) > F.col("_first"), "left_semi")
    change = sum((F.col(part) for part in PARTS[1:]), F.col(PARTS[0]))
    return (parts.join(later, YEAR, "left_semi")
            .select("continent_name", YEAR, *PARTS, change.cast(TOTAL).alias("change")))
