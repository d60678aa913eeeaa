"""How the panel changes over the years: growth streaks, chained growth, mobility,
inequality, and continents whose members change."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from panelframe.operators import series as S
from panelframe.operators.dimensions import panel_entities
from panelframe.operators.ordering import number_rows
from panelframe.plans.summaries import enriched
from panelframe.schemas import TOTAL
from panelframe.session import new_work_dir
from panelframe.sources.tables import load_panel, table_path

VALUE = S.VALUE
TOLERANCE = 1e-9
"""A smaller fall of the variation counts as none."""


def continent_convergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per continent and year, how much countries vary around their mean, and whether
    that falls from the continent's first to its last year."""
    rows = enriched(load_panel(spark, data_dir)).filter(F.col(VALUE).isNotNull())
    value = F.col(VALUE).cast("double")
    # Whether the mean is 0 is asked of the exact sum; a mean of doubles may miss 0 by a hair.
    variation = (F.when(F.sum(VALUE) == 0, None).when(F.min(VALUE) == F.max(VALUE), 0.0)
                 .otherwise(F.stddev_pop(value) / F.avg(value)))
    yearly = rows.groupBy("continent_name", "year").agg(F.count(VALUE).alias("n_values"), variation.alias("variation"))
    known, continent = F.when(F.col("variation").isNotNull(), F.col("year")), W.partitionBy("continent_name")
    change = F.max_by("variation", known).over(continent) - F.min_by("variation", known).over(continent)
    falls = F.when(F.count("variation").over(continent) > 1, change < -TOLERANCE)
    return yearly.withColumn("falls", falls)


def entity_growth_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per entity, the longest run of consecutive years of growth, the earliest of equals.

    A missing year, a null or a zero base ends a run.  Each entity's series is folded
    in place, so the fact is shuffled once."""
    def grows(point, i):
        before = F.get("series", i - 1)
        rise = (point["gdp_per_capita"] - before["gdp_per_capita"]) * before["gdp_per_capita"]
        return F.struct(point["year"].alias("year"),
                        F.coalesce((before["year"] == point["year"] - 1) & (rise > 0), F.lit(False)).alias("grows"))

    def step(state, point):
        run = F.when(point["grows"], state["run"] + 1).otherwise(0)
        return F.struct(run.alias("run"), F.greatest(run, state["best"]).alias("best"),
                        F.when(run > state["best"], point["year"]).otherwise(state["last"]).alias("last"))

    start = F.struct(F.lit(0).alias("run"), F.lit(0).alias("best"), F.lit(None).cast("int").alias("last"))
    folded = (S.entity_series(load_panel(spark, data_dir).per_capita)
              .select("country_code", F.aggregate(F.transform("series", grows), start, step).alias("s")))
    return folded.select("country_code", F.col("s.best").cast("bigint").alias("streak_years"),
                         (F.col("s.last") - F.col("s.best") + 1).alias("first_year"), F.col("s.last").alias("last_year"))


def continent_chained_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per continent, growth chained over the countries that report in both of two
    consecutive years, from 100 in its first year.

    The index is null from the first year without such countries or base on."""
    panel = load_panel(spark, data_dir)

    def with_base(point, i):
        before = F.get("series", i - 1)
        return F.struct(point["year"].alias("year"), point["gdp_per_capita"].alias("value"),
                        F.when(before["year"] == point["year"] - 1, before["gdp_per_capita"]).alias("base"))

    points = (S.entity_series(panel.per_capita).join(panel_entities(panel), "country_code")
              .select("continent_name", F.inline(F.transform("series", with_base))).filter("value is not null"))
    yearly = (points.groupBy("continent_name", "year")
              .agg(F.count("base").alias("matched"), F.sum("base").alias("base"),
                   F.sum(F.when(F.col("base").isNotNull(), F.col("value"))).alias("total")))
    # From here on, rows are continents and years.
    years = (yearly.groupBy("continent_name").agg(F.min("year").alias("first"), F.max("year").alias("last"))
             .select("continent_name", "first", F.explode(F.sequence("first", "last")).alias("year")))
    factor = (F.when(F.col("year") == F.col("first"), 100.0)
              .when(F.col("base") != 0, F.col("total").cast("double") / F.col("base").cast("double")))
    upto = W.partitionBy("continent_name").orderBy("year")
    factors = F.collect_list(F.struct(factor.alias("factor"))).over(upto)
    return (years.join(yearly, ["continent_name", "year"], "left")
            .select("continent_name", "year", F.coalesce("matched", F.lit(0)).alias("matched"),
                    F.aggregate(factors, F.lit(1.0), lambda x, y: x * y["factor"]).alias("chained_index")))


def income_class_transitions(spark: SparkSession, data_dir: str, classes: int = 5) -> DataFrame:
    """For each two consecutive years, how many countries move between equal classes of
    the worldwide ranking by value."""
    rows = (enriched(load_panel(spark, data_dir)).filter(F.col(VALUE).isNotNull())
            .select("year", "country_code", "gdp_per_capita"))
    numbered = number_rows(rows, ["year"], ["gdp_per_capita", "country_code"], row_num="number")
    sizes = numbered.groupBy("year").agg(F.max("number").alias("n"))
    placed = numbered.join(sizes, "year").withColumn(
        "to_class", (F.lit(1) + F.floor(F.lit(classes) * (F.col("number") - 1) / F.col("n"))).cast("int"))
    of_country = W.partitionBy("country_code").orderBy("year")
    moves = (placed.withColumn("from_class", F.lag("to_class").over(of_country))
             .withColumn("before", F.lag("year").over(of_country)).filter("before = year - 1"))
    return moves.groupBy("year", "from_class", "to_class").agg(F.count(F.lit(1)).alias("countries"))


def inequality_decomposition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per year, the Theil index of all countries' values, and its parts between and
    within continents.  One aggregate per continent and year holds all that is needed."""
    rows = enriched(load_panel(spark, data_dir)).filter(F.col(VALUE) >= 0).withColumn("v", F.col(VALUE).cast("double"))
    parts = rows.groupBy("year", "continent_name").agg(
        F.count("v").alias("n"), F.sum("v").alias("total"),
        F.sum(F.when(F.col("v") > 0, F.col("v") * F.ln("v")).otherwise(0.0)).alias("weighted"))
    group = F.when(F.col("total") > 0, F.col("total") * F.ln(F.col("total") / F.col("n"))).otherwise(0.0)
    yearly = parts.groupBy("year").agg(F.sum("n").alias("n_values"), F.sum("total").alias("total"),
                                       F.sum("weighted").alias("weighted"), F.sum(group).alias("grouped"))
    theil = lambda name: F.when(F.col("total") > 0, F.col(name) / F.col("total") - F.ln(F.col("total") / F.col("n_values")))
    return (yearly.select("year", "n_values", theil("weighted").alias("theil_total"), theil("grouped").alias("theil_between"))
            .withColumn("theil_within", F.col("theil_total") - F.col("theil_between")))


def memberships(spark: SparkSession, data_dir: str) -> DataFrame:
    """The dated map with one whole row per code and start year: that of the lowest
    continent, then of the lowest source, null last."""
    dated = spark.read.parquet(table_path(data_dir, "dated_map")).filter("country_code is not null")
    best = F.min(F.struct("continent_code", F.col("source").isNull().alias("unknown"), "source")).alias("best")
    return (dated.groupBy("country_code", "valid_from").agg(best)
            .select("country_code", "best.continent_code", "valid_from", "best.source"))


def clean_dated_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the dated map without null codes and repeated starts to a new folder."""
    target = new_work_dir(spark, "clean-dated-map")
    clean = memberships(spark, data_dir)
    clean.write.parquet(target)
    return spark.read.schema(clean.schema).parquet(target)


def dated_continent_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per continent and year, totals by the continent that each country belonged to in
    that year.  A country's memberships are one short array, so rows meet it once."""
    panel = load_panel(spark, data_dir)
    history = (memberships(spark, data_dir).groupBy("country_code")
               .agg(F.collect_list(F.struct("valid_from", "continent_code")).alias("history")))
    current = F.array_max(F.filter("history", lambda m: m["valid_from"] <= F.col("year")))["continent_code"]
    rows = (S.distinct_rows(panel.per_capita).join(panel.countries.select("country_code"), "country_code", "left_semi")
            .join(history, "country_code").withColumn("continent_code", current))
    return (rows.groupBy("continent_code", "year")
            .agg(F.count(F.lit(1)).alias("countries"), F.count(VALUE).alias("reported"), F.sum(VALUE).cast(TOTAL).alias("total"))
            .join(panel.continents, "continent_code").select("continent_name", "year", "countries", "reported", "total"))
