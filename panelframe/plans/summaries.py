"""Summary reports: per-continent and per-year totals, shares, text matches,
null cohorts, approximate statistics and watched-name drill-downs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from panelframe.functions.formatting import money, percent
from panelframe.functions.numeric import exact_mean
from panelframe.functions.text import contains_any_case, contains_exact, name_in, name_key
from panelframe.operators import series as S
from panelframe.operators.dimensions import enrich, is_bounded, panel_entities
from panelframe.operators.ordering import rank_band
from panelframe.operators.summaries import (all_cohort_histories, bucket,
                                            cohort_history, group_totals,
                                            match_summary, share_of_total)
from panelframe.schemas import TOTAL
from panelframe.sources.tables import Panel, load_panel

SHARE_YEAR = 2012
SHARE_GROUPS = ("Arvelian Coast", "Boreth Plains")
REST = "Rest of the World"
MATCH_YEAR = 2007
NEEDLE = "an"
COHORT_YEAR = 2012
# The seven country names the drill-down audits watch.
WATCHED_NAMES = ("Port Selvane", "Amberlan", "Saint Oskmar", "Tanvel Isles",
                 "New Corandel", "Halmir", "Quinsora")


def enriched(panel: Panel, year: int | None = None) -> DataFrame:
    """Distinct fact rows with name and continent; one year only when given."""
    fact = panel.per_capita if year is None else panel.per_capita.filter(F.col("year") == year)
    return enrich(fact, panel_entities(panel))


def enrich_per_capita(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fact joined to entity names and cleaned continents.

    Rows of codes missing from ``countries`` or from the clean map drop out;
    null values stay.  This is the shared input of the continent reports.
    """
    return enriched(load_panel(spark, data_dir))


def continent_year_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per continent and year: rows, reported values, exact total and average."""
    totals = group_totals(enriched(load_panel(spark, data_dir)), ["continent_name", "year"])
    return totals.select("continent_name", "year", F.col("rows").cast("bigint"),
                         F.col("reported").cast("bigint"), "total",
                         exact_mean(F.col("total"), F.col("reported")).alias("average"))


def continent_pivot_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per year, one column per continent code with that continent's total.

    The column list comes from the continents table, so every continent gets a
    column, members or not, and no extra pass over the fact is needed to
    discover the values.
    """
    panel = load_panel(spark, data_dir)
    codes = [r.continent_code for r in  # one result column each
             panel.continents.select("continent_code").distinct().orderBy("continent_code").collect()]
    rows = enriched(panel)
    pivot = (rows.groupBy("year").pivot("continent_code", codes)
             .agg(F.sum("gdp_per_capita").cast(TOTAL)))
    return pivot.select("year", *[F.col(c).cast(TOTAL).alias(c) for c in codes])


def _continent_totals(panel: Panel, year: int) -> DataFrame:
    rows = enriched(panel, year).filter(F.col("gdp_per_capita").isNotNull())
    return rows.groupBy("continent_name").agg(F.sum("gdp_per_capita").cast(TOTAL).alias("total"))


def continent_share_all_2012(spark: SparkSession, data_dir: str,
                             year: int = SHARE_YEAR) -> DataFrame:
    """Each continent's percent share of the year's total over all continents."""
    totals = _continent_totals(load_panel(spark, data_dir), year)
    return share_of_total(totals).select("continent_name", "total", "share_percent")


def _bucket_shares(panel: Panel, year: int | None, groups: Sequence[str]) -> DataFrame:
    rows = enriched(panel, year).filter(F.col("gdp_per_capita").isNotNull())
    totals = (rows.groupBy("year", bucket(F.col("continent_name"), groups, REST).alias("bucket"))
              .agg(F.sum("gdp_per_capita").cast(TOTAL).alias("total")))
    return share_of_total(totals, within=["year"])


def continent_share_by_year(spark: SparkSession, data_dir: str,
                            groups: Sequence[str] = SHARE_GROUPS) -> DataFrame:
    """For every year, the shares of two named continents and of the rest of the world."""
    shares = _bucket_shares(load_panel(spark, data_dir), None, groups)
    return shares.select("year", "bucket", "share_percent")


def share_2012_of(panel: Panel, year: int = SHARE_YEAR,
                  groups: Sequence[str] = SHARE_GROUPS) -> DataFrame:
    """One row, one column per bucket: the year's shares as percent text.

    Buckets are the named continents and ``Rest of the World``; a bucket
    without values shows a bare ``%``.
    """
    shares = _bucket_shares(panel, year, groups)
    labels = [*groups, REST]
    pivot = shares.groupBy().pivot("bucket", labels).agg(F.first("share_percent"))
    return pivot.select(*[percent(F.col(f"`{b}`")).alias(b) for b in labels])


def continent_share_2012(spark: SparkSession, data_dir: str, year: int = SHARE_YEAR,
                         groups: Sequence[str] = SHARE_GROUPS) -> DataFrame:
    """The 2012 shares of two named continents and the rest of the world, one row."""
    return share_2012_of(load_panel(spark, data_dir), year, groups)


def entity_share_of_continent(spark: SparkSession, data_dir: str,
                              year: int = SHARE_YEAR) -> DataFrame:
    """Each country's percent share (a double) of its continent's total for the year."""
    panel = load_panel(spark, data_dir)
    rows = enriched(panel, year).filter(F.col("gdp_per_capita").isNotNull())
    # One total per continent: no more rows than the continents table, so the
    # totals are broadcast back when that table is within the broadcast limit
    # and the per-country rows stay where they are.
    totals = rows.groupBy("continent_name").agg(F.sum("gdp_per_capita").alias("_sum"))
    if is_bounded(panel.continents):
        totals = F.broadcast(totals)
    share = F.when(F.col("_sum") != 0,
                   F.col("gdp_per_capita").cast("double") * 100.0 / F.col("_sum").cast("double"))
    return (rows.join(totals, "continent_name")
            .select("continent_name", "country_code", "gdp_per_capita",
                    share.alias("share_percent")))


def continent_median_gdp_approx(spark: SparkSession, data_dir: str,
                                year: int = SHARE_YEAR, accuracy: int = 10_000) -> DataFrame:
    """Approximate median value per continent for the year, with exact counts.

    ``percentile_approx`` keeps a mergeable sketch per task, so a continent of
    any size is summarised without gathering its values; the returned value's
    rank is within ``n / accuracy`` of the exact median rank.
    """
    rows = enriched(load_panel(spark, data_dir), year).filter(F.col("gdp_per_capita").isNotNull())
    return rows.groupBy("continent_name").agg(
        F.count(F.lit(1)).alias("n_values"),
        F.percentile_approx("gdp_per_capita", 0.5, accuracy).alias("median_gdp"))


def continent_value_dispersion(spark: SparkSession, data_dir: str,
                               accuracy: int = 10_000) -> DataFrame:
    """Per continent and year, how spread out the per-capita values are.

    Count, minimum, maximum and sample standard deviation are exact; the
    quartiles come from ``percentile_approx``, a mergeable sketch per task, so
    a continent holding a third of all rows is summarised without gathering its
    values.  Each quartile's rank is within ``n / accuracy`` of the exact rank.
    """
    rows = enriched(load_panel(spark, data_dir)).filter(F.col("gdp_per_capita").isNotNull())
    quartiles = F.percentile_approx("gdp_per_capita", [0.25, 0.75], accuracy)
    return (rows.groupBy("continent_name", "year")
            .agg(F.count(F.lit(1)).alias("n_values"),
                 F.min("gdp_per_capita").alias("min_gdp"),
                 F.max("gdp_per_capita").alias("max_gdp"),
                 F.stddev_samp(F.col("gdp_per_capita").cast("double")).alias("stddev_gdp"),
                 quartiles.alias("_q"))
            .select("continent_name", "year", "n_values", "min_gdp", "max_gdp", "stddev_gdp",
                    F.col("_q")[0].alias("q1_gdp"), F.col("_q")[1].alias("q3_gdp"),
                    (F.col("_q")[1] - F.col("_q")[0]).alias("iqr_gdp")))


def continent_leaders_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every year and continent, the country with the highest value that year."""
    rows = enriched(load_panel(spark, data_dir)).filter(F.col("gdp_per_capita").isNotNull())
    best = rank_band(rows, [F.col("gdp_per_capita").desc(), F.col("country_code").asc()], 1, 1,
                     partition_by=["year", "continent_name"])
    return best.select("year", "continent_name", "country_code", "country_name", "gdp_per_capita")


def continent_leader_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per continent, each year whose leading country differs from the leader
    of the continent's previous year with values, with both leaders.

    The yearly leaders come from a partial top-1 per task, one row per year and
    continent; the comparison with the previous year is a window over those
    rows, so a continent's window holds one row per year, however many
    countries and rows it has.
    """
    leaders = continent_leaders_by_year(spark, data_dir)
    w = W.partitionBy("continent_name").orderBy("year")
    lagged = leaders.select(
        "*",
        F.lag("year").over(w).alias("previous_year"),
        F.lag("country_code").over(w).alias("previous_code"),
        F.lag("gdp_per_capita").over(w).alias("previous_value"))
    changed = F.col("previous_code").isNotNull() & (F.col("previous_code") != F.col("country_code"))
    return lagged.filter(changed).select(
        "continent_name", "year", "previous_year", "previous_code", "previous_value",
        F.col("country_code").alias("leader_code"), F.col("country_name").alias("leader_name"),
        F.col("gdp_per_capita").alias("leader_value"))


def _named_rows(panel: Panel, year: int | None, name_filter) -> DataFrame:
    """Distinct fact rows of named entities whose name passes ``name_filter``.

    The name filter runs on ``countries`` before the join, so only matching
    names meet the fact.
    """
    fact = panel.per_capita if year is None else panel.per_capita.filter(F.col("year") == year)
    names = panel.countries.filter(name_filter(F.col("country_name")))
    return S.explode_series(S.entity_series(fact).join(names, "country_code"))


def match_report_of(panel: Panel, case_sensitive: bool, year: int = MATCH_YEAR) -> DataFrame:
    """Count and money total of the year's rows whose name contains the needle."""
    test = (lambda c: contains_exact(c, NEEDLE)) if case_sensitive else \
        (lambda c: contains_any_case(c, NEEDLE))
    summary = match_summary(_named_rows(panel, year, test), F.lit(True))
    return summary.select(F.col("count").cast("bigint"), money(F.col("total")).alias("total_gdp"))


def name_match_ci(spark: SparkSession, data_dir: str, year: int = MATCH_YEAR) -> DataFrame:
    """Count and total of the year's rows whose country name contains 'an' in any case."""
    return match_report_of(load_panel(spark, data_dir), False, year)


def name_match_cs(spark: SparkSession, data_dir: str, year: int = MATCH_YEAR) -> DataFrame:
    """Count and total of the year's rows whose country name contains lower-case 'an'."""
    return match_report_of(load_panel(spark, data_dir), True, year)


def name_match_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per year, count and exact total of rows whose name contains 'an' in any case."""
    rows = _named_rows(load_panel(spark, data_dir), None,
                       lambda c: contains_any_case(c, NEEDLE))
    summary = match_summary(rows, F.lit(True), by=["year"])
    return summary.select("year", F.col("count").cast("bigint"), F.col("total").alias("total_gdp"))


def name_match_by_continent(spark: SparkSession, data_dir: str,
                            year: int = MATCH_YEAR) -> DataFrame:
    """Per continent, count and total of the year's rows whose name contains 'an'."""
    rows = enriched(load_panel(spark, data_dir), year)
    summary = match_summary(rows, contains_any_case(F.col("country_name"), NEEDLE),
                            by=["continent_name"])
    return summary.select("continent_name", F.col("count").cast("bigint"),
                          money(F.col("total")).alias("total_gdp"))


def _cohort_report(history: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    return history.select(*by, "year", F.col("country_count").cast("bigint"),
                          money(F.col("total")).alias("total"))


def null_cohort_history_of(panel: Panel, year: int = COHORT_YEAR) -> DataFrame:
    """For entities with a null value in ``year``: per earlier year, how many have
    a value and their total.  An entity with no row for ``year`` is not in the cohort."""
    fact = panel.per_capita.filter(F.col("year") <= year)
    return _cohort_report(cohort_history(S.entity_series(fact), year))


def null_cohort_history(spark: SparkSession, data_dir: str,
                        year: int = COHORT_YEAR) -> DataFrame:
    """History before 2012 of the countries whose 2012 value is null."""
    return null_cohort_history_of(load_panel(spark, data_dir), year)


def missing_or_null_2012_history(spark: SparkSession, data_dir: str,
                                 year: int = COHORT_YEAR) -> DataFrame:
    """As ``null_cohort_history``, with entities lacking a row for ``year`` included."""
    fact = load_panel(spark, data_dir).per_capita.filter(F.col("year") <= year)
    return _cohort_report(cohort_history(S.entity_series(fact), year, absent_counts=True))


def null_cohort_by_continent(spark: SparkSession, data_dir: str,
                             year: int = COHORT_YEAR) -> DataFrame:
    """The null-cohort history split by continent, for named, mapped entities."""
    panel = load_panel(spark, data_dir)
    fact = panel.per_capita.filter(F.col("year") <= year)
    series = S.entity_series(fact).join(panel_entities(panel), "country_code")
    history = cohort_history(series, year, by=["continent_name"])
    return _cohort_report(history, by=["continent_name"])


def null_cohort_all_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every cohort year, the earlier-year history of entities null in that year."""
    series = S.entity_series(load_panel(spark, data_dir).per_capita)
    return all_cohort_histories(series).select("cohort_year", "year", "country_count", "total")


def watched_entity_history(spark: SparkSession, data_dir: str,
                           names: Sequence[str] = WATCHED_NAMES) -> DataFrame:
    """Every enriched row of countries bearing a watched name, by name, code and year."""
    panel = load_panel(spark, data_dir)
    entities = panel_entities(panel).filter(name_in(F.col("country_name"), names))
    rows = enrich(panel.per_capita, entities)
    return rows.orderBy(name_key(F.col("country_name")), "country_code", "year")


def watched_name_averages(spark: SparkSession, data_dir: str,
                          names: Sequence[str] = WATCHED_NAMES) -> DataFrame:
    """Average value per watched name, grouping all codes and spellings of a name."""
    rows = _named_rows(load_panel(spark, data_dir), None,
                       lambda c: name_in(c, names))
    grouped = rows.groupBy(name_key(F.col("country_name")).alias("country_name")).agg(
        F.sum("gdp_per_capita").cast(TOTAL).alias("_total"),
        F.count("gdp_per_capita").alias("_n"))
    return grouped.select("country_name",
                          money(exact_mean(F.col("_total"), F.col("_n"))).alias("avg_gdp_per_capita"))
