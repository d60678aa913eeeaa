"""Yearly reports on one small panel, with rows worked out by hand; names and values are made up.

Country A grows by a tenth each year and is delivered twice in 2012, B withholds 2011, and C
starts from 0, so that the panel has a repeat, a null, a zero base and a tie.
"""

from __future__ import annotations

import math
from decimal import Decimal as D

import pytest

from panelframe.plans import crossings, dynamics, growth, summaries

from tests.panels import write_panel

AR, BO = "Arvelian Coast", "Boreth Plains"


@pytest.fixture(scope="module")
def panel(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("panel"))
    write_panel(spark, folder, countries=[("A", "Anvil"), ("B", "Bb"), ("C", "Cc")],
                continent_map=[("A", "AR"), ("B", "AR"), ("C", "BO"), ("C", "CE"), (None, "AR")],
                per_capita=[("A", 2010, 100), ("A", 2011, 110), ("A", 2012, 121), ("A", 2012, 121),
                            ("B", 2010, 200), ("B", 2011, None), ("B", 2012, 50),
                            ("C", 2010, 0), ("C", 2011, 5), ("C", 2012, 5), ("Z", 2012, 1000)])
    spark.createDataFrame([("A", "AR", 1990, "x"), ("A", "BO", 2012, "x"), ("B", "CE", 2011, None), ("B", "AR", 2011, "y"),
                           ("B", "AR", 2011, "x"), (None, "AR", 1990, "x")],
                          "country_code string, continent_code string, valid_from int, source string") \
        .write.parquet(f"{folder}/dated_map.parquet")
    return folder


def rows(df):
    return {tuple(r) for r in df.collect()}


def test_continent_year_summary(spark, panel):
    assert rows(summaries.continent_year_summary(spark, panel)) == {
        (AR, 2010, 2, 2, D(300), D(150)), (AR, 2011, 2, 1, D(110), D(110)), (AR, 2012, 2, 2, D(171), D("85.50")),
        (BO, 2010, 1, 1, D(0), D(0)), (BO, 2011, 1, 1, D(5), D(5)), (BO, 2012, 1, 1, D(5), D(5))}


def test_continent_pivot_totals(spark, panel):
    assert rows(summaries.continent_pivot_totals(spark, panel)) == {
        (2010, D(300), D(0), None, None), (2011, D(110), D(5), None, None), (2012, D(171), D(5), None, None)}


def test_continent_share_by_year(spark, panel):
    shares = {(r.year, r.bucket): r.share_percent for r in summaries.continent_share_by_year(spark, panel).collect()}
    assert shares == {(2010, AR): D(100), (2010, BO): D(0), (2011, AR): D("95.65"), (2011, BO): D("4.35"),
                      (2012, AR): D("97.16"), (2012, BO): D("2.84")}


def test_yearly_growth_needs_a_usable_year_before(spark, panel):
    assert rows(growth.yoy_growth_all_years(spark, panel)) == {("A", 2011, D(10)), ("A", 2012, D(10)), ("C", 2012, D(0))}


def test_null_cohorts(spark, panel):
    assert rows(summaries.null_cohort_all_years(spark, panel)) == {(2011, 2010, 1, D(200))}
    history = summaries.null_cohort_by_continent(spark, panel, year=2011).collect()
    assert [(r.continent_name, r.year, r.country_count) for r in history] == [(AR, 2010, 1)]


def test_watched_names_match_in_any_case(spark, panel):
    assert [r.avg_gdp_per_capita for r in summaries.watched_name_averages(spark, panel, names=("bB",)).collect()] == ["$125.00"]


def test_first_crossings_follow_the_name_after_its_first_letter(spark, panel):
    # Descending: A ("nvil") comes before B ("b").
    assert rows(crossings.first_crossing_by_year(spark, panel, threshold=D(120))) == {
        (2010, AR, "B", D(200), D(300)), (2012, AR, "A", D(121), D(121))}


def test_growth_streaks(spark, panel):
    assert rows(dynamics.entity_growth_streaks(spark, panel)) == {
        ("A", 2, 2011, 2012), ("B", 0, None, None), ("C", 0, None, None), ("Z", 0, None, None)}


def test_chained_index_ends_at_a_zero_base(spark, panel):
    index = {(r.continent_name, r.year): (r.matched, r.chained_index and round(r.chained_index, 9))
             for r in dynamics.continent_chained_index(spark, panel).collect()}
    assert index == {(AR, 2010): (0, 100), (AR, 2011): (1, 110), (AR, 2012): (1, 121),
                     (BO, 2010): (0, 100), (BO, 2011): (1, None), (BO, 2012): (1, None)}


def test_moves_between_fifths(spark, panel):
    assert rows(dynamics.income_class_transitions(spark, panel)) == {
        (2011, 1, 1, 1), (2011, 2, 3, 1), (2012, 1, 1, 1), (2012, 3, 4, 1)}


def test_inequality_parts_add_up(spark, panel):
    got = {r.year: r for r in dynamics.inequality_decomposition(spark, panel).collect()}
    for year, values in {2010: (100, 200, 0), 2011: (110, 5), 2012: (121, 50, 5)}.items():
        mean = sum(values) / len(values)
        theil = sum(v / mean * math.log(v / mean) for v in values if v) / len(values)
        assert got[year].theil_total == pytest.approx(theil)
        assert got[year].theil_between + got[year].theil_within == pytest.approx(theil)
    assert got[2011].theil_within == pytest.approx(0, abs=1e-12)


def test_dated_memberships(spark, panel):
    assert rows(dynamics.clean_dated_map(spark, panel)) == {("A", "AR", 1990, "x"), ("A", "BO", 2012, "x"), ("B", "AR", 2011, "x")}
    assert rows(dynamics.dated_continent_totals(spark, panel)) == {
        (AR, 2010, 1, 1, D(100)), (AR, 2011, 2, 1, D(110)), (AR, 2012, 1, 1, D(50)), (BO, 2012, 1, 1, D(121))}
