"""Question reports on tiny hand-worked panels."""

from __future__ import annotations

from decimal import Decimal

from panelframe.plans import dynamics, growth, leaders, quality, summaries

from tests.panels import write_panel


def test_growth_drops_zero_and_null_bases(spark, scratch):
    d = write_panel(spark, scratch,
                    countries=[("A", "Aa"), ("B", "Bb"), ("C", "Cc")],
                    continent_map=[("A", "AR"), ("B", "AR"), ("C", "AR")],
                    per_capita=[("A", 2011, 100), ("A", 2012, 110), ("A", 2012, 110),
                                ("B", 2011, 0), ("B", 2012, 5),
                                ("C", 2011, None), ("C", 2012, 5)])
    rows = [tuple(r) for r in growth.period_growth(spark, d).collect()]
    assert rows == [("A", Decimal("100.00"), Decimal("110.00"), Decimal("10.00"))]


def test_growth_ranks_on_rounded_value_then_code(spark, scratch):
    # A grows 10.001 % and B 10.004 %: both round to 10.00, so A ranks first.
    d = write_panel(spark, scratch,
                    countries=[("A", "Aa"), ("B", "Bb")],
                    continent_map=[("A", "AR"), ("B", "AR")],
                    per_capita=[("A", 2011, "100000.00"), ("A", 2012, "110001.00"),
                                ("B", 2011, "100000.00"), ("B", 2012, "110004.00")])
    band = growth.growth_rank_band_by_continent(spark, d, lo=1, hi=2).collect()
    assert [(r["rank"], r.country_code, r.growth_percent) for r in band] == [
        (1, "A", "10.00%"), (2, "B", "10.00%")]


def test_global_band_keeps_ranks_of_unmapped_codes_out(spark, scratch):
    d = write_panel(spark, scratch,
                    countries=[("A", "Aa"), ("B", "Bb"), ("C", "Cc")],
                    continent_map=[("A", "AR"), ("C", "BO")],
                    per_capita=[("A", 2011, 10), ("A", 2012, 30), ("B", 2011, 10),
                                ("B", 2012, 20), ("C", 2011, 10), ("C", 2012, 11)])
    band = growth.growth_rank_band_global(spark, d, lo=1, hi=3).collect()
    assert [(r.rank_num, r.country_code, r.continent_code) for r in band] == [
        (1, "A", "AR"), (3, "C", "BO")]


def test_three_equal_buckets_share_a_third_each(spark, scratch):
    d = write_panel(spark, scratch,
                    countries=[("A", "Aa"), ("B", "Bb"), ("C", "Cc")],
                    continent_map=[("A", "AR"), ("B", "BO"), ("C", "CE")],
                    per_capita=[("A", 2012, 5), ("B", 2012, 5), ("C", 2012, 5)])
    row = summaries.continent_share_2012(spark, d).collect()[0]
    assert tuple(row) == ("33.33%", "33.33%", "33.33%")


def test_name_match_counts_null_values_and_respects_case(spark, scratch):
    d = write_panel(spark, scratch,
                    countries=[("A", "Anvil"), ("B", "bank"), ("C", "sand"), ("D", "Ánder")],
                    continent_map=[],
                    per_capita=[("A", 2007, 1), ("B", 2007, 2), ("B", 2007, 2), ("C", 2007, None),
                                ("D", 2007, 9)])
    assert tuple(summaries.name_match_ci(spark, d).collect()[0]) == (3, "$3.00")
    assert tuple(summaries.name_match_cs(spark, d).collect()[0]) == (2, "$2.00")


def test_name_match_returns_one_row_when_nothing_matches(spark, scratch):
    d = write_panel(spark, scratch, countries=[("A", "Xyz")], continent_map=[],
                    per_capita=[("A", 2007, 1)])
    assert tuple(summaries.name_match_ci(spark, d).collect()[0]) == (0, "$")


def test_null_cohort_needs_a_null_row(spark, scratch):
    d = write_panel(spark, scratch, countries=[("A", "Aa"), ("B", "Bb")], continent_map=[],
                    per_capita=[("A", 2012, None), ("A", 2010, 4), ("B", 2010, 7)])
    assert [tuple(r) for r in summaries.null_cohort_history(spark, d).collect()] == [
        (2010, 1, "$4.00")]
    missing = summaries.missing_or_null_2012_history(spark, d).collect()
    assert [tuple(r) for r in missing] == [(2010, 2, "$11.00")]


def test_leaders_rank_null_averages_last(spark, scratch):
    d = write_panel(spark, scratch,
                    countries=[("A", "Aa"), ("B", "Bb"), ("C", "Cc")],
                    continent_map=[("A", "AR"), ("B", "AR"), ("C", "AR")],
                    per_capita=[("A", 2001, 10), ("A", 2002, None), ("B", 2001, 9),
                                ("B", 2002, 9), ("C", 2001, None)])
    board = leaders.continent_leaderboard(spark, d).orderBy("rank_num").collect()
    assert [(r.rank_num, r.country_code, r.avg_gdp_per_capita) for r in board] == [
        (1, "A", "$10.00"), (2, "B", "$9.00"), (3, "C", "$")]
    assert [r.country_code for r in leaders.continent_leaders(spark, d).collect()] == ["A"]


def test_reconcile_gives_every_status(spark, scratch):
    claims = [(1, "Arvelian Coast", "B", "Bb", "$9.00"),
              (1, "Boreth Plains", "D", "Dd", "$1,000.01"),
              (1, "Cendral Reach", "E", "Ee", "$7.00"),
              (1, "Western Verge", "Z", "Zz", "$1.00")]
    d = write_panel(spark, scratch,
                    countries=[("A", "Aa"), ("B", "Bb"), ("D", "Dd"), ("E", "Ee"), ("F", "Ff")],
                    continent_map=[("A", "AR"), ("B", "AR"), ("D", "BO"), ("E", "CE"),
                                   ("F", "VE")],
                    per_capita=[("A", 2001, 10), ("B", 2001, 9), ("D", 2001, 1000),
                                ("E", 2001, 7), ("F", 2001, 3)],
                    claims=claims)
    rows = {r.continent_name: r for r in leaders.reconcile_claimed_leaders(spark, d).collect()}
    assert rows["Arvelian Coast"].status == "wrong_entity"
    assert rows["Arvelian Coast"].claimed_true_rank == 2
    assert rows["Boreth Plains"].status == "wrong_value"
    assert rows["Cendral Reach"].status == "match"
    assert rows["Western Verge"].status == "unknown_group"
    assert rows["Velsk Highlands"].status == "missing_claim"
    assert rows["Velsk Highlands"].claimed_code is None


def test_leader_changes_skip_years_without_values_and_break_ties_by_code(spark, scratch):
    d = write_panel(spark, scratch,
                    countries=[("A", "Aa"), ("B", "Bb")],
                    continent_map=[("A", "AR"), ("B", "AR")],
                    per_capita=[("A", 2009, 10), ("B", 2009, 5), ("A", 2010, 10), ("B", 2010, 8),
                                ("A", 2011, 1), ("B", 2011, 9), ("A", 2012, None),
                                ("B", 2012, None), ("A", 2013, 20), ("A", 2013, 20),
                                ("B", 2013, 3), ("A", 2014, 7), ("B", 2014, 7)])
    rows = summaries.continent_leader_changes(spark, d).orderBy("year").collect()
    assert [(r.year, r.previous_year, r.previous_code, r.leader_code, r.leader_value)
            for r in rows] == [(2011, 2010, "A", "B", Decimal("9.00")),
                               (2013, 2011, "B", "A", Decimal("20.00"))]


def test_year_gaps_list_each_missing_run_with_its_neighbours(spark, scratch):
    d = write_panel(spark, scratch,
                    countries=[("A", "Aa"), ("B", "Bb")],
                    continent_map=[("A", "AR"), ("B", "AR")],
                    per_capita=[("A", 2001, 1), ("A", 2002, None), ("A", 2005, 5), ("A", 2005, 5),
                                ("A", 2007, 7), ("B", 2003, 3), ("B", 2004, 4)])
    rows = quality.entity_year_gaps(spark, d).orderBy("country_code", "gap_start").collect()
    assert [(r.country_code, r.gap_start, r.gap_end, r.missing_years, r.value_before,
             r.value_after) for r in rows] == [
        ("A", 2003, 2004, 2, None, Decimal("5.00")),
        ("A", 2006, 2006, 1, Decimal("5.00"), Decimal("7.00"))]


def test_interpolation_follows_the_line_and_rounds_half_away_from_zero(spark, scratch):
    d = write_panel(spark, scratch,
                    countries=[("A", "Aa"), ("B", "Bb")],
                    continent_map=[("A", "AR"), ("B", "AR")],
                    per_capita=[("A", 2001, 1), ("A", 2004, 2), ("A", 2006, "-0.01"),
                                ("A", 2008, None), ("A", 2010, 3), ("B", 2003, 3)])
    rows = quality.interpolated_gap_values(spark, d).orderBy("year").collect()
    assert [(r.year, r.gdp_per_capita, r.year_before, r.year_after) for r in rows] == [
        (2002, Decimal("1.33"), 2001, 2004),    # 1 + 1/3
        (2003, Decimal("1.67"), 2001, 2004),    # 1 + 2/3
        (2005, Decimal("1.00"), 2004, 2006),    # (2 - 0.01) / 2 = 0.995
        (2007, None, 2006, 2008),
        (2009, None, 2008, 2010)]


def test_variation_is_unknown_where_values_sum_to_nothing(spark, scratch):
    # As doubles, these values sum to nearly but not exactly 0.
    folder = write_panel(
        spark, scratch, countries=[("A", "Aa"), ("B", "Bb"), ("C", "Cc")],
        continent_map=[("A", "AR"), ("B", "AR"), ("C", "AR")],
        per_capita=[("A", 2001, "0.10"), ("B", 2001, "0.20"), ("C", 2001, "-0.30"), ("A", 2002, 1), ("B", 2002, 3), ("C", 2002, None),
                    ("A", 2003, 2), ("A", 2003, 2), ("B", 2003, 2)])
    got = {r.year: (r.n_values, r.variation, r.falls) for r in dynamics.continent_convergence(spark, folder).collect()}
    assert got == {2001: (3, None, True), 2002: (2, 0.5, True), 2003: (2, 0.0, True)}
