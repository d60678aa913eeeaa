"""Reports on dated memberships and on all levels, on hand-worked panels with made-up values."""

from __future__ import annotations

from decimal import Decimal

from panelframe.plans import levels, memberships

from tests.panels import write_panel

DATED = "country_code string, continent_code string, valid_from int, source string"


def test_every_status_of_the_map_audit(spark, scratch):
    write_panel(spark, scratch, countries=[], per_capita=[], continent_map=[
        ("A", "AR"), ("A", "AR"), ("B", "AR"), ("B", "BO"), ("C", "AR"), ("D", "AR"), (None, "AR"), ("F", "CE")])
    spark.createDataFrame([
        ("A", "AR", 1990, "x"), ("A", "AR", 1990, "y"), ("B", "BO", 2012, None), ("B", "AR", 2013, "x"), ("C", "CE", 2000, "x"),
        ("C", "AR", 1999, "x"), ("E", "NA", 2001, "x"), ("E", "VE", 2001, "x"), ("F", "CE", 2013, "x"), (None, "AR", 1990, "x")],
        DATED).write.parquet(f"{scratch}/dated_map.parquet")
    assert sorted(map(tuple, memberships.audit_clean_map(spark, scratch).collect())) == [
        ("A", "AR", "AR", "match"), ("B", "AR", "BO", "wrong_pick"), ("C", "AR", "CE", "conflict"),
        ("D", "AR", None, "clean_only"), ("E", None, "NA", "dated_only"), ("F", "CE", None, "clean_only")]


def test_yearly_change_splits_into_its_parts(spark, scratch):
    write_panel(spark, scratch, countries=[(c, c) for c in "ABCD"], continent_map=[], per_capita=[
        ("A", 2001, 10), ("A", 2002, 7), ("A", 2002, 7),    # stays and shrinks
        ("B", 2001, 5), ("B", 2002, 6), ("B", 2003, 8),     # moves in 2002
        ("C", 2001, None), ("C", 2002, 4), ("C", 2003, 0),  # starts in 2002
        ("D", 2001, 3), ("D", 2003, 2),                     # stops, then starts again
        ("X", 2001, 99), ("X", 2002, 1)])                   # not a country
    spark.createDataFrame([("A", "AR", 1990, "x"), ("B", "AR", 1990, "x"), ("B", "BO", 2002, "x"), ("C", "AR", 1990, "x"),
                           ("D", "AR", 1990, "x"), ("X", "AR", 1990, "x")], DATED).write.parquet(f"{scratch}/dated_map.parquet")
    rows = {(r[0], r[1]): tuple(map(int, r[2:])) for r in memberships.continent_change_breakdown(spark, scratch).collect()}
    assert rows == {("Arvelian Coast", 2002): (-3, 0, -5, 4, -3, -7), ("Boreth Plains", 2002): (0, 6, 0, 0, 0, 6),
                    ("Arvelian Coast", 2003): (-4, 0, 0, 2, -7, -9), ("Boreth Plains", 2003): (2, 0, 0, 0, 0, 2)}


def test_subtotals_count_a_country_once_and_stay_apart_from_the_unmapped(spark, scratch):
    write_panel(spark, scratch, countries=[(c, c) for c in "ABC"], continent_map=[("A", "AR"), ("B", "AR"), ("X", "AR")],
                per_capita=[("A", 2001, 1), ("A", 2001, 1), ("A", 2002, 2), ("B", 2002, "2.01"), ("C", 2001, None), ("X", 2001, 50)])
    rows = {tuple(r[:3]): tuple(r[3:]) for r in levels.panel_totals_all_levels(spark, scratch).collect()}
    d, coast = Decimal, "Arvelian Coast"
    assert rows == {
        ("continent_year", coast, 2001): (1, 1, d("1.00"), d("1.00")),
        ("continent_year", coast, 2002): (2, 2, d("4.01"), d("2.01")),
        ("continent_year", None, 2001): (1, 0, None, None),
        ("continent", coast, None): (2, 3, d("5.01"), d("1.67")),
        ("continent", None, None): (1, 0, None, None),
        ("year", None, 2001): (2, 1, d("1.00"), d("1.00")),
        ("year", None, 2002): (2, 2, d("4.01"), d("2.01")),
        ("all", None, None): (3, 3, d("5.01"), d("1.67"))}


def test_an_empty_panel_has_no_levels(spark, scratch):
    write_panel(spark, scratch, countries=[], continent_map=[], per_capita=[])
    assert levels.panel_totals_all_levels(spark, scratch).count() == 0
