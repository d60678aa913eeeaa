"""Stored totals follow deliveries, and estimates learn from earlier years; values are made up."""

from __future__ import annotations

import math
from decimal import Decimal

import pytest

from panelframe import schemas
from panelframe.plans import estimates, revisions
from panelframe.streaming.versions import version_path


def fact(spark, *rows):
    return spark.createDataFrame([(c, y, None if v is None else Decimal(v)) for c, y, v in rows], schemas.PER_CAPITA)


def test_totals_follow_added_restated_and_withdrawn_rows(spark, scratch):
    entities = spark.createDataFrame([("A", "X"), ("B", "X"), ("C", "Y")], "country_code string, continent_name string")
    first = fact(spark, ("A", 2001, 1), ("A", 2001, 1), ("B", 2001, None), ("A", 2002, 4), ("C", 2001, 5), ("Z", 2001, 9))
    second = fact(spark, ("A", 2001, 3), ("B", 2001, 0), ("A", 2002, 4), ("C", 2002, None), ("C", 2002, None))
    d, root = Decimal, f"{scratch}/totals"
    assert sorted(map(tuple, revisions.apply_delivery(spark, first, entities, root).collect())) == [
        ("X", 2001, 0, 1, None, d(1), 2), ("X", 2002, 0, 1, None, d(4), 1), ("Y", 2001, 0, 1, None, d(5), 1)]
    assert sorted(map(tuple, revisions.apply_delivery(spark, second, entities, root).collect())) == [
        ("X", 2001, 1, 2, d(1), d(3), 2), ("X", 2002, 1, 1, d(4), d(4), 0),
        ("Y", 2001, 1, 0, d(5), None, 1), ("Y", 2002, 0, 0, None, None, 1)]
    changes = spark.read.parquet(f"{version_path(root, 1)}/changes").collect()
    assert {tuple(r) for r in changes} == {
        ("A", 2001, "restated", d(1), d(3)), ("B", 2001, "restated", None, d(0)), ("C", 2001, "withdrawn", d(5), None),
        ("C", 2002, "added", None, None), ("Z", 2001, "withdrawn", d(9), None)}
    again = revisions.apply_delivery(spark, second, entities, root).collect()
    assert sorted(map(tuple, again)) == [("X", 2001, 2, 2, d(3), d(3), 0), ("X", 2002, 1, 1, d(4), d(4), 0),
                                         ("Y", 2002, 0, 0, None, None, 0)]


def test_the_latest_value_grows_by_the_median(spark):
    rows = [("A", 2009, 100), ("A", 2010, 110), ("A", 2011, 121), ("A", 2012, 5), ("B", 2008, 50), ("B", 2010, 0),
            ("C", 2011, None), ("C", 2012, 7), ("D", 2011, 10), ("D", 2011, 10), ("D", 2012, None)]
    got = {r.country_code: r for r in estimates.estimate_values(fact(spark, *rows), 2012).collect()}
    assert set(got) == {"A", "B", "D"}
    for code, value in (("A", 121 * 1.1), ("B", 50 * 1.1 ** 4), ("D", 11)):
        assert got[code].estimate == pytest.approx(value, rel=1e-3)
    assert (got["A"].actual, got["B"].actual, got["D"].actual) == (Decimal(5), None, None)
    error = estimates.estimation_error(spark.createDataFrame(list(got.values()))).first()
    assert error.n_values == 1 and error.carried_error == pytest.approx(math.log(121 / 5))


def test_without_growth_the_latest_value_stays(spark):
    row = estimates.estimate_values(fact(spark, ("A", 2003, 8)), 2012).first()
    assert (row.carried, row.estimate) == (8.0, 8.0)


def test_deliveries_are_compared_without_grouping_before_the_shuffle(spark):
    rows = fact(spark, ("A", 2001, 1))
    plan = revisions.delivery_changes(rows, rows)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1 and "Aggregate" not in plan[plan.index("Exchange"):]
