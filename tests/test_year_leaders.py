"""Claims about yearly leaders on a hand-worked panel; names and values are made up."""

from __future__ import annotations

from decimal import Decimal

import pytest

from panelframe import schemas
from panelframe.operators import ranking
from panelframe.plans import leaders

ROWS = "year int, continent_name string, country_code string, gdp_per_capita decimal(18,2)"


@pytest.mark.parametrize("bounded", [True, False])
def test_every_status(spark, monkeypatch, bounded):
    monkeypatch.setattr(ranking, "is_bounded", lambda df: bounded)
    values = [(2011, "X", "A", 5), (2011, "X", "B", 9), (2011, "X", "C", 9), (2011, "X", "D", 7), (2011, "X", "E", None),
              (2012, "X", "A", -1), (2011, "Y", "F", 3), (2012, "Y", "F", 0), (2012, "Z", "G", None)]
    rows = spark.createDataFrame([(y, g, c, None if v is None else Decimal(v)) for y, g, c, v in values], ROWS)
    claims = spark.createDataFrame([
        (2011, "X", "B", "b", "$9.00"), (2011, "X", "B", "again", "$9.00"), (2011, "X", "B", "b", "nine"),
        (2011, "X", "C", "c", "9"), (2011, "X", "A", "a", "$1,234.50"), (2011, "X", "E", "e", "$1"),
        (2011, "Y", "F", "f", "$3.10"), (2012, "Z", "G", "g", "$1"), (2011, "x", "B", "b", "$9.00")],
        schemas.CLAIMED_YEAR_LEADERS)
    got = {(r.year, r.continent_name, r.claimed_code, r.claimed_value): (r.actual_code, r.claimed_true_rank, r.claimed_true_value, r.status)
           for r in leaders.reconcile_years(rows, claims).collect()}
    nine = Decimal("9.00")
    assert got == {
        (2011, "X", "B", nine): ("B", 1, nine, "match"),
        (2011, "X", "B", None): ("B", 1, nine, "wrong_value"),
        (2011, "X", "C", nine): ("B", 2, nine, "wrong_entity"),
        (2011, "X", "A", Decimal("1234.50")): ("B", 4, Decimal("5.00"), "wrong_entity"),
        (2011, "X", "E", Decimal("1.00")): ("B", None, None, "wrong_entity"),
        (2011, "Y", "F", Decimal("3.10")): ("F", 1, Decimal("3.00"), "wrong_value"),
        (2012, "Z", "G", Decimal("1.00")): (None, None, None, "unknown_group"),
        (2011, "x", "B", nine): (None, None, None, "unknown_group"),
        (2012, "X", None, None): ("A", None, None, "missing_claim"),
        (2012, "Y", None, None): ("F", None, None, "missing_claim"),
    }


def test_the_rows_of_all_years_are_computed_once(spark):
    rows = spark.range(3).selectExpr("2001 AS year", "'X' AS continent_name", "concat('C', id) AS country_code",
                                     "cast(least(id, 1) AS decimal(18,2)) AS gdp_per_capita")
    audited = leaders.reconcile_years(rows, spark.createDataFrame([], schemas.CLAIMED_YEAR_LEADERS))
    assert "Range" not in audited._jdf.queryExecution().executedPlan().toString()
    assert [(r.actual_code, r.actual_value, r.status) for r in audited.collect()] == [("C1", 1, "missing_claim")]
