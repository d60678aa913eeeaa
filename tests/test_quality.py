"""Validation of facts without rows or without keys, and session defaults."""

from __future__ import annotations

from decimal import Decimal

from panelframe import schemas
from panelframe.operators.quality import classify_rows
from panelframe.plans.quality import validate_fact
from panelframe.session import build_session


def test_an_empty_fact_is_valid(spark, scratch):
    good, bad, counts = validate_fact(spark.createDataFrame([], schemas.PER_CAPITA), f"{scratch}/out")
    assert (good.count(), bad.count(), counts) == (0, 0, {"good_rows": 0, "bad_rows": 0})


def test_rows_without_a_code_are_bad_for_that_reason_alone(spark):
    fact = spark.range(50).selectExpr("CAST(NULL AS string) AS country_code", "2005 AS year",
                                      "CAST(id AS decimal(12,2)) AS gdp_per_capita")
    assert {r.reason for r in classify_rows(fact).collect()} == {"null_code"}


def test_the_session_keeps_settings_that_are_not_asked_for(spark):
    before = spark.conf.get("spark.sql.shuffle.partitions"), spark.sparkContext.master
    session = build_session()
    assert (session.conf.get("spark.sql.shuffle.partitions"), session.sparkContext.master) == before


def test_rows_are_classified_after_one_shuffle(spark):
    rows = [("A", 2001, 1), ("A", 2001, 1), ("A", 2001, None), ("B", 2001, None), ("B", 2001, None), ("B", None, 2)]
    fact = spark.createDataFrame([(c, y, None if v is None else Decimal(v)) for c, y, v in rows], schemas.PER_CAPITA)
    classified = classify_rows(fact)
    assert classified._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1
    assert {tuple(r) for r in classified.collect()} == {
        ("A", 2001, Decimal(1), 2, "conflicting_value"), ("A", 2001, None, 1, "conflicting_value"),
        ("B", 2001, None, 2, None), ("B", None, Decimal(2), 1, "null_year")}
