"""Running totals and first crossings on hand-worked cases."""

from __future__ import annotations

import random
from decimal import Decimal

import pytest
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from panelframe.functions.text import substring_key
from panelframe.operators.cumulative import first_crossing, running_totals

SCHEMA = "continent_name string, country_code string, country_name string, gdp_per_capita decimal(18,2)"


def _df(spark, rows):
    return spark.createDataFrame(
        [(g, c, n, None if v is None else Decimal(v)) for g, c, n, v in rows], SCHEMA)


def _first(df, length, frame, threshold):
    out = first_crossing(df, ["continent_name"], substring_key(F.col("country_name"), 2, length),
                         "gdp_per_capita", threshold, "country_code", frame)
    return [(r.country_code, r.running_total) for r in out.collect()]


def test_tied_keys_share_a_total_under_range(spark):
    df = _df(spark, [("X", "A", "qsame", 10), ("X", "B", "qsame", 20)])
    assert _first(df, 4, "range", 25) == [("A", Decimal("30.00"))]
    assert _first(df, 4, "rows", 25) == [("B", Decimal("30.00"))]


def test_first_crossing_is_the_earliest_with_negative_values(spark):
    df = _df(spark, [("X", "A", "xz", 30), ("X", "B", "xy", -20), ("X", "C", "xx", 30)])
    assert _first(df, 4, "range", 30) == [("A", Decimal("30.00"))]
    assert _first(df, 4, "rows", 30) == [("A", Decimal("30.00"))]


def test_group_that_never_reaches_gives_no_row(spark):
    df = _df(spark, [("X", "A", "xa", 1), ("X", "B", "xb", 2)])
    assert _first(df, 4, "range", 25) == []


def test_key_length_decides_ties(spark):
    df = _df(spark, [("X", "A", "xabcd", 100), ("X", "B", "xabce", 100)])
    assert _first(df, 4, "rows", 50) == [("B", Decimal("100.00"))]
    assert _first(df, 3, "rows", 50) == [("A", Decimal("100.00"))]


def test_null_value_row_can_be_the_crossing(spark):
    # B's own value is null but it shares its key with C, whose value lifts the total.
    df = _df(spark, [("X", "A", "xz", 50), ("X", "B", "xm", None), ("X", "C", "xm", 30)])
    assert _first(df, 4, "range", 70) == [("B", Decimal("80.00"))]


def test_running_totals_list_leading_nulls(spark):
    df = _df(spark, [("X", "A", "xz", None), ("X", "B", "xy", 5), ("Y", "C", "xa", 7)])
    rows = running_totals(df, ["continent_name"], substring_key(F.col("country_name"), 2, 4),
                          "gdp_per_capita", "country_code", "range").collect()
    got = sorted((r.country_code, r.row_num, r.running_total) for r in rows)
    assert got == [("A", 1, None), ("B", 2, Decimal("5.00")), ("C", 1, Decimal("7.00"))]


@pytest.fixture
def many_slices(spark):
    """Small tables fall into several slices, and slices into several batches."""
    settings = {"spark.sql.adaptive.coalescePartitions.enabled": "false", "spark.sql.execution.arrow.maxRecordsPerBatch": "37"}
    before = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name, value in before.items():
        spark.conf.set(name, value)


def _skewed(spark, seed):
    """Half of all rows share a key and a group; values may be null, negative or very large."""
    rng = random.Random(seed)
    rows = []
    for i in range(2000):
        hot = rng.random() < 0.5
        value = None if rng.random() < 0.2 else rng.choice([rng.randint(-90, 100), 9_999_999_999_999_999, -9_999_999_999_999_998])
        rows.append(("X" if hot else rng.choice(["X", "Y", None]), f"c{i:04d}", "xhot" if hot else rng.choice(["xa", "xm", "xz", None]), value))
    rows += [("Z", f"z{i}", f"x{i}", None if i < 5 else -3) for i in range(9)]
    return _df(spark, rows)


@pytest.mark.parametrize("frame", ["range", "rows"])
def test_a_key_over_many_slices_totals_like_a_plain_window(spark, many_slices, frame):
    df = _skewed(spark, 1)
    key = substring_key(F.col("country_name"), 2, 4)
    got = running_totals(df, ["continent_name"], key, "gdp_per_capita", "country_code", frame)
    rows = W.partitionBy("continent_name").orderBy(key.desc(), "country_code")
    totals = W.partitionBy("continent_name").orderBy(key.desc()) if frame == "range" else rows
    kind = totals.rangeBetween if frame == "range" else totals.rowsBetween
    want = df.select("*", F.row_number().over(rows).alias("row_num"),
                     F.sum("gdp_per_capita").over(kind(W.unboundedPreceding, W.currentRow)).alias("running_total"))
    columns = ["country_code", "row_num", "running_total"]
    assert sorted(map(tuple, got.select(columns).collect())) == sorted(map(tuple, want.select(columns).collect()))
    assert got.select("row_num").count() == 2009


@pytest.mark.parametrize("frame", ["range", "rows"])
@pytest.mark.parametrize("threshold", [-5, 0, 95, 9_999_999_999_999_999])
def test_first_crossing_is_the_first_row_of_the_listed_totals(spark, many_slices, frame, threshold):
    df = _skewed(spark, 2)
    key = substring_key(F.col("country_name"), 2, 4)
    got = first_crossing(df, ["continent_name"], key, "gdp_per_capita", threshold, "country_code", frame)
    want = {}
    for row in sorted(running_totals(df, ["continent_name"], key, "gdp_per_capita", "country_code", frame).collect(),
                      key=lambda row: row.row_num):
        if row.running_total is not None and row.running_total >= threshold:
            want.setdefault(row.continent_name, (row.country_code, row.running_total))
    assert {r.continent_name: (r.country_code, r.running_total) for r in got.collect()} == want
