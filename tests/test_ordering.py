"""Distributed numbering and rank bands agree with plain windows."""

from __future__ import annotations

import random
from decimal import Decimal

from pyspark.sql import Window as W
from pyspark.sql import functions as F

from panelframe.operators.ordering import first_reaching, number_rows, rank_band


def _rows(n=3000, seed=7):
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        # One hot group holds most rows; values repeat so ties are common.
        group = "hot" if rng.random() < 0.6 else rng.choice(["g1", "g2", "g3", None])
        value = None if rng.random() < 0.1 else Decimal(rng.randint(-50, 500)) / 4
        rows.append((group, f"k{rng.randint(0, 200):03d}", f"c{i:05d}", value))
    return rows


def test_number_rows_matches_window(spark):
    df = spark.createDataFrame(_rows(), "g string, k string, code string, v decimal(18,2)")
    df = df.repartition(7)
    order = [F.col("k").desc(), F.col("code").asc()]
    mine = number_rows(df, ["g"], order, value="v")
    w = W.partitionBy("g").orderBy(*order)
    ref = (df.withColumn("rn", F.row_number().over(w))
           .withColumn("rs", F.sum("v").over(w.rowsBetween(W.unboundedPreceding, W.currentRow))))
    got = {(r.code): (r.row_num, r.running_total) for r in mine.collect()}
    want = {(r.code): (r.rn, r.rs) for r in ref.collect()}
    assert got == want


def test_number_rows_without_values_matches_window(spark):
    df = spark.createDataFrame(_rows(), "g string, k string, code string, v decimal(18,2)")
    df = df.repartition(7)
    order = [F.col("k").desc(), F.col("code").asc()]
    mine = number_rows(df, ["g"], order)
    ref = df.withColumn("rn", F.row_number().over(W.partitionBy("g").orderBy(*order)))
    assert "running_total" not in mine.columns
    got = {r.code: r.row_num for r in mine.collect()}
    want = {r.code: r.rn for r in ref.collect()}
    assert got == want


def test_number_rows_without_groups_numbers_everything(spark):
    df = spark.createDataFrame([(f"c{i:03d}",) for i in range(500)], "code string").repartition(5)
    got = sorted((r.code, r.row_num) for r in number_rows(df, [], ["code"]).collect())
    assert got == [(f"c{i:03d}", i + 1) for i in range(500)]


def test_rank_band_deep_global_matches_window(spark):
    df = spark.createDataFrame([(f"c{i:04d}", i % 97) for i in range(3000)], "code string, v int")
    order = [F.col("v").desc(), F.col("code").asc()]
    band = rank_band(df, order, 1001, 1010)
    ref = (df.withColumn("rank_num", F.row_number().over(W.orderBy(*order)))
           .filter(F.col("rank_num").between(1001, 1010)))
    assert sorted(map(tuple, band.select("rank_num", "code").collect())) == \
        sorted(map(tuple, ref.select("rank_num", "code").collect()))


def test_rank_band_deep_per_group_matches_window(spark):
    df = spark.createDataFrame([(i % 2, f"c{i:04d}", i % 89) for i in range(4000)],
                               "g int, code string, v int")
    order = [F.col("v").desc(), F.col("code").asc()]
    band = rank_band(df, order, 1001, 1005, partition_by=["g"])
    ref = (df.withColumn("rank_num", F.row_number().over(W.partitionBy("g").orderBy(*order)))
           .filter(F.col("rank_num").between(1001, 1005)))
    assert sorted(map(tuple, band.select("g", "rank_num", "code").collect())) == \
        sorted(map(tuple, ref.select("g", "rank_num", "code").collect()))


def test_first_reaching_takes_lowest_row_number(spark):
    df = spark.createDataFrame([("a", 1, 5), ("a", 2, 30), ("a", 3, 40), ("b", 1, 1)],
                               "g string, row_num int, running_total int")
    got = [tuple(r) for r in first_reaching(df, ["g"], "row_num", "running_total", 30).collect()]
    assert got == [("a", 2, 30)]
