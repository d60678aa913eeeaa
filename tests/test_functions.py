"""Exact rounding and text formats."""

from __future__ import annotations

from decimal import ROUND_HALF_UP, Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, LongType, StructField, StructType

from panelframe.functions.formatting import money, parse_money, percent
from panelframe.functions.numeric import exact_mean, round_ratio
from panelframe.functions.text import name_key, substring_key

CENTS = st.integers(min_value=-10**15, max_value=10**15)


def _expected(num: Decimal, den: Decimal) -> Decimal | None:
    if den == 0:
        return None
    q = abs(num) / abs(den)
    units = (q * 100).to_integral_value(rounding=ROUND_HALF_UP)
    sign = -1 if (num < 0) != (den < 0) and units != 0 else 1
    return sign * units / Decimal(100)


@settings(max_examples=25, deadline=None)
@given(st.lists(st.tuples(CENTS, CENTS), min_size=1, max_size=40))
def test_round_ratio_matches_exact_decimal_arithmetic(spark, pairs):
    rows = [(Decimal(a) / 100, Decimal(b) / 100) for a, b in pairs]
    schema = StructType([StructField("n", DecimalType(18, 2)), StructField("d", DecimalType(18, 2))])
    df = spark.createDataFrame(rows, schema)
    got = [r[0] for r in df.select(round_ratio(F.col("n"), F.col("d"))).collect()]
    assert got == [_expected(n, d) for n, d in rows]


def test_round_ratio_half_cases_round_away_from_zero(spark):
    schema = StructType([StructField("n", DecimalType(18, 2)), StructField("d", LongType())])
    rows = [(Decimal("0.05"), 2), (Decimal("-0.05"), 2), (Decimal("0.15"), 2), (Decimal("1.00"), 3)]
    df = spark.createDataFrame(rows, schema)
    got = [r[0] for r in df.select(exact_mean(F.col("n"), F.col("d"))).collect()]
    assert got == [Decimal("0.03"), Decimal("-0.03"), Decimal("0.08"), Decimal("0.33")]


def test_money_and_percent_text(spark):
    schema = StructType([StructField("v", DecimalType(38, 2))])
    df = spark.createDataFrame([(Decimal("1432.1"),), (Decimal("100000000"),), (None,),
                                (Decimal("58.3"),), (Decimal("-5"),)], schema)
    rows = df.select(money(F.col("v")), percent(F.col("v"))).collect()
    assert [r[0] for r in rows] == ["$1432.10", "$100000000.00", "$", "$58.30", "$-5.00"]
    assert [r[1] for r in rows] == ["1432.10%", "100000000.00%", "%", "58.30%", "-5.00%"]


def test_parse_money_reads_claims(spark):
    df = spark.createDataFrame([("$28,900.70",), ("$1,234,567.05",)], "t string")
    assert [r[0] for r in df.select(parse_money(F.col("t"))).collect()] == [
        Decimal("28900.70"), Decimal("1234567.05")]


def test_name_keys_ignore_case_and_trailing_spaces(spark):
    df = spark.createDataFrame([("Port Selvane  ",), ("PORT SELVANE",), ("Pört Selvane",)], "n string")
    keys = [r[0] for r in df.select(name_key(F.col("n"))).collect()]
    assert keys == ["port selvane", "port selvane", "pört selvane"]


def test_substring_key_orders_case_insensitively(spark):
    # Descending, "l Sa" comes before "l ab"; binary order would give the reverse.
    df = spark.createDataFrame([("xl ab",), ("xl Sa",)], "n string")
    ordered = df.orderBy(substring_key(F.col("n"), 2, 4).desc()).collect()
    assert [r[0] for r in ordered] == ["xl Sa", "xl ab"]
