"""Compare a Spark result with a DuckDB query over the same Parquet tables."""

from __future__ import annotations

import math
from collections import Counter
from decimal import Decimal

import duckdb

PANEL_TABLES = ["continents", "countries", "continent_map", "per_capita", "claimed_leaders", "claimed_year_leaders", "dated_map"]


def duckdb_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for name in PANEL_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{data_dir}/{name}.parquet')")
    rel = con.sql(sql)
    return list(rel.columns), rel.fetchall()


def _norm(value):
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return round(value, 6)
    if isinstance(value, Decimal):
        return value.normalize() if value != 0 else Decimal(0)
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    return value


def normalise(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in row) for row in rows)


def assert_same_rows(df, data_dir: str, sql: str, ordered: bool = False) -> None:
    """The DataFrame has the SQL result's columns and the same rows (as a multiset)."""
    columns, expected = duckdb_rows(data_dir, sql)
    assert df.columns == columns
    actual = [tuple(r) for r in df.collect()]
    if ordered:
        assert [tuple(_norm(v) for v in r) for r in actual] == \
            [tuple(_norm(v) for v in r) for r in expected]
        return
    got, want = normalise(actual), normalise(expected)
    missing = want - got
    extra = got - want
    assert not missing and not extra, (
        f"{len(missing)} expected rows missing, {len(extra)} unexpected; "
        f"missing e.g. {list(missing)[:3]}, unexpected e.g. {list(extra)[:3]}")
