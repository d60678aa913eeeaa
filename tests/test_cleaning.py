"""Bridge audit and cleanup on small hand-built tables."""

from __future__ import annotations

from collections import Counter

from panelframe.operators.cleaning import (conflicting_keys, duplicate_keys,
                                           keep_lowest, removed_rows, with_row_id)
from panelframe.schemas import CONTINENT_MAP


def _map(spark, rows):
    return spark.createDataFrame(rows, CONTINENT_MAP)


def test_duplicate_keys_lists_null_label_first(spark):
    df = _map(spark, [(k, "AR") for k in ["A", "A", "Z", "Z", "B", None, None]])
    assert [r[0] for r in duplicate_keys(df).collect()] == ["FOO", "A", "Z"]


def test_single_null_key_is_not_listed(spark):
    df = _map(spark, [(k, "AR") for k in ["A", "A", "Z", "Z", "B", None]])
    assert [r[0] for r in duplicate_keys(df).collect()] == ["A", "Z"]


def test_real_label_merges_with_nulls(spark):
    df = _map(spark, [("FOO", "AR"), (None, "BO")])
    assert [r[0] for r in duplicate_keys(df).collect()] == ["FOO"]


def test_keep_lowest_keeps_first_continent_once(spark):
    df = _map(spark, [("A", "EU"), ("A", "AF"), ("A", "AF"), (None, "AS")])
    assert [tuple(r) for r in keep_lowest(df).collect()] == [("A", "AF")]


def test_keep_lowest_is_idempotent_and_leaves_no_duplicates(spark):
    df = _map(spark, [("A", "EU"), ("A", "AF"), ("B", "NA"), ("B", "NA"), (None, "AS"),
                      ("", "OR")])
    once = keep_lowest(df)
    twice = keep_lowest(once)
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, twice.collect()))
    assert duplicate_keys(once).count() == 0
    assert ("", "OR") in [tuple(r) for r in once.collect()]


def test_removed_rows_is_raw_minus_kept(spark):
    raw = [("A", "EU"), ("A", "AF"), ("A", "AF"), (None, "AS"), (None, "AS"), ("B", "KA")]
    removed = Counter(map(tuple, removed_rows(_map(spark, raw)).collect()))
    assert removed == Counter([("A", "EU"), ("A", "AF"), (None, "AS"), (None, "AS")])


def test_row_ids_are_unique_for_copies(spark):
    df = _map(spark, [("A", "AR")] * 5 + [(None, "BO")])
    ids = [r.row_id for r in with_row_id(df).collect()]
    assert len(ids) == 6 and len(set(ids)) == 6 and None not in ids


def test_conflicting_keys_lists_sorted_groups(spark):
    df = _map(spark, [("A", "EU"), ("A", "AF"), ("A", "EU"), ("B", "NA"), ("B", "NA"),
                      (None, "AS"), (None, "OR")])
    rows = [tuple(r) for r in conflicting_keys(df).collect()]
    assert rows == [("A", ["AF", "EU"], "AF")]


def test_keep_lowest_keeps_the_other_columns_of_the_row_that_stays(spark):
    df = spark.createDataFrame([("A", "EU", 1), ("A", "AF", 2), ("B", None, 3), ("B", "NA", 4), (None, "AS", 5)],
                               "country_code string, continent_code string, line int")
    assert sorted(map(tuple, keep_lowest(df).collect())) == [("A", "AF", 2), ("B", "NA", 4)]
