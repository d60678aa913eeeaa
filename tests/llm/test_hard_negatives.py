"""Hard negatives against all scores, on small made-up vectors."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from panelframe.llm import hard_negatives

SCHEMA = "vec_id long, label long, vector array<double>, rank int"  # "rank" clashes with a result column


def expected(rows) -> list[tuple]:
    usable = [row for row in rows if None not in row[:3]]
    out = []
    for anchor in sorted({row[0] for row in usable if row[0] % 5 == 0}):
        _, label, vector = min((row[:3] for row in usable if row[0] == anchor), key=lambda row: row[1:])
        scored = sorted((-int(np.dot(vector, row[2])), row[0], row[1]) for row in usable if row[0] != anchor)
        for score, positive, _ in [row for row in scored if row[2] == label][:5]:
            found = [row for row in scored if row[2] != label and 50 * -score <= 100 * -row[0] <= 95 * -score][:3]
            out += [(anchor, positive, i, row[1], -score, -row[0]) for i, row in enumerate(found, 1)]
    return sorted(out)


@pytest.mark.parametrize("asking", [8192, 20])
def test_negatives_equal_those_of_all_scores(spark, monkeypatch, asking):
    monkeypatch.setattr(hard_negatives, "ASKING", asking)
    monkeypatch.setattr(hard_negatives, "STRIDE", 16)
    monkeypatch.setattr(hard_negatives, "SAMPLE", 100)
    rng = np.random.default_rng(3)
    middles = rng.normal(size=(6, 8))
    rows = []
    for i in range(400):
        # Close groups of vectors of different lengths, one label for a third of them, many ties.
        vector = np.round(4 * (middles[i % 6] + 0.4 * rng.normal(size=8)) * (1 + i % 3))
        rows.append((i, 0 if i % 3 == 0 else int(rng.integers(1, 5)), vector.tolist(), 1))
    rows += [rows[7], rows[10], (1000, 1, [0.0] * 8, 1), (1005, None, [1.0] * 8, 1), (1010, 2, None, 1), (None, 2, [9.0] * 8, 1),
             (1015, 99, [5.0] * 8, 1)]
    table = spark.createDataFrame(rows, SCHEMA).repartition(5)
    got = hard_negatives.hard_negatives(table, F.col("vec_id") % 5 == 0).collect()
    assert sorted(map(tuple, got)) == expected(rows)
    assert len(got) > 500


def test_tables_without_anchors_have_no_negatives(spark):
    table = spark.createDataFrame([(1, 1, [1.0], 1), (2, 2, [1.0], 1)], SCHEMA)
    assert hard_negatives.hard_negatives(table, F.col("vec_id") == 5).collect() == []
    assert hard_negatives.hard_negatives(table.limit(0), F.col("vec_id") == 5).collect() == []
