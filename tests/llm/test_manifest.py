"""Merkle manifests against a tree folded in plain Python, on made-up rows."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from panelframe.llm import manifest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, root string"  # "root" clashes with a result


def digest(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(row) -> str:
    fields = [row.doc_id, row.source, row.lang, row.n_chars, row.text]
    return digest(*["-" if field is None else f"{len(str(field).encode())}:{field}" for field in fields])


def folded(leaves: list[str]) -> tuple[str, list[list[str]]]:
    """The root, and the siblings of each leaf from the bottom up."""
    siblings, under = [[] for _ in leaves], [[i] for i in range(len(leaves))]
    while len(leaves) > 1:
        pairs = [(leaves[i:i + 2], under[i:i + 2]) for i in range(0, len(leaves), 2)]
        for pair, below in pairs:
            for i, members in enumerate(below):
                for member in members:
                    siblings[member].append("".join(pair[:i] + pair[i + 1:]))
        leaves, under = [digest(*pair) for pair, _ in pairs], [sum(below, []) for _, below in pairs]
    return leaves[0], siblings


def expected(rows) -> dict:
    groups = {}
    for row in sorted(rows, key=lambda r: (r.doc_id is not None, r.doc_id or 0, leaf(r))):
        groups.setdefault(row.lang, []).append(row)
    names = sorted(groups, key=lambda name: (name is not None, (name or "").encode()))
    trees = [folded([leaf(row) for row in groups[name]]) for name in names]
    root, above = folded([subroot for subroot, _ in trees])
    return {(row.doc_id, leaf(row)): (subroot, root, digest(*siblings, *upper))
            for name, (subroot, proofs), upper in zip(names, trees, above) for row, siblings in zip(groups[name], proofs)}


@pytest.mark.parametrize("levels", [2, 10])
def test_proofs_equal_those_of_a_plain_tree(spark, monkeypatch, levels):
    monkeypatch.setattr(manifest, "SUBTREE_LEVELS", levels)
    rows = [(i, f"text {i}" * (i % 3), ("en", "fr", "é", None)[0 if i % 4 else i // 4 % 4], "web", i, "x") for i in range(150)]
    rows += [(7, "text 7", "en", "web", 7, "x"), (7, "another", "en", None, None, "x"), (None, None, "en", None, None, None),
             (900, "alone", "zz", "web", 5, "x"), (901, "🙂" * 50_000, None, None, 1, "x")]
    docs = spark.createDataFrame(rows, SCHEMA)
    received = docs.withColumn("received", F.struct(
        "doc_id", "source", "lang", F.when(F.col("doc_id") % 7 == 0, 0).otherwise(F.col("n_chars")).alias("n_chars"), "text"))
    got = manifest.verify_received(received).collect()
    assert len(got) == len(rows)
    assert {(r.doc_id, r.leaf): (r.subroot, r.root, r.proof_sha256) for r in got} == expected(docs.collect())
    assert {r.doc_id for r in got if not r.verified} == {i for i in range(1, 150) if i % 7 == 0}
    assert all((r.folded_root == r.root) == r.verified for r in got)


def test_small_manifests(spark):
    one = spark.createDataFrame([("a", None, "ab" * 32)], "lang string, root string, leaf string")
    row, = manifest.merkle_proofs(one, "lang", ["leaf"], "leaf").collect()
    assert (row.leaf, row.subroot, row.root, row.proof) == ("ab" * 32, "ab" * 32, "ab" * 32, [])
    assert manifest.merkle_proofs(one.limit(0), "lang", ["leaf"], "leaf").collect() == []
