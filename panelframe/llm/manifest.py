"""Merkle manifests of datasets: one root digest, and a proof for every row.

Each group of rows is a binary hash tree, and the groups' roots are the leaves
of one more tree.  Proofs come from pointer jumping: every node starts with the
step to its parent (its sibling's digest).  Joining the nodes with themselves
puts the steps of the node reached behind a node's own, which doubles the
distance covered, until every leaf reaches the root.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelframe.operators.dimensions import bounded_broadcast
from panelframe.operators.ordering import number_rows

SUBTREE_LEVELS = 10
"""Levels hashed in one call, which takes 2 ** SUBTREE_LEVELS nodes at most."""

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")


def sha256(text: Column) -> Column:
    """The digest of a text's UTF-8 bytes, as lowercase hex."""
    return F.sha2(text.cast("binary"), 256)


def field_digest(*fields: Column) -> Column:
    """The digest of a row's fields.  Each is written with its length in bytes, so that
    text can not pass from one field to the next; null differs from empty text."""
    texts = [field.cast("string") for field in fields]
    return sha256(F.concat(*[F.when(text.isNull(), "-").otherwise(F.concat(F.octet_length(text), F.lit(":"), text))
                             for text in texts]))


def _hash_subtrees(nodes: DataFrame) -> DataFrame:
    """The steps from ``nodes`` upwards, over ``SUBTREE_LEVELS`` levels or to the root.
    The nodes reached have no step (a null sibling) yet."""
    def climb(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("place")
        tree, level, place, leaves = (int(rows[name].iloc[0]) for name in ("tree", "level", "place", "leaves"))
        digests, out = list(rows["digest"]), []
        for level in range(level, level + SUBTREE_LEVELS):
            if leaves <= 1 << level:
                break
            pairs = [digests[i:i + 2] for i in range(0, len(digests), 2)]
            for i, digest in enumerate(digests):
                pair = pairs[i // 2]
                out.append((tree, level, place + i, leaves, digest, i % 2 == 1, pair[1 - i % 2] if len(pair) == 2 else b""))
            digests = [hashlib.sha256("".join(digest.hex() for digest in pair).encode()).digest() for pair in pairs]
            place //= 2
        else:
            level += 1
        out += [(tree, level, place + i, leaves, digest, None, None) for i, digest in enumerate(digests)]
        return pd.DataFrame(out, columns=["tree", "level", "place", "leaves", "digest", "left", "sibling"])

    return nodes.groupBy("tree", F.shiftright("place", SUBTREE_LEVELS)).applyInPandas(
        climb, "tree long, level int, place long, leaves long, digest binary, left boolean, sibling binary")


def _jump(lower: DataFrame, upper: DataFrame, distance: int) -> DataFrame:
    """``lower`` with the steps of the ancestors ``distance`` levels up behind its own."""
    reached = bounded_broadcast(upper.select(
        F.col("tree").alias("_tree"), (F.col("level") - distance).alias("_level"), F.col("place").alias("_place"),
        F.col("steps").alias("_steps")))
    same = ((F.col("tree") == F.col("_tree")) & (F.col("level") == F.col("_level"))
            & (F.shiftright("place", distance) == F.col("_place")))
    steps = F.when(F.col("_steps").isNull(), F.col("steps")).otherwise(F.concat("steps", "_steps"))
    return lower.join(reached, same, "left").withColumn("steps", steps).drop("_tree", "_level", "_place", "_steps")


def _prove(leaves: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Proofs and roots of hash trees.

    ``leaves`` has ``tree``, ``place`` (from 0 in each tree), ``leaves`` (the tree's number)
    and ``digest``; other columns stay.  Returns the leaves with ``steps``, and each tree's root.
    """
    largest = leaves.agg(F.max("leaves")).first()[0] or 0
    top = leaves.select("tree", F.lit(0).alias("level"), "place", "leaves", "digest")
    found, levels = [], 0
    while not found or largest > 1 << levels:
        hashed = _hash_subtrees(top).checkpoint()
        found.append(hashed.filter("sibling IS NOT NULL"))
        top = hashed.filter("sibling IS NULL")
        levels += SUBTREE_LEVELS
    nodes = found[0]
    for more in found[1:]:
        nodes = nodes.unionByName(more)
    step = F.array(F.struct("left", F.col("sibling").alias("digest")))
    nodes = nodes.select("tree", "level", "place", step.alias("steps"))

    first = nodes.filter("level = 0").select("tree", "place", "steps")
    proofs = leaves.join(first, ["tree", "place"], "left").withColumn("level", F.lit(0))
    proofs = proofs.withColumn("steps", F.coalesce("steps", F.array().cast(nodes.schema["steps"].dataType)))
    nodes, distance = nodes.filter("level > 0"), 1
    while largest > 1 << distance:
        reached = nodes.filter(F.col("level") % (2 * distance) == distance)
        proofs = _jump(proofs, reached.filter(F.col("level") == distance), distance)
        nodes = _jump(nodes.filter(F.col("level") % (2 * distance) == 0), reached, distance).checkpoint()
        distance *= 2
    return proofs.drop("level"), top.select("tree", F.col("digest").alias("root"))


def merkle_proofs(rows: DataFrame, group: str, order: Sequence[str], digest: str) -> DataFrame:
    """Every row with its group's ``subroot``, the ``root`` of all and its ``proof``.

    ``digest`` (lowercase hex) is the row's leaf.  Leaves stand in ``order`` within their
    ``group``, nulls first and ties by digest; groups stand in the order of their names, null
    first.  Two neighbours become the digest of both, a last one alone becomes its own
    digest, and so on until one is left.  ``proof`` lists the siblings from the leaf to
    the root: whether one stands on the ``left``, and its ``digest`` (empty where there is none).
    Repeated rows are leaves of their own.  An empty table gives no rows.  Input columns
    named like one of the three results are replaced.
    """
    kept = [name for name in rows.columns if name not in ("subroot", "root", "proof")]
    leaves = rows.select(F.col(group).alias("group"), F.struct(*order).alias("order"),
                         F.unhex(digest).alias("digest"), F.struct(*kept).alias("row"))
    groups = leaves.groupBy("group").agg(F.count(F.lit(1)).alias("leaves"))
    groups = number_rows(groups, [], ["group"]).select(
        F.col("group").alias("_group"), (F.col("row_num") - 1).alias("tree"), "leaves")
    placed = (number_rows(leaves, ["group"], ["order", "digest"])
              .join(bounded_broadcast(groups), F.col("group").eqNullSafe(F.col("_group")))
              .select("tree", (F.col("row_num") - 1).alias("place"), "leaves", "digest", "row"))
    within, subroots = _prove(placed)
    above, root = _prove(subroots.select(
        F.lit(0).cast("long").alias("tree"), F.col("tree").alias("place"),
        F.lit(groups.count()).cast("long").alias("leaves"), F.col("root").alias("digest")))
    overall = root.first()
    above = above.select(F.col("place").alias("tree"), F.col("digest").alias("subroot"), F.col("steps").alias("_above"),
                         F.lit(overall and overall["root"]).cast("binary").alias("root"))
    return within.join(bounded_broadcast(above), "tree").select(
        *[F.col(f"row.`{name}`").alias(name) for name in kept], F.lower(F.hex("subroot")).alias("subroot"),
        F.lower(F.hex("root")).alias("root"), F.concat("steps", "_above").alias("proof"))


def fold_proof(leaf: Column, proof: Column) -> Column:
    """The root that a leaf and its proof lead to."""
    def climb(below: Column, step: Column) -> Column:
        sibling = F.lower(F.hex(step["digest"]))
        return sha256(F.when(step["left"], F.concat(sibling, below)).otherwise(F.concat(below, sibling)))

    return F.aggregate(proof, leaf, climb)


def verify_received(docs: DataFrame) -> DataFrame:
    """Check documents as they were received against the manifest of the originals.

    ``docs`` has the original ``FIELDS`` and ``received``, a struct of the same fields.
    Returns for each document its original ``leaf``, ``subroot``, ``root`` and the digest of
    its proof's siblings, the root that the received fields lead to, and whether that is the root.
    """
    leaves = docs.select("doc_id", "lang", field_digest(*map(F.col, FIELDS)).alias("leaf"),
                         field_digest(*[F.col(f"received.{name}") for name in FIELDS]).alias("received"))
    siblings = F.concat_ws("", F.transform("proof", lambda step: F.lower(F.hex(step["digest"]))))
    return merkle_proofs(leaves, "lang", ["doc_id"], "leaf").select(
        "doc_id", "leaf", "subroot", "root", sha256(siblings).alias("proof_sha256"),
        fold_proof(F.col("received"), F.col("proof")).alias("folded_root"),
    ).withColumn("verified", F.col("folded_root") == F.col("root"))
