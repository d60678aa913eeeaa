"""Hard negatives for contrastive training, from lists that similar anchors share.

Anchors are clustered by direction.  The angle between a row and a cluster's
centre, less the cluster's widest angle, bounds the row's score with every
member from above.  So rows are sorted by that bound once for each cluster, and
each member walks down the list until no later row can be among its best.

The rows lie in blocks, each of which sorts its own part of the lists, and
what members find in each block is merged.  Bounds on a sample of the rows
tell each member beforehand how good a row must at least be.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from panelframe.llm.common import share
from panelframe.llm.vector_search import _matrix, _scores, whole_components

CENTRES = 256
"""Clusters at most; more would only tighten the bounds.  Their centres reach every task."""

SAMPLE = 2048
"""Rows, about, that give members their first lower bounds."""

BLOCKS = 16
BLOCK = 32_768
ASKING = 8192
"""Blocks at least, rows in each about, and searches that one task runs about."""

STRIDE = 512
"""Rows of a list that members look at before they check whether to go on."""

MARGIN = 1e-6
"""Added to angles, which are not exact."""

SEARCH = "anchor_id long, place int, positive_id long, positive_score long"


class Found:
    """The best ``k`` rows of each search so far: higher scores first, then smaller ids."""

    def __init__(self, low: np.ndarray, k: int):
        self.k, self.least = k, low.copy()
        self.ask, self.score, self.vec_id = np.zeros(0, int), np.zeros(0), np.zeros(0, int)

    def add(self, ask: np.ndarray, score: np.ndarray, vec_id: np.ndarray) -> None:
        ask, score, vec_id = (np.concatenate(pair) for pair in
                              ((self.ask, ask), (self.score, score), (self.vec_id, vec_id)))
        order = np.lexsort((vec_id, -score, ask))
        ask = ask[order]
        place = np.arange(len(ask)) - np.searchsorted(ask, ask)
        kept = order[place < self.k]
        last = order[place == self.k - 1]
        self.ask, self.score, self.vec_id = ask[place < self.k], score[kept], vec_id[kept]
        self.least[ask[place == self.k - 1]] = score[last]


def _angles(vectors: np.ndarray, centres: np.ndarray) -> np.ndarray:
    length = np.linalg.norm(vectors, axis=1)[:, None]
    return np.arccos(np.clip(vectors @ centres.T / np.where(length > 0, length, 1), -1, 1))


def _walk(asks: pd.DataFrame, rows: pd.DataFrame, bound: np.ndarray, same_label: bool, k: int, width: int) -> Found:
    """What the members of one cluster find in the ``rows``, whose ``bound`` limits score over length."""
    order = np.argsort(-bound, kind="stable")
    bound, labels, ids = bound[order], rows["label"].to_numpy()[order], rows["vec_id"].to_numpy()[order]
    vectors, queries = _matrix(rows["vector"], width)[order], _matrix(asks["vector"], width)
    length, high = np.linalg.norm(queries, axis=1), asks["high"].to_numpy()
    asked_label, own = asks["label"].to_numpy(), asks["anchor_id"].to_numpy()
    found, going = Found(asks["low"].to_numpy(), k), np.arange(len(asks))
    for start in range(0, len(ids), STRIDE):
        going = going[length[going] * bound[start] * (1 + MARGIN) + MARGIN >= found.least[going]]
        if not len(going):
            break
        part = slice(start, start + STRIDE)
        scores = _scores(queries[going], vectors[part])
        fits = ((asked_label[going, None] == labels[part]) == same_label) & (own[going, None] != ids[part])
        at, row = np.nonzero(fits & (scores >= found.least[going, None]) & (scores <= high[going, None]))
        found.add(going[at], scores[at, row].astype(float), ids[part][row])
    return found


class Clusters:
    """Directions of searches: the centres, and how far the members of each lie apart."""

    def __init__(self, centres: np.ndarray):
        self.centres, self.widest = centres, np.zeros(len(centres))

    def nearest(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each vector's cluster and its angle to the centre."""
        angles = _angles(vectors, self.centres)
        return angles.argmin(1), angles.min(1)

    def bounds(self, vectors: np.ndarray) -> np.ndarray:
        """The highest score of each vector with a member of each cluster, over the member's length."""
        away = np.maximum(_angles(vectors, self.centres) - self.widest - MARGIN, 0)
        return np.linalg.norm(vectors, axis=1)[:, None] * np.cos(away)


def best_between(rows: DataFrame, searches: DataFrame, same_label: bool, k: int) -> DataFrame:
    """For each search, the first ``k`` rows that score from ``low`` to ``high`` with it.

    ``rows`` has ``vec_id``, ``label`` and ``vector`` (whole numbers).  ``searches`` has the
    columns of ``SEARCH``, which name it, and the anchor's ``label`` and ``vector``.  It looks
    among the rows of its own label, or of all others, but never finds rows with the
    anchor's id.  Returns ``SEARCH``, ``rank`` (from 1), ``vec_id`` and ``score``.
    """
    searches = searches.checkpoint()
    asked = searches.count()
    size = rows.agg(F.count(F.lit(1)).alias("rows"), F.max(F.size("vector")).alias("width")).first()
    width = max(size["width"] or 1, 1)
    first = (searches.filter("place = 1").orderBy(share("anchor_id", seed=1), "anchor_id")
             .limit(min(CENTRES, 1 + int(asked ** 0.5))).select("vector").collect())
    centres = _matrix(pd.Series([row["vector"] for row in first] or [[0.0]]), width)
    clusters = Clusters(np.unique(centres / np.maximum(np.linalg.norm(centres, axis=1), 1)[:, None], axis=0))
    sample = rows.filter(share("vec_id", seed=2) < SAMPLE / max(size["rows"], 1)).toPandas()

    def join_cluster(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bound = np.linalg.norm(_matrix(sample["vector"], width), axis=1)
        for batch in batches:
            found = batch.to_pandas()
            vectors = _matrix(found["vector"], width)
            found["low"] = _walk(found, sample, bound, same_label, k, width).least
            found["cluster"], found["angle"] = clusters.nearest(vectors)
            found["need"] = found["low"] / np.maximum(np.linalg.norm(vectors, axis=1), 1)
            yield pa.RecordBatch.from_pandas(found, preserve_index=False)

    members = searches.mapInArrow(
        join_cluster, f"{SEARCH}, label long, vector array<double>, low double, high double, "
                      "cluster long, angle double, need double").checkpoint()
    # Small clusters share a task; large ones are split among several.
    tasks, searched = {}, 0
    need = np.full(len(clusters.centres), np.inf)
    for row in members.groupBy("cluster").agg(F.max("angle").alias("angle"), F.min("need").alias("need"),
                                              F.count(F.lit(1)).alias("members")).orderBy("cluster").collect():
        clusters.widest[row["cluster"]], need[row["cluster"]] = row["angle"], row["need"]
        tasks[row["cluster"]] = range(searched // ASKING, (searched + row["members"] - 1) // ASKING + 1)
        searched += row["members"]

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            useful = clusters.bounds(_matrix(batch["vector"], width)) * (1 + MARGIN) + MARGIN >= need
            for task in range(-(-searched // ASKING)):
                here = [cluster for cluster, among in tasks.items() if task in among]
                sent = batch.filter(pa.array(useful[:, here].any(1)))
                yield sent.append_column("task", pa.array(np.full(len(sent), task), pa.int32()))

    blocks = max(BLOCKS, -(-size["rows"] // BLOCK))
    data = rows.select("vec_id", "label", "vector").mapInArrow(
        send, "vec_id long, label long, vector array<double>, task int"
    ).withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int"))
    home = F.array(*[F.array(*map(F.lit, tasks.get(cluster, [0]))) for cluster in range(len(need))])[F.col("cluster").cast("int")]
    members = members.withColumn("task", home[F.pmod(F.xxhash64("anchor_id", "place"), F.size(home)).cast("int")])
    members = members.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    named = [part.split()[0] for part in SEARCH.split(", ")]

    def solve(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        results = [pd.DataFrame(columns=[*named, "vec_id", "score"])]
        if len(left) and len(right):
            bounds = clusters.bounds(_matrix(right["vector"], width))
            for cluster, asks in left.groupby("cluster"):
                found = _walk(asks, right, bounds[:, cluster], same_label, k, width)
                results.append(asks[named].iloc[found.ask].assign(vec_id=found.vec_id, score=found.score.astype(np.int64)))
        return pd.concat(results[-1:] if len(results) == 1 else results[1:])

    found = (members.groupBy("task", "block").cogroup(data.groupBy("task", "block"))
             .applyInPandas(solve, f"{SEARCH}, vec_id long, score long"))
    best = F.row_number().over(W.partitionBy("anchor_id", "place").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", best).filter(F.col("rank") <= k)


def hard_negatives(rows: DataFrame, anchors: Column, positives: int = 5, negatives: int = 3,
                   least: int = 50, most: int = 95) -> DataFrame:
    """Rows of other labels that score nearly as high with an anchor as its positives do.

    ``rows`` has ``vec_id``, ``label`` and ``vector`` (whole numbers); rows with a null take no
    part.  ``anchors`` says which rows are anchors; of rows that share an id, the one with the
    lowest label is.  An anchor's positives are its first rows of the same label.  For each
    positive, its negatives are the first rows of other labels that score from ``least`` to
    ``most`` percent of it.  Higher scores come first, ties by smaller id.  Repeated rows count
    each.  Returns ``anchor_id``, ``positive_id``, ``rank``, ``negative_id`` and both scores.
    """
    rows = rows.select("vec_id", F.col("label").cast("long").alias("label"), "vector").dropna()
    asked = rows.filter(anchors).groupBy(F.col("vec_id").alias("anchor_id")).agg(F.min(F.struct("label", "vector")).alias("own"))
    asked = asked.select("anchor_id", "own.label", "own.vector").checkpoint()
    none, infinite = F.lit(0).cast("long"), F.lit(float("inf"))
    near = best_between(rows, asked.select(
        "anchor_id", F.lit(1).alias("place"), none.alias("positive_id"), none.alias("positive_score"),
        "label", "vector", (-infinite).alias("low"), infinite.alias("high")), True, positives)
    near = near.filter("score >= 0").select("anchor_id", F.col("rank").alias("place"), F.col("vec_id").alias("positive_id"),
                                            F.col("score").alias("positive_score"))
    low = F.expr(f"({least} * positive_score + 99) div 100").cast("double")
    high = F.expr(f"{most} * positive_score div 100").cast("double")
    found = best_between(rows, near.join(asked, "anchor_id").select(
        "anchor_id", "place", "positive_id", "positive_score", "label", "vector", low.alias("low"), high.alias("high")),
        False, negatives)
    return found.select("anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score",
                        F.col("score").alias("negative_score"))


def mine_embeddings(table: DataFrame) -> DataFrame:
    """Hard negatives of every fiftieth embedding; ``table`` has ``vec_id``, ``label`` and ``embedding``."""
    rows = table.select("vec_id", "label", whole_components("embedding", 256).alias("vector"))
    return hard_negatives(rows, F.col("vec_id") % 50 == 0)
