"""Exact top-k search by inner product with a Voronoi partition of the vectors.

Every vector belongs to the cell of its nearest pivot.  A cell's summary (how far
its vectors lie from the pivot) bounds the scores that it can hold from above
and from below, so a query is sent only to cells that may hold one of its best.
Large cells are split into blocks, and the best of all blocks are merged.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from panelframe.llm.common import read_corpus, share

PIVOTS = 64
"""Cells; their pivots and summaries reach every task, so the number is fixed."""

BLOCK = 8192
QUERY_BLOCK = 2048
EXACT = 1 << 53
"""Sums of whole numbers below this are exact in double precision."""


def whole_components(vector: str, scale: int) -> Column:
    """``floor(scale * x)`` of each component, or null for vectors that are null or
    hold a null, infinite or undefined component."""
    usable = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    return F.when(usable, F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("double")))


def _matrix(column: pa.Array | pd.Series, width: int) -> np.ndarray:
    """Rows of equal width; shorter vectors end in zeros."""
    rows = column.to_numpy(zero_copy_only=False) if isinstance(column, pa.Array) else column
    out = np.zeros((len(rows), width))
    for i, row in enumerate(rows):
        out[i, :len(row)] = row
    return out


def _scores(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    largest = np.abs(queries).max(initial=0) * np.abs(vectors).max(initial=0) * queries.shape[1]
    if largest < EXACT:
        return queries @ vectors.T
    return queries.astype(np.int64) @ vectors.astype(np.int64).T


def _into_cells(vectors: DataFrame, pivots: np.ndarray) -> DataFrame:
    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = _matrix(batch["vector"], pivots.shape[1])
            squares = (rows ** 2).sum(1)[:, None] - 2 * rows @ pivots.T + (pivots ** 2).sum(1)
            cell = squares.argmin(1)
            distance = np.linalg.norm(rows - pivots[cell], axis=1)
            yield pa.RecordBatch.from_arrays(
                [batch["vec_id"], batch["vector"], pa.array(cell, pa.int32()), pa.array(distance)],
                ["vec_id", "vector", "cell", "distance"])

    return vectors.mapInArrow(place, "vec_id long, vector array<double>, cell int, distance double")


def top_k(vectors: DataFrame, queries: Column, k: int) -> DataFrame:
    """The ``k`` rows with the highest inner product for each query.

    ``vectors`` has ``vec_id`` and ``vector`` (whole numbers; null vectors take no
    part); ``queries`` says which rows are queries.  A query's own id is never in its
    result.  Ties go to the smaller id; repeated rows count each.  Returns
    ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``.
    """
    vectors = vectors.select("vec_id", "vector").filter("vector IS NOT NULL AND vec_id IS NOT NULL")
    width = vectors.agg(F.max(F.size("vector"))).first()[0] or 1
    chosen = vectors.orderBy(share("vec_id", seed=1), "vec_id").limit(PIVOTS).collect()
    pivots = np.unique(_matrix(pd.Series([row["vector"] for row in chosen]), width), axis=0) if chosen else np.zeros((1, width))
    placed = _into_cells(vectors, pivots).checkpoint()

    # Summaries: k + 1 distances, as one of the nearest may be the query itself.
    nearest = F.row_number().over(W.partitionBy("cell").orderBy("distance"))
    near = placed.select("cell", "distance").withColumn("n", nearest).filter(F.col("n") <= k + 1).collect()
    cells = placed.groupBy("cell").agg(F.max("distance").alias("radius"), F.count(F.lit(1)).alias("rows")).collect()
    radius, inner = np.full(len(pivots), -np.inf), np.full((len(pivots), k + 1), np.inf)
    for row in cells:
        radius[row["cell"]] = row["radius"]
    for row in near:
        inner[row["cell"], row["n"] - 1] = row["distance"]
    blocks = {row["cell"]: -(-row["rows"] // BLOCK) for row in cells}

    asked = placed.filter(queries).dropDuplicates(["vec_id"]).select("vec_id", "vector")
    query_blocks = max(1, -(-asked.count() // QUERY_BLOCK))

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = _matrix(batch["vector"], width)
            length = np.linalg.norm(rows, axis=1)[:, None]
            middle = rows @ pivots.T
            with np.errstate(invalid="ignore"):
                # Places that a small cell leaves empty promise no score, whatever the query's length.
                least = np.where(np.isinf(inner), -np.inf, middle[:, :, None] - length[:, :, None] * inner)
                bound = np.partition(least.reshape(len(rows), -1), -(k + 1), axis=1)[:, -(k + 1)]
                most = np.where(np.isneginf(radius), -np.inf, middle + length * np.maximum(radius, 0))
            slack = 1e-9 * (1 + np.abs(middle).max(1) + length[:, 0] * np.maximum(radius, 0).max())
            query, cell = np.nonzero((most >= (bound - slack)[:, None]) & ~np.isneginf(radius))
            block = [(q, c, b) for q, c in zip(query, cell) for b in range(blocks[c])]
            at = pa.array([q for q, _, _ in block], pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch["vec_id"].take(at), batch["vector"].take(at), pa.array([c for _, c, _ in block], pa.int32()),
                 pa.array([b for _, _, b in block], pa.int32())], ["query_id", "query", "cell", "block"])

    part = F.pmod(F.xxhash64("query_id"), F.lit(query_blocks)).cast("int")
    sent = (asked.mapInArrow(route, "query_id long, query array<double>, cell int, block int")
            .withColumn("query_block", part))
    blocks_of = F.create_map(*[F.lit(x) for pair in blocks.items() for x in pair]) if blocks else F.create_map(F.lit(0), F.lit(1))
    data = (placed.select("vec_id", "vector", "cell",
                          F.pmod(F.xxhash64("vec_id"), blocks_of[F.col("cell")]).cast("int").alias("block"))
            .join(sent.select(F.col("cell").alias("asked_cell"), F.col("query_block").alias("asked_by")).distinct(),
                  F.col("cell") == F.col("asked_cell")))

    def solve(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        found = {"query_id": [], "vec_id": [], "score": []}
        right = right.sort_values("vec_id")
        ids = right["vec_id"].to_numpy()
        if len(left) and len(right):
            scores = _scores(_matrix(left["query"], width), _matrix(right["vector"], width))
            for query, row in zip(left["query_id"], scores):
                other = ids != query
                ids_, row = ids[other], row[other]
                if len(row) > k:
                    high = np.flatnonzero(row >= np.partition(row, -k)[-k])
                    ids_, row = ids_[high], row[high]
                best = np.argsort(-row, kind="stable")[:k]
                found["query_id"] += [query] * len(best)
                found["vec_id"] += ids_[best].tolist()
                found["score"] += row[best].astype(np.int64).tolist()
        return pd.DataFrame(found)

    found = (sent.groupBy("cell", "block", "query_block").cogroup(data.groupBy("cell", "block", "asked_by"))
             .applyInPandas(solve, "query_id long, vec_id long, score long"))
    best = F.row_number().over(W.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", best).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten best matches of every hundredth embedding among all others."""
    table = read_corpus(spark, data_dir, "embeddings", "vec_id", "embedding")
    vectors = table.select("vec_id", whole_components("embedding", 1024).alias("vector"))
    return top_k(vectors, F.col("vec_id") % 100 == 0, k=10)
