"""Mixing sources of text to target weights.

A source that should give more words than it has is repeated whole; what is
left of its budget is filled by choosing documents.  The choice is made on
counts: documents are counted by exact length, each length gives its share of
the budget, rounded up or down by a seeded draw, and a bounded-knapsack search over
the spare documents closes the small gap that is left.  Only then are documents chosen, at random by a seed,
as many of each length as the counts say.
"""

from __future__ import annotations

import random
from collections.abc import Sequence

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelframe.llm.common import WORD, read_corpus, share
from panelframe.operators.ordering import number_rows

MAX_REPEATS = 3
NEAR_ENOUGH = 1e-5
"""A gap of this share of a source's budget ends the search for a closer sum."""


def target_sizes(sizes: Sequence[int], weights: Sequence[float], total: float,
                 most: float = MAX_REPEATS) -> list[float]:
    """``total`` shared by weight, no target above ``most`` times its source's
    size; what a source cannot take is shared among the others by weight."""
    targets = [0.0] * len(sizes)
    open_, left = [i for i, size in enumerate(sizes) if size > 0], float(total)
    while open_:
        weight = sum(weights[i] for i in open_)
        full = [i for i in open_ if left * weights[i] / weight >= most * sizes[i]]
        if not full:
            for i in open_:
                targets[i] = left * weights[i] / weight
            break
        for i in full:
            targets[i] = float(most * sizes[i])
        left -= sum(targets[i] for i in full)
        open_ = [i for i in open_ if i not in full]
    return targets


def fit_budget(lengths: Sequence[int], counts: Sequence[int], budget: int, seed: int | str = 0) -> list[int]:
    """How many documents of each length to take so that their lengths add up to ``budget``,
    or to the highest sum below it that some choice reaches (within ``NEAR_ENOUGH`` of it).

    Each length's share is rounded up with its remainder as the chance, so that rare lengths
    are as likely to be taken as common ones.  A few documents' worth of the budget is then
    left to the knapsack search; only while that misses the budget is more of the draw undone."""
    total = sum(length * count for length, count in zip(lengths, counts))
    if not 0 < budget < total:
        return [count if budget > 0 else 0 for count in counts]
    rng = random.Random(seed)
    # Remainders are carried from each length to the next, which keeps the sum near the budget.
    taken, carried = [0] * len(counts), rng.randrange(total)
    by_length = sorted(range(len(lengths)), key=lambda i: lengths[i])
    for i in by_length:
        taken[i], remainder = divmod(counts[i] * budget, total)
        up, carried = divmod(carried + remainder, total)
        taken[i] += up
    left = budget - sum(length * n for length, n in zip(lengths, taken))
    order = [i for i in by_length if lengths[i]]
    rng.shuffle(order)
    window = 1 + 4 * total // sum(counts)
    while True:
        for i in order:
            back = min(taken[i], max(0, -(-(min(window, budget) - left) // lengths[i])))
            taken[i] -= back
            left += back * lengths[i]
        for i in order:
            if left > 2 * window:
                more = min(counts[i] - taken[i], (left - window) // lengths[i])
                taken[i] += more
                left -= more * lengths[i]
        chosen = _closest_sum([(i, lengths[i], counts[i] - taken[i]) for i in order], left)
        gap = left - sum(lengths[i] * n for i, n in chosen.items())
        if gap <= NEAR_ENOUGH * budget or left == budget:
            return [n + chosen.get(i, 0) for i, n in enumerate(taken)]
        window *= 4


def _closest_sum(spare: Sequence[tuple[int, int, int]], left: int) -> dict[int, int]:
    """How many to take of each (key, length, count) for the highest sum up to ``left``."""
    # Bit s of ``reached`` tells whether spare documents add up to s words.
    reached, mask, steps = 1, (1 << (left + 1)) - 1, []
    for i, length, count in spare:
        count, bundle = min(count, left // length), 1
        while count and not reached >> left & 1:
            n = min(bundle, count)
            steps.append((i, n, length, reached))
            reached |= reached << (n * length) & mask
            count, bundle = count - n, 2 * bundle
    best, chosen = reached.bit_length() - 1, {}
    for i, n, length, before in reversed(steps):
        if not before >> best & 1:
            chosen[i] = chosen.get(i, 0) + n
            best -= n * length
    return chosen


def mix_sources(docs: DataFrame, weights: Sequence[float], seed: int = 11) -> DataFrame:
    """How many words of each document the mix takes.

    ``docs`` has ``doc_id``, ``text`` and ``source``; other columns are ignored.
    Sources in code-point order, null last, weigh ``weights``, over and over, and
    share as many words as the documents have.  Returns ``doc_id``, ``size``
    (words), ``source_size``, ``target`` (the source's), ``copies`` (whole repeats
    of the document, up to ``MAX_REPEATS``) and ``taken`` (words, repeats counted).
    Null texts have no words.  Every row counts, also one that repeats another; among
    documents of one length, the seed and then ``doc_id`` decide which are taken.
    """
    words = F.regexp_count(F.coalesce("text", F.lit("")), F.lit(WORD)).cast("bigint")
    sized = docs.select("doc_id", "source", words.alias("size")).checkpoint()
    lengths = sized.groupBy("source", "size").agg(F.count(F.lit(1)).alias("documents"))

    # One row for each source: weights are a setting of each source.
    totals = sorted(((row["source"], row["words"]) for row in lengths.groupBy("source")
                     .agg(F.sum(F.col("size") * F.col("documents")).alias("words")).collect()),
                    key=lambda x: (x[0] is None, x[0] or ""))
    targets = target_sizes([size for _, size in totals], [weights[i % len(weights)] for i in range(len(totals))],
                           sum(size for _, size in totals))
    plan = {source: (size, target) for (source, size), target in zip(totals, targets)}

    def fit(table: pd.DataFrame) -> pd.DataFrame:
        source = table["source"].iloc[0]
        size, target = plan[None if pd.isna(source) else source]
        whole, budget = divmod(round(target), size) if size else (0, 0)
        more = fit_budget(table["size"].tolist(), table["documents"].tolist(), budget, f"{seed} {source}")
        return pd.DataFrame({"fitted_source": table["source"], "fitted_size": table["size"], "source_size": size,
                             "target": target, "whole": whole, "more": more})

    fitted = lengths.groupBy("source").applyInPandas(
        fit, "fitted_source string, fitted_size long, source_size long, target double, whole int, more long")
    numbered = number_rows(sized.withColumn("draw", share("doc_id", seed=seed)), ["source", "size"],
                           ["draw", "doc_id"], row_num="place")
    same = numbered["source"].eqNullSafe(fitted["fitted_source"]) & (numbered["size"] == fitted["fitted_size"])
    copies = (F.col("whole") + (F.col("place") <= F.col("more")).cast("int")).alias("copies")
    return (numbered.join(fitted, same)
            .select("doc_id", numbered["size"], "source_size", "target", copies)
            .withColumn("taken", F.col("size") * F.col("copies")))


def draw_mixture(docs: DataFrame, weights: Sequence[float]) -> DataFrame:
    """The rows of ``docs`` that the mix takes, each as often as it takes it.

    ``docs`` has one row for each ``doc_id``."""
    mixed = mix_sources(docs, weights).filter("copies > 0").select(
        F.col("doc_id").alias("_mixed_id"), F.sequence(F.lit(1), "copies").alias("_times"))
    taken = docs.join(mixed, docs["doc_id"].eqNullSafe(mixed["_mixed_id"]))
    return taken.withColumn("_time", F.explode("_times")).select(*docs.columns)


def weighted_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents mixed with source weights 1, 2, 3, repeating."""
    docs = read_corpus(spark, data_dir, "documents", "doc_id", "text", "source")
    return mix_sources(docs, weights=(1, 2, 3)).select(
        "doc_id", "size", "source_size", "target", "taken", "copies")
