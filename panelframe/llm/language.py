"""Language identification by rank-order profiles of letter n-grams.

A language's profile lists its most frequent n-grams in order.  A document is
ranked the same way and gets the language whose profile is nearest: the sum of
how far each of its n-grams is out of place, where an n-gram that a profile
lacks counts as far as the profile is long.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache, reduce
from operator import or_

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from panelframe.llm.common import read_corpus, share

PROFILE_SIZE = 300
LONGEST_GRAM = 3
TRAINING_DOCUMENTS = 4000
"""Documents of each language, about, that its profile is learned from."""

UNKNOWN = "und"


@cache
def _letters() -> np.ndarray:
    return np.fromiter((chr(i).isalpha() for i in range(0x110000)), bool, 0x110000)


def gram_counts(text: str) -> tuple[np.ndarray, np.ndarray]:
    """The n-grams of a text and how often each occurs.

    Letters are lower-cased; everything else is a word boundary, which counts as
    one character of an n-gram of two or three.  An n-gram is one integer, 21 bits
    a character.
    """
    points = np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), "<u4").astype(np.int64)
    points = np.concatenate(([0], np.where(_letters()[points], points, 0), [0]))
    points = points[(points != 0) | np.concatenate(([True], points[:-1] != 0))]
    grams, longer = [points[points != 0]], points
    for n in range(1, LONGEST_GRAM):
        longer = longer[:-1] << 21 | points[n:]
        grams.append(longer)
    return np.unique(np.concatenate(grams), return_counts=True) if len(grams[0]) else (grams[0], grams[0])


def ranked_grams(text: str, size: int = PROFILE_SIZE) -> np.ndarray:
    """The most frequent n-grams in order, ties by their letters."""
    grams, counts = gram_counts(text)
    if len(grams) > size:  # every n-gram at least as frequent as the last one that counts
        often = counts >= np.partition(counts, -size)[-size]
        grams, counts = grams[often], counts[often]
    return grams[np.argsort(-counts, kind="stable")][:size]


def learn_profiles(docs: DataFrame, size: int = PROFILE_SIZE, documents: int = TRAINING_DOCUMENTS,
                   seed: int = 5) -> dict[str, list[int]]:
    """The ranked n-grams of each language in ``docs`` (``doc_id``, ``text``,
    ``lang``), learned from about ``documents`` documents of each."""
    counts = docs.filter("lang IS NOT NULL").groupBy("lang").count().collect()  # one row for each language
    if not counts:
        return {}
    chosen = [(F.col("lang") == row["lang"]) & (share("doc_id", seed=seed) < documents / row["count"]) for row in counts]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            by_language: dict[str, list[str]] = {}
            for language, text in zip(batch["lang"].to_pylist(), batch["text"].to_pylist()):
                by_language.setdefault(language, []).append(text or "")
            for language, texts in by_language.items():
                grams, n = gram_counts("\n".join(texts))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([language] * len(grams)), pa.array(grams, pa.int64()), pa.array(n, pa.int64())],
                    ["lang", "gram", "n"])

    most = W.partitionBy("lang").orderBy(F.desc("n"), "gram")
    ranked = (docs.filter(reduce(or_, chosen)).select("lang", "text")
              .mapInArrow(count, "lang string, gram long, n long")
              .groupBy("lang", "gram").agg(F.sum("n").alias("n"))
              .withColumn("rank", F.row_number().over(most)).filter(F.col("rank") <= size))
    profiles: dict[str, list[int]] = {}
    for row in sorted(ranked.collect(), key=lambda row: (row["lang"], row["rank"])):
        profiles.setdefault(row["lang"], []).append(row["gram"])
    return profiles


def identify(docs: DataFrame, profiles: dict[str, list[int]]) -> DataFrame:
    """``lang_pred`` and ``score`` (0 to 1, higher: nearer to the profile than to
    the next language's) for each ``doc_id`` and ``text``; other columns are kept.

    A text that is null or has no letter gets ``und`` and the score 0.
    """
    languages = sorted(profiles)
    sorted_profiles = []
    for language in languages:
        grams = np.array(profiles[language], np.int64)
        order = np.argsort(grams)
        sorted_profiles.append((grams[order], order))

    def place(text: str | None) -> tuple[str, float]:
        grams = ranked_grams(text or "")
        if not len(grams) or not languages:
            return UNKNOWN, 0.0
        ranks, distances = np.arange(len(grams)), []
        for known, order in sorted_profiles:
            at = np.minimum(np.searchsorted(known, grams), len(known) - 1)
            distances.append(np.where(known[at] == grams, np.abs(order[at] - ranks), PROFILE_SIZE).sum())
        best = int(np.argmin(distances))
        others = [d for i, d in enumerate(distances) if i != best]
        return languages[best], 1 - distances[best] / max(min(others), 1) / 2 if others else 1.0

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            placed = [place(text.as_py()) for text in batch["text"]]
            rest = [i for i, name in enumerate(batch.schema.names) if name != "text"]
            yield pa.RecordBatch.from_arrays(
                [*[batch.column(i) for i in rest], pa.array([p[0] for p in placed], pa.string()),
                 pa.array([p[1] for p in placed], pa.float64())],
                [*[batch.schema.names[i] for i in rest], "lang_pred", "score"])

    out = docs.drop("text").select("*", F.lit("").alias("lang_pred"), F.lit(0.0).alias("score")).schema
    return docs.mapInArrow(predict, out)


def fold(doc_id: str, folds: int) -> Column:
    """The fold of a document for held-out tests."""
    return F.crc32(F.coalesce(F.col(doc_id).cast("string"), F.lit("")).cast("binary")) % folds


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document; a quarter of them is never learned from."""
    docs = read_corpus(spark, data_dir, "documents", "doc_id", "text", "lang")
    held_out = fold("doc_id", 4) == 2
    profiles = learn_profiles(docs.filter(~held_out))
    return identify(docs.select("doc_id", held_out.alias("held_out"), "text"), profiles)
