"""Toxicity scores from gradient-boosted trees over a few dense features.

The features are densities, so they do not depend on a text's length: words of
an insult lexicon, such words near "you", capitals, exclamation and question
marks, and words that hide letters behind digits or signs.  The lexicon starts
from a short list and grows by word beginnings that labelled toxic texts use and
clean ones do not, which covers inflected words and other languages.  Isotonic
regression turns the trees' output into probabilities.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelframe.llm.common import read_corpus, share
from panelframe.llm.language import fold

INSULTS = """clown crap damn disgusting dumb freak garbage hate idiot idiotic imbecile jerk kill loser lunatic
moron pathetic pig psycho retard scum shit stupid sucker trash ugly vermin worthless""".split()
"""English words that open the lexicon."""

SECOND_PERSON = """you your yours yourself yourselves u ur du dich dir dein deine ihr euch tu te toi ton ta tes
vous votre vos tú ti tus usted ustedes vosotros vuestro""".split()

NEAR = 3
"""Words on either side within which an insult counts as aimed at the reader."""

TRAINING_ROWS = 40_000
"""Labelled documents, about, that the lexicon and the trees are learned from."""

STEM_LETTERS = (4, 5, 6)
MIN_TOXIC_TEXTS = 5
MIN_TOXIC_SHARE = 0.8
LEXICON_SIZE = 5000

FEATURES = ("insults", "stems", "aimed", "capitals", "marks", "obfuscated", "hits")

_WORD = re.compile(r"[^\W\d_]+")
_HIDDEN = re.compile(r"[^\W\d_][0-9@$*!|]+[^\W\d_]")
_INSULT, _STEM, _YOU, _CAPITALS, _OBFUSCATED = 1, 2, 4, 8, 16


def stems(word: str) -> list[str]:
    """The beginnings of a word that the lexicon may list, and the whole word."""
    return [*{word[:n] for n in STEM_LETTERS if len(word) > n}, word + " "]


class WordMarks(dict):
    """What each white-space separated chunk of text is, as bits, remembered."""

    def __init__(self, lexicon: frozenset[str]):
        super().__init__()
        self._lexicon, self._insults, self._you = lexicon, frozenset(INSULTS), frozenset(SECOND_PERSON)

    def __missing__(self, chunk: str) -> int:
        marks = 0
        for word in _WORD.findall(chunk.lower()):
            marks |= _INSULT * (word in self._insults) | _YOU * (word in self._you)
            marks |= _STEM * any(stem in self._lexicon for stem in stems(word))
        marks |= _CAPITALS * (chunk.isupper() and len(chunk) > 2) | _OBFUSCATED * bool(_HIDDEN.search(chunk))
        if len(self) > 1_000_000:
            self.clear()
        self[chunk] = marks
        return marks


def features(text: str, marks: WordMarks) -> tuple[float, ...]:
    """The ``FEATURES`` of one text; all 0 for an empty one."""
    words = bytes(map(marks.__getitem__, text.split()))
    if not words:
        return (0.0,) * len(FEATURES)
    found = {bits: words.count(bits) for bits in set(words)}
    count = lambda bit: sum(n for bits, n in found.items() if bits & bit)
    aimed = 0
    if count(_YOU):
        aimed = sum(1 for i, bits in enumerate(words) if bits & (_INSULT | _STEM)
                    and any(b & _YOU for b in words[max(0, i - NEAR):i + NEAR + 1]))
    n = len(words)
    return (count(_INSULT) / n, count(_STEM) / n, aimed / n, count(_CAPITALS) / n,
            (text.count("!") + text.count("?")) / n, count(_OBFUSCATED) / n,
            math.log1p(count(_INSULT | _STEM)))


def learn_lexicon(labelled: DataFrame) -> frozenset[str]:
    """Word beginnings (and whole words, which end in a space) that mark toxic texts.

    ``labelled`` has ``text`` and ``toxic``.  An entry occurs in at least
    ``MIN_TOXIC_TEXTS`` toxic texts, and most texts that have it are toxic.
    """
    def explode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for toxic, text in zip(batch["toxic"].to_pylist(), batch["text"]):
                found = list({s for w in set(_WORD.findall((text.as_py() or "").lower())) for s in stems(w)})
                yield pa.RecordBatch.from_arrays([pa.array(found, pa.string()), pa.array([toxic] * len(found), pa.int32())],
                                                 ["stem", "toxic"])

    texts, toxic = F.count(F.lit(1)), F.sum("toxic")
    found = (labelled.select("text", F.col("toxic").cast("int").alias("toxic")).mapInArrow(explode, "stem string, toxic int")
             .groupBy("stem").agg(texts.alias("texts"), toxic.alias("toxic"))
             .filter((F.col("toxic") >= MIN_TOXIC_TEXTS) & (F.col("toxic") >= MIN_TOXIC_SHARE * F.col("texts")))
             .orderBy(F.desc("toxic"), "texts", "stem").limit(LEXICON_SIZE))
    return frozenset(row["stem"] for row in found.collect())


def text_features(docs: DataFrame, lexicon: frozenset[str]) -> DataFrame:
    """``doc_id`` and the ``FEATURES`` of each text; null counts as empty."""
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        marks = WordMarks(lexicon)
        for batch in batches:
            rows = [features(text.as_py() or "", marks) for text in batch["text"]]
            columns = [pa.array([row[i] for row in rows], pa.float64()) for i in range(len(FEATURES))]
            yield pa.RecordBatch.from_arrays([batch["doc_id"].cast(pa.int64()), *columns], ["doc_id", *FEATURES])

    return docs.select("doc_id", "text").mapInArrow(
        measure, "doc_id long, " + ", ".join(f"{name} double" for name in FEATURES))


def score_toxicity(docs: DataFrame, labels: DataFrame, seed: int = 3) -> DataFrame:
    """``doc_id``, ``score`` (0 to 1) and ``predicted`` (1 from 0.5) of each document.

    ``docs`` has ``doc_id`` and ``text``, ``labels`` has ``doc_id``, ``text`` and
    ``toxic`` (0 or 1; rows with a null are ignored).  Most labelled rows train the
    trees, a quarter of them calibrates.  Where the labels lack toxic or clean
    rows, every score is the share of toxic ones.
    """
    labels = labels.filter("toxic IS NOT NULL AND text IS NOT NULL")
    rows = labels.count()
    sample = labels.filter(share("doc_id", seed=seed) < TRAINING_ROWS / max(rows, 1)).select("doc_id", "text", "toxic")
    lexicon = learn_lexicon(sample)
    assemble = VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform
    known = assemble(text_features(sample, lexicon).join(
        sample.select("doc_id", F.col("toxic").cast("double").alias("label")).dropDuplicates(["doc_id"]), "doc_id")
    ).select("features", "label", share("doc_id", seed=seed + 1).alias("part")).checkpoint()
    train, held = known.filter("part >= 0.25"), known.filter("part < 0.25")
    toxic_share = known.agg(F.avg("label")).first()[0] or 0.0
    measured = text_features(docs, lexicon)
    if any(part.select("label").distinct().count() < 2 for part in (train, held)):
        return measured.select("doc_id", F.lit(toxic_share).alias("score"), F.lit(int(toxic_share >= 0.5)).alias("predicted"))

    trees = GBTClassifier(maxIter=12, maxDepth=3, stepSize=0.3, seed=seed, cacheNodeIds=False).fit(train)
    raw = vector_to_array("probability")[1].alias("raw")
    calibration = IsotonicRegression(featuresCol="raw", labelCol="label", predictionCol="calibrated").fit(
        trees.transform(held).select(raw, "label"))
    scored = calibration.transform(trees.transform(assemble(measured)).select("doc_id", raw))
    # Isotonic steps tie many documents; the trees' own output orders those.
    score = F.least(F.greatest(0.998 * F.col("calibrated") + 0.002 * F.col("raw"), F.lit(0.0)), F.lit(1.0))
    return scored.select("doc_id", score.alias("score")).withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def labelled_texts(spark: SparkSession, docs: DataFrame, data_dir: str, seed: int = 3) -> DataFrame:
    """About ``TRAINING_ROWS`` of ``docs``, or all if fewer, with their toxicity labels.
    The fifth held out for tests is not among them.

    The labels are drawn first and sent to the documents, so texts stay where they are."""
    labels = (read_corpus(spark, data_dir, "labels", "doc_id", "toxic")
              .filter((fold("doc_id", 5) != 0) & F.col("toxic").isNotNull()).dropDuplicates(["doc_id"]))
    drawn = labels.filter(share("doc_id", seed=seed) < TRAINING_ROWS / max(labels.count(), 1))
    return docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id").checkpoint()


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The rows of ``docs`` that are not predicted to be toxic."""
    toxic = score_toxicity(docs, labelled_texts(spark, docs, data_dir)).filter("predicted = 1").select("doc_id").distinct()
    return docs.join(toxic, "doc_id", "left_anti").select(*docs.columns)


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """The toxicity of every document; a fifth of the labels is never learned from."""
    docs = read_corpus(spark, data_dir, "documents", "doc_id", "text")
    scored = score_toxicity(docs, labelled_texts(spark, docs, data_dir))
    return scored.select("doc_id", (fold("doc_id", 5) == 0).alias("held_out"), "score", "predicted")
