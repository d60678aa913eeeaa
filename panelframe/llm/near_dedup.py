"""Near-duplicate documents by MinHash bands and odd sketches.

A document is the set of its word shingles.  MinHash samples of the set serve
twice: bands of them bring likely pairs together, and all of them are folded
into a parity bitmap, an odd sketch.  The number of bits in which two sketches
differ estimates high similarities closely, so nearly all chance meetings are
dismissed without their texts.  What remains is confirmed on the full sets.

No bucket of a band is expanded into pairs.  Its members are compared with the
one of smallest id, then with the one that has the most common shingles.  A member
that is not connected with that one afterwards meets only those others with which it
shares one of its least common shingles: two sets can not be similar enough
otherwise.  So every link between two components is found.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelframe.llm.common import broadcast_if_small, in_few_partitions, read_corpus, release_finished

SHINGLE_WORDS = 5
BANDS, ROWS = 40, 6
"""At a similarity of 0.8, all bands miss a pair once in 190,000 times."""

SKETCH_BITS = 512
PERCENT = 80
MAX_DIFFERENT_BITS = 130
"""Two sets of similarity 0.8 differ in 84 bits on average, and in more than this
once in a million times; at a similarity of 0.6 it is about 135."""

PAIRS_PER_CELL = 5000
"""Pairs that are confirmed together, about."""

COUNTERS = 1 << 20
"""Size of the table of shingle counts that each task gets, one byte each.  Shingles
that share a counter cost time where they make a rare one look common, not links."""

SIZE_STEP = 1.02
"""Ratio between the bounds of the size classes of sets."""


def _mixed(x: np.ndarray) -> np.ndarray:
    """Well-spread 64-bit values of 64-bit values."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class WordHashes(dict):
    """64-bit hashes of words, remembered."""

    def __missing__(self, word: bytes) -> int:
        if len(self) > 1_000_000:
            self.clear()
        value = self[word] = xxhash.xxh64_intdigest(word)
        return value


def shingle_set(text: str | None, words: int, hashes: WordHashes) -> np.ndarray:
    """Sorted hashes of the distinct runs of ``words`` words, A-Z lower-cased.  A
    text with fewer words is one shingle; one without words has none."""
    found = (text or "").encode("utf-8", "surrogatepass").lower().split()
    values = np.fromiter(map(hashes.__getitem__, found), np.uint64, len(found))
    count = max(1, len(found) - words + 1) if len(found) else 0
    total = np.full(count, min(len(found), words), np.uint64)
    for i in range(min(words, len(found))):
        total = _mixed(total * np.uint64(0x9E3779B97F4A7C15) + values[i:i + count])
    return np.unique(total)


_FACTORS = np.random.default_rng(17).integers(0, 1 << 32, BANDS * ROWS, dtype=np.uint32) | np.uint32(1)


def min_hashes(shingles: np.ndarray) -> np.ndarray:
    """The smallest value of the set under each of ``BANDS * ROWS`` hash functions."""
    values, lowest = (shingles >> np.uint64(32)).astype(np.uint32), np.full(len(_FACTORS), 0xFFFFFFFF, np.uint32)
    for at in range(0, len(values), 4096):  # bounds the memory of long texts
        np.minimum(lowest, (_FACTORS[:, None] * values[at:at + 4096]).min(axis=1), out=lowest)
    return lowest


def odd_sketch(samples: np.ndarray) -> bytes:
    """The parity bitmap of the samples: each flips one of ``SKETCH_BITS`` bits."""
    places = _mixed(samples.astype(np.uint64) + (np.arange(len(samples), dtype=np.uint64) << np.uint64(32)))
    flips = np.bincount((places % np.uint64(SKETCH_BITS)).astype(np.int64), minlength=SKETCH_BITS)
    return np.packbits(flips & 1).tobytes()


def band_keys(samples: np.ndarray) -> np.ndarray:
    keys = np.arange(BANDS, dtype=np.uint64)
    for column in samples.reshape(BANDS, ROWS).T:
        keys = _mixed(keys * np.uint64(0x9E3779B97F4A7C15) + column)
    return keys.view(np.int64)


def signatures(docs: DataFrame, words: int) -> DataFrame:
    """Per document: size and digest of its shingle set, band keys and sketch words."""
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in batches:
            sizes, digests, bands, sketches = [], [], [], []
            for text in batch["text"]:
                shingles = shingle_set(text.as_py(), words, hashes)
                samples = min_hashes(shingles)
                sizes.append(len(shingles))
                digests.append(hashlib.blake2b(shingles.tobytes(), digest_size=16).digest())
                bands.append(band_keys(samples) if len(shingles) else [])
                sketches.append(np.frombuffer(odd_sketch(samples), "<i8"))
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"].cast(pa.int64()), pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()),
                 pa.array(bands, pa.list_(pa.int64())), pa.array(sketches, pa.list_(pa.int64()))],
                ["doc_id", "n_shingles", "digest", "bands", "sketch"])

    return docs.select("doc_id", "text").mapInArrow(
        sign, "doc_id long, n_shingles long, digest binary, bands array<long>, sketch array<long>")


def _different_bits(a: str, b: str) -> Column:
    return sum((F.bit_count(F.col(a)[i].bitwiseXOR(F.col(b)[i])) for i in range(SKETCH_BITS // 64)), F.lit(0))


def components(links: DataFrame) -> DataFrame:
    """``id`` and ``component`` (the smallest id reachable) of every linked id.

    ``links`` has ``a`` and ``b``.  Alternating star contraction: each node hands its
    neighbours to the smallest of them until every component is a star.
    """
    edges = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a > b").distinct().checkpoint()
    before = None
    while True:
        state = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if state == before:
            return broadcast_if_small(edges.select(F.col("a").alias("id"), F.col("b").alias("component")), state[0])
        before = state
        edges = in_few_partitions(edges, state[0])
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        lowest = broadcast_if_small(lowest, 2 * state[0])
        large = both.join(lowest, "a").filter("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        lowest = broadcast_if_small(large.groupBy("a").agg(F.min("b").alias("low")), state[0])
        small = large.join(lowest, "a").select(F.when(F.col("b") == F.col("low"), F.col("a")).otherwise(F.col("b")).alias("a"),
                                               F.col("low").alias("b"))
        edges = in_few_partitions(small.filter("a > b").distinct(), state[0]).checkpoint()
        release_finished(links.sparkSession)


def _joined(found: DataFrame, more: DataFrame) -> DataFrame:
    """The components that ``more`` links leave of those already ``found``."""
    more = more.checkpoint()
    count = more.count()
    if not count:
        return found
    return components(found.select(F.col("id").alias("a"), F.col("component").alias("b"))
                      .unionByName(in_few_partitions(more, count)))


def confirm(pairs: DataFrame, sets: DataFrame, percent: int = PERCENT) -> DataFrame:
    """The pairs (``a``, ``b``) whose full sets have the similarity asked for.

    Pairs are dealt into a square of cells by their two ids.  A set goes once to each
    cell that needs it, however many pairs it has there."""
    pairs = pairs.checkpoint()
    count = pairs.count()
    release_finished(pairs.sparkSession)  # the joins that found the pairs
    side = max(1, math.ceil(math.sqrt(count / PAIRS_PER_CELL)))
    cell = F.pmod(F.xxhash64("a"), F.lit(side)) * side + F.pmod(F.xxhash64("b"), F.lit(side))
    placed = in_few_partitions(pairs, count).select("a", "b", cell.alias("cell"))
    needed = (placed.select("cell", F.explode(F.array("a", "b")).alias("doc_id")).distinct()
              .join(sets, "doc_id").select("doc_id", "shingles", F.col("cell").alias("set_cell")))

    def compare(pairs: pa.Table, sets: pa.Table) -> pa.Table:
        of = {doc_id: np.frombuffer(values.as_py(), np.uint64) for doc_id, values in
              zip(sets["doc_id"].to_pylist(), sets["shingles"])}
        good = []
        for a, b in zip(pairs["a"].to_pylist(), pairs["b"].to_pylist()):
            x, y = of[a], of[b]
            least, most = sorted((len(x), len(y)))
            both = len(np.intersect1d(x, y, assume_unique=True)) if 100 * least >= percent * most else 0
            good.append(both > 0 and 100 * both >= percent * (len(x) + len(y) - both))
        return pairs.select(["a", "b"]).filter(pa.array(good, pa.bool_()))

    return placed.groupBy("cell").cogroup(needed.groupBy("set_cell")).applyInArrow(compare, "a long, b long")


def _commonness(sets: DataFrame) -> np.ndarray:
    """For each of ``COUNTERS`` groups of shingles, how common they are in ``sets``."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(COUNTERS, np.int64)
        for batch in batches:
            for values in batch["shingles"]:
                np.add.at(total, np.frombuffer(values.as_py(), np.uint64) % np.uint64(COUNTERS), 1)
        counter = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(counter), pa.array(total[counter])], ["counter", "n"])

    counts = (sets.select("shingles").mapInArrow(count, "counter long, n long")
              .groupBy("counter").agg(F.sum("n").alias("n")).toArrow())  # at most COUNTERS rows
    common = np.zeros(COUNTERS, np.uint8)
    common[counts["counter"].to_numpy()] = np.minimum(255, 4 * np.log2(counts["n"].to_numpy() + 1))
    return common


def _rare_first(shingles: np.ndarray, common: np.ndarray) -> np.ndarray:
    return shingles[np.lexsort((shingles, common[shingles % np.uint64(COUNTERS)]))]


def rare_keys(shingles: np.ndarray, common: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Keys under which a set is looked for, and under which it looks for others.

    All sets are ordered alike, rare shingles first.  Sets of n and m shingles that
    are similar enough have ``percent * (n + m) / (100 + percent)`` in common, so the
    first shingles of both, as many as may be missing and one more, overlap.  Keys
    join a shingle with the size class of the set that is looked for.
    """
    n, ranked = len(shingles), _rare_first(shingles, common)
    size_class = lambda size: int(math.log(size) / math.log(SIZE_STEP))
    keys = lambda count, of_class: _mixed(ranked[:count] + np.array([of_class], np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    least, most = -(-percent * n // 100), 100 * n // percent
    own = keys(n - least + 1, size_class(n))
    others = []
    for of_class in range(size_class(least), size_class(most) + 1):
        smallest = max(least, math.floor(SIZE_STEP ** of_class))
        shared = -(-percent * (n + smallest) // (100 + percent))
        others.append(keys(max(0, n - shared + 1), of_class))
    return own.view(np.int64), np.concatenate(others).view(np.int64)


def _centres(members: DataFrame, sets: DataFrame, common) -> DataFrame:
    """For each ``a`` of ``members`` the ``centre``: the member ``b`` whose rarest fifth
    of shingles is the most common, so that it is likely to be near the others."""
    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rates = []
            for values in batch["shingles"]:
                levels = np.sort(common.value[np.frombuffer(values.as_py(), np.uint64) % np.uint64(COUNTERS)])
                rates.append(float(levels[:len(levels) // 5 + 1].mean()))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(rates, pa.float64())], ["b", "rate"])

    rates = sets.select("doc_id", "shingles").mapInArrow(rate, "b long, rate double")
    return members.join(rates, "b").groupBy("a").agg(F.max(F.struct("rate", "b"))["b"].alias("centre"))


def _meetings(members: DataFrame, apart: DataFrame, sets: DataFrame, common, percent: int) -> DataFrame:
    """Pairs of a document of ``apart`` (``a``, ``next``) and another of the ``members``
    (``b``) of ``a`` that have a rare shingle in common."""
    seeking = apart.select(F.col("next").alias("doc_id")).distinct().withColumn("seeks", F.lit(True))
    members = members.join(apart.select("a").distinct(), "a", "left_semi")

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own, others = [], []
            for values, seeks in zip(batch["shingles"], batch["seeks"].to_pylist()):
                found, looked_for = rare_keys(np.frombuffer(values.as_py(), np.uint64), common.value, percent)
                own.append(found)
                others.append(looked_for if seeks else [])
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(own, pa.list_(pa.int64())), pa.array(others, pa.list_(pa.int64()))],
                ["doc_id", "own", "others"])

    keys = (sets.join(seeking, "doc_id", "left").select("doc_id", "shingles", "seeks")
            .mapInArrow(collect, "doc_id long, own array<long>, others array<long>").checkpoint())
    found = members.join(keys.select(F.col("doc_id").alias("b"), "own"), "b").select("a", "b", F.explode("own").alias("key"))
    looking = (apart.join(keys.select(F.col("doc_id").alias("next"), "others"), "next")
               .select("a", "next", F.explode("others").alias("key")))
    return _ordered(found.join(looking, ["a", "key"]).filter("b <> next"), "b", "next")


def _ordered(pairs: DataFrame, one: str, other: str) -> DataFrame:
    return pairs.select(F.least(one, other).alias("a"), F.greatest(one, other).alias("b")).distinct()


def near_duplicates(docs: DataFrame, words: int = SHINGLE_WORDS, percent: int = PERCENT) -> DataFrame:
    """The component of near-duplicates of every document.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored.  Documents are
    linked when their shingle sets' intersection is at least ``percent`` of the
    union.  Texts without words are linked with nothing.  Rows that share an id
    count as one document; rows without an id stay alone.  Returns ``doc_id``,
    ``n_shingles``, ``component_id`` (the smallest id reachable) and ``kept``.
    """
    signed = signatures(docs, words).checkpoint()
    rows = signed.count()

    def stored(table: DataFrame) -> DataFrame:
        return in_few_partitions(table, rows).checkpoint()

    # Equal sets are one class, whose smallest id stands for all.
    classes = stored(signed.filter("n_shingles > 0").groupBy("digest").agg(F.min("doc_id").alias("class_id")))
    firsts = (signed.join(classes, "digest").filter("doc_id = class_id").select("doc_id", "bands", "sketch")
              .dropDuplicates(["doc_id"]))
    members = firsts.select(F.col("doc_id").alias("b"), F.explode("bands").alias("band"))
    pivots = members.groupBy("band").agg(F.min("b").alias("a"), F.count(F.lit(1)).alias("n")).filter("n > 1")
    buckets = stored(members.join(pivots, "band"))
    sketch = firsts.select("doc_id", "sketch")

    def alike(pairs: DataFrame) -> DataFrame:
        return (pairs.join(sketch.select(F.col("doc_id").alias("a"), F.col("sketch").alias("sketch_a")), "a")
                .join(sketch.select(F.col("doc_id").alias("b"), F.col("sketch").alias("sketch_b")), "b")
                .filter(_different_bits("sketch_a", "sketch_b") <= MAX_DIFFERENT_BITS).select("a", "b"))

    stars = stored(alike(buckets.filter("a < b").select("a", "b").distinct()))
    paired = buckets.select(F.col("b").alias("doc_id")).distinct()
    sets = _full_sets(docs.join(paired, "doc_id", "left_semi"), words).checkpoint()

    # One pair for each document connects most groups; further pairs, with the first
    # members of buckets and with their centres, count only where they may connect two
    # components.
    found = components(confirm(stars.groupBy("b").agg(F.min("a").alias("a")).select("a", "b"), sets, percent))
    # In buckets of two, the only pair has been compared.
    buckets = buckets.filter("n > 2")
    apart = _between(buckets, found).select("a").distinct()
    # Dealt by both ids, as a third of all documents may have the same first one.
    members = stored(buckets.join(apart, "a", "left_semi").select("a", "b").repartition("a", "b").distinct())
    of_members = sets.join(members.select(F.col("b").alias("doc_id")).distinct(), "doc_id", "left_semi").checkpoint()
    release_finished(docs.sparkSession)
    common = docs.sparkSession.sparkContext.broadcast(_commonness(of_members))
    # Both sides of the join are tables, so that Spark can split a group of very many members.
    centres = stored(_centres(members, of_members, common))
    central = stored(members.join(centres, "a").filter("b <> centre"))
    tries = alike(_between(_ordered(central, "b", "centre"), found)).unionByName(_between(stars, found)).distinct()
    found = _joined(found, confirm(tries, sets, percent))
    # A link between two components has an end outside that of the centre.
    apart = stored(_between(central.select(F.col("a").alias("of"), F.col("centre").alias("a"), "b"), found)
                   .select(F.col("of").alias("a"), F.col("b").alias("next")))
    meetings = _meetings(members, apart, of_members, common, percent)
    found = _joined(found, confirm(alike(_between(meetings, found)), of_members, percent))

    of_class = (classes.join(found, classes["class_id"] == found["id"], "left")
                .select("digest", F.coalesce("component", "class_id").alias("component_id")))
    return (signed.select("doc_id", "n_shingles", "digest").join(of_class, "digest", "left")
            .withColumn("component_id", F.coalesce("component_id", "doc_id"))
            .select("doc_id", "n_shingles", "component_id",
                    F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept")))


def _between(pairs: DataFrame, found: DataFrame) -> DataFrame:
    """The pairs whose ends are in different components."""
    of = lambda end: found.select(F.col("id").alias(end), F.col("component").alias(f"component_{end}"))
    differ = F.coalesce("component_a", "a") != F.coalesce("component_b", "b")
    return pairs.join(of("a"), "a", "left").join(of("b"), "b", "left").filter(differ).select(*pairs.columns)


def _full_sets(docs: DataFrame, words: int) -> DataFrame:
    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in batches:
            sets = [shingle_set(text.as_py(), words, hashes).tobytes() for text in batch["text"]]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(sets, pa.binary())], ["doc_id", "shingles"])

    return docs.select("doc_id", "text").mapInArrow(collect, "doc_id long, shingles binary")


def drop_near_copies(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that stay, one document for each component."""
    dropped = near_duplicates(docs).filter(~F.col("kept")).select("doc_id").distinct()
    return docs.join(dropped, "doc_id", "left_anti").select(*docs.columns)


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicates of every document by shingles of two words."""
    return near_duplicates(read_corpus(spark, data_dir, "documents", "doc_id", "text"), words=2)
