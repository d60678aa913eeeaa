"""Packing tokenized documents into training sequences of a fixed length.

Best-fit packing in bulk-synchronous rounds.  Documents and gaps (the free ends
of sequences) are ordered and ranked by size across all tasks.  One sweep down
the sizes matches each size of document, the largest first, with the smallest
gaps that hold it; where several want the same size, ranks decide who gets
which.  Every task then updates its gaps and the next round begins.  A sweep
works on the number of documents and gaps of each size, at most as many as a
sequence has tokens, whatever the size of the corpus.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelframe.llm.common import read_corpus
from panelframe.llm.tokens import WordCache
from panelframe.operators.ordering import number_rows

SEQUENCE_TOKENS = 4096
END_ID = 1

_PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


def cut_into_pieces(docs: DataFrame, tokenizer_file: str, tokens: int = SEQUENCE_TOKENS,
                    end_id: int = END_ID) -> DataFrame:
    """Tokenize each text, append ``end_id`` and cut what is longer than a
    sequence.  Null counts as empty.  ``ids_crc32`` covers the piece's ids as
    little-endian unsigned 32-bit numbers."""
    with open(tokenizer_file, encoding="utf-8") as file:
        tokenizer = docs.sparkSession.sparkContext.broadcast(file.read())
    end, width = end_id.to_bytes(4, "little"), 4 * tokens

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = WordCache.of(tokenizer.value).encode
        for batch in batches:
            columns: list[list] = [[], [], [], [], []]
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                ids = encode(text.as_py() or "") + end
                for piece, at in enumerate(range(0, len(ids), width)):
                    part = ids[at:at + width]
                    for column, value in zip(columns, (doc_id, piece, at // 4, len(part) // 4, zlib.crc32(part))):
                        column.append(value)
            types = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64())
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)],
                                             ["doc_id", "piece", "start", "length", "ids_crc32"])

    # Ordering the pieces reads them more than once; the texts are tokenized once.
    return docs.select("doc_id", "text").mapInArrow(cut, _PIECES).checkpoint()


@dataclass(frozen=True)
class Match:
    """Gaps of one size, by rank, and the pieces that each of them takes."""

    free: int
    first_gap: int
    gaps: int
    length: int = 0
    first_piece: int = 0
    each: int = 0


def sweep(gaps: dict[int, int], pieces: dict[int, int]) -> list[Match]:
    """Match piece sizes, the largest first, with the smallest gaps that hold them.

    ``gaps`` and ``pieces`` count by size; ranks of one size start at 0.  A gap is
    matched once at most, with one piece or, where pieces outnumber gaps, with
    several of one length.  Gaps that get nothing are listed with no pieces.
    """
    narrow = [Match(size, 0, count) for size, count in sorted(gaps.items()) if count]
    matches, waiting = [], []
    for length in sorted(pieces, reverse=True):
        left, rank = pieces[length], 0
        while narrow and narrow[-1].free >= length:
            waiting.append(narrow.pop())
        while left and waiting:
            gap = waiting.pop()
            each = min(gap.free // length, -(-left // gap.gaps))
            n = min(gap.gaps, left // each)
            matches.append(Match(gap.free, gap.first_gap, n, length, rank, each))
            left, rank = left - n * each, rank + n * each
            if n < gap.gaps:
                waiting.append(Match(gap.free, gap.first_gap + n, gap.gaps - n))
    return matches + waiting


def pack(pieces: DataFrame, tokens: int = SEQUENCE_TOKENS) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` (gapless from 0) to each piece.

    ``pieces`` has ``doc_id``, ``piece`` and ``length`` (1 to ``tokens``); other
    columns are kept.  Repeated rows are packed each for itself.
    """
    spark = pieces.sparkSession
    ranked = number_rows(pieces, ["length"], ["doc_id", "piece"], row_num="rank")
    waiting = {row["length"]: row["count"] for row in ranked.groupBy("length").count().collect()}
    used = dict.fromkeys(waiting, 0)
    sizes: dict[int, int] = {}
    sequences, opened, moved = None, 0, False
    while waiting:
        if not moved:  # open as many sequences as the rest needs at least
            more = -(-sum(length * count for length, count in waiting.items()) // tokens)
            new = spark.range(opened, opened + more).select(
                F.col("id").alias("sequence_id"), F.lit(tokens).cast("bigint").alias("free"),
                (F.col("id") - opened + sizes.get(tokens, 0)).alias("gap_rank"),
                F.expr("CAST(array() AS array<struct<length: bigint, rank: bigint, each: bigint, at: bigint>>)").alias("runs"))
            sequences = new if sequences is None else sequences.unionByName(new)
            sizes[tokens], opened = sizes.get(tokens, 0) + more, opened + more
        matches = sweep(sizes, waiting)
        sizes, table = {}, []
        for m in matches:
            rest = m.free - m.length * m.each
            table.append((m.free, m.first_gap, m.first_gap + m.gaps - 1, m.length,
                          used.get(m.length, 0) + m.first_piece + 1, m.each, rest, sizes.get(rest, 0)))
            sizes[rest] = sizes.get(rest, 0) + m.gaps
        for m in matches:
            if m.each:
                waiting[m.length] -= m.gaps * m.each
                used[m.length] += m.gaps * m.each
        moved = any(m.each for m in matches)
        waiting = {length: count for length, count in waiting.items() if count}
        sequences = _fill(sequences, spark.createDataFrame(table, _MATCHES), tokens, ranks=-(-opened // tokens))
    if sequences is None:
        return pieces.select("*", F.lit(0).cast("bigint").alias("sequence_id"), F.lit(0).cast("bigint").alias("offset"))
    runs = sequences.select("sequence_id", F.explode("runs").alias("run")).select("sequence_id", "run.*")
    slots = runs.select("sequence_id", "length", "rank", "at", F.explode(F.expr("sequence(0L, each - 1)")).alias("nth"))
    slots = slots.select("sequence_id", "length", (F.col("rank") + F.col("nth")).alias("rank"),
                         (F.col("at") + F.col("nth") * F.col("length")).alias("offset"))
    return ranked.join(slots, ["length", "rank"]).select(*pieces.columns, "sequence_id", "offset")


_MATCHES = ("m_free long, first_gap long, last_gap long, length long, first_piece long, each long, "
            "rest long, first_rest long")


def _fill(sequences: DataFrame, matches: DataFrame, tokens: int, ranks: int) -> DataFrame:
    """One round: every sequence notes the run of pieces that it takes, and its
    gap gets the size and the rank that it has in the next round.

    Gaps may all have one size, so a gap looks for its match by its rank too: among
    those that reach into the same stretch of ``ranks``."""
    stretch = F.explode(F.sequence(F.floor(F.col("first_gap") / ranks), F.floor(F.col("last_gap") / ranks)))
    matches = matches.withColumn("stretch", stretch)
    fits = ((F.col("free") == F.col("m_free")) & (F.floor(F.col("gap_rank") / ranks) == F.col("stretch"))
            & F.col("gap_rank").between(F.col("first_gap"), F.col("last_gap")))
    run = F.struct("length", (F.col("first_piece") + (F.col("gap_rank") - F.col("first_gap")) * F.col("each")).alias("rank"),
                   "each", (F.lit(tokens) - F.col("free")).alias("at"))
    # The matches are at most twice as many as a sequence has tokens, and all stretches at most as many more.
    return sequences.join(F.broadcast(matches), fits, "left").select(
        "sequence_id", F.coalesce("rest", "free").alias("free"),
        (F.col("first_rest") + F.col("gap_rank") - F.col("first_gap")).alias("gap_rank"),
        F.when(F.col("each") > 0, F.array_append("runs", run)).otherwise(F.col("runs")).alias("runs"))


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of 4096 tokens."""
    docs = read_corpus(spark, data_dir, "documents", "doc_id", "text")
    return pack(cut_into_pieces(docs, default_tokenizer()))
