"""Token counts of texts, without producing tokens.

A byte-pair vocabulary ranks its pieces.  Starting from single characters, the
adjacent pair with the lowest rank merges first, until no pair forms a piece.
A heap holds the pairs and a linked list the pieces, so a merge costs only its
two neighbours.  Every merge turns two symbols into one: the count is the
number of symbols at the start less the number of merges.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush
from operator import add

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from panelframe.llm.common import read_corpus

SPACE = "▁"
"""The character that stands for a space in pieces."""

CHUNK_LETTERS = 40
CHUNKS_REMEMBERED = 1_000_000
"""Counts of so many chunks, each of so many letters at most, are remembered."""


POSITION = (1 << 40) - 1
"""The bits of a heap entry that hold the pair's place; its rank stands above them."""


class PieceCounter(dict):
    """Counts tokens by a piece model; remembers the counts of short chunks."""

    def __init__(self, model: bytes):
        super().__init__()
        library = SentencePieceProcessor(model_proto=model)
        self._normalize = library.normalize
        ids = range(library.get_piece_size())
        pieces = {library.id_to_piece(i): -library.get_score(i) for i in ids
                  if not (library.is_control(i) or library.is_unknown(i) or library.is_byte(i))}
        self._letters = frozenset(piece for piece in pieces if len(piece) == 1)
        self._ranks = {piece: int(rank) * (POSITION + 1) for piece, rank in pieces.items() if len(piece) > 1}
        self._pairs = frozenset(piece[i:i + 2] for piece in self._ranks for i in range(len(piece) - 1))
        if (any(library.is_unused(i) for i in ids) or any(rank % 1 for rank in pieces.values())
                or not self._letters.issuperset("".join(self._pairs))):
            raise ValueError("not a plain byte-pair model: it has unused pieces, broken ranks or letters without a piece")
        # No merge crosses a place between two letters that no piece holds side by side.
        spans_words = any(second == SPACE != first for first, second in self._pairs)
        self._chunks = re.compile("(?s).+" if spans_words else f"{SPACE}*[^{SPACE}]+|{SPACE}+").findall

    def count(self, text: str) -> int:
        """The number of tokens of a whole text."""
        return sum(map(self.__getitem__, self._chunks(self._normalize(text))))

    def __missing__(self, chunk: str) -> int:
        if self._pairs.issuperset(map(add, chunk, chunk[1:])):
            symbols = (len(chunk) if self._letters.issuperset(chunk)
                       else sum(1 if letter in self._letters else len(letter.encode()) for letter in chunk))
            tokens = symbols - self._merges(chunk)
        else:
            cuts = [i for i in range(1, len(chunk)) if chunk[i - 1:i + 1] not in self._pairs]
            tokens = sum(self[chunk[i:j]] for i, j in zip([0, *cuts], [*cuts, len(chunk)]))
        if len(chunk) <= CHUNK_LETTERS:
            if len(self) >= CHUNKS_REMEMBERED:
                self.clear()
            self[chunk] = tokens
        return tokens

    def _merges(self, text: str) -> int:
        """How many merges the letters of ``text`` go through; of equal ranks, the leftmost is first."""
        rank_of, end = self._ranks.get, len(text)
        pieces = [*text, ""]
        before, after = list(range(-1, end)), list(range(1, end + 2))
        heap = [rank | i for i, rank in enumerate(map(rank_of, map(add, text, text[1:]))) if rank is not None]
        heapify(heap)
        merges = 0
        while heap:
            first = heappop(heap)
            left = first & POSITION
            right = after[left]
            merged = pieces[left] + pieces[right]
            if not pieces[left] or right >= end or rank_of(merged) != first - left:
                continue  # one of the two has merged with another neighbour since
            merges += 1
            pieces[left], pieces[right] = merged, ""
            after[left] = following = after[right]
            before[following] = left
            if following < end and (rank := rank_of(merged + pieces[following])) is not None:
                heappush(heap, rank | left)
            if left and (rank := rank_of(pieces[before[left]] + merged)) is not None:
                heappush(heap, rank | before[left])
        return merges


@lru_cache(maxsize=1)
def piece_counter(model: bytes) -> PieceCounter:
    """The counter of this process, kept between the tasks that it runs."""
    return PieceCounter(model)


def read_model(path: str | None = None) -> bytes:
    """A piece model's file; by default the 32,000 pieces in the folder ``TOKENIZER_DIR``."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return file.read()


def count_tokens(docs: DataFrame, model: bytes) -> DataFrame:
    """``doc_id``, ``n_bytes`` (UTF-8) and ``n_tokens`` of each row's whole ``text``.

    Begin and end tokens do not count.  A null text counts as empty and has no
    tokens.  Repeated rows and null ids each keep their row; other columns of
    ``docs`` are ignored, and an empty table gives an empty one.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = piece_counter(model).count
        for batch in batches:
            counts = [tokens(text.as_py()) for text in batch["text"]]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["n_bytes"], pa.array(counts, pa.int64())],
                                             ["doc_id", "n_bytes", "n_tokens"])

    text = F.coalesce("text", F.lit(""))
    return docs.select(F.col("doc_id").cast("long"), F.octet_length(text).cast("long").alias("n_bytes"),
                       text.alias("text")).mapInArrow(count, "doc_id long, n_bytes long, n_tokens long")


def document_token_counts(spark: SparkSession, data_dir: str, limit: int = 4096) -> DataFrame:
    """The token count of every document, and whether it exceeds a context of ``limit`` tokens."""
    counts = count_tokens(read_corpus(spark, data_dir, "documents", "doc_id", "text"), read_model())
    return counts.withColumn("over_limit", F.col("n_tokens") > limit)
