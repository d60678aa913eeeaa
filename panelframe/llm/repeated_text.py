"""Removing long passages that earlier documents already have.

The index is a logarithmic family of sorted arrays of hashed anchors: places that
the text around them chooses, so that equal passages have equal anchors and every
stretch of ``PASSAGE`` bytes holds one.  An anchor's key joins a hash of the bytes
that follow it and one of its whole surroundings, so equal texts stand together,
though not in the order of the text.  Each batch of documents brings a sorted array of keys; arrays of equal size are merged,
so a key is merged a logarithmic number of times.  The order of the keys is cut
into ranges that are indexed on their own, each in one task of bounded size.

Batches come in any order, so they are looked up once all of a range are merged.
That tells which anchors stand in surroundings that
an earlier document has: all of that text repeats.  Where a passage begins or
ends, surroundings differ and only some stretches repeat; the stretches around
such anchors are looked up one by one in a second index of the same kind.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelframe.llm.common import drop_repeated_ids, read_corpus

PASSAGE = 50
GRAM = 24
REACH = PASSAGE - GRAM
"""An anchor is the smallest hash among ``REACH + 1`` runs of ``GRAM`` bytes in a row."""

RANGE_BYTES = 40_000_000
"""Text whose keys one task indexes, about."""

BLOCK_BYTES = 30_000
"""Text that is hashed at once, about; its arrays fit a processor's cache."""

_CONTEXT_BITS = np.uint64(35)
_NOT_A_BYTE = 256


def _pair(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    x = a * np.uint64(0x9E3779B97F4A7C15)
    x += b
    high = x >> np.uint64(32)
    x ^= high
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= np.right_shift(x, np.uint64(29), out=high)
    return x


def _slide(best: np.ufunc, values: np.ndarray, width: int) -> np.ndarray:
    size = 1
    out = values
    while 2 * size <= width:
        out, size = best(out[:-size], out[size:]), 2 * size
    return best(out[:len(out) - (width - size)], out[width - size:]) if size < width else out


class Anchors:
    """The anchors of some texts, their keys, and the texts' stretches of ``PASSAGE`` bytes.

    The texts have ``PASSAGE`` bytes at least and stand in one array, so that short ones
    cost no more for each byte than long ones.  Places count from the start of that array.
    """

    def __init__(self, *texts: bytes):
        edge = np.full(REACH, _NOT_A_BYTE, np.uint16).tobytes()  # surroundings may reach beyond a text
        parts = [edge]
        for text in texts:
            parts += (np.frombuffer(text, np.uint8).astype(np.uint16).tobytes(), edge)
        self.bytes = np.frombuffer(b"".join(parts), np.uint16)
        sizes = np.array([len(text) for text in texts])
        self.starts = np.cumsum(sizes + REACH) - sizes
        self.ends = self.starts + sizes
        run, size = self.bytes.astype(np.uint64), 1
        while size < 16:
            run, size = _pair(run[:-size], run[size:]), 2 * size
        self._runs = run  # hashes of every 16 bytes
        grams = _pair(run[:len(run) - GRAM + 16], run[GRAM - 16:])
        low = _slide(np.minimum, grams, REACH + 1)
        for start, end in zip([0, *(self.ends - PASSAGE + 1).tolist()], [*self.starts.tolist(), len(low)]):
            low[start:end] = 0  # not within one text
        ends = np.zeros(REACH, np.uint64)
        self.places = np.flatnonzero(grams == _slide(np.maximum, np.concatenate((ends, low, ends)), REACH + 1))
        self.counts = np.diff(np.searchsorted(self.places, self.ends), prepend=0)
        around = _pair(self.stretches(self.places - REACH), self.stretches(self.places))
        self.grams = _pair(grams[self.places], grams[self.places])
        self.keys = self.grams << _CONTEXT_BITS | around >> (np.uint64(64) - _CONTEXT_BITS)
        self.tails = around.astype(np.uint32)  # with the key, all 64 bits of the surroundings' hash

    def stretches(self, places: np.ndarray) -> np.ndarray:
        """Hashes of the stretches that start at these places."""
        first, second = (_pair(self._runs[at], self._runs[at + 16]) for at in (places, places + PASSAGE - 32))
        return _pair(first, second)

    def _around(self, chosen: np.ndarray) -> np.ndarray:
        """Whether the stretch at each place holds a chosen anchor."""
        places = self.places[chosen]
        first = np.maximum(places - REACH, np.repeat(self.starts, self.counts)[chosen])
        after = np.minimum(places, np.repeat(self.ends, self.counts)[chosen] - PASSAGE) + 1
        size = len(self.bytes)
        return np.cumsum(np.bincount(first, minlength=size) - np.bincount(after, minlength=size)) > 0

    def repeated(self, statuses: np.ndarray) -> np.ndarray:
        """Which stretches lie in surroundings that an earlier document has."""
        return self._around(statuses == EARLIER)

    def open_stretches(self, statuses: np.ndarray, repeated: np.ndarray) -> np.ndarray:
        """Places of the stretches around anchors whose surroundings vary."""
        return np.flatnonzero(self._around(statuses == VARIED) & ~repeated)

    def counts_of(self, places: np.ndarray) -> np.ndarray:
        """How many of these ascending places each text has."""
        return np.diff(np.searchsorted(places, self.ends), prepend=0)


UNIQUE, VARIED, EARLIER = 0, 1, 2


class IndexFamily:
    """Sorted arrays of (key, its tail, first document, last document), merged as they grow."""

    def __init__(self):
        self.levels: list[tuple[np.ndarray, ...]] = []

    def add(self, keys: np.ndarray, tails: np.ndarray, docs: np.ndarray) -> None:
        order = np.argsort(keys)
        self.levels.append(self._merged(keys[order], tails[order], docs[order], docs[order]))
        while len(self.levels) > 1 and len(self.levels[-2][0]) < 2 * len(self.levels[-1][0]):
            self._merge_last()

    def index(self) -> tuple[np.ndarray, ...]:
        while len(self.levels) > 1:
            self._merge_last()
        return self.levels[0]

    def _merge_last(self) -> None:
        a, b = self.levels.pop(), self.levels.pop()
        self.levels.append(self._merged(*(np.concatenate(pair) for pair in zip(b, a))))

    @staticmethod
    def _merged(keys: np.ndarray, tails: np.ndarray, first: np.ndarray, last: np.ndarray) -> tuple[np.ndarray, ...]:
        if not len(keys):
            return keys, tails, first, last
        order = np.argsort(keys, kind="stable")  # sorted stretches merge in linear time
        new_key, new_tail = np.diff(keys[order]) != 0, np.diff(tails[order]) != 0
        if (new_tail & ~new_key).any():  # rare: equal keys with different tails
            order = np.lexsort((tails, keys))
            new_tail = np.diff(tails[order]) != 0
        starts = np.flatnonzero(np.concatenate(([True], new_key | new_tail)))
        return (keys[order][starts], tails[order][starts],
                np.minimum.reduceat(first[order], starts), np.maximum.reduceat(last[order], starts))


def _varied(index: tuple[np.ndarray, ...], group_bits: np.uint64) -> np.ndarray:
    """Which entries begin like others that several documents have: the same bytes
    follow those anchors, but their surroundings differ."""
    known, _, first, last = index
    if not group_bits or not len(known):
        return np.zeros(len(known), bool)
    group = known >> group_bits
    starts = np.flatnonzero(np.concatenate(([True], group[1:] != group[:-1])))
    sizes = np.diff(np.append(starts, len(known)))
    return np.repeat((sizes > 1) & (np.minimum.reduceat(first, starts) != np.maximum.reduceat(last, starts)), sizes)


def _scan(index: tuple[np.ndarray, ...], varied: np.ndarray, keys: np.ndarray, tails: np.ndarray,
          docs: np.ndarray) -> np.ndarray:
    """The status of each key of a batch; the index holds them all."""
    known, known_tails, first, _ = index
    order = np.argsort(keys)  # neighbours in the index are looked up one after the other
    at = np.empty(len(keys), np.int64)
    at[order] = np.searchsorted(known, keys[order])
    while len(other := np.flatnonzero(known_tails[at] != tails)):
        at[other] += 1
    return np.where(first[at] < docs, EARLIER, np.where(varied[at], VARIED, UNIQUE)).astype(np.uint8)


_BATCH = "batch long, range int, docs binary, counts binary, keys binary, tails binary"


def _look_up(batches: DataFrame, group_bits: int = 0) -> DataFrame:
    """``doc_id`` and ``found``, a status for each of its keys by range, of every
    document that has a key with a status."""
    def index(table: pa.Table) -> pa.Table:
        rows = []
        for docs, counts, keys, tails in zip(table["docs"], table["counts"], table["keys"], table["tails"]):
            docs, counts = np.frombuffer(docs.as_py(), np.int64), np.frombuffer(counts.as_py(), np.uint32)
            rows.append((np.frombuffer(keys.as_py(), np.uint64), np.frombuffer(tails.as_py(), np.uint32), np.repeat(docs, counts)))
        family = IndexFamily()
        for row in rows:
            family.add(*row)
        whole = family.index()
        varied = _varied(whole, np.uint64(group_bits))
        statuses = [_scan(whole, varied, *row).tobytes() for row in rows]
        return table.select(["batch", "range", "docs", "counts"]).append_column("statuses", pa.array(statuses, pa.binary()))

    def put_back(table: pa.Table) -> pa.Table:
        parts = sorted(zip(*(table[name].to_pylist() for name in ("range", "docs", "counts", "statuses"))))
        docs = np.concatenate([np.repeat(np.frombuffer(d, np.int64), np.frombuffer(n, np.uint32)) for _, d, n, _ in parts])
        order = np.argsort(docs, kind="stable")
        docs, statuses = docs[order], np.frombuffer(b"".join(s for *_, s in parts), np.uint8)[order]
        starts = np.flatnonzero(np.diff(docs, prepend=docs[0] - 1))
        some = np.maximum.reduceat(statuses, starts) > 0
        found = [part.tobytes() for part, any_ in zip(np.split(statuses, starts[1:]), some) if any_]
        return pa.Table.from_arrays([pa.array(docs[starts[some]], pa.int64()), pa.array(found, pa.binary())], ["doc_id", "found"])

    return (batches.groupBy("range").applyInArrow(index, "batch long, range int, docs binary, counts binary, statuses binary")
            .groupBy("batch").applyInArrow(put_back, "doc_id long, found binary"))


def _batch_rows(docs: list[np.ndarray], counts: list[np.ndarray], keys: list[np.ndarray], tails: list[np.ndarray],
                ranges: list[np.ndarray]) -> pa.RecordBatch:
    """One row for each range with the keys of a batch of documents, in their order.
    The batch is named by its first document."""
    columns: list[list] = [[], [], [], [], [], []]
    if docs:
        ids, all_keys, all_tails, all_ranges = (np.concatenate(x) for x in (docs, keys, tails, ranges))
        owner = np.repeat(np.arange(len(ids)), np.concatenate(counts))
        order = np.argsort(all_ranges, kind="stable")
        starts = np.flatnonzero(np.diff(all_ranges[order], prepend=-1))
        for part in np.split(order, starts[1:]) if len(order) else []:
            own, n = np.unique(owner[part], return_counts=True)
            for column, value in zip(columns, (int(ids[0]), int(all_ranges[part[0]]), ids[own].tobytes(),
                                               n.astype(np.uint32).tobytes(), all_keys[part].tobytes(), all_tails[part].tobytes())):
                column.append(value)
    types = (pa.int64(), pa.int32(), pa.binary(), pa.binary(), pa.binary(), pa.binary())
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)],
                                      ["batch", "range", "docs", "counts", "keys", "tails"])


def _statuses(found: list[bytes | None], counts: np.ndarray, ranges: np.ndarray) -> np.ndarray:
    """The statuses of the keys of some documents, put back in their order."""
    out = np.zeros(len(ranges), np.uint8)
    known = np.repeat([bool(part) for part in found], counts)
    order = np.lexsort((ranges[known], np.repeat(np.arange(len(found)), counts)[known]))
    out[np.flatnonzero(known)[order]] = np.frombuffer(b"".join(part for part in found if part), np.uint8)
    return out


def _blocks(sizes: list[int]) -> Iterator[list[int]]:
    """Numbers of the texts that are long enough to repeat, in blocks of about ``BLOCK_BYTES``."""
    block, held = [], 0
    for i, size in enumerate(sizes):
        if size < PASSAGE:
            continue
        if block and held + size > BLOCK_BYTES:
            yield block
            block, held = [], 0
        block.append(i)
        held += size
    if block:
        yield block


def remove_repeats(docs: DataFrame) -> DataFrame:
    """Each document without the passages that a document of smaller id has.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored.  Of rows that repeat
    an id, one is used.  Texts are UTF-8 bytes; null counts as empty.  Every byte goes that is covered by a stretch
    of ``PASSAGE`` bytes which also starts in a document of smaller id.  Stretches are
    judged on the input, also where they overlap.  Returns ``doc_id``, ``n_bytes``,
    ``n_removed``, ``n_spans`` (maximal removed runs) and ``kept`` (the rest).
    """
    texts = drop_repeated_ids(docs.select("doc_id", "text")).select("doc_id", F.coalesce("text", F.lit("")).cast("binary").alias("data"))
    size = texts.agg(F.sum(F.octet_length("data"))).first()[0] or 0
    parts = np.uint64(max(1, -(-size // RANGE_BYTES)))
    range_of = lambda hashes: ((hashes >> np.uint64(40)) % parts).astype(np.int32)

    def batched(keys_of: Callable[[Anchors, list], tuple[np.ndarray, ...]]):
        def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            rows, held = [], 0
            for batch in batches:
                ids, data = batch["doc_id"].to_pylist(), batch["data"].to_pylist()
                found = batch["found"].to_pylist() if "found" in batch.schema.names else None
                for block in _blocks([0 if i is None or found and not found[k] else len(data[k]) for k, i in enumerate(ids)]):
                    keys = keys_of(Anchors(*[data[k] for k in block]), [found[k] for k in block] if found else [])
                    rows.append((np.array([ids[k] for k in block], np.int64), *keys))
                    held += len(keys[1])
                    if held > 2_000_000:
                        yield _batch_rows(*zip(*rows))
                        rows, held = [], 0
            yield _batch_rows(*zip(*rows)) if rows else _batch_rows([], [], [], [], [])
        return emit

    def anchor_keys(anchors: Anchors, _) -> tuple[np.ndarray, ...]:
        return anchors.counts, anchors.keys, anchors.tails, range_of(anchors.grams)

    def stretch_keys(anchors: Anchors, found: list[bytes]) -> tuple[np.ndarray, ...]:
        statuses = _statuses(found, anchors.counts, range_of(anchors.grams))
        open_ = anchors.open_stretches(statuses, anchors.repeated(statuses))
        keys = anchors.stretches(open_)
        return anchors.counts_of(open_), keys, np.zeros(len(keys), np.uint32), range_of(keys)  # a stretch's key is its whole hash

    passages = _look_up(texts.mapInArrow(batched(anchor_keys), _BATCH), int(_CONTEXT_BITS)).checkpoint()
    # One plan uses these rows twice, so that Spark shuffles the texts once.
    marked = texts.join(passages, "doc_id", "left").select("doc_id", "data", "found")
    stretches = _look_up(marked.mapInArrow(batched(stretch_keys), _BATCH)).withColumnRenamed("found", "more")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, found, more = (batch[name].to_pylist() for name in ("data", "found", "more"))
            out = [[len(text) for text in data], [0] * len(data), [0] * len(data), data]
            for block in _blocks([len(text) if found[k] else 0 for k, text in enumerate(data)]):
                anchors = Anchors(*[data[k] for k in block])
                removed = _removed(anchors, [found[k] for k in block], [more[k] for k in block])
                begun = np.flatnonzero(np.diff(removed.astype(np.int8), prepend=0) == 1)
                spans = anchors.counts_of(begun).tolist()
                for k, n, start, end in zip(block, spans, anchors.starts.tolist(), anchors.ends.tolist()):
                    if n:
                        kept = anchors.bytes[start:end][~removed[start:end]].astype(np.uint8).tobytes()
                        out[1][k], out[2][k], out[3][k] = end - start - len(kept), n, kept
            types = (pa.int64(), pa.int64(), pa.int64(), pa.binary())
            yield pa.RecordBatch.from_arrays([batch["doc_id"].cast(pa.int64()), *[pa.array(c, t) for c, t in zip(out, types)]],
                                             ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    def _removed(anchors: Anchors, found: list[bytes], more: list[bytes | None]) -> np.ndarray:
        statuses = _statuses(found, anchors.counts, range_of(anchors.grams))
        starts = anchors.repeated(statuses)
        open_ = anchors.open_stretches(statuses, starts)
        of_open = _statuses(more, anchors.counts_of(open_), range_of(anchors.stretches(open_)))
        starts[open_[of_open == EARLIER]] = True
        places, size = np.flatnonzero(starts), len(anchors.bytes)
        return np.cumsum(np.bincount(places, minlength=size) - np.bincount(places + PASSAGE, minlength=size)) > 0

    return (marked.join(stretches, "doc_id", "left").select("doc_id", "data", "found", "more")
            .mapInArrow(cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary"))


def without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What stays of every document, as sizes and a digest."""
    cut = remove_repeats(read_corpus(spark, data_dir, "documents", "doc_id", "text"))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
