"""Deduplication, sharding, mixing and packing against brute force on small made-up rows."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from panelframe.llm import common, exact_dedup, mixing, near_dedup, packing, repeated_text, sharding

SCHEMA = "doc_id long, text string, source string, kept string"  # "kept" clashes with a result column

# Made-up texts: copies that differ in white space, nulls, an empty and a long text, a repeated row.
ODD = [(4, "a b\tc", "x", "k"), (2, "abc", "x", "k"), (3, " a b c ", None, "k"), (5, None, "y", None), (6, "", "y", "k"),
       (7, " \n", None, "k"), (8, "word " * 30_000, "x", "k"), (9, "other", "x", "k"), (9, "other", "x", "k"),
       (None, "no id", "x", "k")]


@pytest.fixture(scope="module")
def odd(spark):
    return spark.createDataFrame(ODD, SCHEMA).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def words(seed: int, n: int) -> list[str]:
    rng = random.Random(seed)
    return [rng.choice(("the", "of", "and")) if rng.random() < 0.3 else f"w{rng.randrange(500)}" for _ in range(n)]


def test_the_longest_copy_then_the_smallest_id_stays(odd):
    for digest in (exact_dedup.sha256, lambda content: F.substring(F.sha2(content, 256), 1, 1)):  # the second clashes
        got = {r.doc_id: (r.keep_id, r.group_size, r.kept) for r in exact_dedup.groups_of_copies(odd, digest).collect()}
        assert got[2] == (3, 3, False) and got[4] == (3, 3, False) and got[3] == (3, 3, True)
        assert got[5][:2] == got[6][:2] == got[7][:2] == (7, 3)
        assert got[8] == (8, 1, True) and got[9] == (9, 2, True) and got[None] == (None, 1, True)


def test_dropping_copies_keeps_all_columns_and_one_row_of_each(odd, empty):
    kept = exact_dedup.drop_copies(odd)
    assert kept.columns == odd.columns
    assert sorted((r.doc_id for r in kept.collect()), key=str) == [3, 7, 8, 9, None]
    assert exact_dedup.drop_copies(empty).count() == 0


def test_shards_are_near_equal_and_gapless(spark, odd, empty):
    docs = spark.createDataFrame([(i, "same text" if i % 3 else "x" * (i % 97), None, None) for i in range(3000)], SCHEMA)
    rows = sharding.assign_shards(docs, 8).collect()
    sizes = [sum(r["size"] for r in rows if r.shard == k) for k in range(8)]
    assert len(rows) == 3000 and max(sizes) - min(sizes) <= 2 * 105
    for k in range(8):
        slots = sorted(r.slot for r in rows if r.shard == k)
        assert slots == list(range(len(slots)))
    assert sharding.assign_shards(odd, 3).count() == len(ODD)
    assert sharding.assign_shards(empty, 3).count() == 0


def test_targets_stop_at_three_times_a_source():
    assert mixing.target_sizes([10, 100, 100], [8, 1, 1], 210) == [30, 90, 90]
    assert mixing.target_sizes([0, 5], [1, 1], 5) == [0, 5]


def test_the_budget_is_met_exactly_where_lengths_allow():
    rng = random.Random(2)
    for _ in range(200):
        lengths = rng.sample(range(1, 60), 6)
        counts = [rng.randrange(1, 5) for _ in lengths]
        total = sum(map(int.__mul__, lengths, counts))
        budget, sums = rng.randrange(total + 1), {0}
        for length, count in zip(lengths, counts):
            sums = {s + length * k for s in sums for k in range(count + 1)}
        taken = mixing.fit_budget(lengths, counts, budget)
        assert all(0 <= n <= count for n, count in zip(taken, counts))
        assert sum(map(int.__mul__, lengths, taken)) == max(s for s in sums if s <= budget)


def test_no_choice_of_rare_lengths_comes_closer():
    for seed in range(30):
        rng, sums = random.Random(seed), 1
        lengths = sorted({int(rng.lognormvariate(5, 1.2)) + 1 for _ in range(60)} | {20_000})
        budget = sum(lengths) * rng.randrange(20, 90) // 100
        for length in lengths:
            sums |= sums << length
        best = (sums & (1 << (budget + 1)) - 1).bit_length() - 1
        taken = mixing.fit_budget(lengths, [1] * len(lengths), budget, seed)
        assert sum(map(int.__mul__, lengths, taken)) == best


def test_rare_lengths_are_chosen_by_the_seed():
    lengths, times = list(range(1, 401)), [0] * 400
    for seed in range(300):
        taken = mixing.fit_budget(lengths, [1] * 400, sum(lengths) // 4, seed)
        assert sum(map(int.__mul__, lengths, taken)) == sum(lengths) // 4
        times = list(map(int.__add__, times, taken))
    assert all(30 < n < 130 for n in times)  # 75 of 300 draws are expected


def test_mixing_takes_near_the_targets(odd, empty):
    rows = mixing.mix_sources(odd, (1, 2)).collect()
    assert len(rows) == len(ODD) and all(r.taken == r["size"] * r.copies and r.copies <= 3 for r in rows)
    assert mixing.mix_sources(empty, (1, 2)).count() == 0


def test_a_mixture_holds_each_document_as_often_as_it_is_taken(spark):
    docs = spark.createDataFrame([(i, "w " * (1 + i % 5), "ab"[i % 10 == 0], i) for i in range(200)],
                                 "doc_id long, text string, source string, copies long")  # "copies" clashes
    times = {r.doc_id: r.copies for r in mixing.mix_sources(docs, (1, 2)).collect() if r.copies}
    drawn = mixing.draw_mixture(docs, (1, 2)).collect()
    assert {r.doc_id: r.copies for r in drawn} == {i: i for i in times} and len(drawn) == sum(times.values())
    assert {times.get(i, 0) for i in range(0, 200, 10)} == {3}


def test_sweep_gives_each_piece_the_smallest_gap_that_holds_it():
    matches = [m for m in packing.sweep({10: 1, 6: 1, 3: 1}, {6: 1, 3: 1, 9: 1}) if m.each]
    assert {(m.free, m.length) for m in matches} == {(10, 9), (6, 6), (3, 3)}


def test_pieces_are_packed_without_gaps_into_few_sequences(spark, odd, empty):
    lengths = [random.Random(i).randrange(1, 65) for i in range(600)]
    pieces = spark.createDataFrame([(i, 0, n) for i, n in enumerate(lengths)], "doc_id long, piece int, length long")
    by_sequence: dict[int, list] = {}
    for r in packing.pack(pieces, tokens=64).collect():
        by_sequence.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for rows in by_sequence.values():
        at = 0
        for offset, length in sorted(rows):
            assert offset == at
            at += length
        assert at <= 64
    assert sum(map(len, by_sequence.values())) == 600
    assert len(by_sequence) <= 1.03 * sum(lengths) / 64 + 1
    tokenizer = packing.default_tokenizer()
    whole = packing.pack(packing.cut_into_pieces(odd, tokenizer)).collect()
    assert sum(r.length for r in whole if r.doc_id == 8) == 30_001 and len([r for r in whole if r.doc_id == 9]) == 2
    assert packing.pack(packing.cut_into_pieces(empty, tokenizer)).count() == 0


def test_remembered_words_give_the_tokenizers_own_ids():
    import numpy as np
    from tokenizers import Tokenizer

    from panelframe.llm.tokens import WordCache
    path = packing.default_tokenizer()
    assert os.path.exists(path)
    tokenizer = Tokenizer.from_file(path)
    cache = WordCache.of(open(path, encoding="utf-8").read())
    texts = ["It's DON'T ''s 12 ab,cd.", "ΑΣ ΟΔΟΣ. İé é", "a\x1cb\x85c　d <|endoftext|>", "日本語 🙂🙂", "",
             "a <|endoftext|> b<|STARTOFTEXT|>", "<|ENDOFTEXT|>\u0cdc", "x" * 1000]
    texts += [f"a{chr(i)} B{chr(i)}é" for i in range(0x30000) if not 0xD800 <= i < 0xE000]
    for text in texts:
        want = np.array(tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
        assert cache.encode(text) == want, repr(text)


def test_near_duplicates_match_a_comparison_of_all_pairs(spark, odd, empty):
    rng, texts = random.Random(5), []
    for group in range(12):
        base = words(group, 60)
        for _ in range(6):
            edited = list(base)
            for _ in range(rng.randrange(6)):
                edited[rng.randrange(60)] = "edit"
            texts.append(" ".join(edited))
    sets = [{(a, b) for a, b in zip(t.split(), t.split()[1:])} for t in texts]
    of = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            if 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j]):
                of = [min(of[i], of[j]) if c in (of[i], of[j]) else c for c in of]
    docs = spark.createDataFrame([(i, t, None, None) for i, t in enumerate(texts)], SCHEMA)
    got = {r.doc_id: r.component_id for r in near_dedup.near_duplicates(docs, words=2).collect()}
    assert got == dict(enumerate(of))
    assert near_dedup.near_duplicates(odd).count() == len(ODD)
    assert near_dedup.near_duplicates(empty).count() == 0


@pytest.mark.parametrize("broadcast_rows", [10_000, 0])
def test_components_of_few_links_stay_in_few_partitions(spark, monkeypatch, broadcast_rows):
    monkeypatch.setattr(common, "BROADCAST_ROWS", broadcast_rows)
    cores = spark.sparkContext.defaultParallelism
    settings = {"spark.sql.shuffle.partitions": str(4 * cores), "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {key: spark.conf.get(key) for key in settings}
    chains = [(i, i + 1) for i in range(0, 9)] + [(20, 12), (12, 31), (31, 11), (20, 31), (20, 12)]
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        found = near_dedup.components(spark.createDataFrame(chains, "a long, b long"))
        assert found.rdd.getNumPartitions() <= cores
        assert {r.id: r.component for r in found.collect()} == {i: 0 for i in range(1, 10)} | {12: 11, 20: 11, 31: 11}
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)


def test_repeated_passages_go_as_a_search_of_all_stretches_says(spark, odd, empty):
    rng, passage, texts = random.Random(8), " ".join(words(99, 25)), []
    for i in range(40):
        own = " ".join(words(i, 40))
        cut = rng.randrange(len(passage) - 60)
        texts.append(own[:80] + passage[cut:cut + rng.randrange(45, 120)] + own[80:] + "é" * (i % 3))
    texts += [texts[3], "x" * 49, "x" * 49, "y" * 50, "y" * 50]
    first: dict[bytes, int] = {}
    want = []
    for i, text in enumerate(texts):
        data, removed = text.encode(), set()
        for at in range(len(data) - 49):
            if first.setdefault(data[at:at + 50], i) < i:
                removed |= set(range(at, at + 50))
        want.append(bytes(b for at, b in enumerate(data) if at not in removed))
    docs = spark.createDataFrame([(i, t, None, None) for i, t in enumerate(texts)], SCHEMA)
    got = {r.doc_id: bytes(r.kept) for r in repeated_text.remove_repeats(docs).collect()}
    assert [got[i] for i in range(len(texts))] == want
    assert repeated_text.remove_repeats(odd).count() == len(ODD) - 1
    assert repeated_text.remove_repeats(empty).count() == 0


def test_texts_hashed_together_have_the_anchors_of_each_alone():
    texts = [" ".join(words(i, 20 + 40 * (i % 3))).encode() for i in range(6)] + [b"z" * 50, b"z" * 300]
    together, alone = repeated_text.Anchors(*texts), [repeated_text.Anchors(text) for text in texts]
    assert together.counts.tolist() == [len(a.keys) for a in alone]
    for name in ("keys", "tails", "grams"):
        assert getattr(together, name).tolist() == [x for a in alone for x in getattr(a, name).tolist()]
    assert [list(b) for b in repeated_text._blocks([60, 49, 29_950, 0, 40_000, 50])] == [[0], [2], [4], [5]]


def test_text_stays_when_the_keys_of_its_anchors_clash(spark):
    # Made-up letters: both texts have one anchor, the same 24 letters in the middle, and
    # the hashes of their different surroundings begin with the same 35 bits.
    texts = ["vdtswlxbnlgspenbjmdmtlczhyjlqelxyvckwmevizchevnsstzxnpdyphroqxqymjvljacyhfmo",
             "dubboffkpomhvtuwkzajfobptdjlqelxyvckwmevizchevnsstuhxicxnambfxcjaphhlpxtoptn"]
    first, second = (repeated_text.Anchors(text.encode()) for text in texts)
    assert first.keys.tolist() == second.keys.tolist() and len(first.keys) == 1
    docs = spark.createDataFrame([(i, t, None, None) for i, t in enumerate([*texts, texts[1]])], SCHEMA)
    got = {r.doc_id: bytes(r.kept).decode() for r in repeated_text.remove_repeats(docs).collect()}
    assert got == {0: texts[0], 1: texts[1], 2: ""}


def test_similar_sets_share_a_rare_key():
    rng = np.random.default_rng(5)
    common = rng.integers(0, 40, near_dedup.COUNTERS).astype(np.uint8)
    for size in [1, 2, 4, 5, 9, 40, 147, 900] * 20:
        shingles = np.unique(rng.integers(0, 1 << 63, size, dtype=np.uint64))
        lost = rng.integers(0, size // 5 + 1)
        added = rng.integers(0, 1 << 63, rng.integers(0, size // 5 + 1), dtype=np.uint64)
        other = np.unique(np.concatenate([rng.permutation(shingles)[lost:], added]))
        both = len(np.intersect1d(shingles, other))
        if 100 * both < 80 * (len(shingles) + len(other) - both):
            continue
        (own, looks), (other_own, other_looks) = (near_dedup.rare_keys(s, common, 80) for s in (shingles, other))
        assert np.intersect1d(own, other_looks).size and np.intersect1d(other_own, looks).size
