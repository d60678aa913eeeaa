"""Token counts against the library that the piece model belongs to, on made-up texts."""

from __future__ import annotations

import random

from sentencepiece import SentencePieceProcessor

from panelframe.llm import token_counts
from tests.conftest import data_root

PARTS = [*"abcdehinrst   \n\tß́中文é日🙂09.,\x00﻿▁", "the", "ing", " of ", "<s>", "</s>", "<unk>", "<0x0A>"]


def test_counts_equal_the_library(spark):
    rng = random.Random(5)
    texts = ["".join(rng.choices(PARTS, k=rng.randrange(40))) for _ in range(3000)]
    texts += [None, "", " ", "a" * 50_000, "ab" * 20_000, "中文" * 20_000, "word " * 30_000]
    model = token_counts.read_model()
    library = SentencePieceProcessor(model_proto=model)
    docs = spark.createDataFrame([(i, text, 1) for i, text in enumerate(texts)], "doc_id long, text string, n_tokens int")
    got = {r.doc_id: (r.n_bytes, r.n_tokens) for r in token_counts.count_tokens(docs, model).collect()}
    assert got == {i: (len((text or "").encode()), len(library.encode(text or ""))) for i, text in enumerate(texts)}


def test_repeated_rows_and_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b"), (1, "a b"), (None, "a b")], "doc_id long, text string")
    assert [r.n_tokens for r in token_counts.count_tokens(docs, token_counts.read_model()).collect()] == [2, 2, 2]
    assert token_counts.count_tokens(docs.limit(0), token_counts.read_model()).collect() == []


def test_long_documents_exceed_the_limit(spark):
    got = token_counts.document_token_counts(spark, f"{data_root()}/sf0.001", limit=1000)
    assert got.columns == ["doc_id", "n_bytes", "n_tokens", "over_limit"]
    rows = got.collect()
    assert {r.over_limit for r in rows} == {True, False} and all(r.over_limit == (r.n_tokens > 1000) for r in rows)
