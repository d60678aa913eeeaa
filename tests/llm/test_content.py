"""Language, toxicity, personal data and vector search on small made-up rows."""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F

from panelframe.llm import language, personal_data, toxicity, vector_search
from tests.conftest import data_root


def test_languages_of_held_out_documents(spark):
    folder = f"{data_root()}/sf0.01"
    got = language.document_languages(spark, folder).join(
        spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang"), "doc_id").filter("held_out").collect()
    assert sum(r.lang == r.lang_pred for r in got) >= 0.97 * len(got)


def test_texts_without_letters_have_no_language(spark):
    rows = [(1, None), (2, ""), (3, "12 !?"), (4, "ab ab"), (5, "zz")]
    profiles = {"aa": language.ranked_grams("ab ab").tolist(), "zz": language.ranked_grams("zz zz").tolist()}
    got = {r.doc_id: r.lang_pred for r in language.identify(spark.createDataFrame(rows, "doc_id long, text string"), profiles).collect()}
    assert got == {1: "und", 2: "und", 3: "und", 4: "aa", 5: "zz"}
    assert language.learn_profiles(spark.createDataFrame([], "doc_id long, text string, lang string")) == {}


def test_toxicity_of_held_out_documents(spark):
    # Made-up sentences; one word in three of the toxic ones is an insult.
    rng = random.Random(4)
    rows = []
    for i in range(600):
        toxic = i % 3 == 0
        rows.append((i, " ".join(rng.choice(("idiot", "zorkel") if toxic and rng.random() < 0.3 else ("tree", "river", "you", "hill"))
                                 for _ in range(30)), int(toxic)))
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    docs = table.filter("doc_id >= 400").select("doc_id", "text").unionByName(
        spark.createDataFrame([(1000, None), (1001, "")], "doc_id long, text string"))
    got = {r.doc_id: (r.score, r.predicted) for r in toxicity.score_toxicity(docs, table.filter("doc_id < 400")).collect()}
    assert all(0 <= score <= 1 and predicted == (score >= 0.5) for score, predicted in got.values())
    assert sum(got[i][1] == int(i % 3 == 0) for i in range(400, 600)) >= 195
    assert got[1000][1] == got[1001][1] == 0
    unlabelled = toxicity.score_toxicity(docs, table.limit(0)).collect()
    assert {r.score for r in unlabelled} == {0.0}


def spans(spark, texts, column="entities"):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = personal_data.personal_spans(docs).select("doc_id", F.expr(f"transform({column}, x -> x.value)").alias("found"))
    return {r.doc_id: r.found for r in found.collect()}


def test_personal_data_is_found_by_pattern(spark):
    # Made-up addresses and numbers; the card numbers are well-known test numbers.
    got = spans(spark, ["🙂 write a.b@c-d.example.x_or e@f.g", "10.0.0.255 10.0.0.256 1.2.3.4.5",
                        "4111 1111 1111 1111 and 4111-1111-1111-1112", "+1 (234) 567-8901, +12 34", None, "9" * 100_000])
    assert got == {0: ["a.b@c-d.example.x", "e@f.g"], 1: ["10.0.0.255", "1.2.3.4"], 2: ["4111 1111 1111 1111"],
                   3: ["+1 (234) 567-8901"], 4: [], 5: []}


def test_words_that_only_occur_with_an_entity_are_sanitised(spark):
    texts = ["ask Quibbleton at q@made.up today please"] * 4 + ["ask them today please"] * 40
    assert spans(spark, texts, "spans")[0] == ["Quibbleton", "at", "q@made.up"]  # no other text has "at"
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    clean = {r.doc_id: r.text for r in personal_data.sanitised(docs).collect()}
    assert clean[0] == "ask   <email> today please" and clean[10] == texts[10]


def test_revealing_words_are_sanitised_wherever_they_stand(spark):
    # Made-up name and address; "so on" fills more than 100 characters.
    far = "so on " * 40
    texts = [f"Quibbleton {far}q@made.up {far}QUIBBLETON"] * 4 + ["so on, Quibbleton."] + ["so on Quibble"] * 60
    got = spans(spark, texts, "spans")
    assert got[0] == ["Quibbleton", "q@made.up", "QUIBBLETON"] and got[4] == ["Quibbleton"] and got[5] == []


def test_short_words_and_numbers_can_reveal(spark):
    # Made-up names, address and customer number; "so on" fills more than 100 characters.
    far = "so on " * 40
    texts = [f"Kim 김민 x77 {far}k@made.up {far}KIM"] * 4 + ["so on, Kim. Kimono x77"] + ["so on Kimono"] * 60
    got = spans(spark, texts, "spans")
    assert got[0] == ["Kim", "김민", "x77", "k@made.up", "KIM"]
    assert got[4] == ["Kim", "x77"] and got[5] == []
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    clean = {r.doc_id: r.text for r in personal_data.sanitised(docs).collect()}
    assert clean[4] == "so on, . Kimono " and clean[0] == f"   {far}<email> {far}"


def test_search_equals_a_comparison_with_all_vectors(spark):
    rng = np.random.default_rng(3)
    vectors = rng.integers(-50, 50, (400, 8)).astype(float)
    vectors[100:250] = vectors[100]  # many ties
    vectors[40] = 0  # a query that scores 0 everywhere
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(900, None)]
    table = spark.createDataFrame(rows, "vec_id long, vector array<double>")
    got: dict[int, list] = {}
    for r in sorted(vector_search.top_k(table, F.col("vec_id") % 20 == 0, 5).collect(), key=lambda r: r.rank):
        got.setdefault(r.query_id, []).append((r.vec_id, r.score))
    for q in range(0, 400, 20):
        scores = vectors @ vectors[q]
        best = sorted((i for i in range(400) if i != q), key=lambda i: (-scores[i], i))[:5]
        assert got[q] == [(i, int(scores[i])) for i in best]
    assert set(got) == set(range(0, 400, 20))
    assert vector_search.top_k(table.limit(0), F.lit(True), 5).count() == 0


def test_vectors_with_unusable_components_are_null(spark):
    table = spark.createDataFrame([([0.5, -0.0001],), ([float("nan"), 1.0],), ([float("inf"), 1.0],), ([None, 1.0],), (None,)],
                                  "v array<float>")
    assert [r[0] for r in table.select(vector_search.whole_components("v", 1024)).collect()] == [[512.0, -1.0], None, None, None, None]
