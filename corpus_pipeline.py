"""From raw documents to packed training sequences.

Each stage works on all that the one before it kept and is written as Parquet, so
a stage that fails can be run again from the last table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from panelframe.llm import exact_dedup, mixing, near_dedup, packing, toxicity
from panelframe.llm.common import release_finished
from panelframe.session import new_work_dir

SOURCE_WEIGHTS = (1, 2, 3)
"""Weights of the sources in the order of their names, repeating."""


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity model accepts."""
    return toxicity.drop_toxic(spark, docs, sf_dir)


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document for each text, white space aside."""
    return exact_dedup.drop_copies(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document for each group of near-duplicates."""
    return near_dedup.drop_near_copies(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents drawn to the sources' target weights; a repeated one has several rows."""
    return mixing.draw_mixture(docs, SOURCE_WEIGHTS)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of the tokenized documents with their places in the sequences."""
    return packing.pack(packing.cut_into_pieces(docs, packing.default_tokenizer()))


STAGES = [
    ("remove toxic documents", remove_toxic),
    ("remove exact copies", remove_exact_copies),
    ("remove near copies", remove_near_copies),
    ("mix sources", mix_sources),
    ("pack sequences", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages applied to ``documents``; the packed pieces."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    root = new_work_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES, 1):
        stage(spark, docs, sf_dir).write.parquet(f"{root}/stage-{number}")
        docs = spark.read.parquet(f"{root}/stage-{number}")
        release_finished(spark)
    return docs
