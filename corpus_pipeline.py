"""Prepares ``documents`` for training a language model, in stages that each work on what the last one kept.

1. Quality rules drop short and repetitive documents.
2. Of each group of near copies one document stays.
3. Passages that occur in an earlier document are cut out.
4. Sources are mixed to their target weights: a document comes back as often as the mix takes it.
5. The texts are encoded into token ids, and decoded again as a check.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from podiumcart.llm import mixing, near_copies, pieces, repeated_text, repetition
from podiumcart.session import run_folder


#: Documents whose shingle sets are at least this alike, in percent, are near copies.
SIMILAR_PERCENT = 80


def varied(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that fail the quality rules."""
    return repetition.keep_varied(docs)


def without_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group of near copies."""
    return near_copies.keep_one_of_each(docs, SIMILAR_PERCENT)


def without_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cuts out passages that occur in an earlier document; ``n_chars`` follows the text."""
    cut = repeated_text.cut_passages(docs, repeated_text.repeated_passages(docs))
    return cut.withColumn("n_chars", F.length("text").cast("long"))


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeats or leaves out documents so that sources have their target weights."""
    return mixing.take_mix(docs)


def encoded(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The token ids of each document, and whether they decode to its text."""
    return pieces.encode_texts(docs)


STAGES = [
    ("quality rules", varied),
    ("near copies", without_copies),
    ("repeated passages", without_repeats),
    ("source weights", mixed),
    ("token ids", encoded),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to ``documents``; each result is written and read again."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        path = run_folder(spark, name.replace(" ", "_"))
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
