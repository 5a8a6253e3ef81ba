"""Turn raw documents into training sequences, one stage after the other.

Each stage works on all rows that the one before it kept. All but the last return the
columns of ``documents``; the last returns packed sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from segscope.llm.analyses import TOXIC
from segscope.llm.benchmark_leaks import find_leaks
from segscope.llm.near_duplicates import near_duplicates
from segscope.llm.packing import pack
from segscope.llm.secrets import redact
from segscope.llm.tables import read, stored
from segscope.llm.toxicity import score, train


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents that a classifier, trained on ``labels``, doesn't call toxic."""
    classifier = train(docs, read(spark, data_dir, "labels"))
    return keep_others(docs, score(docs, classifier).where(F.col("score") >= TOXIC))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near duplicates: the one with the smallest id."""
    return keep_others(docs, near_duplicates(docs).where("doc_id <> component_id"))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents without questions of ``benchmark``."""
    return keep_others(docs, find_leaks(docs, read(spark, data_dir, "benchmark")))


def mask_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, with a mark in the place of each secret; ``n_chars`` follows the text."""
    return redact(docs).withColumn("n_chars", F.length("text").cast("long"))


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token sequences of one length that hold all documents."""
    return pack(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("benchmark_leaks", drop_benchmark_leaks),
    ("secrets", mask_secrets),
    ("packing", pack_sequences),
]


def keep_others(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """``docs`` without the rows whose ``doc_id`` is in ``rejected``."""
    return docs.join(rejected.select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each result is stored before the next stage reads it."""
    docs = read(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name)
    return docs
