"""Each stage of the corpus pipeline does its own work and nothing else. All texts and credentials are made up."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

import corpus_pipeline as pipeline
from segscope.llm.tables import read
from tests.conftest import data_dir

QUESTION = "A baker sells 12 loaves in the morning and 7 loaves in the evening, so how many loaves are sold on that day?"


def documents(spark, texts):
    """Documents with these texts and the columns of the stored table."""
    stored = read(spark, data_dir("sf0.001"), "documents")
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    others = [F.lit(None).cast(field.dataType).alias(field.name) for field in stored.schema if field.name not in ("doc_id", "text")]
    return rows.select("doc_id", "text", *others).select(stored.columns)


def ids(docs):
    return sorted(row["doc_id"] for row in docs.select("doc_id").collect())


def test_secrets_are_masked_and_lengths_follow(spark):
    docs = documents(spark, ["use password = hunter2hunter2 today", "nothing here", None])
    found = {row["doc_id"]: (row["text"], row["n_chars"]) for row in pipeline.mask_secrets(spark, docs, "").collect()}
    assert found == {0: ("use [secret] today", 18), 1: ("nothing here", 12), 2: (None, None)}


def test_toxic_texts_go_and_clean_ones_stay(spark):
    folder = data_dir("sf0.01")
    docs = read(spark, folder, "documents")
    labels = docs.join(read(spark, folder, "labels"), "doc_id").select("doc_id", "toxic").where("toxic is not null")
    toxic, clean = (set(ids(labels.where(F.col("toxic").cast("int") == k))) for k in (1, 0))
    kept = set(ids(pipeline.drop_toxic(spark, docs, folder)))
    assert len(kept & toxic) <= 0.3 * len(toxic) and len(kept & clean) >= 0.98 * len(clean)
