"""The text operators over the tables of a data directory, each with the settings it is used with."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from segscope.llm import benchmark_leaks, language, near_duplicates, packing, quality, repeats, secrets, toxicity
from segscope.llm.tables import read

#: Words of a shingle when near duplicates are listed; corpus cleaning uses the operator's own default.
SHINGLE_WORDS = 4
#: From this score on, a text counts as toxic.
TOXIC = 0.7
#: From this score on, a text counts as good.
GOOD = 0.3


def _share(doc_id: str, parts: int) -> Column:
    """A part from 0 to ``parts - 1`` for each document, the same in every run."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % parts


def leaked_benchmark_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents contain which benchmark questions, also with other numbers, names or units."""
    return benchmark_leaks.find_leaks(read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's language, learned from four fifths of the labelled documents; ``held_out`` marks the rest."""
    docs = read(spark, data_dir, "documents")
    network = language.train(docs.where(_share("doc_id", 5) != 0))
    return language.predict(docs, network).select(
        "doc_id", (_share("doc_id", 5) == 0).alias("held_out"), "lang_pred", "score")


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document an earlier one has too, and a digest of what is left."""
    cleaned = repeats.remove_repeats(read(spark, data_dir, "documents"))
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda total, x: total + x["end"] - x["start"])
    return cleaned.select("doc_id", "n_bytes", removed.alias("n_removed"), F.size("removed").cast("long").alias("n_spans"),
                          F.sha2("kept", 256).alias("kept_sha256"))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """The places of secrets in each document; ``base_sha256`` covers the known credential patterns alone."""
    found = secrets.find_secrets(read(spark, data_dir, "documents"))
    known = F.filter("secrets", lambda x: x["kind"] != "entropy")

    def places(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")

    counts = [F.size(F.expr(f"filter(secrets, x -> x.kind = '{kind}')")).cast("long").alias(f"n_{kind}")
              for kind in ("assign", "access", "hex")]
    return found.select("doc_id", *counts, F.sha2(places(known), 256).alias("base_sha256"), places(F.col("secrets")).alias("spans"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents as token sequences of one length, each made of documents that are alike."""
    return packing.pack(read(spark, data_dir, "documents"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near duplicates of each document; ``kept`` marks the one with the smallest id."""
    groups = near_duplicates.near_duplicates(read(spark, data_dir, "documents"), words=SHINGLE_WORDS)
    return groups.select("doc_id", "n_shingles", "component_id", (F.col("doc_id") == F.col("component_id")).alias("kept"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's toxicity, learned from two thirds of the labels; ``held_out`` marks the rest."""
    docs, labels = read(spark, data_dir, "documents"), read(spark, data_dir, "labels")
    scored = toxicity.score(docs, toxicity.train(docs, labels.where(_share("doc_id", 3) != 1)))
    return scored.select("doc_id", (_share("doc_id", 3) == 1).alias("held_out"), "score",
                         (F.col("score") >= TOXIC).cast("int").alias("predicted"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's quality, learned from four fifths of the labels; ``held_out`` marks the rest."""
    described = quality.describe(read(spark, data_dir, "documents"))
    model = quality.train(described, read(spark, data_dir, "labels").where(_share("doc_id", 5) != 0))
    return quality.score(described, model).select("doc_id", (_share("doc_id", 5) == 0).alias("held_out"), "score",
                                                  (F.col("score") >= GOOD).cast("int").alias("predicted"))
