"""Quality scores on texts the model has not seen. All texts are made up for the tests."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from segscope.llm import quality
from segscope.llm.textarrays import flat_texts

WORDS = "river stone amber cloud maple quiet lantern harbor velvet orchard copper meadow signal winter basket".split()


def some_text(rng: random.Random, good: bool) -> str:
    words = [rng.choice(WORDS) for _ in range(rng.randrange(60, 200))]
    return " ".join(words) + "." if good else " | ".join(words[:40]) + " ".join(f"{word}$$#" for word in words[40:])


def test_unseen_texts_are_told_apart(spark):
    rng = random.Random(4)
    docs = spark.createDataFrame([(k, some_text(rng, k % 4 > 0), "clash") for k in range(600)], "doc_id long, text string, quality string")
    described = quality.describe(docs.repartition(5))
    labels = docs.where("doc_id < 400").select("doc_id", (F.col("doc_id") % 4 > 0).cast("int").alias("quality"))
    odd = spark.createDataFrame([(401, None), (None, 1), (402, 7)], "doc_id long, quality int")
    scored = quality.score(described, quality.train(described, labels.union(odd))).collect()
    assert len(scored) == 600 and all((row["score"] >= 0.5) == (row["doc_id"] % 4 > 0) for row in scored)


def test_odd_texts_and_missing_labels(spark):
    rows = [(1, None), (2, ""), (3, " \n "), (4, "a"), (4, "a"), (5, "a" * 100_000), (None, "word " * 50_000)]
    described = quality.describe(spark.createDataFrame(rows, "doc_id long, text string"))
    none = spark.createDataFrame([], "doc_id long, quality int")
    assert quality.train(described, none) is None
    assert [row["score"] for row in quality.score(described, None).collect()] == [0.5] * 7
    one_class = quality.train(described, spark.createDataFrame([(k, 1) for k in range(6)], "doc_id long, quality int"))
    assert all(row["score"] == 1 for row in quality.score(described, one_class).collect())
    nothing = quality.describe(spark.createDataFrame([], "doc_id long, text string"))
    assert quality.train(nothing, none) is None and quality.score(nothing, None).collect() == []


def test_statistics_do_not_depend_on_neighbours():
    texts = ["one two two three", None, "A|B|C " * 90, "", "tail"]
    alone = np.vstack([quality.statistics(flat_texts(pa.array([text], pa.string()))) for text in texts])
    assert np.allclose(alone, quality.statistics(flat_texts(pa.array(texts))))


def test_isotonic_steps_rise():
    scores, shares = quality.isotonic(np.array([0.0, 1, 2, 3]), np.array([2, 2, 2, 2]), np.array([1, 0, 1, 2]))
    assert scores.tolist() == [0.5, 2, 3] and shares.tolist() == [0.25, 0.5, 1]
