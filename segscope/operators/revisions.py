"""Restatements of delivered measures, merged into the cleansed fact.

A revision's action is read trimmed and case-blind; only ``upsert`` and
``delete`` are recognised.  Per key (client_id, interest_id, month_year) the
winning revision has the latest ``revised_at``, ties going to the larger
``revision_id``.  Choosing the winner is a max over a struct, which is
associative and idempotent: applying the revisions at once, in batches, or
again yields the same table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from segscope.operators.quality import FACT_COLUMNS

KEY = ["client_id", "interest_id", "month_year"]
MEASURES = ["composition", "index_value", "ranking", "percentile_ranking"]


def recognised_revisions(revisions: DataFrame) -> DataFrame:
    """Revisions with a recognised action, copies collapsed, ``action`` normalised."""
    action = F.lower(F.trim("action"))
    return revisions.withColumn("action", action).where(action.isin("upsert", "delete")).dropDuplicates(
        ["revision_id"]
    )


def winning_revisions(revisions: DataFrame) -> DataFrame:
    """One row per revised key: the winning action and measures."""
    rec = recognised_revisions(revisions)
    order = F.struct("revised_at", "revision_id")
    payload = F.struct("action", *MEASURES)
    return rec.groupBy(*KEY).agg(F.max_by(payload, order).alias("w")).select(*KEY, "w.*")


def merge_metric_revisions(dated: DataFrame, revisions: DataFrame) -> DataFrame:
    """The cleansed fact with each revised key replaced by its winner or deleted.

    Unrevised rows pass unchanged (copies and null-id rows included); each
    key won by an upsert yields exactly one row.
    """
    winners = winning_revisions(revisions)
    untouched = dated.join(winners.select(*KEY), KEY, "left_anti")
    upserts = winners.where(F.col("action") == "upsert").select(
        "client_id",
        F.month("month_year").alias("month"),
        F.year("month_year").alias("year"),
        "month_year",
        "interest_id",
        *MEASURES,
    )
    return untouched.select(*FACT_COLUMNS).unionByName(upserts.select(*FACT_COLUMNS))


def changed_keys(dated: DataFrame, revisions: DataFrame) -> DataFrame:
    """Per month, how many keys have other rows after a merge of ``revisions``; repeats and nulls compared too."""
    touched = dated.join(winning_revisions(revisions).select(*KEY), KEY, "left_semi").select(*FACT_COLUMNS)
    both = touched.withColumn("n", F.lit(1)).unionByName(
        merge_metric_revisions(touched, revisions).withColumn("n", F.lit(-1)))
    differing = both.groupBy(*FACT_COLUMNS).agg(F.sum("n").alias("n")).where("n <> 0")
    return differing.select(*KEY).distinct().groupBy("month_year").agg(F.count("*").alias("changed_keys"))


def revision_summary(dated: DataFrame, revisions: DataFrame) -> DataFrame:
    """Per client with revisions: read, ignored, keys revised, winners by action and new keys."""
    distinct = revisions.dropDuplicates(["revision_id"])
    recognised = F.lower(F.trim("action")).isin("upsert", "delete")
    read = distinct.groupBy("client_id").agg(
        F.count(F.lit(1)).alias("revisions"),
        F.count(F.when(~recognised, 1)).alias("ignored"),
    )
    fact_keys = dated.where(F.col("interest_id").isNotNull()).select(*KEY).distinct().withColumn("_in_fact", F.lit(True))
    winners = winning_revisions(revisions).join(fact_keys, KEY, "left")
    won = winners.groupBy("client_id").agg(
        F.count(F.lit(1)).alias("keys_revised"),
        F.count(F.when(F.col("action") == "upsert", 1)).alias("upserts"),
        F.count(F.when(F.col("action") == "delete", 1)).alias("deletes"),
        F.count(F.when((F.col("action") == "upsert") & F.col("_in_fact").isNull(), 1)).alias("new_keys"),
    )
    out = read.join(won, "client_id", "left")
    return out.select(
        "client_id",
        "revisions",
        "ignored",
        *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ["keys_revised", "upserts", "deletes", "new_keys"]],
    )
