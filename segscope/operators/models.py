"""Learned analyses: which established interests drop out next month, and interest families.

Both build their features with DataFrame aggregates and windows and train
with Spark ML, so fitting is distributed like the rest of the work.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from segscope.operators.coverage import MIN_PERIODS
from segscope.operators.dimension import interest_names
from segscope.sources import cut_lineage

DROPOUT_FEATURES = [
    "present",
    "recent_presence",
    "months_so_far",
    "gap",
    "composition_now",
    "percentile_now",
    "mean_composition",
]


def presence_panel(dated: DataFrame, min_periods: int = MIN_PERIODS) -> DataFrame:
    """One row per established (client, interest) and client month from its first appearance.

    Columns are the features known at that month and ``label``: 1 when the
    interest is present in the client's next observed month, null for the
    client's latest month.  An interest is present when it has a dated row,
    also one whose measures are null.  The panel grows with interests x observed months,
    not with rows.
    """
    # One aggregate per (client, interest, month) feeds every branch below, so the fact is read once.
    cells = dated.groupBy("client_id", "interest_id", "month_year").agg(
        F.max("composition").alias("composition"), F.max("percentile_ranking").alias("percentile"),
        F.count(F.lit(1)).alias("rows"),
    )
    months = cells.select("client_id", "month_year").distinct()
    nxt = Window.partitionBy("client_id").orderBy("month_year")
    months = months.withColumn("next_month", F.lead("month_year").over(nxt))
    values = cells.where(F.col("interest_id").isNotNull())
    # Dated rows all carry a month, so months per key is a plain count of its cells.
    established = (
        values.groupBy("client_id", "interest_id")
        .agg(F.count(F.lit(1)).alias("_months"), F.min("month_year").alias("first_month"))
        .where(F.col("_months") >= min_periods)
        .drop("_months")
    )
    grid = established.join(months, "client_id").where(F.col("month_year") >= F.col("first_month"))
    panel = grid.join(values, ["client_id", "interest_id", "month_year"], "left")
    w = Window.partitionBy("client_id", "interest_id").orderBy("month_year")
    present = F.col("rows").isNotNull()
    panel = panel.withColumn("present", F.when(present, 1.0).otherwise(0.0))
    last_seen = F.last(F.when(present, F.col("month_year")), ignorenulls=True).over(w)
    panel = panel.select(
        "client_id",
        "interest_id",
        "month_year",
        "next_month",
        "present",
        F.avg("present").over(w.rowsBetween(-2, 0)).alias("recent_presence"),
        F.sum("present").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("months_so_far"),
        F.coalesce(F.months_between("month_year", last_seen), F.lit(0.0)).alias("gap"),
        F.coalesce("composition", F.lit(0.0)).alias("composition_now"),
        F.coalesce("percentile", F.lit(0.0)).alias("percentile_now"),
        F.avg("composition").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("mean_composition"),
        F.lead("present").over(w).alias("_next_present"),
        F.lead("month_year").over(w).alias("_next_row_month"),
    )
    # The next row is the next client month only when its month is the client's next month.
    label = F.when(F.col("next_month").isNull(), F.lit(None).cast("double")).when(
        F.col("_next_row_month") == F.col("next_month"), F.col("_next_present")
    ).otherwise(F.lit(0.0))
    return panel.withColumn("label", label).withColumn(
        "mean_composition", F.coalesce("mean_composition", F.lit(0.0))
    ).drop("_next_present", "_next_row_month")


def _dropout_pipeline() -> Pipeline:
    assembler = VectorAssembler(inputCols=DROPOUT_FEATURES, outputCol="raw_features")
    scaler = StandardScaler(inputCol="raw_features", outputCol="features", withMean=True, withStd=True)
    lr = LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01)
    return Pipeline(stages=[assembler, scaler, lr])


def fit_dropout_model(panel: DataFrame):
    """Fit the presence model on every labelled panel row."""
    return _dropout_pipeline().fit(panel.where(F.col("label").isNotNull()))


def dropout_holdout_auc(dated: DataFrame, min_periods: int = MIN_PERIODS) -> tuple[float, float]:
    """Area under ROC on each client's latest labelled month, training on earlier months only.

    The second value is that of the plain guess that an interest stays as it is now.
    """
    panel = cut_lineage(presence_panel(dated, min_periods).where(F.col("label").isNotNull()))
    last = panel.groupBy("client_id").agg(F.max("month_year").alias("_last"))
    panel = panel.join(last, "client_id")
    train = panel.where(F.col("month_year") < F.col("_last"))
    test = panel.where(F.col("month_year") == F.col("_last"))
    model = _dropout_pipeline().fit(train)
    scored = cut_lineage(model.transform(test).select("label", "present", "rawPrediction"))
    model_auc, present_auc = (
        BinaryClassificationEvaluator(labelCol="label", rawPredictionCol=c).evaluate(scored) for c in ("rawPrediction", "present")
    )
    return model_auc, present_auc


def interest_dropout_model(dated: DataFrame, interest_map: DataFrame, min_periods: int = MIN_PERIODS,
                           threshold: float = 0.5) -> DataFrame:
    """For each established interest at its client's latest month, the chance it is missing next month."""
    panel = cut_lineage(presence_panel(dated, min_periods))
    model = fit_dropout_model(panel)
    latest = panel.where(F.col("next_month").isNull())
    scored = model.transform(latest).withColumn("_p", vector_to_array("probability"))
    missing = F.col("_p")[0]
    out = scored.join(interest_names(interest_map), "interest_id", "left")
    return out.select(
        "client_id",
        "interest_id",
        "interest_name",
        F.col("month_year").alias("last_month"),
        F.col("present").cast("boolean").alias("present_last_month"),
        missing.alias("dropout_probability"),
        (missing >= threshold).alias("predicted_missing"),
    )


def composition_profiles(dated: DataFrame, months: list) -> DataFrame:
    """Per interest, its average shape over clients: composition / the client-interest mean, per month.

    Months without data read as 1.0, the neutral shape value.
    """
    keys = (
        dated.where(F.col("interest_id").isNotNull())
        .groupBy("client_id", "interest_id", "month_year")
        .agg(F.max("composition").alias("c"))
        .where(F.col("c").isNotNull())
    )
    mean = F.avg("c").over(Window.partitionBy("client_id", "interest_id"))
    shaped = keys.withColumn("shape", F.try_divide(F.col("c"), mean)).where(F.col("shape").isNotNull())
    profile = shaped.groupBy("interest_id").pivot("month_year", months).agg(F.avg("shape"))
    month_cols = [c for c in profile.columns if c != "interest_id"]
    counts = shaped.groupBy("interest_id").agg(F.count_distinct("month_year").alias("profile_months"))
    filled = profile.select(
        "interest_id", *[F.coalesce(F.col(f"`{c}`"), F.lit(1.0)).alias(f"m{i}") for i, c in enumerate(month_cols)]
    )
    return filled.join(counts, "interest_id")


def interest_profile_clusters(dated: DataFrame, k: int = 6, seed: int = 7) -> DataFrame:
    """Cluster interests whose monthly composition shapes move alike across clients.

    The month list (one value per calendar month present) is read first so
    the pivot needs no extra pass; k-means then runs on Spark ML.
    """
    months = [r[0] for r in dated.select("month_year").distinct().orderBy("month_year").collect()]
    prof = composition_profiles(dated, months)
    feats = [c for c in prof.columns if c.startswith("m") and c[1:].isdigit()]
    # The profiles are stored once: the count, every k-means pass and the assignment read that copy.
    vec = cut_lineage(VectorAssembler(inputCols=feats, outputCol="features").transform(prof))
    n = vec.count()
    model = KMeans(k=max(1, min(k, n)), seed=seed, featuresCol="features", predictionCol="cluster").fit(vec)
    centers = model.clusterCenters()
    assigned = model.transform(vec)
    center_col = F.array(*[F.array(*[F.lit(float(x)) for x in c]) for c in centers])
    diff = F.transform(
        F.arrays_zip(vector_to_array("features").alias("x"), F.element_at(center_col, F.col("cluster") + 1).alias("c")),
        lambda p: (p["x"] - p["c"]) * (p["x"] - p["c"]),
    )
    dist = F.sqrt(F.aggregate(diff, F.lit(0.0), lambda acc, v: acc + v))
    return assigned.select(
        "interest_id",
        F.col("cluster").cast("int").alias("cluster"),
        "profile_months",
        dist.alias("distance_to_center"),
    )
