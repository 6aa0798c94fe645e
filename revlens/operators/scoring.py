"""A fake-reviewer likelihood score for every reviewer.

Features per reviewer come from one pass of aggregations over the facts: volume,
five-star share, how often the reviewer repeats one summary opening, the mean
gap between reviews and how many categories they touch. The detection rule
(prolific five-star reviewers with a short mean gap) labels the training rows,
and a logistic regression turns the features into a smooth probability, so
reviewers just below the rule's hard cut-offs still rank high. Training and
scoring are Spark ML stages over the per-reviewer table, which has one row per
reviewer however prolific.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens.functions import columns as C
from revlens.operators.suspects import cadence_verdict
from revlens.plans.workspace import checkpoint_root

FEATURES = ["log_reviews", "pct_five", "prefix_repeat", "log_avg_gap", "categories"]


def reviewer_features(facts: DataFrame, min_reviews: int = 50, min_pct: float = 70.0, max_avg_gap: float = 20.0) -> DataFrame:
    """One row per reviewer: features and the rule-based label ``flagged`` (1.0 or 0.0)."""
    dated = facts.where(F.col("review_date").isNotNull())
    base = facts.groupBy("reviewer_id").agg(
        F.count(F.lit(1)).alias("reviews"),
        F.count("rating").alias("rated"),
        F.count_if(F.col("rating") == F.lit(5.0)).alias("fives"),
        F.count_distinct("category").alias("categories"),
    )
    prefixes = (
        facts.where(F.col("summary").isNotNull())
        .groupBy("reviewer_id", C.summary_prefix("summary").alias("prefix"))
        .agg(F.count(F.lit(1)).alias("k"))
        .groupBy("reviewer_id")
        .agg(F.max("k").alias("top_prefix"), F.sum("k").alias("with_summary"))
    )
    cadence = cadence_verdict(dated, max_avg_gap).select("reviewer_id", "avg_gap_days")
    feats = (
        base.join(prefixes, "reviewer_id", "left")
        .join(cadence, "reviewer_id", "left")
        .select(
            "reviewer_id",
            "reviews",
            "rated",
            F.log1p("reviews").alias("log_reviews"),
            F.coalesce(C.pct("fives", "rated"), F.lit(0.0)).alias("pct_five"),
            F.coalesce(F.try_divide(F.col("top_prefix").cast("double"), F.col("with_summary")), F.lit(0.0)).alias(
                "prefix_repeat"
            ),
            F.log1p(F.coalesce("avg_gap_days", F.lit(0.0))).alias("log_avg_gap"),
            F.col("categories").cast("double").alias("categories"),
            F.col("avg_gap_days"),
        )
    )
    mean_reviews = base.where(F.col("fives") > 0).select(F.avg("rated")).scalar()
    rule = (
        (F.col("rated") >= mean_reviews)
        & (F.col("rated") > F.lit(min_reviews))
        & (F.col("pct_five") > F.lit(float(min_pct)))
        & (F.col("avg_gap_days") < F.lit(float(max_avg_gap)))
    )
    return feats.withColumn("flagged", F.when(rule, 1.0).otherwise(0.0))


def train_classifier(features: DataFrame, reg: float = 0.01):
    """Fit scaler and logistic regression, weighting the rare flagged class up."""
    positives = features.select(F.avg("flagged")).first()[0] or 0.0
    pos_weight = (1.0 - positives) / positives if positives > 0 else 1.0
    weighted = features.withColumn("weight", F.when(F.col("flagged") == 1.0, pos_weight).otherwise(1.0))
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=FEATURES, outputCol="raw"),
            StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
            LogisticRegression(labelCol="flagged", weightCol="weight", regParam=reg, maxIter=50),
        ]
    )
    return pipeline.fit(weighted)


def score_reviewers(features: DataFrame, model) -> DataFrame:
    """Probability of the flagged class for every reviewer."""
    scored = model.transform(features)
    return scored.select(
        "reviewer_id",
        "reviews",
        "pct_five",
        "prefix_repeat",
        "avg_gap_days",
        "flagged",
        vector_to_array("probability")[1].alias("score"),
    )


def fake_reviewer_scores(facts: DataFrame) -> DataFrame:
    """Fit on every reviewer and score every reviewer.

    The feature table (one row per reviewer) is checkpointed to the shared
    checkpoint folder, so fitting and scoring read it instead of recomputing it.
    Without facts there is nothing to fit, and no row is returned.
    """
    checkpoint_root(facts.sparkSession)
    feats = reviewer_features(facts).checkpoint()
    if feats.isEmpty():
        return feats.select("reviewer_id", "reviews", "pct_five", "prefix_repeat", "avg_gap_days", "flagged", F.lit(0.0).alias("score"))
    return score_reviewers(feats, train_classifier(feats))
