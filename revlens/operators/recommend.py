"""Reviewer and item factors from the rating files, for rating prediction and
item recommendations (alternating least squares in Spark ML).

ALS needs integer ids. They are assigned without sending keys to the driver:
the distinct keys are checkpointed (fixing their partitioning), each partition
counts its keys, and a key's id is its partition's offset plus its position in
the partition.
"""

from __future__ import annotations

from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revlens.plans.workspace import checkpoint_root


def dense_ids(keys: DataFrame, key: str, id_col: str) -> DataFrame:
    """Map each distinct ``key`` to an integer id in ``[0, distinct keys)``."""
    checkpoint_root(keys.sparkSession)
    distinct = keys.select(key).distinct().checkpoint()
    numbered = distinct.select(key, F.spark_partition_id().alias("_p"), F.monotonically_increasing_id().alias("_m"))
    per_part = numbered.groupBy("_p").agg(F.count(F.lit(1)).alias("_c"), F.min("_m").alias("_first"))
    # One row per partition: a window over it is small whatever the data size.
    offsets = per_part.select(
        "_p", "_first", (F.sum("_c").over(Window.orderBy("_p")) - F.col("_c")).alias("_offset")
    )
    return numbered.join(F.broadcast(offsets), "_p").select(
        key, (F.col("_offset") + F.col("_m") - F.col("_first")).cast("int").alias(id_col)
    )


def rating_matrix(ratings: DataFrame) -> DataFrame:
    """One rating per (reviewer, item): the mean of its repeated lines; unrated lines are out."""
    return (
        ratings.where(F.col("rating").isNotNull() & F.col("reviewer_id").isNotNull() & F.col("item_id").isNotNull())
        .groupBy("reviewer_id", "item_id")
        .agg(F.avg("rating").alias("rating"))
    )


def with_ids(matrix: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    users = dense_ids(matrix, "reviewer_id", "user")
    items = dense_ids(matrix, "item_id", "item")
    return matrix.join(users, "reviewer_id").join(items, "item_id"), users, items


class FactorModel:
    """ALS factors fitted to ratings centred on their mean; predictions add the mean back.

    A pair the factors cannot explain (an unseen reviewer or item) falls back to the
    mean, so the model never predicts worse than the mean for lack of data.
    """

    def __init__(self, als_model: ALSModel, mean_rating: float):
        self.als = als_model
        self.mean = mean_rating


def fit_factors(indexed: DataFrame, rank: int = 10, reg: float = 1.0, iterations: int = 10, seed: int = 11) -> FactorModel:
    mean_rating = indexed.agg(F.avg("rating")).first()[0]
    als = ALS(
        userCol="user",
        itemCol="item",
        ratingCol="residual",
        rank=rank,
        regParam=reg,
        maxIter=iterations,
        seed=seed,
        coldStartStrategy="nan",
        checkpointInterval=5,
    )
    checkpoint_root(indexed.sparkSession)
    centred = indexed.withColumn("residual", F.col("rating") - F.lit(mean_rating))
    return FactorModel(als.fit(centred), mean_rating)


def predict(model: FactorModel, indexed: DataFrame) -> DataFrame:
    """Predicted ratings for (reviewer, item) pairs."""
    raw = F.nanvl(F.col("prediction").cast("double"), F.lit(None).cast("double"))
    return model.als.transform(indexed).select(
        "reviewer_id", "item_id", "rating", (F.lit(model.mean) + F.coalesce(raw, F.lit(0.0))).alias("prediction")
    )


def predicted_ratings(ratings: DataFrame) -> DataFrame:
    """Fit factors to rating rows and predict every rated (reviewer, item) pair; no row without ratings."""
    checkpoint_root(ratings.sparkSession)
    indexed = with_ids(rating_matrix(ratings))[0].checkpoint()
    if indexed.isEmpty():
        return indexed.select("reviewer_id", "item_id", "rating", F.lit(0.0).alias("prediction"))
    return predict(fit_factors(indexed), indexed)


def recommend(model: FactorModel, reviewers: DataFrame, users: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` best-predicted items for each of the given reviewers, with their predicted rating.

    Every given reviewer is scored against every item, so the work grows with the
    number of reviewers asked for; ask for the reviewers a page or a mailing needs.
    The mean is the same for every pair, so ranking by the factors alone is exact.
    """
    wanted = users.join(reviewers.select("reviewer_id"), "reviewer_id", "left_semi")
    recs = model.als.recommendForUserSubset(wanted, k).select("user", F.posexplode("recommendations").alias("pos", "rec"))
    return (
        recs.select(
            "user",
            (F.col("pos") + 1).alias("rank"),
            F.col("rec.item").alias("item"),
            (F.lit(model.mean) + F.col("rec.rating").cast("double")).alias("predicted_rating"),
        )
        .join(users, "user")
        .join(items, "item")
        .select("reviewer_id", "item_id", "rank", "predicted_rating")
    )


def held_out_split(matrix: DataFrame, seed: int = 3, fifths: int = 1) -> tuple[DataFrame, DataFrame]:
    """Deterministic split by a hash of the pair: ``fifths`` fifths are held out."""
    bucket = F.pmod(F.xxhash64("reviewer_id", "item_id", F.lit(seed)), F.lit(5))
    return matrix.where(bucket >= fifths), matrix.where(bucket < fifths)
