"""Expected ratings from learned tastes, and a test of them on later ratings.

What people choose to rate tells what they like. Items are placed by who rates them
(factors of the reviewer-item incidence), and a reviewer's taste is the mean place of what
they rated. An expected rating is the item's fair rating, plus the reviewer's leniency,
plus what the closeness of taste and item has been worth in past ratings.
"""

from __future__ import annotations

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.recommendation import ALS
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revlens.operators.leniency import fair_ratings, rating_cells, reviewer_leniency
from revlens.operators.recommend import dense_ids
from revlens.plans.workspace import checkpoint_root

FEATURES = ("closeness", "closeness_squared", "warmth")


class TasteModel:
    """Reviewers with leniency and taste, items with fair rating and place, and what closeness is worth."""

    def __init__(self, reviewers: DataFrame, items: DataFrame, worth, lowest: float, highest: float):
        self.reviewers, self.items, self.worth = reviewers, items, worth
        self.lowest, self.highest = lowest, highest


def fit_tastes(ratings: DataFrame, rank: int = 10, seed: int = 11) -> TasteModel | None:
    """Learn from ``ratings`` (reviewer_id, item_id, rating); None if no row has a rating."""
    checkpoint_root(ratings.sparkSession)
    cells = rating_cells(ratings).checkpoint()
    lowest, highest = cells.agg(F.min(F.col("total") / F.col("n")), F.max(F.col("total") / F.col("n"))).first()
    if lowest is None:
        return None
    leniency = reviewer_leniency(cells, tolerance=1e-3)
    items = fair_ratings(cells, leniency).select("item_id", "fair_rating")
    users, numbers = dense_ids(cells, "reviewer_id", "user"), dense_ids(cells, "item_id", "item")
    rated = cells.join(users, "reviewer_id").join(numbers, "item_id").select("user", "item", F.lit(1.0).alias("seen"))
    als = ALS(
        userCol="user", itemCol="item", ratingCol="seen", implicitPrefs=True, rank=rank, regParam=0.1, alpha=1.0, seed=seed, checkpointInterval=5
    )
    place = F.col("features").cast("array<double>")
    size = F.sqrt(F.aggregate(place, F.lit(0.0), lambda total, x: total + x * x))
    places = als.fit(rated).itemFactors.select(F.col("id").alias("item"), F.transform(place, lambda x: F.coalesce(F.try_divide(x, size), F.lit(0.0))).alias("place"))
    items = items.join(numbers, "item_id").join(places, "item").select("item_id", "fair_rating", "place").checkpoint()

    seen = cells.join(leniency, "reviewer_id").join(items, "item_id")
    seen = seen.withColumn("surplus", F.col("total") / F.col("n") - F.col("fair_rating") - F.col("leniency"))
    sums = lambda weight: F.array(*(F.sum(F.get("place", F.lit(i)) * weight) for i in range(rank)))
    reviewers = seen.groupBy("reviewer_id").agg(
        F.first("leniency").alias("leniency"), F.count("*").alias("rated"), sums(F.lit(1.0)).alias("taste"), sums(F.col("surplus")).alias("liking")
    ).checkpoint()
    # A past rating is judged by the reviewer's other ratings alone.
    own = seen.drop("leniency").join(reviewers, "reviewer_id")
    own = own.withColumns(_features(F.lit(1), F.col("surplus"))).select(*FEATURES, "surplus", F.col("n").cast("double").alias("n"))
    training = VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(own)
    worth = LinearRegression(labelCol="surplus", weightCol="n", solver="normal", regParam=1e-6).fit(training)
    return TasteModel(reviewers, items, worth, lowest, highest)


def expected_ratings(model: TasteModel, pairs: DataFrame) -> DataFrame:
    """Add ``predicted`` to the rows of ``pairs`` whose reviewer and item the model knows."""
    known = pairs.join(model.reviewers, "reviewer_id").join(model.items, "item_id")
    known = known.withColumns(_features(F.lit(0), F.lit(0.0)))
    surplus = F.lit(float(model.worth.intercept))
    for name, weight in zip(FEATURES, model.worth.coefficients):
        surplus = surplus + F.col(name) * float(weight)
    predicted = F.col("fair_rating") + F.col("leniency") + surplus
    return known.select(*pairs.columns, F.greatest(F.least(predicted, F.lit(model.highest)), F.lit(model.lowest)).alias("predicted"))


def _features(own: Column, own_surplus: Column) -> dict[str, Column]:
    """Closeness of taste and item, without ``own`` ratings of that very item in the taste."""
    product = lambda a: F.aggregate(F.zip_with(a, "place", lambda x, y: x * y), F.lit(0.0), lambda total, x: total + x)
    others = F.col("rated") - own
    closeness = F.coalesce(F.try_divide(product("taste") - own, others), F.lit(0.0))
    warmth = (product("liking") - own_surplus) / (others + 3)
    return {"closeness": closeness, "closeness_squared": closeness * closeness, "warmth": warmth}


def backtest(ratings: DataFrame, split: str) -> DataFrame:
    """Predict ratings given from ``split`` (a UTC timestamp) on, from earlier ones alone.

    ``ratings`` holds reviewer_id, item_id, rating and rated_at. Judged are later ratings by
    known reviewers of known items that they had not rated before; repeated rows stay.
    Returns these with item_mean, the item's plain mean before the split, and predicted.
    """
    dated = ratings.where("rating is not null and rated_at is not null").select("reviewer_id", "item_id", "rated_at", "rating")
    border = F.timestamp_micros(F.unix_micros(F.to_timestamp_ltz(F.lit(f"{split}+00:00"))))
    before, after = dated.where(F.col("rated_at") < border), dated.where(F.col("rated_at") >= border)
    model = fit_tastes(before)
    if model is None:
        return after.limit(0).select("*", F.lit(0.0).alias("item_mean"), F.lit(0.0).alias("predicted"))
    fresh = after.join(before.select("reviewer_id", "item_id").distinct(), ["reviewer_id", "item_id"], "left_anti")
    means = before.groupBy("item_id").agg((F.sum("rating") / F.count("rating")).alias("item_mean"))
    judged = expected_ratings(model, fresh.join(means, "item_id"))
    return judged.select("reviewer_id", "item_id", "rated_at", "rating", "item_mean", "predicted")


def prediction_errors(judged: DataFrame) -> DataFrame:
    """One row: how many ratings a backtest judged, and the root mean squared error of item_mean and of predicted."""
    error = lambda name: F.sqrt(F.avg(F.pow(F.col(name) - F.col("rating"), F.lit(2)))).alias(f"{name}_error")
    return judged.agg(F.count("*").alias("n"), error("item_mean"), error("predicted"))
