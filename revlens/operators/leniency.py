"""Item ratings without their reviewers' habits, by least squares.

Every rating is explained as the fair rating of its item plus the leniency of its reviewer.
Fair ratings follow from leniencies (a mean per item), so only these are solved for, by
conjugate gradients. Each round is one pass over the distinct (reviewer, item) cells and
one small aggregate; nothing but a few sums reaches the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens.plans.workspace import checkpoint_root


def rating_cells(ratings: DataFrame) -> DataFrame:
    """Count and sum of the non-NULL ratings of every (reviewer, item)."""
    rated = ratings.where("rating is not null").groupBy("reviewer_id", "item_id")
    return rated.agg(F.count("*").alias("n"), F.sum("rating").alias("total"))


def reviewer_leniency(cells: DataFrame, damping: float = 5.0, tolerance: float = 1e-4, most_rounds: int = 500) -> DataFrame:
    """How many stars above an item's fair rating each reviewer gives: reviewer_id, leniency.

    Minimises the squared differences of all ratings plus ``damping`` times the squared
    leniencies. The equations' inverse has no row sum above 1 / ``damping``, so no leniency
    is off by more than the largest remainder divided by ``damping``; rounds end once that
    is below ``tolerance``. Raises RuntimeError if ``most_rounds`` do not get there.
    """
    items = cells.groupBy("item_id").agg(F.sum("n").alias("item_n"), (F.sum("total") / F.sum("n")).alias("mean"))
    own = cells.join(items, "item_id").groupBy("reviewer_id")
    state = own.agg(
        F.lit(0.0).alias("leniency"),
        F.sum(F.col("total") - F.col("n") * F.col("mean")).alias("remainder"),
        (F.sum(F.col("n") - F.col("n") * F.col("n") / F.col("item_n")) + damping).alias("diagonal"),
        F.sum("n").alias("own_n"),
    )
    state = state.withColumn("step", F.col("remainder") / F.col("diagonal")).checkpoint()
    for _ in range(most_rounds):
        # What the equations make of "step": (n + damping) * step, less the mean step of each item's ratings.
        weighted = cells.select("reviewer_id", "item_id", "n").join(state.select("reviewer_id", "step"), "reviewer_id")
        means = weighted.groupBy("item_id").agg((F.sum(F.col("n") * F.col("step")) / F.sum("n")).alias("mean_step"))
        shared = cells.select("reviewer_id", "item_id", "n").join(means, "item_id")
        shared = shared.groupBy("reviewer_id").agg(F.sum(F.col("n") * F.col("mean_step")).alias("shared"))
        image = (F.col("own_n") + damping) * F.col("step") - F.col("shared")
        state = state.join(shared, "reviewer_id").withColumn("image", image).drop("shared").checkpoint()
        across = lambda a, b: F.coalesce(F.sum(F.col(a) * F.col(b) / F.col("diagonal")), F.lit(0.0))
        bent, now, mixed, images, largest = state.agg(
            F.coalesce(F.sum(F.col("step") * F.col("image")), F.lit(0.0)), across("remainder", "remainder"),
            across("remainder", "image"), across("image", "image"), F.coalesce(F.max(F.abs("remainder")), F.lit(0.0)),
        ).first()
        if largest <= tolerance * damping:
            return state.select("reviewer_id", "leniency")
        length = now / bent
        after = max(now - 2 * length * mixed + length * length * images, 0.0)
        state = state.select(
            "reviewer_id", "diagonal", "own_n",
            (F.col("leniency") + length * F.col("step")).alias("leniency"),
            (F.col("remainder") - length * F.col("image")).alias("remainder"), "step",
        ).withColumn("step", F.col("remainder") / F.col("diagonal") + after / now * F.col("step"))
    raise RuntimeError(f"no solution within {tolerance} after {most_rounds} rounds")


def fair_ratings(cells: DataFrame, leniency: DataFrame) -> DataFrame:
    """Each item's ratings, plain and with its reviewers' leniency taken off: item_id, n, avg_rating, fair_rating."""
    return (
        cells.join(leniency, "reviewer_id")
        .groupBy("item_id")
        .agg(
            F.sum("n").alias("n"), (F.sum("total") / F.sum("n")).alias("avg_rating"),
            (F.sum(F.col("total") - F.col("n") * F.col("leniency")) / F.sum("n")).alias("fair_rating"),
        )
    )


def leniency_adjusted_ratings(ratings: DataFrame, damping: float = 5.0, tolerance: float = 1e-4) -> DataFrame:
    """Fair ratings of all items in ``ratings`` (reviewer_id, item_id, rating); repeated rows count each."""
    checkpoint_root(ratings.sparkSession)
    cells = rating_cells(ratings).checkpoint()
    return fair_ratings(cells, reviewer_leniency(cells, damping, tolerance))
