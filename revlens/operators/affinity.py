"""Who rates alike: reviewers that move together, and items liked by the same people."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def coordinated_reviewers(ratings: DataFrame, hours: int = 72, min_items: int = 4) -> DataFrame:
    """Pairs of reviewers who rated at least ``min_items`` same items within ``hours`` of each other.

    Ratings of an item are cut into spans of ``hours``; a rating meets only those of its own
    and the next span, so a popular item is joined span by span and never with itself as a whole.
    """
    width = hours * 3600 * 1_000_000
    times = (
        ratings.where(F.col("rated_at").isNotNull())
        .select("item_id", "reviewer_id", F.unix_micros("rated_at").alias("at"))
        .distinct()
        .withColumn("span", F.floor(F.col("at") / F.lit(width)))
    )
    earlier = times.select("item_id", F.explode(F.array("span", F.col("span") + 1)).alias("span"),
                           F.col("reviewer_id").alias("first"), F.col("at").alias("first_at"))
    met = earlier.join(times, ["item_id", "span"]).where(
        (F.col("first") != F.col("reviewer_id")) & (F.col("at") - F.col("first_at")).between(0, width)
    )
    return (
        met.select(
            F.least("first", "reviewer_id").alias("reviewer_a"), F.greatest("first", "reviewer_id").alias("reviewer_b"), "item_id"
        )
        .distinct()
        .groupBy("reviewer_a", "reviewer_b")
        .agg(F.count(F.lit(1)).alias("items"))
        .where(F.col("items") >= min_items)
    )


def items_liked_together(ratings: DataFrame, k: int = 10, min_both: int = 3, liked: float = 4.0) -> DataFrame:
    """For every item, the ``k`` items most strongly liked by the same reviewers.

    Strength is both * both / (likes of the one * likes of the other); ties go to the smaller item.
    """
    likes = ratings.where(F.col("rating") >= liked).select("reviewer_id", "item_id").distinct()
    fans = likes.groupBy("item_id").agg(F.count(F.lit(1)).alias("fans"))
    other = likes.withColumnRenamed("item_id", "other_item_id")
    both = (
        likes.join(other, "reviewer_id")
        .where(F.col("item_id") < F.col("other_item_id"))
        .groupBy("item_id", "other_item_id")
        .agg(F.count(F.lit(1)).alias("both"))
        .where(F.col("both") >= min_both)
        .join(fans, "item_id")
        .join(fans.toDF("other_item_id", "other_fans"), "other_item_id")
        .withColumn("strength", (F.col("both") * F.col("both")) / (F.col("fans") * F.col("other_fans")))
    )
    directions = F.explode(
        F.array(
            F.struct(F.col("item_id").alias("item_id"), F.col("other_item_id").alias("other_item_id")),
            F.struct(F.col("other_item_id").alias("item_id"), F.col("item_id").alias("other_item_id")),
        )
    )
    rank = F.row_number().over(Window.partitionBy("item_id").orderBy(F.col("strength").desc(), "other_item_id"))
    return (
        both.select(directions.alias("pair"), "both", "strength")
        .select("pair.*", "both", "strength")
        .withColumn("rank", rank)
        .where(F.col("rank") <= k)
        .select("item_id", "other_item_id", "rank", "both", "strength")
    )
