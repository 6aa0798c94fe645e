"""Times when an item suddenly gets ratings from several people."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def rating_bursts(ratings: DataFrame, hours: int = 24, min_reviewers: int = 3) -> DataFrame:
    """Runs of an item's ratings, each at most ``hours`` after the one before, by ``min_reviewers`` people or more.

    ``ratings`` holds reviewer_id, item_id, rating and rated_at; rows without a time are left
    out and identical rows count once. Returns item_id, started_at, ended_at, n, reviewers,
    pct_five (five-star share of the burst's stars) and pct_five_rest (that of the item's
    other ratings).

    The rating before each one is sought within its day first and then among the last
    ratings of earlier days, and runs are numbered the same way, so that no task holds all
    ratings of a popular item.
    """
    timed = ratings.where("rated_at is not null").select("reviewer_id", "item_id", "rating", "rated_at").distinct()
    timed = timed.withColumns({"at": F.unix_micros("rated_at"), "day": F.unix_date(F.to_date("rated_at"))})
    in_day = Window.partitionBy("item_id", "day").orderBy("at")
    so_far = in_day.rangeBetween(Window.unboundedPreceding, Window.currentRow)
    over_days = Window.partitionBy("item_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)

    moments = timed.select("item_id", "day", "at").distinct()
    last = moments.groupBy("item_id", "day").agg(F.max("at").alias("last"))
    last = last.select("item_id", "day", F.max("last").over(over_days).alias("last_before"))
    gap = F.col("at") - F.coalesce(F.lag("at").over(in_day), "last_before")
    moments = moments.join(last, ["item_id", "day"]).withColumn("starts", (F.coalesce(gap > hours * 3_600_000_000, F.lit(True))).cast("long"))
    started = moments.groupBy("item_id", "day").agg(F.sum("starts").alias("started"))
    started = started.select("item_id", "day", F.coalesce(F.sum("started").over(over_days), F.lit(0)).alias("started_before"))
    moments = moments.join(started, ["item_id", "day"])
    runs = moments.select("item_id", "at", (F.sum("starts").over(so_far) + F.col("started_before")).alias("run"))

    five = F.count_if(F.col("rating") == 5.0)
    found = (
        timed.join(runs, ["item_id", "at"])
        .groupBy("item_id", "run")
        .agg(
            F.min("rated_at").alias("started_at"), F.max("rated_at").alias("ended_at"), F.count("*").alias("n"),
            F.count_distinct("reviewer_id").alias("reviewers"), F.count("rating").alias("stars"), five.alias("fives"),
        )
        .where(F.col("reviewers") >= min_reviewers)
    )
    whole = timed.groupBy("item_id").agg(F.count("rating").alias("all_stars"), five.alias("all_fives"))
    share = lambda fives, stars: F.try_divide(100.0 * fives, stars)
    return found.join(whole, "item_id").select(
        "item_id", "started_at", "ended_at", "n", "reviewers", share(F.col("fives"), F.col("stars")).alias("pct_five"),
        share(F.col("all_fives") - F.col("fives"), F.col("all_stars") - F.col("stars")).alias("pct_five_rest"),
    )
