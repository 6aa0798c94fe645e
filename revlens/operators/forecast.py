"""Forecast of monthly review volume per category."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Reviews that the pattern of all categories weighs against a category's own.
POOLED_WEIGHT = 200


def forecast_volume(facts: DataFrame, year: int, month: int, seasons: int = 3, pooled: int = POOLED_WEIGHT) -> DataFrame:
    """Expected reviews of the 12 months from ``month`` of ``year`` on, for every category with earlier ones.

    A category's last 12 months are carried on with half of their latest yearly growth (its
    square root) and dealt over the months as in the last ``seasons`` years. Growth and months
    both lean on those of all categories, by ``pooled`` reviews, so that small categories don't
    follow their own noise. Only facts before the first month count; ``n`` and ``last_year``
    are the real numbers of the month and of the same month a year earlier. Undated facts are
    left out.
    """
    first = year * 12 + month - 1
    index = F.year("review_date") * 12 + F.month("review_date") - 1
    months = facts.where(F.col("review_date").isNotNull()).groupBy("category", index.alias("at")).agg(F.count(F.lit(1)).alias("n"))
    # From here on there is one row per category and month, however many facts there are.
    ahead = F.pmod(F.col("at") - first, F.lit(12)).cast("int").alias("ahead")
    years_back = F.floor((F.lit(first - 1) - F.col("at")) / 12).cast("int")
    months = months.select("category", ahead, years_back.alias("years_back"), "n")
    of = lambda condition: F.sum(F.when(condition, F.col("n")).otherwise(0))
    back = F.col("years_back")
    categories = months.where(back >= 0).select("category").distinct()
    grid = categories.select("category", F.explode(F.sequence(F.lit(0), F.lit(11))).alias("ahead"))
    seen = months.groupBy("category", "ahead").agg(
        of(back == -1).alias("n"), of(back == 0).alias("last_year"), of(back == 1).alias("before"), of(back.between(0, seasons - 1)).alias("season")
    )
    seen = grid.join(seen, ["category", "ahead"], "left").fillna(0)

    every = seen.groupBy("ahead").agg(*(F.sum(c).alias(f"all_{c}") for c in ("last_year", "before", "season")))
    whole = lambda c: every.select(F.sum(f"all_{c}")).scalar().cast("double")
    seen = seen.join(F.broadcast(every.select("ahead", "all_season")), "ahead")
    own = Window.partitionBy("category")
    total = lambda c: F.sum(c).over(own)
    common_growth = F.coalesce(F.try_divide(whole("last_year"), whole("before")), F.lit(1.0))
    common_share = F.coalesce(F.try_divide(F.col("all_season"), whole("season")), F.lit(1 / 12))
    growth = (total("last_year") + pooled * common_growth) / (total("before") + pooled)
    share = (F.col("season") + pooled * common_share) / (total("season") + pooled)
    at = F.col("ahead") + first
    return seen.select(
        "category",
        F.floor(at / 12).cast("int").alias("year"),
        (at % 12 + 1).cast("int").alias("month"),
        "n",
        "last_year",
        (total("last_year") * F.sqrt(growth) * share).alias("forecast"),
    )


def forecast_errors(forecasts: DataFrame) -> DataFrame:
    """One row: summed absolute errors of the forecast and of repeating last year, and the reviews there were."""
    error = lambda c: F.coalesce(F.sum(F.abs(F.col(c) - F.col("n"))), F.lit(0)).cast("double")
    return forecasts.agg(
        F.coalesce(F.sum("n"), F.lit(0)).alias("reviews"), error("forecast").alias("forecast_error"), error("last_year").alias("last_year_error")
    )
