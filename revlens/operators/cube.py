"""One report for every mix of category, brand, year and month."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DIMENSIONS = {"category": "all_categories", "brand": "all_brands", "year": "all_years", "month": "all_months"}


def report_cube(facts: DataFrame) -> DataFrame:
    """Volume, sales and mean rating for all 16 selections of the four dimensions.

    A dimension outside the selection is NULL and its ``all_…`` flag true, so that totals
    stay apart from undated reviews. The facts are read once and summed at the finest grain;
    only these sums are spread over the selections.
    """
    finest = facts.groupBy("category", "brand", F.year("review_date").alias("year"), F.month("review_date").alias("month")).agg(
        F.count("*").alias("n"), F.sum("price").alias("sales"), F.sum("rating").alias("stars"), F.count("rating").alias("rated")
    )
    flags = [(F.grouping(dimension) == 1).alias(flag) for dimension, flag in DIMENSIONS.items()]
    cube = finest.cube(*DIMENSIONS).agg(
        *flags, F.sum("n").alias("n"), F.sum("sales").cast("decimal(22,2)").alias("sales"),
        F.try_divide(F.sum("stars"), F.sum("rated")).alias("avg_rating"),
    )
    # Without facts, the selection of no dimension would still give a row.
    return cube.where("n is not null").select(*DIMENSIONS, *DIMENSIONS.values(), "n", "sales", "avg_rating")
