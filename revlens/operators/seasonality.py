"""Seasonal correlation between categories.

Reviews are first counted per (category, month of the year): at most 12 rows per
category. Everything after that works on this small table, so the pairing of
categories never touches review rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def category_month_matrix(facts: DataFrame) -> DataFrame:
    """Counts per (month, category) on the months in which every category has reviews.

    Months are of the year, all years pooled; rows without a date are not counted.
    """
    counts = facts.groupBy("category", F.month("review_date").cast("int").alias("month")).agg(
        F.count(F.lit(1)).alias("n")
    )
    # The category count is a scalar subquery over this small table, and the
    # window spans one month of it: at most one row per category.
    all_categories = counts.select(F.count_distinct("category")).scalar()
    in_month = F.count(F.lit(1)).over(Window.partitionBy("month"))
    marked = counts.select("month", "category", "n", in_month.alias("_m"))
    return (
        marked.where(F.col("month").isNotNull() & (F.col("_m") == all_categories))
        .select("month", "category", "n")
        .orderBy("month", "category")
    )


def category_correlation(matrix: DataFrame, places: int = 4) -> DataFrame:
    """Pearson correlation of the monthly counts for each ordered pair of categories.

    NULL when undefined: fewer than two months or a constant series.
    """
    a = matrix.select("month", F.col("category").alias("category_a"), F.col("n").cast("double").alias("x"))
    b = matrix.select("month", F.col("category").alias("category_b"), F.col("n").cast("double").alias("y"))
    pairs = a.join(b, "month").where(F.col("category_a") != F.col("category_b"))
    corr = F.try_divide(F.covar_pop("x", "y"), F.stddev_pop("x") * F.stddev_pop("y"))
    return (
        pairs.groupBy("category_a", "category_b")
        .agg(F.round(corr, places).alias("corr"))
        .orderBy("category_a", "category_b")
    )


def correlation_matrix(pairs: DataFrame) -> DataFrame:
    """The square, labelled matrix: one row per category, one column per category, 1.0 on the diagonal."""
    names = pairs.select(F.col("category_a").alias("category")).union(pairs.select("category_b")).distinct()
    diagonal = names.select(F.col("category").alias("category_a"), F.col("category").alias("category_b"), F.lit(1.0).alias("corr"))
    full = pairs.select("category_a", "category_b", "corr").unionByName(diagonal)
    return (
        full.groupBy(F.col("category_a").alias("category"))
        .pivot("category_b")
        .agg(F.first("corr"))
        .orderBy("category")
    )


def correlation_profile(pairs: DataFrame, category: str) -> DataFrame:
    """One category's correlation with each other category."""
    return (
        pairs.where(F.col("category_a") == F.lit(category))
        .select(F.col("category_b").alias("other_category"), "corr")
        .orderBy(F.col("corr").desc_nulls_last(), "other_category")
    )


def category_year_month_matrix(facts: DataFrame) -> DataFrame:
    """Counts per calendar month and category, zeros included, with years kept apart.

    ``shared`` marks months in which every category has reviews. Categories whose reviews all
    lack a date count as categories too.
    """
    counts = facts.groupBy(
        "category", F.year("review_date").cast("int").alias("year"), F.month("review_date").cast("int").alias("month")
    ).agg(F.count(F.lit(1)).alias("n"))
    # One row per month with a small map: its size is the number of categories.
    categories = counts.select(F.collect_set("category")).scalar()
    months = (
        counts.where(F.col("year").isNotNull())
        .groupBy("year", "month")
        .agg(F.map_from_entries(F.collect_list(F.struct("category", "n"))).alias("found"))
    )
    rows = months.select("year", "month", "found", F.explode(categories).alias("category"))
    return rows.select(
        "year",
        "month",
        "category",
        F.coalesce(F.try_element_at("found", F.col("category")), F.lit(0)).cast("bigint").alias("n"),
        (F.size("found") == F.size(categories)).alias("shared"),
    )
