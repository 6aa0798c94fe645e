"""Readers of the landed tables stored as Parquet under one folder.

A folder holds ``review_texts``, ``review_ratings``, ``product_meta`` and
``app_ratings`` (one Parquet dataset each). Readers return lazy DataFrames, so column pruning and
filters reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

REVIEW_TEXTS = "review_texts"
REVIEW_RATINGS = "review_ratings"
PRODUCT_META = "product_meta"
APP_RATINGS = "app_ratings"


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


def review_texts(spark: SparkSession, root: str) -> DataFrame:
    """Landed written-review lines, one row per delivered line."""
    return read_table(spark, root, REVIEW_TEXTS)


def review_ratings(spark: SparkSession, root: str) -> DataFrame:
    """Landed ratings-file lines, one row per delivered line."""
    return read_table(spark, root, REVIEW_RATINGS)


def product_meta(spark: SparkSession, root: str) -> DataFrame:
    """Product metadata lines, repeats included."""
    return read_table(spark, root, PRODUCT_META)


def app_ratings(spark: SparkSession, root: str) -> DataFrame:
    """Star ratings given in the mobile app, repeats included."""
    return read_table(spark, root, APP_RATINGS)
