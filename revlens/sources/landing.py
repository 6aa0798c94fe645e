"""Readers of raw landing files: ratings CSV, review JSON Lines and product JSON Lines.

Each reader declares the file schema and captures the path of the file a line
came from, which carries the category. The output has the same columns as the
landed tables, so the cleaning operators in ``revlens.operators.ingest`` work on
either.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens import schemas


def _file_path() -> F.Column:
    # _metadata.file_path is a URI; decode its %XX escapes so categories read as typed,
    # keeping a literal '+' (form decoding would turn it into a blank).
    return F.try_url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))


def read_rating_files(spark: SparkSession, path: str) -> DataFrame:
    """Headerless ratings CSV lines with their source file."""
    return (
        spark.read.schema(schemas.RATING_LINE)
        .option("header", "false")
        .option("recursiveFileLookup", "true")
        .csv(path)
        .select(*schemas.RATING_LINE.fieldNames(), _file_path().alias("source_file"))
    )


def read_review_files(spark: SparkSession, path: str) -> DataFrame:
    """Written-review JSON lines with their source file."""
    return (
        spark.read.schema(schemas.REVIEW_LINE)
        .option("recursiveFileLookup", "true")
        .json(path)
        .select(*schemas.REVIEW_LINE.fieldNames(), _file_path().alias("source_file"))
    )


def read_product_files(spark: SparkSession, path: str) -> DataFrame:
    """Product metadata JSON lines; only the five columns the analyses use are read."""
    return spark.read.schema(schemas.PRODUCT_LINE).option("recursiveFileLookup", "true").json(path)
