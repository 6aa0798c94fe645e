"""Incremental maintenance of the fact table and of the product dimension.

Facts: each run appends the review lines landed since the stored mark. A run writes
its facts, the quarantined lines without a category, and the lines that landed at its
newest moment into folders named ``run=<n>``. The facts come last, and only a finished
facts folder counts: a run that stops earlier is repeated in full. Lines that land later
with exactly the newest moment are told apart from those stored, so none is skipped.

Products: each merge writes a new version of the whole table, one row per item,
where listings of the new batch win over the stored ones. Readers take the
newest finished version.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens import schemas
from revlens.operators import ingest
from revlens.sources.committed import committed_values

RUN_COLUMN = "run"
VERSION_COLUMN = "version"


def _beside(facts_root: str, name: str) -> str:
    return f"{facts_root.rstrip('/')}_{name}"


def append_new_lines(spark: SparkSession, review_lines: DataFrame, product_lines: DataFrame, facts_root: str) -> int | None:
    """Join the lines that are not stored yet and append them; returns the run's number.

    Returns None when nothing new has landed.
    """
    last = max(committed_values(spark, facts_root, RUN_COLUMN), default=0)
    fresh = review_lines
    if last:
        newest = spark.read.schema(review_lines.schema).parquet(f"{_beside(facts_root, 'newest_lines')}/{RUN_COLUMN}={last}")
        mark = newest.agg(F.max(F.unix_micros("landed_at"))).first()[0]
        # Comparing the stored column with a timestamp literal lets the Parquet scan skip old row groups.
        at_mark = review_lines.where(F.col("landed_at") == F.lit(from_micros(mark))).exceptAll(newest)
        fresh = review_lines.where(F.col("landed_at") > F.lit(from_micros(mark))).unionByName(at_mark)
    until = fresh.agg(F.max(F.unix_micros("landed_at"))).first()[0]
    if until is None:
        return None
    run = f"{RUN_COLUMN}={last + 1}"
    batch = fresh.where(F.col("landed_at") <= F.lit(from_micros(until)))
    newest = review_lines.where(F.col("landed_at") == F.lit(from_micros(until)))
    newest.write.mode("overwrite").parquet(f"{_beside(facts_root, 'newest_lines')}/{run}")
    ingest.quarantined_review_lines(batch).write.mode("overwrite").parquet(f"{_beside(facts_root, 'quarantine')}/{run}")
    # Each run's batch is joined with the planner's choice: broadcast products when
    # small, otherwise adaptive execution splits a hot item's partition.
    facts = ingest.build_facts(ingest.reviews_from_lines(batch), ingest.products_from_lines(product_lines))
    facts.write.mode("overwrite").parquet(f"{facts_root.rstrip('/')}/{run}")
    return last + 1


def read_facts(spark: SparkSession, facts_root: str) -> DataFrame:
    """The facts of all finished runs."""
    folders = committed_values(spark, facts_root, RUN_COLUMN).values()
    return spark.read.schema(schemas.FACTS).parquet(*sorted(folders)).select(*schemas.FACT_COLUMNS)


def read_quarantine(spark: SparkSession, facts_root: str) -> DataFrame:
    """The lines without a category of all finished runs."""
    runs = sorted(committed_values(spark, facts_root, RUN_COLUMN))
    return spark.read.parquet(*(f"{_beside(facts_root, 'quarantine')}/{RUN_COLUMN}={run}" for run in runs))


def merge_products(spark: SparkSession, new_products: DataFrame, table_root: str) -> int:
    """Upsert product rows by item_id into a new version of the stored product table."""
    current_version = max(committed_values(spark, table_root, VERSION_COLUMN), default=None)
    incoming = new_products.select(*schemas.PRODUCTS.fieldNames(), F.lit(1).alias("_newer"))
    if current_version is None:
        rows = incoming
        version = 1
    else:
        stored = read_products(spark, table_root, current_version).select(
            *schemas.PRODUCTS.fieldNames(), F.lit(0).alias("_newer")
        )
        rows = stored.unionByName(incoming)
        version = current_version + 1
    best = F.max(F.struct("_newer", "title", "price", "brand", "categories")).alias("p")
    merged = rows.groupBy("item_id").agg(best).select("item_id", "p.title", "p.price", "p.brand", "p.categories")
    merged.write.mode("overwrite").parquet(f"{table_root.rstrip('/')}/{VERSION_COLUMN}={version}")
    return version


def read_products(spark: SparkSession, table_root: str, version: int | None = None) -> DataFrame:
    """One version (the newest by default) of the stored product table."""
    v = version if version is not None else max(committed_values(spark, table_root, VERSION_COLUMN))
    return spark.read.schema(schemas.PRODUCTS).parquet(f"{table_root.rstrip('/')}/{VERSION_COLUMN}={v}")


def from_micros(value: int) -> dt.datetime:
    """UTC timestamp of epoch microseconds."""
    return dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(microseconds=value)


