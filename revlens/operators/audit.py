"""What becomes of landed review lines on their way into the fact table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens.functions import columns as C
from revlens.operators.ingest import products_with_paths


def landing_audit(review_lines: DataFrame, product_lines: DataFrame) -> DataFrame:
    """Lines and the facts they became, per category and outcome.

    Outcomes, checked in order: ``no_category`` (the file names none, so category is NULL),
    ``no_product`` (no product line has the asin), ``incomplete_product`` (product lines
    exist, but none is complete) and ``in_facts``. Lines are counted per item before products
    are joined, so an item that holds many of them is one row there.
    """
    lines = review_lines.groupBy(C.review_category("source_file").alias("category"), "asin").agg(F.count(F.lit(1)).alias("n"))
    listed = product_lines.where(F.col("asin").isNotNull()).select(F.col("asin").alias("item_id"), F.lit(0).alias("kept"))
    kept = products_with_paths(product_lines).select("item_id", F.lit(1).alias("kept"))
    listings = listed.unionAll(kept).groupBy("item_id").agg(F.sum("kept").alias("kept"))
    outcome = (
        F.when(F.col("category").isNull(), "no_category")
        .when(F.col("kept").isNull(), "no_product")
        .when(F.col("kept") == 0, "incomplete_product")
        .otherwise("in_facts")
    )
    fact_rows = F.when(F.col("outcome") == "in_facts", F.col("n") * F.col("kept")).otherwise(0)
    traced = lines.join(listings, lines.asin == listings.item_id, "left").withColumn("outcome", outcome)
    return traced.groupBy("category", "outcome").agg(F.sum("n").alias("n"), F.sum(fact_rows).alias("fact_rows"))


def unexplained_facts(audit: DataFrame, facts: DataFrame) -> DataFrame:
    """Categories whose stored facts are not as many as the audit expects, with both numbers."""
    expected = audit.where(F.col("fact_rows") > 0).groupBy("category").agg(F.sum("fact_rows").alias("expected"))
    stored = facts.groupBy("category").agg(F.count(F.lit(1)).alias("stored"))
    both = expected.join(stored, "category", "full").fillna(0, ["expected", "stored"])
    return both.where(F.col("expected") != F.col("stored"))
