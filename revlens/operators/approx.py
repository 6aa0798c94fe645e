"""Approximate audience size, price quantiles and top titles, for very large fact tables.

All three are single-pass sketch aggregates with bounded memory per group:
HyperLogLog++ for distinct counts, a quantile summary for percentiles and a
frequent-items sketch for the top titles. Partial sketches merge after the
shuffle, so a category holding a third of all rows still sends one sketch per
input partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Relative standard deviation of the distinct-count sketch: 1%, so estimates stay
# well inside a 5% error.
DISTINCT_RSD = 0.01
# Quantile summary accuracy: rank error at most n / 10,000.
QUANTILE_ACCURACY = 10000
# Items tracked by the frequent-items sketch: count error about 0.02% of all rows.
TOP_K_TRACKED = 10000


def distinct_reviewers_by_category(facts: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated number of distinct reviewers per category."""
    return (
        facts.groupBy("category")
        .agg(F.approx_count_distinct("reviewer_id", rsd).alias("reviewers"))
        .orderBy(F.col("reviewers").desc(), "category")
    )


def price_quantiles_by_category(facts: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate median and 90th-percentile review price per category.

    Each review contributes its price once; the values returned are prices that occur.
    """
    q = F.percentile_approx(F.col("price").cast("double"), [0.5, 0.9], accuracy)
    return (
        facts.groupBy("category")
        .agg(q.alias("_q"))
        .select("category", F.col("_q")[0].alias("median_price"), F.col("_q")[1].alias("p90_price"))
        .orderBy("category")
    )


def top_titles(facts: DataFrame, k: int = 10, tracked: int = TOP_K_TRACKED) -> DataFrame:
    """Approximate ``k`` most reviewed titles with estimated counts, in one pass."""
    sketch = F.expr(f"approx_top_k(title, {int(k)}, {int(tracked)})")
    return (
        facts.where(F.col("title").isNotNull())
        .agg(sketch.alias("_top"))
        .select(F.inline("_top"))
        .select(F.col("item").alias("title"), F.col("count").cast("bigint").alias("n"))
        .orderBy(F.col("n").desc(), "title")
    )
