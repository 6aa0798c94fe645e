"""Aggregates and ranking helpers shared by the report operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def review_stats() -> list[Column]:
    """Review volume (rows, repeats included) and mean of the non-NULL ratings."""
    return [F.count(F.lit(1)).alias("n"), F.avg("rating").alias("avg_rating")]


def sales_stats() -> list[Column]:
    """Review volume and the sales proxy: the list price added once per review, exactly."""
    return [F.count(F.lit(1)).alias("n"), F.sum("price").alias("sales")]


def by_n_then_key(*keys: str) -> list[Column]:
    """Order by ``n`` descending, ties by the keys ascending (byte order)."""
    return [F.col("n").desc()] + [F.col(k).asc() for k in keys]


def ranked_slice(df: DataFrame, order: list[Column], k: int | None = None, skip: int = 0) -> DataFrame:
    """Rows ``skip + 1`` to ``skip + k`` of an ordering (all after ``skip`` when ``k`` is None).

    Spark plans an ordered limit as a per-partition top-k followed by a merge, so
    only ``skip + k`` rows per partition ever move.
    """
    if k is not None and k < 0 or skip < 0:
        raise ValueError("k and skip must not be negative")
    out = df.orderBy(*order)
    if skip:
        out = out.offset(skip)
    if k is not None:
        out = out.limit(k)
    return out


def check_fraction(fraction: float) -> float:
    if not 0.0 <= fraction <= 1.0:
        raise ValueError(f"fraction must lie in [0, 1], got {fraction}")
    return fraction
