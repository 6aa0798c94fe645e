"""Scoping of facts by category and date, and the dimension lists the dashboards offer."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DateLike = str | dt.date | None


def as_date(value: DateLike) -> dt.date | None:
    """Validate a date bound given as a ``date`` or ``YYYY-MM-DD`` text."""
    if value is None or isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(value)


def scope_reviews(
    facts: DataFrame, category: str | None = None, start: DateLike = None, end: DateLike = None
) -> DataFrame:
    """Facts of one category (exact match) within ``[start, end]``, plus ``year`` and ``month``.

    With a date bound, rows without a date are out; with none they stay with NULL
    ``year`` and ``month``. The filters are plain predicates, so they reach the
    Parquet scan and prune ``category`` partitions of a stored fact table.
    """
    start_d, end_d = as_date(start), as_date(end)
    cond = F.lit(True)
    if category is not None:
        cond = cond & (F.col("category") == F.lit(category))
    if start_d is not None:
        cond = cond & (F.col("review_date") >= F.lit(start_d))
    if end_d is not None:
        cond = cond & (F.col("review_date") <= F.lit(end_d))
    scoped = facts if (category is None and start_d is None and end_d is None) else facts.where(cond)
    return scoped.withColumns(
        {"year": F.year("review_date").cast("int"), "month": F.month("review_date").cast("int")}
    )


SCOPED_COLUMNS = ["item_id", "reviewer_id", "rating", "review_date", "category", "title", "price", "brand", "year", "month"]


def dimension_values(df: DataFrame, column: str) -> DataFrame:
    """Distinct values of one column (categories, years or months), compared exactly."""
    return df.select(column).distinct()
