"""Filtering, sorting, column choice and paging of a stored report, as the dashboard tables do."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame


def report_page(
    report: DataFrame,
    where: Column | None = None,
    order_by: list[Column] | None = None,
    columns: list[str] | None = None,
    page: int = 0,
    size: int = 10,
) -> DataFrame:
    """Rows ``page * size + 1`` to ``page * size + size`` of the filtered, ordered report."""
    if page < 0 or size <= 0:
        raise ValueError("page must be >= 0 and size > 0")
    out = report if where is None else report.where(where)
    if order_by:
        out = out.orderBy(*order_by)
    if columns:
        out = out.select(*columns)
    if page:
        out = out.offset(page * size)
    return out.limit(size)
