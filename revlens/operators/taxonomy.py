"""Sales and ratings at every level of the product taxonomy."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revlens.operators.item_totals import item_totals_from_reviews, weighted_stats

SEPARATOR = " > "


def taxonomy_nodes(paths: str) -> Column:
    """Every beginning of every path as text, each once: ``[[a, b], [c]]`` gives a, a > b and c."""
    filled = F.filter(paths, lambda path: F.size(path) > 0)
    beginnings = F.transform(
        filled,
        lambda path: F.transform(
            F.sequence(F.lit(1), F.size(path)), lambda depth: F.array_join(F.slice(path, 1, depth), SEPARATOR)
        ),
    )
    return F.array_distinct(F.flatten(beginnings))


def taxonomy_sales(reviews: DataFrame, products: DataFrame) -> DataFrame:
    """Volume, sales and mean rating per taxonomy node; ``products`` hold their ``paths``.

    A review counts once for a node, however many paths of its product pass through it.
    """
    nodes = item_totals_from_reviews(reviews, products).withColumn("path", F.explode(taxonomy_nodes("paths")))
    return nodes.groupBy("path").agg(*weighted_stats()).select(
        "path", "n", F.col("sales").cast("decimal(22,2)").alias("sales"), "avg_rating"
    )
