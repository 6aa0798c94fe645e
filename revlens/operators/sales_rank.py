"""How well review volume stands in for sales: its rank correlation with the real sales rank."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revlens.plans.workspace import checkpoint_root


def sales_ranks(product_lines: DataFrame) -> DataFrame:
    """The best rank of each product in each category that any of its listings names.

    Listings whose ``salesRank`` isn't a JSON object of whole numbers are left out.
    """
    ranks = F.from_json("salesRank", "map<string,bigint>")
    lines = product_lines.select(F.col("asin").alias("item_id"), ranks.alias("ranks"))
    lines = lines.where(F.col("item_id").isNotNull() & F.forall(F.map_values("ranks"), lambda r: r.isNotNull()))
    named = lines.select("item_id", F.explode("ranks").alias("rank_category", "rank"))
    return named.groupBy("rank_category", "item_id").agg(F.min("rank").alias("rank"))


def proxy_correlation(product_lines: DataFrame, totals: DataFrame) -> DataFrame:
    """Per rank category: products, and how review volume and sales proxy correlate with the sales rank.

    ``totals`` has ``item_id``, ``n`` and ``sales``; products missing there count as 0. Equal
    values share their mean position; a correlation is NULL if either side has one value only.
    -1 means that the proxy orders products exactly as sales do.
    """
    checkpoint_root(product_lines.sparkSession)
    rated = sales_ranks(product_lines).join(totals.select("item_id", "n", "sales"), "item_id", "left")
    rated = rated.fillna(0, ["n"]).withColumn("sales", F.coalesce("sales", F.lit(0).cast("decimal(22,2)")))
    # Products that agree in all three values are one row from here on.
    rated = rated.groupBy("rank_category", "rank", "n", "sales").agg(F.count(F.lit(1)).alias("products")).checkpoint()
    by_rank = _positions(rated, "rank")
    placed = rated.join(by_rank.select("rank_category", "rank", F.col("position").alias("rank_position")), ["rank_category", "rank"])
    found = by_rank.groupBy("rank_category").agg(F.sum("products").alias("products"), _squares().alias("rank_squares"))
    for proxy in ("n", "sales"):
        positions = _positions(rated, proxy)
        # Summed per value first, since very many products can share one, such as no reviews.
        sums = placed.groupBy("rank_category", proxy).agg(F.sum(F.col("rank_position") * F.col("products")).alias("rank_sum"))
        both = positions.join(sums, ["rank_category", proxy]).groupBy("rank_category")
        both = both.agg(F.sum(F.col("position") * F.col("rank_sum")).alias("_common"), _squares().alias("_squares"))
        corr = F.col("_common") / F.nullif(F.sqrt(F.col("_squares") * F.col("rank_squares")), F.lit(0.0))
        found = found.join(both, "rank_category").withColumn(f"corr_{proxy}", F.round(corr, 4)).drop("_common", "_squares")
    return found.select("rank_category", "products", "corr_n", "corr_sales")


def _squares():
    return F.sum(F.col("position") * F.col("position") * F.col("products"))


def _positions(rated: DataFrame, value: str) -> DataFrame:
    """Each category's distinct values with the distance of their mean position from the middle, doubled.

    Values are sorted across partitions; each then needs only its own partition's rows and
    the totals of the partitions before it, so no category has to fit in one task.
    """
    counts = rated.groupBy("rank_category", value).agg(F.sum("products").alias("products"))
    spread = counts.repartitionByRange("rank_category", value).withColumn("_part", F.spark_partition_id()).checkpoint()
    per_part = Window.partitionBy("rank_category").orderBy("_part")
    totals = spread.groupBy("rank_category", "_part").agg(F.sum("products").alias("_here")).select(
        "rank_category",
        "_part",
        (F.sum("_here").over(per_part) - F.col("_here")).alias("_before"),
        F.sum("_here").over(Window.partitionBy("rank_category")).alias("_all"),
    )
    up_to = F.sum("products").over(Window.partitionBy("rank_category", "_part").orderBy(value))
    position = 2 * (F.col("_before") + up_to) - F.col("products") - F.col("_all")
    placed = spread.join(totals, ["rank_category", "_part"])
    return placed.select("rank_category", value, "products", position.cast("double").alias("position"))
