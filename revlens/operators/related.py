"""Products ranked by the lists of related products that lead to them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens.plans.workspace import checkpoint_root

#: Lists of related products in a product's metadata.
KINDS = ("also_bought", "also_viewed", "bought_together")


def related_links(products: DataFrame) -> DataFrame:
    """Links (item_id, to_id, weight): how many kinds of lists of one product name another.

    ``products`` holds asin and related (JSON object text). Repeated listings add nothing,
    and links of a product to itself are left out.
    """
    lists = F.from_json("related", ", ".join(f"{kind} array<string>" for kind in KINDS))
    named = products.where(F.ltrim("related").startswith("{")).select("asin", lists.alias("lists"))
    named = named.select(
        F.col("asin").alias("item_id"),
        F.explode(F.array(*(F.struct(F.lit(kind).alias("kind"), F.col(f"lists.{kind}").alias("ids")) for kind in KINDS))).alias("list"),
    )
    named = named.select("item_id", "list.kind", F.explode("list.ids").alias("to_id")).where("to_id is not null")
    return named.distinct().groupBy("item_id", "to_id").agg(F.count("*").alias("weight"))


def related_ranking(products: DataFrame, passed_on: float = 0.85, tolerance: float = 1e-5, rounds_per_check: int = 4) -> DataFrame:
    """Score every product by the scores of those that link to it: item_id, links_in, score.

    A product passes the share ``passed_on`` of its score on along its links by weight, or
    evenly to all products if it has none; the rest is spread evenly. Scores add up to 1.

    What products without links give to all is the same for each, so it only stretches all
    scores: they are left out while scores settle, and the sum is set to 1 at the end. Rounds
    end when no score grows by more than ``tolerance`` of itself.
    """
    checkpoint_root(products.sparkSession)
    all_links = related_links(products).checkpoint()
    named = products.select(F.col("asin").alias("item_id")).union(all_links.select("to_id")).distinct()
    links = all_links.where("item_id <> to_id")
    given = links.groupBy("item_id").agg(F.sum("weight").alias("given"))
    shares = links.join(given, "item_id").select("item_id", "to_id", (passed_on * F.col("weight") / F.col("given")).alias("share")).checkpoint()
    arriving = links.groupBy(F.col("to_id").alias("item_id")).agg(F.count("*").alias("links_in"))
    nodes = named.join(arriving, "item_id", "left").fillna(0, ["links_in"]).checkpoint()
    base = nodes.select("item_id", F.lit(1.0).alias("score"))
    scores, growth = base, 1.0
    while growth > tolerance:
        for _ in range(rounds_per_check):
            before = scores
            passed = shares.join(before, "item_id").select(F.col("to_id").alias("item_id"), (F.col("share") * F.col("score")).alias("score"))
            scores = base.union(passed).groupBy("item_id").agg(F.sum("score").alias("score"))
        scores = scores.join(before.toDF("item_id", "before"), "item_id").checkpoint()
        growth = scores.agg(F.max(1 - F.col("before") / F.col("score"))).first()[0] or 0.0
        scores = scores.drop("before")
    total = scores.agg(F.sum("score")).first()[0] or 1.0
    return nodes.join(scores, "item_id").select("item_id", "links_in", (F.col("score") / total).alias("score"))
