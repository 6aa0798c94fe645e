"""Rings of suspect candidates: connected components of the graph in which two
candidates are linked when both reviewed the same item.

The graph is kept bipartite (candidate - item) instead of materialising every
candidate pair of an item, so a hot item reviewed by many candidates costs one
edge per candidate, not a square. Components are found by min-label propagation
with pointer jumping: each round takes the smallest label over an item's
candidates, then over a candidate's items, then replaces each label by its own
label. Every round is a few aggregations and joins, and the labels are
checkpointed to the session's shared checkpoint folder so that lineage stays
short and a lost executor only repeats the current round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens.operators.scope import DateLike, scope_reviews
from revlens.operators.suspects import five_star_profile, suspect_candidates
from revlens.plans.workspace import checkpoint_root


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Component of every node of a bipartite graph, labelled by its smallest node id.

    ``nodes`` has ``node``; ``edges`` has ``node`` and ``hub`` (the shared item).
    Returns ``node`` and ``label``. Rounds repeat until no label changes.
    """
    spark = nodes.sparkSession
    checkpoint_root(spark)
    links = edges.select("node", "hub").distinct().checkpoint()
    labels = nodes.select("node", F.col("node").alias("label")).distinct().checkpoint()
    while True:
        hub_min = links.join(labels, "node").groupBy("hub").agg(F.min("label").alias("hub_label"))
        via_hubs = links.join(hub_min, "hub").groupBy("node").agg(F.min("hub_label").alias("via"))
        step = labels.join(via_hubs, "node", "left").select(
            "node", F.least(F.col("label"), F.coalesce(F.col("via"), F.col("label"))).alias("label")
        )
        # Pointer jumping: a node adopts its label's label, halving chain lengths.
        parent = step.select(F.col("node").alias("label"), F.col("label").alias("grand"))
        jumped = step.join(parent, "label", "left").select(
            "node", F.least(F.col("label"), F.coalesce(F.col("grand"), F.col("label"))).alias("label")
        ).checkpoint()
        changed = jumped.join(labels.withColumnRenamed("label", "old"), "node").where(
            F.col("label") != F.col("old")
        ).limit(1).count()
        labels = jumped
        if changed == 0:
            return labels


def suspect_rings(
    facts: DataFrame, start: DateLike = None, end: DateLike = None, min_reviews: int = 50, min_pct: float = 70.0
) -> DataFrame:
    """Each suspect candidate's ring (smallest reviewer_id in its component) and ring size."""
    candidates = suspect_candidates(five_star_profile(facts, start, end), min_reviews, min_pct).select(
        F.col("reviewer_id").alias("node")
    )
    scoped = scope_reviews(facts, None, start, end).where(F.col("review_date").isNotNull())
    edges = scoped.join(candidates, scoped["reviewer_id"] == candidates["node"], "left_semi").select(
        F.col("reviewer_id").alias("node"), F.col("item_id").alias("hub")
    )
    labels = connected_components(candidates, edges)
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("ring_size"))
    return (
        labels.join(sizes, "label")
        .select(F.col("node").alias("reviewer_id"), F.col("label").alias("ring"), "ring_size")
        .orderBy("ring", "reviewer_id")
    )
