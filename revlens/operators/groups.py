"""Dense groups in a graph of reviewers: how tightly each member is bound in."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revlens.operators.rings import connected_components
from revlens.plans.workspace import checkpoint_root


def densities(links: DataFrame) -> DataFrame:
    """Rows (node, density): the greatest k for which a set of nodes exists, this one included, with k links each inside the set.

    ``links`` holds node and other, every link in both directions. Estimates start at the
    number of links. A node's next estimate is the greatest k such that k of its neighbours
    are estimated at k or more; when nothing falls any more, the estimates are the densities.
    """
    current = links.groupBy("node").agg(F.count("*").cast("int").alias("density")).checkpoint()
    downwards = Window.partitionBy("node").orderBy(F.desc("level"))
    while True:
        levels = links.join(current.toDF("other", "level"), "other").groupBy("node", "level").agg(F.count("*").alias("neighbours"))
        reached = F.least(F.col("level"), F.sum("neighbours").over(downwards)).cast("int")
        held = levels.select("node", reached.alias("reached")).groupBy("node").agg(F.max("reached").alias("reached"))
        after = current.join(held, "node").select("node", F.least("density", "reached").alias("density"), (F.col("reached") < F.col("density")).alias("fell"))
        after = after.checkpoint()
        fell = after.where("fell").limit(1).count()
        current = after.drop("fell")
        if not fell:
            return current


def dense_groups(pairs: DataFrame) -> DataFrame:
    """The density and the group of every reviewer in ``pairs`` (reviewer_a, reviewer_b).

    A reviewer's group holds all reviewers of at least the same density whom links between
    such reviewers lead to. Returns reviewer_id, density, group_id (the group's smallest
    reviewer_id) and group_size.

    Groups of all densities are found at once: each link stands once for every density up
    to that of its looser end.
    """
    checkpoint_root(pairs.sparkSession)
    both = F.explode(F.array(F.struct("reviewer_a", "reviewer_b"), F.struct(F.col("reviewer_b").alias("reviewer_a"), F.col("reviewer_a").alias("reviewer_b"))))
    links = pairs.where("reviewer_a <> reviewer_b").select(both.alias("link")).select("link.*").toDF("node", "other").distinct().checkpoint()
    found = densities(links)
    levels = found.select(F.col("density").alias("level")).distinct()
    # Copies of a node, one per level; names of one level sort like the nodes.
    name = lambda node: F.concat(F.lpad(F.col("level").cast("string"), 10, "0"), F.lit("/"), node)
    members = found.join(levels, F.col("level") <= F.col("density"))
    ends = links.join(found, "node").join(found.toDF("other", "other_density"), "other")
    ends = ends.select("node", "other", F.least("density", "other_density").alias("density")).join(levels, F.col("level") <= F.col("density"))
    edges = ends.select(name("node").alias("node"), name("other").alias("hub"))
    nodes = members.select(name("node").alias("node"))
    labels = connected_components(nodes, edges.union(nodes.select("node", "node")))
    sizes = labels.groupBy("label").agg(F.count("*").alias("group_size"))
    own = found.withColumn("level", F.col("density")).select(F.col("node").alias("reviewer_id"), "density", name("node").alias("node"))
    return own.join(labels, "node").join(sizes, "label").select("reviewer_id", "density", F.substring("label", 12, 1 << 30).alias("group_id"), "group_size")
