"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens.llm.storage import RunTables


def components(edges: DataFrame, tables: RunTables) -> DataFrame:
    """Rows (node, component) for every node of ``edges`` (a, b) but the smallest of each component.

    Alternates two steps until nothing changes: every node links its larger neighbours
    to the smallest node it sees, then its smaller neighbours and itself. Each keeps
    the graph connected and ends in one star around each component's smallest node.
    Per-node minima are aggregated before they are joined back, so a node with very
    many neighbours is no task of its own.
    """
    current = tables.store(
        edges.where("a <> b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("component")).distinct()
    )
    state = _state(current)
    while True:
        both = current.union(current.select("component", "node"))
        nearest = both.groupBy("node").agg(F.min("component").alias("nearest"))
        large = (
            both.where("component > node")
            .join(nearest, "node")
            .select(F.col("component").alias("node"), F.least("node", "nearest").alias("component"))
            .distinct()
        )
        lowest = large.groupBy("node").agg(F.min("component").alias("lowest"))
        small = large.join(lowest, "node").select(
            F.explode(F.array(F.struct("node", "lowest"), F.struct(F.col("component").alias("node"), "lowest"))).alias("e")
        )
        current = tables.store(
            small.select("e.node", F.col("e.lowest").alias("component")).where("node <> component").distinct()
        )
        before, state = state, _state(current)
        if state == before:
            return current


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "component"))).first())
