"""Near-duplicate documents by sketches, banding and exact confirmation.

Each document becomes the set of its word shingles, each set a fast similarity sketch,
each sketch a row of bands. Documents that share a band form a bucket. Members are first
confirmed against their bucket's hub only, which joins nearly all copies of one text.
What the hubs leave apart is then confirmed pair by pair, except pairs that cannot reach
the threshold because too few of their shingles occur in any other candidate.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revlens.llm.byte_words import blocks, mix
from revlens.llm.components import components
from revlens.llm.sketches import band_keys, shingle_sets, sketch
from revlens.llm.storage import RunTables

#: Parts into which shingles fall by their hash; sets are compared by their counts in each.
CELLS = 64


def near_duplicates(
    documents: DataFrame, width: int = 5, percent: int = 80, sketch_size: int = 252, band_rows: int = 6
) -> DataFrame:
    """Group documents whose shingle sets overlap by at least ``percent`` of their union.

    Returns one row per document: doc_id, n_shingles, component_id (the smallest doc_id
    that links lead to) and kept (whether that is the document itself). Words end at
    ASCII blanks and A-Z is lower-cased. Texts that are null or without words have no
    shingles and no links; a text of fewer than ``width`` words is one shingle.
    Rows that repeat an id are judged by their own texts. A row without an id is kept
    only if no document with an id is in its group. Other columns are ignored.

    With 42 bands of 6 coordinates, a pair at a similarity of exactly 0.8 misses all
    bands with a probability of 3 in a million, more similar pairs far less often.
    """
    tables = RunTables(documents.sparkSession, "near-duplicates")
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch.column("text")):
                sets, first = shingle_sets(block, width)
                keys = band_keys(sketch(sets, first, sketch_size), band_rows)
                yield pa.record_batch(
                    {
                        "doc_id": batch.column("doc_id").slice(block.first, block.n_docs),
                        "n_shingles": np.diff(first),
                        "node": _set_hashes(sets, first),
                        "bands": _lists(keys.reshape(-1), np.arange(len(keys) + 1) * keys.shape[1]),
                    }
                )

    signed = tables.store(texts.mapInArrow(sign, "doc_id long, n_shingles long, node long, bands array<long>"))
    # Documents of equal sets are one node; only the first of them goes into buckets.
    nodes = tables.store(
        signed.where("n_shingles > 0").groupBy("node", "n_shingles").agg(F.min("doc_id").alias("first_id"))
    )
    first = nodes.select("node", F.col("first_id").alias("doc_id"))
    banded = signed.join(first, (signed.node == first.node) & signed.doc_id.eqNullSafe(first.doc_id), "left_semi")
    banded = banded.select("node", F.explode("bands").alias("bucket"))
    shared = banded.groupBy("bucket").agg(F.count("*").alias("members")).where("members > 1")
    members = tables.store(banded.join(shared, "bucket"))

    wanted = nodes.join(members.select("node").distinct(), "node", "left_semi").select("first_id")
    candidates = texts.join(wanted.hint("merge"), texts.doc_id.eqNullSafe(wanted.first_id), "left_semi")
    sets = tables.store(_shingle_table(candidates, width).dropDuplicates(["node"]))

    weights = members.groupBy("node").agg(F.sum("members").alias("weight"))
    hubs = members.join(weights, "node").groupBy("bucket").agg(F.max(F.struct("weight", "node")).alias("hub"))
    hubs = tables.store(hubs.select("bucket", F.col("hub.node").alias("hub")))
    pairs = members.join(hubs, "bucket").where("node <> hub").select(F.col("node").alias("a"), F.col("hub").alias("b"))
    overlaps = tables.store(_overlaps(pairs.distinct(), sets))
    links = overlaps.where(_similar("n_a", "n_b", "shared", percent)).select("a", "b")
    apart = tables.store(_pairs_apart(members, hubs, overlaps, components(links, tables), sets, percent, tables))
    late = _overlaps(apart, sets).where(_similar("n_a", "n_b", "shared", percent)).select("a", "b")
    return _verdicts(signed, nodes, components(links.union(late), tables))


def _pairs_apart(
    members: DataFrame, hubs: DataFrame, overlaps: DataFrame, joined: DataFrame, sets: DataFrame, percent: int, tables: RunTables
) -> DataFrame:
    """Pairs (a, b) of one bucket that are not in one component yet and may still be similar.

    What two sets share lies inside the hub's set or outside. Inside, it is at most the
    smaller of their overlaps with the hub; outside, at most the smaller number of their
    shingles that any other candidate has too, so hubs stay among the candidates. Nor can two sets share more in any cell
    than the smaller number that one of them has there, which tells apart copies of one
    text that were changed in different places.
    """
    cells = F.array(*(F.coalesce(F.col(str(cell)), F.lit(0)).cast("int") for cell in range(CELLS)))
    live, hub_nodes = sets, hubs.select(F.col("hub").alias("node"))
    for _ in range(2):  # sets that drop out leave others with fewer shingles in common
        shingles = live.select("node", F.size("shingles").alias("n"), F.explode("shingles").alias("shingle"))
        common = shingles.groupBy("shingle").agg(F.count("*").alias("sets")).where("sets > 1").select("shingle")
        common = shingles.join(common, "shingle").withColumn("cell", F.pmod("shingle", F.lit(CELLS)).cast("int"))
        counts = common.groupBy("node", "n").pivot("cell", list(range(CELLS))).count()
        bounds = counts.select("node", "n", cells.alias("cells")).withColumn("most", _total("cells"))
        bounds = tables.store(bounds.where(F.col("most") * 100 >= F.col("n") * percent))
        live = sets.join(bounds.select("node").union(hub_nodes), "node", "left_semi")
    known = bounds.join(joined, "node", "left").withColumn("component", F.coalesce("component", "node"))
    hub_components = joined.select(F.col("node").alias("hub"), F.col("component").alias("hub_component"))
    placed = (
        members.select("bucket", "node")
        .join(known, "node")
        .join(hubs, "bucket")
        .join(overlaps.select(F.col("a").alias("node"), F.col("b").alias("hub"), "shared"), ["node", "hub"], "left")
        .join(hub_components, "hub", "left")
        .withColumn("inside", F.coalesce("shared", "n"))
        .withColumn("outside", F.greatest(F.col("most") - F.col("inside"), F.lit(0)))
        .withColumn("in_hub_component", F.col("component") == F.coalesce("hub_component", "hub"))
        .select("bucket", "node", "n", "component", "cells", "inside", "outside", "in_hub_component")
    )
    placed = tables.store(placed)
    x, y = placed.where("not in_hub_component").alias("x"), placed.alias("y")
    most = F.least("x.inside", "y.inside") + F.least("x.outside", "y.outside")
    apart = (F.col("x.bucket") == F.col("y.bucket")) & (F.col("x.component") != F.col("y.component"))
    apart &= F.col("y.in_hub_component") | (F.col("x.node") < F.col("y.node"))
    in_cells = _total(F.zip_with("x.cells", "y.cells", lambda a, b: F.least(a, b)))
    apart &= _similar("x.n", "y.n", most, percent) & _similar("x.n", "y.n", in_cells, percent)
    pairs = x.join(y, apart)
    return pairs.select(F.least("x.node", "y.node").alias("a"), F.greatest("x.node", "y.node").alias("b")).distinct()


def _verdicts(signed: DataFrame, nodes: DataFrame, joined: DataFrame) -> DataFrame:
    grouped = nodes.join(joined, "node", "left").withColumn("component", F.coalesce("component", "node"))
    smallest = grouped.groupBy("component").agg(F.min("first_id").alias("component_id"))
    smallest = grouped.join(smallest, "component").select("node", "component_id")
    component_id = F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id"))
    return (
        signed.drop("bands")
        .join(smallest, "node", "left")
        .select("doc_id", "n_shingles", component_id.alias("component_id"))
        .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
    )


def _set_hashes(sets: np.ndarray, first: np.ndarray) -> np.ndarray:
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(sets * np.uint64(3)))])
    return mix(sums[first[1:]] - sums[first[:-1]]).view(np.int64)


def _lists(values: np.ndarray, first: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(first.astype(np.int32)), pa.array(values.view(np.int64)))


def _shingle_table(texts: DataFrame, width: int) -> DataFrame:
    def shingle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch.column("text")):
                sets, first = shingle_sets(block, width)
                yield pa.record_batch({"node": _set_hashes(sets, first), "shingles": _lists(sets, first)})

    return texts.select("text").mapInArrow(shingle, "node long, shingles array<long>")


def _overlaps(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Sizes and overlap of the full sets of each pair (a, b)."""
    left = sets.select(F.col("node").alias("a"), F.col("shingles").alias("x"))
    right = sets.select(F.col("node").alias("b"), F.col("shingles").alias("y"))
    shared = F.size(F.array_intersect("x", "y")).alias("shared")
    return pairs.join(left, "a").join(right, "b").select("a", "b", F.size("x").alias("n_a"), F.size("y").alias("n_b"), shared)


def _total(counts: Column | str) -> Column:
    return F.aggregate(counts, F.lit(0), lambda total, count: total + count)


def _similar(n_a: str, n_b: str, shared: Column | str, percent: int) -> Column:
    shared = F.col(shared) if isinstance(shared, str) else shared
    return shared * 100 >= (F.col(n_a) + F.col(n_b) - shared) * percent
