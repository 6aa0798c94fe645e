"""Mixing documents of several sources to target weights by systematic sampling."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revlens.llm.sql_words import BLANKS, split_words
from revlens.llm.storage import RunTables


def source_targets(sizes: DataFrame, weights: Sequence[float], most_copies: float) -> DataFrame:
    """Share the size of all sources (source, source_size) by weight; adds source_no and target.

    Sources in code-point order, null last, take ``weights`` in turn. A target stops at
    ``most_copies`` times its source's size; the excess goes to the others by weight until
    none is above. All windows run over one row per source.
    """
    everything = Window.partitionBy(F.lit(0))
    order = everything.orderBy(F.col("source").asc_nulls_last())
    by_fill = everything.orderBy("full_at", "source_no")
    weight = F.element_at(F.array(*map(F.lit, map(float, weights))), (F.pmod("source_no", F.lit(len(weights))) + 1).cast("int"))
    shares = (
        sizes.withColumn("source_no", F.row_number().over(order) - 1)
        .withColumn("weight", weight)
        .withColumn("most", F.col("source_size") * float(most_copies))
        .withColumn("full_at", F.col("most") / F.col("weight"))
    )
    full_before = F.coalesce(F.sum("most").over(by_fill.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    open_weight = F.sum("weight").over(by_fill.rowsBetween(0, Window.unboundedFollowing))
    level = (F.sum("source_size").over(everything) - full_before) / open_weight
    shares = shares.withColumn("level", level)
    settled = F.min(F.when(F.col("level") <= F.col("full_at"), F.struct("full_at", "source_no", "level"))).over(everything)
    target = F.least("most", F.coalesce(settled["level"] * F.col("weight"), F.col("most")))
    return shares.select("source", "source_no", "source_size", target.alias("target"))


def mix_sources(
    documents: DataFrame, weights: Sequence[float] = (5.0, 2.0, 1.0), most_copies: int = 3, seed: int = 0, buckets: int = 1024
) -> DataFrame:
    """Decide how many copies of each document a mix of its sources takes.

    Targets are those of ``source_targets``; a document's size is its number of words
    that end at ASCII blanks, and a null text has none. Within a source, documents stand
    in order of size, and each is expected target / source size times. One random offset
    per source is added to the running sum of expected copies, and a document is taken
    once per whole number that the sum crosses at it. As neighbours are of like size, the
    words taken stay within about the source's longest document of the target. A rerun
    takes the same documents.

    Returns doc_id, source, size, source_size, target, copies and taken (words taken,
    repeats counted), one row per input row. Rows that repeat an id are documents of
    their own. Ids may be null, and other columns are ignored.

    The running sum comes from counts per source and size, then per one of ``buckets``
    groups of ids, then from places inside such a group, so no task holds a source.
    """
    tables = RunTables(documents.sparkSession, "mixing")
    sized = tables.store(
        documents.select(
            F.col("doc_id").cast("long").alias("doc_id"),
            F.col("source").cast("string").alias("source"),
            F.size(split_words(F.col("text").cast("string"), BLANKS)).cast("long").alias("size"),
        )
    )
    targets = tables.store(
        source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")), weights, most_copies)
    )
    named = targets.withColumnRenamed("source", "name")
    placed = sized.join(named, sized.source.eqNullSafe(named.name)).drop("name")
    placed = placed.withColumn("bucket", F.pmod(F.xxhash64("doc_id"), F.lit(buckets)))

    groups = placed.groupBy("source_no", "size", "bucket").agg(F.count("*").alias("n"))
    before = Window.rowsBetween(Window.unboundedPreceding, -1)
    by_size = before.partitionBy("source_no").orderBy("size")
    by_bucket = before.partitionBy("source_no", "size").orderBy("bucket")
    sizes = groups.groupBy("source_no", "size").agg(F.sum("n").alias("n"))
    sizes = sizes.select("source_no", "size", F.coalesce(F.sum("n").over(by_size), F.lit(0)).alias("smaller"))
    groups = groups.select("source_no", "size", "bucket", F.coalesce(F.sum("n").over(by_bucket), F.lit(0)).alias("earlier"))

    inside = Window.partitionBy("source_no", "size", "bucket").orderBy(F.xxhash64(F.lit(seed), "doc_id"), "doc_id")
    place = F.col("smaller") + F.col("earlier") + F.row_number().over(inside)
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    offset = F.pmod(F.xxhash64(F.lit(seed), "source"), F.lit(1 << 30)) / float(1 << 30)
    crossed = F.floor(F.col("place") * rate + offset) - F.floor((F.col("place") - 1) * rate + offset)
    return (
        placed.join(groups, ["source_no", "size", "bucket"])
        .join(sizes, ["source_no", "size"])
        .withColumn("place", place)
        .withColumn("copies", F.least(crossed, F.lit(most_copies)).cast("long"))
        .select("doc_id", "source", "size", "source_size", "target", "copies", (F.col("copies") * F.col("size")).alias("taken"))
    )
