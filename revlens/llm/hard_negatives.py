"""Hard negatives for contrastive training, found among all vectors through segment summaries.

Every vector is cut into segments, and each segment is summarised by its mean and standard
deviation. For two segments of n components, n times the product of the means plus or minus
n times the product of the deviations encloses their inner product. Candidates are bounded
over one segment first, then over ever shorter ones; what is left is scored exactly.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revlens.llm.storage import RunTables

#: Numbers of segments over which scores are bounded, one after the other.
LEVELS = (1, 4, 16)
#: Vectors compared at once: a block of anchors against a block of rows.
BLOCK = 1024


def hard_negatives(
    vectors: DataFrame,
    is_anchor: Column,
    positives: int = 5,
    negatives: int = 3,
    lowest: int = 50,
    highest: int = 95,
    scale: int = 256,
    pass_anchors: int = 16384,
) -> DataFrame:
    """Find, for every anchor and each of its nearest rows of one label, the nearest fit rows of others.

    ``vectors`` holds vec_id, vector (array of numbers) and label; ``is_anchor`` picks the
    anchors by these columns. Components count as ``floor(scale * x)``, scores are inner
    products, and ties go to the smaller vec_id. An anchor's positives are its ``positives``
    best other rows of its label. A negative has another label and a score of ``lowest`` to
    ``highest`` percent of the positive's.

    Returns anchor_id, positive_id, rank (from 1), negative_id, positive_score and
    negative_score: at most ``negatives`` rows per anchor and positive, none if no row fits.

    Rows with a null in vec_id, label, vector or a component, with an infinite or NaN
    component, or with a squared length beyond 2^56 take no part. Of rows that repeat a
    vec_id the smallest (label, vector) counts. Shorter vectors continue with zeros. Other
    columns are ignored.

    Anchors are sent to the tasks in passes of about ``pass_anchors``; each pass reads all
    rows where they lie and shuffles only each task's best.
    """
    tables = RunTables(vectors.sparkSession, "hard-negatives")
    rows = vectors.where("vec_id is not null and label is not null").select(
        F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"), F.col("vector").cast("array<double>").alias("vector")
    )
    rows = rows.where(F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < float("inf"))))
    rows = rows.withColumn("vector", F.transform("vector", lambda x: F.floor(x * scale).cast("long")))
    length = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x.cast("double"))
    rows = rows.withColumn("length", length).where(F.col("length") < 2.0**56)
    rows = rows.groupBy("vec_id").agg(F.min(F.struct("label", "vector", "length")).alias("r")).select("vec_id", "r.*")
    rows = tables.store(rows)
    width, longest = rows.agg(F.max(F.size("vector")), F.max("length")).first()
    # Inner products are whole numbers, exact in this type.
    kind = np.float32 if (longest or 0) < 2**24 else np.float64 if longest < 2**53 else np.int64
    shape = _Shape(max(width or 0, 1), kind)

    anchors = tables.store(rows.where(is_anchor))
    passes = max(math.ceil(anchors.count() / pass_anchors), 1)
    found = []
    for number in range(passes):
        own = anchors.where(F.pmod(F.xxhash64("vec_id"), F.lit(passes)) == number).select("vec_id", "label", "vector").toArrow()
        own = _Vectors.read(own.combine_chunks(), shape)
        near = tables.store(_best(rows, _Search(own, shape, positives), positives))
        ranges = near.select("anchor", "slot", "place", "score").toArrow()
        at = (ranges["anchor"].to_numpy(), ranges["place"].to_numpy() - 1)
        # Without a positive, the range is empty.
        least, most = np.ones((len(own.ids), positives), np.int64), np.zeros((len(own.ids), positives), np.int64)
        score = ranges["score"].to_numpy()
        least[at], most[at] = -(-lowest * score // 100), highest * score // 100
        far = _best(rows, _Search(own, shape, negatives, least, most), negatives)
        near = near.select("anchor", (F.col("place") - 1).alias("slot"), F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score"))
        far = far.select("anchor", "slot", "anchor_id", F.col("place").alias("rank"), F.col("vec_id").alias("negative_id"), F.col("score").alias("negative_score"))
        found.append(tables.store(far.join(near, ["anchor", "slot"])))
    result = found[0]
    for more in found[1:]:
        result = result.union(more)
    return result.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")


@dataclass
class _Shape:
    width: int
    kind: type


@dataclass
class _Vectors:
    """Vectors of whole numbers with the means and deviations of their segments at every level."""

    ids: np.ndarray
    labels: np.ndarray
    values: np.ndarray
    summaries: list[np.ndarray] = field(default_factory=list)

    @classmethod
    def read(cls, rows: pa.Table | pa.RecordBatch, shape: _Shape) -> _Vectors:
        lists = rows.column("vector")
        lists = lists.combine_chunks() if isinstance(lists, pa.ChunkedArray) else lists
        sizes = lists.value_lengths().to_numpy(zero_copy_only=False)
        values = np.zeros((len(sizes), shape.width))
        values[np.arange(shape.width) < sizes[:, None]] = lists.flatten().to_numpy()
        summaries = []
        for segments in LEVELS:
            bounds = np.linspace(0, shape.width, min(segments, shape.width) + 1).astype(int)
            n = np.diff(bounds)
            mean = np.add.reduceat(values, bounds[:-1], axis=1) / n
            spread = np.sqrt(np.maximum(np.add.reduceat(values**2, bounds[:-1], axis=1) / n - mean**2, 0))
            summaries.append(np.stack([mean * np.sqrt(n), spread * np.sqrt(n)]))
        ids, labels = (rows.column(c).to_numpy() for c in ("vec_id", "label"))
        return cls(ids, labels, values.astype(shape.kind), summaries)

    def part(self, rows: slice | np.ndarray) -> _Vectors:
        return _Vectors(self.ids[rows], self.labels[rows], self.values[rows], [s[:, rows] for s in self.summaries])


@dataclass
class _Search:
    """What is sought for each anchor: the best rows of its label, or those of others within score ranges."""

    anchors: _Vectors
    shape: _Shape
    keep: int
    least: np.ndarray | None = None
    most: np.ndarray | None = None


class _Best:
    """The ``keep`` best rows seen so far for every anchor and range."""

    def __init__(self, search: _Search):
        self.keep = search.keep
        self.floor = np.full((len(search.anchors.ids), 1), np.iinfo(np.int64).min) if search.least is None else search.least.copy()
        self.found = np.zeros((4, 0), np.int64)
        self.fresh: list[np.ndarray] = []

    def add(self, anchor: np.ndarray, slot: np.ndarray, score: np.ndarray, ids: np.ndarray) -> None:
        self.fresh.append(np.stack([anchor, slot, score, ids]))
        if sum(x.shape[1] for x in self.fresh) > 500_000:
            self.settle()

    def settle(self) -> np.ndarray:
        """Keep the best and raise the score that others must reach."""
        found = np.concatenate([self.found, *self.fresh], axis=1)
        self.fresh = []
        found = found[:, np.lexsort((found[3], -found[2], found[1], found[0]))]
        key = found[0] * self.floor.shape[1] + found[1]
        place = np.arange(len(key)) - np.searchsorted(key, key)
        last = found[:, place == self.keep - 1]
        self.floor[last[0], last[1]] = np.maximum(self.floor[last[0], last[1]], last[2])
        self.found = found[:, place < self.keep]
        return self.found


def _best(rows: DataFrame, search: _Search, keep: int) -> DataFrame:
    """Rows (anchor, slot, anchor_id, vec_id, score, place) of the best ``keep`` per anchor and slot."""
    shared = rows.sparkSession.sparkContext.broadcast(search)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        search = shared.value
        best = _Best(search)
        for batch in batches:
            for start in range(0, batch.num_rows, BLOCK):
                block = _Vectors.read(batch.slice(start, BLOCK), search.shape)
                for first in range(0, len(search.anchors.ids), BLOCK):
                    _compare(search, best, first, block)
        anchor, slot, score, ids = best.settle()
        yield pa.record_batch({"anchor": anchor, "slot": slot, "anchor_id": search.anchors.ids[anchor], "vec_id": ids, "score": score})

    found = rows.select("vec_id", "label", "vector").mapInArrow(scan, "anchor long, slot long, anchor_id long, vec_id long, score long")
    order = Window.partitionBy("anchor", "slot").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("place", F.row_number().over(order)).where(F.col("place") <= keep)


def _compare(search: _Search, best: _Best, first: int, rows: _Vectors) -> None:
    """Add the rows that one block of anchors may still need, with their exact scores."""
    places = np.arange(first, min(first + BLOCK, len(search.anchors.ids)))
    anchors = search.anchors.part(slice(first, first + BLOCK))
    for level in range(len(LEVELS)):
        (mean_a, spread_a), (mean_r, spread_r) = anchors.summaries[level], rows.summaries[level]
        middle, reach = mean_a @ mean_r.T, spread_a @ spread_r.T
        reach += 1e-9 * (np.abs(middle) + reach) + 0.5
        open_pairs = middle + reach >= best.floor[places].min(axis=1)[:, None]
        if search.most is not None:
            open_pairs &= middle - reach <= search.most[places].max(axis=1)[:, None]
        own, other = open_pairs.any(axis=1), open_pairs.any(axis=0)
        places, anchors, rows = places[own], anchors.part(own), rows.part(other)
        if not len(places):
            return
    scores = anchors.values @ rows.values.T
    same = anchors.labels[:, None] == rows.labels
    floor = best.floor[places]
    fits = scores >= floor.min(axis=1)[:, None]
    if search.most is None:
        fits &= same & (anchors.ids[:, None] != rows.ids)
    else:
        fits &= ~same & (scores <= search.most[places].max(axis=1)[:, None])
    a, r = np.nonzero(fits)
    score = scores[a, r].astype(np.int64)
    for slot in range(floor.shape[1]):
        hit = score >= floor[a, slot]
        if search.most is not None:
            hit &= score <= search.most[places[a], slot]
        best.add(places[a[hit]], np.full(int(hit.sum()), slot), score[hit], rows.ids[r[hit]])
