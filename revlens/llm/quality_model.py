"""A text quality classifier of averaged subword embeddings."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens.llm.byte_words import NOT_BLANK, Block, blocks, mix, prefix_sums, span_hash, words
from revlens.llm.labelled import labelled_sample

BUCKETS = 1 << 17
GRAMS = (4,)


@dataclass
class QualityModel:
    """What each hashed feature adds to the log odds of good quality when it is a document's only one."""

    effects: np.ndarray
    bias: float


def train_quality(
    documents: DataFrame, labels: DataFrame, most_rows: int = 4000, size: int = 8, epochs: int = 5, rate: float = 0.3, seed: int = 7
) -> QualityModel:
    """Learn embeddings and a softmax over two classes from at most ``most_rows`` labelled texts.

    Features are hashed words, byte 4-grams, and a mark for a word that repeats
    the one before it. A document is the mean of its features' vectors. Without labelled
    rows of both classes, the model gives every document the share of good ones, or 0.5.
    """
    sample = labelled_sample(documents, labels, "quality", most_rows)
    rows = sample.mapInArrow(_features, "doc_id long, label int, ids array<int>, weights array<float>").toArrow()
    label = rows.column("label").to_numpy().astype(np.int64)
    by_id = np.lexsort((label, rows.column("doc_id").to_numpy()))
    share = (label.sum() + 1) / (len(label) + 2)
    bias = float(np.log(share / (1 - share)))
    if len(np.unique(label)) < 2:
        return QualityModel(np.zeros(BUCKETS, np.float32), bias)
    random = np.random.default_rng(seed)
    vectors = random.uniform(-1 / size, 1 / size, (BUCKETS, size)).astype(np.float32)
    output = np.zeros((size, 2), np.float32)
    offsets = np.array([0.0, bias], np.float32)
    texts = [
        (ids.values.to_numpy(), weights.values.to_numpy())
        for batch in rows.select(["ids", "weights"]).to_batches()
        for ids, weights in zip(batch.column("ids"), batch.column("weights"), strict=True)
    ]
    steps = epochs * len(label)
    for step in range(steps):
        if step % len(label) == 0:
            turn = random.permutation(by_id)
        i = turn[step % len(label)]
        own, share = texts[i]
        if not len(own):
            continue
        mean = share @ vectors[own]
        odds = mean @ output + offsets
        error = np.exp(odds - odds.max())
        error /= error.sum()
        error[label[i]] -= 1
        pace = rate * (1 - step / steps)
        change = output @ error
        output -= pace * np.outer(mean, error)
        offsets -= pace * 0.1 * error
        vectors[own] -= pace * np.outer(share * min(len(own), 50), change)
    return QualityModel((vectors @ (output[:, 1] - output[:, 0])).astype(np.float32), float(offsets[1] - offsets[0]))


def score_quality(documents: DataFrame, model: QualityModel) -> DataFrame:
    """Rows (doc_id, score) with the probability of good quality, one per input row.

    Whole texts are scored; null and empty ones get the model's base rate. Ids may repeat
    or be null, and columns other than doc_id and text play no part.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        effects, bias = shared.value.effects, shared.value.bias
        for batch in batches:
            for block in blocks(batch.column("text")):
                total, n = np.zeros(block.n_docs), np.zeros(block.n_docs)
                for ids, owner in _hashed(block):
                    total += np.bincount(owner, effects[ids], block.n_docs)
                    n += np.bincount(owner, minlength=block.n_docs)
                odds = total / np.maximum(n, 1) + bias
                ids = batch.column("doc_id").slice(block.first, block.n_docs)
                yield pa.record_batch({"doc_id": ids, "score": 1 / (1 + np.exp(-odds))})

    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return texts.mapInArrow(score, "doc_id long, score double")


def _hashed(block: Block) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Feature ids and their documents: words, repeats, then grams of each length."""
    data, offsets = block.data, block.offsets
    found = words(data, offsets, NOT_BLANK)
    sums = prefix_sums(data)
    hashed = span_hash(sums, found.starts, found.ends)
    owner = np.repeat(np.arange(block.n_docs), np.diff(found.first))
    yield _bucket(hashed), owner
    again = np.flatnonzero((hashed[1:] == hashed[:-1]) & (owner[1:] == owner[:-1]))
    yield np.zeros(len(again), np.int64), owner[again]
    doc = np.repeat(np.arange(block.n_docs), np.diff(offsets))
    for gram in GRAMS:
        starts = np.arange(max(len(data) - gram + 1, 0))
        starts = starts[doc[starts] == doc[starts + gram - 1]] if len(starts) else starts
        yield _bucket(mix(span_hash(sums, starts, starts + gram) + np.uint64(gram))), doc[starts]


def _bucket(hashed: np.ndarray) -> np.ndarray:
    return (hashed % np.uint64(BUCKETS - 1)).astype(np.int64) + 1


def _features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Distinct feature ids of each document and their shares of its features."""
    for batch in batches:
        for block in blocks(batch.column("text")):
            parts = list(_hashed(block))
            ids, owner = (np.concatenate([p[i] for p in parts]) for i in (0, 1))
            keys, counts = np.unique(owner * BUCKETS + ids, return_counts=True)
            owner, ids = keys // BUCKETS, (keys % BUCKETS).astype(np.int32)
            shares = (counts / np.bincount(owner, counts, block.n_docs)[owner]).astype(np.float32)
            first = pa.array(np.searchsorted(owner, np.arange(block.n_docs + 1)).astype(np.int32))
            own = batch.slice(block.first, block.n_docs)
            yield pa.record_batch(
                {
                    "doc_id": own.column("doc_id"),
                    "label": own.column("label"),
                    "ids": pa.ListArray.from_arrays(first, pa.array(ids)),
                    "weights": pa.ListArray.from_arrays(first, pa.array(shares)),
                }
            )
