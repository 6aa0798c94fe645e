"""A toxicity classifier: a factorization machine over hashed terms."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens.llm.byte_words import ALPHANUMERIC, LOWER, Block, blocks, mix, prefix_sums, span_hash, words
from revlens.llm.labelled import labelled_sample
from revlens.llm.storage import RunTables

#: Lengths in bytes of the word beginnings that count as terms, besides whole words.
BEGINNINGS = (4, 5, 6)


@dataclass
class ToxicityModel:
    """Sorted term hashes with their linear weights and interaction factors."""

    terms: np.ndarray
    weights: np.ndarray
    factors: np.ndarray
    bias: float


def train_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    most_rows: int = 12000,
    least_texts: int = 3,
    least_z: float = 4.0,
    paired_terms: int = 1024,
    least_pair_z: float = 6.0,
    factors: int = 4,
    epochs: int = 15,
    rate: float = 0.5,
    seed: int = 7,
) -> ToxicityModel:
    """Learn from at most ``most_rows`` labelled texts which terms, and pairs of them, are toxic.

    Terms are the distinct lower-cased words of a text and their beginnings. Those count
    that at least ``least_texts`` of the texts have and whose frequencies in toxic and other
    texts differ by ``least_z`` standard errors. So do those that only tell together with
    another one: among the ``paired_terms`` commonest other terms, both of every pair whose
    joint frequencies differ by ``least_pair_z`` standard errors. The score of a text is the sum of its terms' weights and of the products of their factors
    for every pair. Without labelled rows of both classes, the model gives every document
    the share of toxic ones, or 0.5.
    """
    tables = RunTables(documents.sparkSession, "toxicity")
    sample = labelled_sample(documents, labels, "toxic", most_rows)
    sample = tables.store(sample.mapInArrow(_terms, "doc_id long, label int, terms array<long>"))
    n, n_toxic = sample.agg(F.count("*"), F.coalesce(F.sum("label"), F.lit(0))).first()
    counted = sample.select("label", F.explode("terms").alias("term"))
    counted = counted.groupBy("term").agg(F.count("*").alias("texts"), F.sum("label").alias("toxic"))
    share = F.col("texts") / F.lit(float(max(n, 1)))
    difference = F.col("toxic") / F.lit(float(max(n_toxic, 1))) - (F.col("texts") - F.col("toxic")) / F.lit(float(max(n - n_toxic, 1)))
    spread = F.sqrt(share * (1 - share) * (1 / max(n_toxic, 1) + 1 / max(n - n_toxic, 1)))
    counted = counted.where(F.col("texts") >= least_texts).select("term", "texts", (F.abs(difference) > least_z * spread).alias("telling"))
    counted = tables.store(counted)
    listed = lambda rows: rows.select("term").toArrow().column("term").to_numpy()
    telling = listed(counted.where("telling"))
    common = np.sort(listed(counted.where("not telling").orderBy(F.desc("texts"), "term").limit(paired_terms)))
    terms = np.sort(np.concatenate([telling, common[_paired(_held_terms(sample, common), len(common), least_pair_z)]]))
    rows = _held_terms(sample, terms)
    rows = rows.sort_by([("doc_id", "ascending"), ("label", "ascending")])
    label = rows.column("label").to_numpy().astype(np.float64)
    share = (label.sum() + 1) / (len(label) + 2)
    bias = float(np.log(share / (1 - share)))
    weights, pairs = np.zeros(len(terms)), np.random.default_rng(seed).normal(0, 1e-3, (len(terms), factors))
    if len(np.unique(label)) == 2:
        lists = rows.column("ids").combine_chunks()
        first = np.append(0, np.cumsum(pa.compute.list_value_length(lists).to_numpy()))
        bias = _fit(lists.flatten().to_numpy(), first, label, weights, pairs, bias, epochs, rate, seed)
    return ToxicityModel(terms, weights, pairs, bias)


def _held_terms(sample: DataFrame, terms: np.ndarray) -> pa.Table:
    """Which of the sorted ``terms`` each text of the sample has: doc_id, label, ids."""
    shared = sample.sparkSession.sparkContext.broadcast(terms)

    def known(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("terms")
            first = np.append(0, np.cumsum(pa.compute.list_value_length(lists).to_numpy()))
            at, found = _lookup(shared.value, lists.flatten().to_numpy())
            first = np.append(0, np.cumsum(found))[first].astype(np.int32)
            ids = pa.ListArray.from_arrays(pa.array(first), pa.array(at[found].astype(np.int32)))
            yield pa.record_batch({"doc_id": batch.column("doc_id"), "label": batch.column("label"), "ids": ids})

    return sample.mapInArrow(known, "doc_id long, label int, ids array<int>").toArrow()


def _paired(rows: pa.Table, n_terms: int, least_z: float) -> np.ndarray:
    """Terms of the pairs that toxic texts hold far more or less often than others."""
    label = rows.column("label").to_numpy()
    if len(np.unique(label)) < 2:
        return np.zeros(0, np.int64)
    lists = rows.column("ids").combine_chunks()
    held = np.zeros((len(label), n_terms), np.float32)
    held[np.repeat(np.arange(len(label)), lists.value_lengths().to_numpy()), lists.flatten().to_numpy()] = 1
    n = [np.sum(label == side) for side in (0, 1)]
    both = [held[label == side].T @ held[label == side] for side in (0, 1)]
    share = (both[0] + both[1]) / len(label)
    spread = np.sqrt(share * (1 - share) * (1 / n[0] + 1 / n[1]))
    stands_out = np.abs(both[1] / n[1] - both[0] / n[0]) > least_z * np.maximum(spread, 1e-9)
    return np.flatnonzero(stands_out.any(axis=1))


def _fit(ids, first, label, weights, pairs, bias, epochs, rate, seed) -> float:
    """Stochastic gradient steps with a step size per term."""
    random = np.random.default_rng(seed)
    seen_w, seen_v, seen_b = np.ones(len(weights)), np.ones(pairs.shape), 1.0
    for _ in range(epochs):
        for i in random.permutation(len(label)):
            own = ids[first[i] : first[i + 1]]
            v = pairs[own]
            total = v.sum(axis=0)
            odds = bias + weights[own].sum() + 0.5 * float((total**2 - (v**2).sum(axis=0)).sum())
            error = 1 / (1 + np.exp(-np.clip(odds, -30, 30))) - label[i]
            if abs(error) < 1e-3:
                continue
            seen_b += error**2
            bias -= rate * error / np.sqrt(seen_b)
            seen_w[own] += error**2
            weights[own] -= rate * error / np.sqrt(seen_w[own])
            slope = error * (total - v)
            seen_v[own] += slope**2
            pairs[own] = v - rate * slope / np.sqrt(seen_v[own])
    return float(bias)


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Rows (doc_id, score) with the probability that a text is toxic, one per input row.

    Whole texts are scored; null and empty ones get the model's bias. Ids may repeat or be
    null, and columns other than doc_id and text play no part.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            for block in blocks(batch.column("text")):
                hashed, owner = _block_terms(block)
                at, found = _lookup(model.terms, hashed)
                keys = np.unique(owner[found] * max(len(model.terms), 1) + at[found])
                owner, at = keys // max(len(model.terms), 1), keys % max(len(model.terms), 1)
                add = lambda x: np.bincount(owner, x, block.n_docs)
                odds = model.bias + add(model.weights[at])
                for v in model.factors.T:
                    odds += 0.5 * (add(v[at]) ** 2 - add(v[at] ** 2))
                ids = batch.column("doc_id").slice(block.first, block.n_docs)
                yield pa.record_batch({"doc_id": ids, "score": 1 / (1 + np.exp(-np.clip(odds, -30, 30)))})

    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return texts.mapInArrow(score, "doc_id long, score double")


def _lookup(terms: np.ndarray, hashed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    at = np.searchsorted(terms, hashed)
    found = at < len(terms)
    found[found] = terms[at[found]] == hashed[found]
    return at, found


def _block_terms(block: Block) -> tuple[np.ndarray, np.ndarray]:
    data = LOWER[block.data]
    found = words(data, block.offsets, ALPHANUMERIC)
    sums = prefix_sums(data)
    owner = np.repeat(np.arange(block.n_docs), np.diff(found.first))
    hashed, owners = [span_hash(sums, found.starts, found.ends)], [owner]
    for n in BEGINNINGS:
        long = found.ends - found.starts >= n
        starts = found.starts[long]
        hashed.append(mix(span_hash(sums, starts, starts + n) + np.uint64(n)))
        owners.append(owner[long])
    return np.concatenate(hashed).view(np.int64), np.concatenate(owners)


def _terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Distinct term hashes of each labelled text."""
    for batch in batches:
        for block in blocks(batch.column("text")):
            hashed, owner = _block_terms(block)
            order = np.lexsort((hashed, owner))
            hashed, owner = hashed[order], owner[order]
            fresh = np.append(True, (hashed[1:] != hashed[:-1]) | (owner[1:] != owner[:-1]))[: len(hashed)]
            hashed, owner = hashed[fresh], owner[fresh]
            first = pa.array(np.searchsorted(owner, np.arange(block.n_docs + 1)).astype(np.int32))
            own = batch.slice(block.first, block.n_docs)
            terms = pa.ListArray.from_arrays(first, pa.array(hashed))
            yield pa.record_batch({"doc_id": own.column("doc_id"), "label": own.column("label"), "terms": terms})
