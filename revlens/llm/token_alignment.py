"""Tokens of two tokenizers aligned by the bytes they cover, with corpus-wide link counts."""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens.llm.byte_words import Block, blocks
from revlens.llm.storage import RunTables

#: How a byte-level vocabulary's texts fall into words before they are merged.
_WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Windows that a task remembers before it starts afresh.
_MOST_WINDOWS = 400_000


def align_tokens(documents: DataFrame, byte_bpe: str, piece_bpe: str) -> DataFrame:
    """Tokenize each text with a byte-level and a piece model and align the tokens.

    ``byte_bpe`` and ``piece_bpe`` are paths of a byte-level BPE file (JSON) and a
    SentencePiece BPE model, read once where the job starts. Both see the text behind one
    space; special tokens written in a text are plain text. Groups end wherever tokens of
    both end at one byte; tokens that share a byte are linked.

    Returns one row per input row: row (a key), doc_id, n_a, n_b, n_groups, n_links, groups
    (``a1,a2|b1;a3|b2``: ids of each group), pairs (distinct linked id pairs as
    ``a * 2**32 + b``) and times (how often each is linked). Null and empty texts, and those
    whose tokens don't spell the text, have no tokens. Ids may repeat or be null; other
    columns are ignored.
    """
    with open(byte_bpe, encoding="utf-8") as file, open(piece_bpe, "rb") as model:
        shared = documents.sparkSession.sparkContext.broadcast((file.read(), model.read()))

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _Aligner(_byte_tokenizer(shared.value[0]), _piece_tokenizer(shared.value[1]))
        for batch in batches:
            for block in blocks(batch.column("text")):
                found = aligner.align(block)
                ids = batch.column("doc_id").slice(block.first, block.n_docs)
                yield pa.record_batch([ids, *found.values()], names=["doc_id", *found])

    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    aligned = texts.mapInArrow(
        align, "doc_id long, n_a long, n_b long, n_groups long, n_links long, groups string, pairs array<long>, times array<int>"
    )
    return RunTables(documents.sparkSession, "token-alignment").store(aligned.withColumn("row", F.monotonically_increasing_id()))


def rate_links(aligned: DataFrame, most_shared: int = 1 << 19) -> DataFrame:
    """Add to rows of ``align_tokens`` how common their links are in all documents.

    An id pair counts the documents that hold it linked. ``count_sum`` adds these counts over
    a document's links; ``n_best`` is how many links have the highest count of their first id.

    Every task gets the commonest pairs: those in at least one ``most_shared``-th of all
    (document, pair) rows, so there are no more than ``most_shared``. The others are joined.
    """
    tables = RunTables(aligned.sparkSession, "token-links")
    counted = tables.store(aligned.select(F.explode("pairs").alias("pair")).groupBy("pair").agg(F.count("*").alias("texts")))
    first = F.shiftright("pair", 32)
    highest = counted.groupBy(first.alias("a")).agg(F.max("texts").alias("highest"))
    counted = counted.withColumn("a", first).join(highest, "a")
    counted = tables.store(counted.select("pair", "texts", (F.col("texts") == F.col("highest")).alias("best")))
    least = (counted.agg(F.sum("texts")).first()[0] or 0) // most_shared + 1
    common = counted.where(F.col("texts") >= least).orderBy("pair").toArrow()
    shared = aligned.sparkSession.sparkContext.broadcast(tuple(common[c].to_numpy() for c in ("pair", "texts", "best")))

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair, texts, best = shared.value
        for batch in batches:
            lists = batch.column("pairs")
            owner = np.repeat(np.arange(batch.num_rows), lists.value_lengths().to_numpy(zero_copy_only=False))
            own, times = lists.flatten().to_numpy(), batch.column("times").flatten().to_numpy()
            at = np.searchsorted(pair, own)
            known = at < len(pair)
            known[known] = pair[at[known]] == own[known]
            count = lambda x: np.bincount(owner[known], x, batch.num_rows).astype(np.int64)
            rest = np.append(0, np.cumsum(np.bincount(owner[~known], minlength=batch.num_rows))).astype(np.int32)
            yield pa.record_batch(
                {
                    "row": batch.column("row"),
                    "n_best": count(times[known] * best[at[known]]),
                    "count_sum": count(times[known] * texts[at[known]]),
                    "pairs": pa.ListArray.from_arrays(pa.array(rest), pa.array(own[~known])),
                    "times": pa.ListArray.from_arrays(pa.array(rest), pa.array(times[~known])),
                }
            )

    rated = aligned.select("row", "pairs", "times").mapInArrow(
        rate, "row long, n_best long, count_sum long, pairs array<long>, times array<int>"
    )
    rated = tables.store(rated)
    others = rated.select("row", F.explode(F.arrays_zip("pairs", "times")).alias("link")).select("row", "link.pairs", "link.times")
    others = others.withColumnRenamed("pairs", "pair").join(counted.where(F.col("texts") < least), "pair")
    others = others.select("row", (F.col("times") * F.col("best").cast("long")).alias("n_best"), (F.col("times") * F.col("texts")).alias("count_sum"))
    total = rated.select("row", "n_best", "count_sum").union(others).groupBy("row")
    return aligned.join(total.agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum")), "row")


@dataclass
class _Tokenizer:
    """``encode`` puts a space before each text; ``tokens`` are the bytes of every id."""

    encode: Callable[[list[str]], list[list[int]]]
    tokens: list[bytes]

    def __post_init__(self):
        self.sizes = np.array([len(t) for t in self.tokens])
        self.spaced = np.array([t.startswith(b" ") for t in self.tokens])

    def spells(self, ids: list[int], text: bytes) -> bool:
        return b"".join(map(self.tokens.__getitem__, ids)) == b" " + text


def _byte_tokenizer(definition: str) -> _Tokenizer:
    from tiktoken import Encoding

    # Byte-level vocabularies write visible Latin-1 characters as themselves and number all other bytes from 256 on.
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in visible]
    byte = {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}
    vocabulary = json.loads(definition)["model"]["vocab"]
    # Ids follow the order of merges, so they serve as ranks.
    ranks = {bytes(byte[c] for c in text): i for text, i in vocabulary.items() if all(c in byte for c in text)}
    tokens = [b""] * (max(ranks.values()) + 1)
    for token, i in ranks.items():
        tokens[i] = token
    model = Encoding("byte-level", pat_str=_WORDS, mergeable_ranks=ranks, special_tokens={})
    return _Tokenizer(lambda texts: [model.encode_ordinary(" " + text) for text in texts], tokens)


def _piece_tokenizer(definition: bytes) -> _Tokenizer:
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_proto=definition)
    pieces = [model.id_to_piece(i) for i in range(model.vocab_size())]
    tokens = [bytes([int(p[3:5], 16)]) if model.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)]
    return _Tokenizer(lambda texts: model.encode(texts, num_threads=1), tokens)


class _Aligner:
    """Tokenizes and aligns blocks of texts; remembers by its ids how each window of tokens was aligned."""

    def __init__(self, a: _Tokenizer, b: _Tokenizer):
        self.a, self.b = a, b
        self.n_ids = max(len(a.tokens), len(b.tokens))
        self.written = [f"{i}{mark}" for mark in ",|;" for i in range(self.n_ids)]
        self.forget()

    def forget(self) -> None:
        self.known: dict[bytes, int] = {}
        self.groups: list[str] = []
        self.n_groups = np.zeros(0, np.int64)
        self.links, self.first_link = np.zeros(0, np.int64), np.zeros(1, np.int64)

    def align(self, block: Block) -> dict[str, pa.Array]:
        data, at = block.data.tobytes(), block.offsets.tolist()
        spelled = [data[a:b] for a, b in zip(at, at[1:])]
        texts = [text.decode() for text in spelled]
        # A byte-level vocabulary always spells its text; pieces may not.
        tokens = [
            (ids_a, ids_b) if text and self.b.spells(ids_b, text) else ([], [])
            for text, ids_a, ids_b in zip(spelled, self.a.encode(texts), self.b.encode(texts))
        ]
        n_a, n_b = (np.array([len(ids[side]) for ids in tokens], np.int64) for side in (0, 1))
        ids_a, ids_b = (np.fromiter(chain.from_iterable(ids[side] for ids in tokens), np.int64) for side in (0, 1))
        windows, starts = self._windows(ids_a, ids_b)
        first = np.searchsorted(starts, np.append(0, np.cumsum(n_a)))
        numbers = windows.tolist()
        groups = [";".join(map(self.groups.__getitem__, numbers[a:b])) for a, b in zip(first, first[1:])]

        owner = np.repeat(np.arange(len(texts)), np.diff(first))
        sizes = np.diff(self.first_link)[windows]
        pairs, owner_of_link = self.links[_ranges(self.first_link[windows], sizes)], np.repeat(owner, sizes)
        order = np.lexsort((pairs, owner_of_link))
        pairs = pairs[order]
        fresh = np.flatnonzero(np.append(True, (pairs[1:] != pairs[:-1]) | (owner_of_link[1:] != owner_of_link[:-1]))[: len(pairs)])
        lists = pa.array(np.searchsorted(owner_of_link[fresh], np.arange(len(texts) + 1)).astype(np.int32))
        return {
            "n_a": pa.array(n_a),
            "n_b": pa.array(n_b),
            "n_groups": pa.array(np.bincount(owner, self.n_groups[windows], len(texts)).astype(np.int64)),
            "n_links": pa.array(np.bincount(owner_of_link, minlength=len(texts)).astype(np.int64)),
            "groups": pa.array(groups, pa.string()),
            "pairs": pa.ListArray.from_arrays(lists, pa.array(pairs[fresh])),
            "times": pa.ListArray.from_arrays(lists, pa.array(np.diff(np.append(fresh, len(pairs))).astype(np.int32))),
        }

    def _windows(self, ids_a: np.ndarray, ids_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Cut both token rows where tokens of both start at one byte with a space; numbers and first tokens of the windows."""
        begin_a, begin_b = (np.cumsum(t.sizes[ids]) - t.sizes[ids] for t, ids in ((self.a, ids_a), (self.b, ids_b)))
        spaced_a, spaced_b = np.flatnonzero(self.a.spaced[ids_a]), np.flatnonzero(self.b.spaced[ids_b])
        _, in_a, in_b = np.intersect1d(begin_a[spaced_a], begin_b[spaced_b], assume_unique=True, return_indices=True)
        cuts_a, cuts_b = np.append(spaced_a[in_a], len(ids_a)), np.append(spaced_b[in_b], len(ids_b))
        if len(self.known) > _MOST_WINDOWS:
            self.forget()
        # The ids of the second tokenizer are marked, so that a key has one reading only.
        raw_a, raw_b = ids_a.astype(np.uint32).tobytes(), (ids_b | 1 << 31).astype(np.uint32).tobytes()
        at_a, at_b, known = (cuts_a * 4).tolist(), (cuts_b * 4).tolist(), self.known
        keys = [raw_a[a:c] + raw_b[b:d] for a, c, b, d in zip(at_a, at_a[1:], at_b, at_b[1:])]
        for key in keys:
            if key not in known:
                known[key] = len(known)
        windows = np.fromiter(map(known.__getitem__, keys), np.int64, len(keys))
        new, where = np.unique(windows, return_index=True)
        where = where[new >= len(self.groups)]
        if len(where):
            sizes_a, sizes_b = np.diff(cuts_a)[where], np.diff(cuts_b)[where]
            self._learn(ids_a[_ranges(cuts_a[where], sizes_a)], ids_b[_ranges(cuts_b[where], sizes_b)], sizes_a)
        return windows, cuts_a[:-1]

    def _learn(self, ids_a: np.ndarray, ids_b: np.ndarray, sizes_a: np.ndarray) -> None:
        """Align new windows, given behind each other with their numbers of first tokens.

        Between two neighbouring token ends of either side lies exactly one linked pair.
        """
        ends_a, ends_b = np.cumsum(self.a.sizes[ids_a]), np.cumsum(self.b.sizes[ids_b])
        ends = np.union1d(ends_a, ends_b)
        a, b = np.searchsorted(ends_a, ends), np.searchsorted(ends_b, ends)
        last_a = np.cumsum(sizes_a) - 1
        links = np.searchsorted(ends, ends_a[last_a]) + 1
        self.links = np.concatenate([self.links, ids_a[a] << 32 | ids_b[b]])
        self.first_link = np.concatenate([self.first_link, self.first_link[-1] + links])

        closing = (ends_a[a] == ends) & (ends_b[b] == ends)
        group_a, group_b = np.searchsorted(ends[closing], ends_a), np.searchsorted(ends[closing], ends_b)
        side = np.concatenate([group_a * 2, group_b * 2 + 1])
        order = np.argsort(side, kind="stable")
        side = side[order]
        # Ids of one side are parted by commas; a bar follows the first side, a semicolon the second.
        mark = np.append(np.where(side[1:] == side[:-1], 0, 1 + side[:-1] % 2), 2)
        pieces = list(map(self.written.__getitem__, (np.concatenate([ids_a, ids_b])[order] + mark * self.n_ids).tolist()))
        last_group = np.searchsorted(ends[closing], ends_a[last_a])
        bounds = np.append(0, np.searchsorted(side, last_group * 2 + 1, side="right")).tolist()
        self.groups += ["".join(pieces[i:j])[:-1] for i, j in zip(bounds, bounds[1:])]
        self.n_groups = np.concatenate([self.n_groups, np.diff(np.append(-1, last_group))])


def _ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers ``start, start + 1, …`` of each range, behind each other."""
    return np.arange(sizes.sum()) + np.repeat(starts - (np.cumsum(sizes) - sizes), sizes)
