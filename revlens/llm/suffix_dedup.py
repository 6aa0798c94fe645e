"""Exact removal of long repeated byte strings across documents, by sharded suffix arrays.

Every string of ``length`` bytes belongs to an anchor, the gram of the smallest hash in it.
Equal strings have equal anchors at the same place, so strings can be compared anchor by
anchor. The strings of one anchor occurrence follow each other and form a passage.
Passages that repeat as a whole are settled by their hashes. Others can only share strings
if their anchors have the same surroundings, at least on one side. Such parts of passages
are dealt out by anchor and surroundings, and every shard sorts the suffixes of its parts
and finds equal strings by common prefixes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revlens.llm.byte_words import Block, blocks, mix, prefix_sums, span_hash
from revlens.llm.storage import RunTables
from revlens.llm.suffix_arrays import permuted_common_prefixes, suffix_array

SHARD_BYTES = 1 << 21


def repeated_spans(documents: DataFrame, length: int = 100, gram: int = 24) -> DataFrame:
    """Cut every byte that lies in a string of ``length`` bytes with an earlier occurrence.

    Texts are UTF-8 bytes, null texts are empty, and strings never cross documents.
    Earlier means a smaller doc_id, or an earlier start in the same document; overlapping
    occurrences count. Strings are judged on the input, not on what is left of it.

    Returns one row per document: doc_id, n_bytes, spans (maximal cut runs, first byte and
    end, from 0) and kept (the remaining bytes). Documents without an id come first. Rows
    that repeat an id are ordered by a hash of their text; identical rows are one document
    and share its result. Other columns are ignored.
    """
    tables = RunTables(documents.sparkSession, "repeated-spans")
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    texts = texts.withColumn("row", F.xxhash64("doc_id", "text"))

    def find_passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["doc_id", "row", "start", "n", "n_early", "anchor", "passage", "sides"]
        for batch in batches:
            found = []
            for block in blocks(batch.column("text")):
                owner, *columns = _passages(block, length, gram)
                rows = batch.slice(block.first, block.n_docs).select(["doc_id", "row"]).take(pa.array(owner))
                columns = [pa.array(x.view(np.int64)) for x in columns]
                found.append(pa.record_batch([*rows.columns, *columns], names=names))
            if found:
                yield from _settle_repeats(pa.Table.from_batches(found))

    place = "doc_id long, row long, start long, n long"
    passages = texts.mapInArrow(find_passages, f"{place}, n_early long, anchor long, passage long, sides long, known boolean")
    same_anchor = Window.partitionBy("anchor")
    in_order = same_anchor.orderBy("passage", "doc_id", "row", "start")
    before = F.lag(F.struct("passage", "doc_id", "row", "start")).over(in_order)
    again = (F.col("before.row") == F.col("row")) & (F.col("before.start") == F.col("start"))
    passages = passages.withColumn("before", before).withColumn("last", F.max("passage").over(same_anchor))
    passages = passages.withColumn("first", F.min("passage").over(same_anchor))
    repeated = F.col("known") | F.coalesce(F.col("before.passage") == F.col("passage"), F.lit(False))
    passages = passages.where(~F.coalesce(again, F.lit(False)))  # an identical row has the same passages
    passages = passages.withColumn("repeated", repeated).where("repeated or first <> last")
    passages = tables.store(_shared_parts(passages))

    open_passages = passages.where("not repeated").groupBy("row").agg(F.collect_list(F.struct("anchor", "start", "n")).alias("passages"))
    contents = texts.dropDuplicates(["row"]).join(open_passages.hint("merge"), "row").mapInArrow(
        lambda batches: _contents(batches, length), f"{place}, anchor long, content binary"
    )
    shards = contents.repartition("anchor").sortWithinPartitions("anchor")
    settled = tables.store(shards.mapInArrow(lambda batches: _shards(batches, length), "row long, start long, n long"))

    cuts = passages.where("repeated").select("row", "start", "n").union(settled)
    cuts = cuts.groupBy("row").agg(F.collect_list(F.struct("start", "n")).alias("cuts"))
    return texts.join(cuts.hint("merge"), "row", "left").mapInArrow(
        lambda batches: _cut(batches, length),
        "doc_id long, n_bytes long, spans array<struct<first:long,end:long>>, kept binary",
    )


def _shared_parts(passages: DataFrame) -> DataFrame:
    """Repeated passages, and of all others the parts whose surroundings another passage shares.

    Equal strings hold their anchor at the same place, so they lie in the same part, and what
    surrounds the anchor there is equal too.
    """
    part = lambda start, n, side: F.struct(start.alias("start"), n.alias("n"), side.cast("long").alias("side"))
    start, n, early = F.col("start"), F.col("n"), F.col("n_early")
    sides = F.array(part(start, early, F.shiftright("sides", 32)), part(start + early, n - early, F.col("sides").bitwiseAND(0xFFFFFFFF)))
    parts = F.when(F.col("repeated"), F.array(part(start, n, F.lit(None)))).otherwise(F.filter(sides, lambda x: x["n"] > 0))
    parts = passages.select("doc_id", "row", "anchor", "passage", "repeated", F.inline(parts))
    alike = Window.partitionBy("anchor", "side")
    parts = parts.withColumn("first", F.min("passage").over(alike)).withColumn("last", F.max("passage").over(alike))
    return parts.where("repeated or first <> last").select(
        "doc_id", "row", "start", "n", F.xxhash64("anchor", "side").alias("anchor"), "repeated"
    )


def _passages(block: Block, length: int, gram: int) -> tuple[np.ndarray, ...]:
    """Passages of a block: document, start, number of strings, how many of these begin early, hashes.

    Strings that begin early hold at least half of their other bytes before the anchor. The
    hashes are those of the anchor, of the content, and of the anchor with the bytes that all
    early strings hold before it and all others after it (32 bits each).
    """
    data, offsets = block.data, block.offsets
    none = np.zeros(0, np.int64)
    if len(data) < length:
        return (none,) * 7
    sums = prefix_sums(data)
    places = np.arange(len(data) - gram + 1)
    grams = span_hash(sums, places, places + gram)
    least = (grams & np.uint64(0xFFFFFFFF00000000)) | places.astype(np.uint64)
    width, have = length - gram + 1, 1
    while have < width:
        more = min(have, width - have)
        least = np.minimum(least[:-more], least[more:])
        have += more
    at = (least & np.uint64(0xFFFFFFFF)).astype(np.int64)
    doc = np.repeat(np.arange(block.n_docs), np.diff(offsets))[: len(at)]
    whole = np.flatnonzero(np.arange(len(at)) + length <= offsets[doc + 1])
    if not len(whole):
        return (none,) * 7
    at, doc = at[whole], doc[whole]
    fresh = np.flatnonzero(np.append(True, (at[1:] != at[:-1]) | (doc[1:] != doc[:-1])))
    n = np.diff(np.append(fresh, len(whole)))
    start, at, doc = whole[fresh], at[fresh], doc[fresh]
    content = span_hash(sums, start, start + n - 1 + length)
    passage = mix(content + (at - start).astype(np.uint64))
    half = (length - gram + 1) // 2
    early = np.clip(at - half - start + 1, 0, n)
    before = span_hash(sums, np.where(early > 0, at - half, at), at + gram)
    after = span_hash(sums, at, np.where(early < n, at + length - half + 1, at + gram))
    sides = (mix(before) & np.uint64(0xFFFFFFFF00000000)) | (mix(after) >> np.uint64(32))
    return doc, start - offsets[doc], n, early, grams[at], passage, sides


def _settle_repeats(passages: pa.Table) -> Iterator[pa.RecordBatch]:
    """Mark passages that stand earlier in the batch too, and deal them out by row.

    Of a passage that very many documents share, only one per batch then meets the others.
    Identical rows are one document, so their passages are taken once.
    """
    doc_id = passages.column("doc_id").fill_null(np.iinfo(np.int64).min).to_numpy()
    row, start, passage = (passages.column(c).to_numpy() for c in ("row", "start", "passage"))
    order = np.lexsort((start, row, doc_id))
    fresh = np.append(True, (np.diff(row[order]) != 0) | (np.diff(start[order]) != 0))[: len(order)]
    order = order[fresh]
    passages, row, start, passage = passages.take(order), row[order], start[order], passage[order]
    known = np.ones(len(order), bool)
    known[np.unique(passage, return_index=True)[1]] = False
    alone = mix(row.view(np.uint64) + start.astype(np.uint64)).view(np.int64)
    anchor = np.where(known, alone, passages.column("anchor").to_numpy())
    at = passages.schema.get_field_index("anchor")
    yield from passages.set_column(at, "anchor", pa.array(anchor)).append_column("known", pa.array(known)).to_batches()


def _contents(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """The bytes of each open passage."""
    names = ["doc_id", "row", "start", "n", "anchor", "content"]
    for batch in batches:
        for i in range(batch.num_rows):
            text = batch.column("text")[i].as_py().encode()
            listed = batch.column("passages").slice(i, 1).flatten()
            start, n = (listed.field(f).to_numpy(zero_copy_only=False) for f in ("start", "n"))
            content = [text[a : a + k - 1 + length] for a, k in zip(start.tolist(), n.tolist(), strict=True)]
            owner = batch.slice(i, 1).select(["doc_id", "row"]).take(pa.array(np.zeros(len(n), np.int64)))
            yield pa.record_batch([*owner.columns, listed.field("start"), listed.field("n"), listed.field("anchor"), pa.array(content, pa.binary())], names=names)


def _shards(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """Compare passages that arrive sorted by anchor, some whole anchors at a time."""
    held: list[pa.RecordBatch] = []
    size = 0
    for batch in batches:
        anchors = batch.column("anchor").to_numpy()
        cuts = np.append(np.flatnonzero(anchors[1:] != anchors[:-1]) + 1, len(anchors))
        sizes = np.cumsum(pa.compute.binary_length(batch.column("content")).to_numpy())
        if held and len(anchors) and held[-1].column("anchor")[-1].as_py() != anchors[0] and size >= SHARD_BYTES:
            yield from _compare(held, length)
            held, size = [], 0
        begin = 0
        for cut in cuts[:-1]:
            if size + sizes[cut - 1] - (sizes[begin - 1] if begin else 0) >= SHARD_BYTES:
                yield from _compare([*held, batch.slice(begin, cut - begin)], length)
                held, size, begin = [], 0, cut
        held.append(batch.slice(begin))
        size += int(sizes[-1] - (sizes[begin - 1] if begin else 0)) if len(anchors) else 0
    if held:
        yield from _compare(held, length)


def _compare(batches: list[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """Runs of strings in these passages that also start earlier."""
    table = pa.Table.from_batches(batches).sort_by([("doc_id", "ascending"), ("row", "ascending"), ("start", "ascending")])
    nulls = table.column("doc_id").null_count
    if nulls:
        table = pa.concat_tables([table.slice(table.num_rows - nulls), table.slice(0, table.num_rows - nulls)])
    if not table.num_rows:
        return
    content = table.column("content").combine_chunks()
    sizes = pa.compute.binary_length(content).to_numpy().astype(np.int64)
    first = np.cumsum(sizes + 1) - sizes - 1
    text = np.zeros(int((sizes + 1).sum()), np.int64)
    inside = np.ones(len(text), bool)
    inside[first + sizes] = False
    text[inside] = np.frombuffer(b"".join(content.to_pylist()), np.uint8).astype(np.int64) + 1
    order = suffix_array(text, length)
    shared = permuted_common_prefixes(text, order, length)
    left = np.repeat(first + sizes, sizes + 1) - np.arange(len(text))
    order = order[left[order] >= length]
    groups = np.flatnonzero(np.append(True, shared[order[1:]] < length))
    earliest = np.minimum.reduceat(order, groups)
    later = np.ones(len(text), bool)
    later[left < length] = False
    later[earliest] = False
    edges = np.diff(np.concatenate([[0], later.astype(np.int8), [0]]))
    begin, end = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
    owner = np.searchsorted(first, begin, side="right") - 1
    start = table.column("start").to_numpy()[owner] + begin - first[owner]
    yield pa.record_batch({"row": pa.array(table.column("row").to_numpy()[owner]), "start": pa.array(start), "n": pa.array(end - begin)})


def _cut(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    kind = pa.list_(pa.struct([("first", pa.int64()), ("end", pa.int64())]))
    for batch in batches:
        sizes, spans, kept = [], [], []
        cuts = batch.column("cuts")
        for i in range(batch.num_rows):
            text = batch.column("text")[i].as_py().encode()
            found = []
            if cuts[i].is_valid:
                listed = cuts.slice(i, 1).flatten()
                start, n = (listed.field(f).to_numpy(zero_copy_only=False) for f in ("start", "n"))
                by_start = np.argsort(start, kind="stable")
                start, end = start[by_start], np.maximum.accumulate((start + n - 1 + length)[by_start])
                fresh = np.append(True, start[1:] > end[:-1])
                found = list(zip(start[fresh].tolist(), end[np.append(fresh[1:], True)].tolist(), strict=True))
            edges = [0, *(x for span in found for x in span), len(text)]
            sizes.append(len(text))
            spans.append([{"first": a, "end": b} for a, b in found])
            kept.append(b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True)))
        columns = [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(spans, kind), pa.array(kept, pa.binary())]
        yield pa.record_batch(columns, names=["doc_id", "n_bytes", "spans", "kept"])

