"""Benchmark decontamination by winnowing, with built-in column functions only.

Of the word grams that start in a window, the one of the smallest hash is kept as
fingerprint. Windows slide over the items word by word and hop over the documents, and are
half as wide as the spans sought: a shared span holds a whole window of the document, which
is also one of the item, and both keep the same gram of it. Fingerprints that an item has too
are extended to all runs of words around them, and these are looked up among the items' own
runs. Items that share a run are looked up together, so a prompt that many items open with
costs a document no more than a prompt of one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revlens.llm.sql_words import NOT_ALPHANUMERIC, hashed_runs, indexes, lower_ascii, split_words
from revlens.llm.storage import RunTables

#: Low bits of a fingerprint hold its place in words, the others its hash.
PLACE_BITS = 28


def contamination(documents: DataFrame, benchmark: DataFrame, window: int = 10, gram: int = 4) -> DataFrame:
    """Find the words of each document that lie in a span shared with a benchmark item.

    A span is any ``window`` consecutive words of an item, or all words of a shorter item.
    Words are runs of digits, letters and characters beyond ASCII; A-Z is lower-cased.

    Returns one row per document: doc_id, n_words, n_hit (words inside shared spans),
    n_items and item_ids (items with such spans, ids sorted as strings) and spans (first
    and last word, counted from 1, of each unbroken run of shared words). Null texts have
    no words. Rows that repeat an id are judged by their own texts, items that repeat a text
    are all listed, an item without an id counts as a hit but is not listed. Other columns
    are ignored.
    """
    tables = RunTables(documents.sparkSession, "decontamination")
    words = split_words(lower_ascii(F.col("text").cast("string")), NOT_ALPHANUMERIC)
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), words.alias("words"))
    items = tables.store(items.where(F.size("words") > 0).groupBy("words").agg(F.collect_set("item_id").alias("ids")))
    short = [r[0] for r in items.select(F.size("words")).where(F.size("words") < window).distinct().collect()]

    prints = _fingerprints(items, window, gram, short, item=True).select(F.explode("prints").alias("print"))
    prints = tables.store(prints.select(_decoded("place")[0]).distinct())
    length = F.least(F.size("words"), F.lit(window))
    runs = items.select("ids", F.explode(F.transform(indexes(F.size("words") - length + 1), lambda i: _run(i, length))).alias("run"))
    owners = runs.groupBy("run.run").agg(F.array_sort(F.array_distinct(F.flatten(F.collect_list("ids")))).alias("ids"))
    owners = tables.store(owners.withColumn("owners", F.xxhash64("ids")))

    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    texts = texts.withColumn("text_key", F.xxhash64("text"))
    marks = _fingerprints(texts.select("doc_id", "text_key", words.alias("words")), window, gram, short)
    marks = tables.store(marks.select("doc_id", "text_key", F.size("words").cast("long").alias("n_words"), "prints"))
    placed = marks.select("doc_id", "text_key", F.explode("prints").alias("print")).select("doc_id", "text_key", *_decoded("place"))
    places = placed.join(prints, "hash", "left_semi").groupBy("doc_id", "text_key").agg(F.collect_set("place").alias("places"))
    places = places.withColumnsRenamed({"doc_id": "found_id", "text_key": "found_key"})

    same = (texts.text_key == places.found_key) & texts.doc_id.eqNullSafe(places.found_id)
    # Places grow with the corpus, so they are never broadcast.
    both = texts.join(places.hint("merge"), same).select("found_id", "found_key", "places", words.alias("words"))
    both = both.select("found_id", "found_key", F.explode(_runs_around("places", window, gram, short)).alias("run"))
    shared = both.select("found_id", "found_key", "run.*").join(owners.select("run", "owners"), "run")
    shared = shared.groupBy("found_id", "found_key", "owners").agg(F.collect_set(F.struct("first", "last")).alias("runs"))
    shared = shared.join(owners.select("owners", "ids").dropDuplicates(["owners"]), "owners").groupBy("found_id", "found_key")
    found = shared.agg(F.flatten(F.collect_list("runs")).alias("runs"), F.flatten(F.collect_list("ids")).alias("ids"))
    covered = F.flatten(F.transform("runs", lambda r: F.sequence(r["first"], r["last"])))
    found = found.select("found_id", "found_key", "ids", F.array_sort(F.array_distinct(covered)).alias("covered"))
    found = tables.store(
        found.select(
            "found_id",
            "found_key",
            F.size("covered").cast("long").alias("n_hit"),
            F.array_sort(F.array_distinct("ids")).alias("item_ids"),
            _unbroken("covered").alias("spans"),
        )
    )
    same = (marks.text_key == found.found_key) & marks.doc_id.eqNullSafe(found.found_id)
    return marks.join(found, same, "left").select(
        "doc_id",
        "n_words",
        F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce(F.size("item_ids"), F.lit(0)).cast("long").alias("n_items"),
        F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids"),
        F.coalesce("spans", F.array().cast("array<struct<first:int,last:int>>")).alias("spans"),
    )


def _fingerprints(rows: DataFrame, window: int, gram: int, short: list[int], item: bool = False) -> DataFrame:
    """Add ``prints``: hash and place of the least gram of each window, leftmost if hashes tie.

    Grams are ordered by the hash of their first word. Items shorter than a span are
    fingerprinted as a whole; ``short`` names their lengths, at which a document keeps
    every gram.
    """
    width = (window - gram + 2) // 2
    last = F.size("words") - gram - width + 1
    at = F.when(last >= 0, F.sequence(F.lit(0), last, F.lit(1 if item else width))).otherwise(F.array().cast("array<int>"))
    place = lambda v: v.bitwiseAND(F.lit((1 << PLACE_BITS) - 1)).cast("int")
    rows = rows.withColumn("starts", F.transform("words", lambda w, i: _packed(F.xxhash64(w), i)))
    rows = rows.withColumn("least", F.transform(at, lambda j: F.least(*(F.get("starts", j + k) for k in range(width)))))
    rows = rows.withColumn("least", F.array_distinct("least") if item else F.col("least"))
    words = lambda p: [F.get("words", p + k) for k in range(gram)]
    rows = rows.withColumn("prints", F.transform("least", lambda v: _packed(F.xxhash64(*words(place(v))), place(v))))
    for length in sorted(short):
        rows = hashed_runs(rows, "words", length, "runs")
        runs = F.concat("prints", F.transform("runs", _packed))
        rows = rows.withColumn("prints", F.when(F.size("words") == length, runs).otherwise(F.col("prints")) if item else runs)
    return rows


def _packed(hashed: Column, place: Column) -> Column:
    return F.shiftleft(hashed, PLACE_BITS).bitwiseOR(place.cast("long"))


def _decoded(place: str) -> tuple[Column, Column]:
    low = F.col("print").bitwiseAND(F.lit((1 << PLACE_BITS) - 1))
    return F.shiftright("print", PLACE_BITS).alias("hash"), low.cast("int").alias(place)


def _run(first: Column, length: Column) -> Column:
    """``length`` consecutive words from number ``first`` on, as one text."""
    run = F.array_join(F.slice("words", first, length), " ")
    return F.struct(first.alias("first"), (first + length - 1).alias("last"), run.alias("run"))


def _runs_around(places: str, window: int, gram: int, short: list[int]) -> Column:
    """Every run of words that may be shared, given where fingerprints of items were found.

    A found gram lies anywhere in a whole span, and at the start of a short item.
    """
    around = F.flatten(F.transform(places, lambda p: F.sequence(p + 1 - (window - gram), p + 1)))
    runs = []
    for length, firsts in [(window, F.array_distinct(around)), *((n, F.transform(places, lambda p: p + 1)) for n in sorted(short))]:
        within = F.filter(firsts, lambda i: i.between(1, F.size("words") - length + 1))
        runs.append(F.transform(within, lambda i: _run(i, F.lit(length))))
    return F.concat(*runs)


def _unbroken(numbers: str) -> Column:
    """First and last of each unbroken run in an ascending array of numbers."""
    n = F.size(numbers)
    before = F.concat(F.array(F.lit(-1)), F.slice(numbers, 1, n - 1))
    after = F.concat(F.slice(numbers, 2, n), F.array(F.lit(-1)))
    firsts = F.filter(F.zip_with(numbers, before, lambda a, b: F.when(a != b + 1, a)), lambda a: a.isNotNull())
    lasts = F.filter(F.zip_with(numbers, after, lambda a, b: F.when(a + 1 != b, a)), lambda a: a.isNotNull())
    return F.zip_with(firsts, lasts, lambda a, b: F.struct(a.alias("first"), b.alias("last")))
