"""Quality rules on repeated lines and words, with built-in column functions only."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revlens.llm.sql_words import BLANKS, hashed_runs, split_words
from revlens.llm.storage import RunTables

RUN_WORDS = 5


def line_rules(
    documents: DataFrame, most_texts: int = 20, least_left: float = 0.3, least_words: int = 10, most_repeated: int = 20
) -> DataFrame:
    """Measure each document, strip boilerplate lines and reject what is left with too little.

    A line is boilerplate if it stands in more than ``most_texts`` documents of one host,
    which the column ``source`` names. Lines are compared lower-cased, with digits alike and
    blanks collapsed. Rows that repeat an id count as one document, and each row without an
    id as its own. Copies under different ids count each, so a page that should survive its
    copies must be deduplicated first. A document is depleted if less than ``least_left`` of
    its words stand in other lines.

    Returns doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    base_failed, n_boilerplate (words in such lines), left (the text without these lines)
    and kept, one row per input row.
    Words end at ASCII blanks. ``base_failed`` holds for fewer than ``least_words`` words
    or if more than ``most_repeated`` percent of them stand in 5-word runs that the text
    holds twice or more. Null texts have no words; rows without a source share one host.
    Ids may repeat or be null; other columns are ignored.
    """
    tables = RunTables(documents.sparkSession, "line-rules")
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    rows = documents.select(
        F.col("doc_id").cast("long").alias("doc_id"), F.col("source").cast("string").alias("host"), text.alias("text")
    )
    rows = rows.withColumn("content", F.xxhash64("host", "text"))
    texts = rows.select("doc_id", "content", F.split("text", "\n").alias("lines"))
    rows = rows.withColumn("words", split_words(F.col("text"), BLANKS))
    rows = _with_repeats(rows)
    has_word = lambda line: F.trim(F.translate(line, "\t\x0b\x0c\r", "    ")) != ""
    rows = rows.withColumn("lines", F.filter(F.split("text", "\n"), has_word))
    symbols = F.char_length("text") - F.char_length(F.translate("text", "#*$%&|<>", ""))
    measured = rows.select(
        "doc_id",
        "host",
        "content",
        F.size("words").cast("long").alias("n_words"),
        F.char_length(F.array_join("words", "")).cast("long").alias("word_chars"),
        symbols.cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.col("n_repeat_words").cast("long").alias("n_repeat_words"),
        _line_keys(F.col("text")).alias("lines"),
    )
    return _judged(texts, tables.store(measured), tables, most_texts, least_left, least_words, most_repeated)


def _line_keys(text: Column) -> Column:
    """Number of words and hash of each normalised line; no words in blank lines."""
    plain = F.regexp_replace(F.regexp_replace(F.lower(text), r"[0-9]+", "0"), r"[\x20\x09\x0B-\x0D]+", " ")
    spaces = lambda line: F.char_length(line) - F.char_length(F.replace(line, F.lit(" "), F.lit("")))
    words = lambda line: F.when(line == "", 0).otherwise(spaces(line) + 1).cast("int")
    lines = F.transform(F.split(plain, "\n"), lambda line: F.trim(line))
    return F.transform(lines, lambda line: F.struct(words(line).alias("n"), F.xxhash64(line).alias("key")))


def _with_repeats(rows: DataFrame) -> DataFrame:
    """Add n_repeat_words: words inside runs of five that occur twice or more in the text.

    Sorting the runs' hashes with their places brings equal runs together.
    """
    rows = hashed_runs(rows, "words", RUN_WORDS, "runs").withColumn("n_runs", F.size("runs"))
    repeated = F.col("n_runs") > F.size(F.array_distinct("runs"))
    placed = F.when(repeated, F.array_sort(F.transform("runs", lambda h, i: F.struct(h.alias("h"), i.alias("i")))))
    rows = rows.withColumn("placed", placed).withColumn("n_placed", F.size("placed"))
    alike = lambda x, k: F.get("placed", k)["h"].eqNullSafe(x["h"])
    twice = F.filter("placed", lambda x, k: alike(x, k + 1) | ((k > 0) & alike(x, k - 1)))
    rows = rows.withColumn("starts", F.array_sort(F.transform(twice, lambda x: x["i"])))
    fresh = F.transform(
        "starts", lambda at, k: F.least(F.lit(RUN_WORDS), F.coalesce(F.get("starts", k + 1) - at, F.lit(RUN_WORDS)))
    )
    n = F.aggregate(fresh, F.lit(0), lambda total, x: total + x)
    return rows.withColumn("n_repeat_words", F.coalesce(n, F.lit(0))).drop("runs", "n_runs", "placed", "n_placed", "starts")


def _judged(
    texts: DataFrame, measured: DataFrame, tables: RunTables, most_texts: int, least_left: float, least_words: int, most_repeated: int
) -> DataFrame:
    lines = measured.select("host", "doc_id", F.explode(F.array_distinct("lines")).alias("line")).where("line.n > 0")
    documents = F.count_distinct("doc_id") + F.count_if(F.col("doc_id").isNull())
    common = lines.groupBy("host", "line").agg(documents.alias("texts")).where(F.col("texts") > most_texts)
    common = tables.store(common.select(F.xxhash64("host", "line").alias("common")))

    found = measured.select("host", "content", "lines").dropDuplicates(["content"])
    found = found.select("host", "content", F.posexplode("lines").alias("place", "line")).where("line.n > 0")
    found = found.join(common, F.xxhash64("host", "line") == common.common).groupBy("content")
    found = found.agg(F.sum("line.n").alias("n"), F.array_sort(F.collect_set("place")).alias("places"))
    measures = measured.drop("doc_id", "host", "lines").dropDuplicates(["content"]).join(found, "content", "left")
    rows = texts.join(measures, "content").withColumn("n_boilerplate", F.coalesce("n", F.lit(0)).cast("long"))
    failed = (F.col("n_words") < least_words) | (F.col("n_repeat_words") * 100 > F.col("n_words") * most_repeated)
    depleted = F.col("n_words") - F.col("n_boilerplate") < F.col("n_words") * least_left
    return rows.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"), "n_boilerplate", _without("lines", "places").alias("left"), (~failed & ~depleted).alias("kept"),
    )


def _without(lines: str, places: str) -> Column:
    """The text of all lines but those at the given places, which are sorted; null for none."""
    starts = F.concat(F.array(F.lit(0)), F.transform(places, lambda place: place + 1))
    ends = F.concat(F.col(places), F.array(F.size(lines)))
    others = F.flatten(F.zip_with(starts, ends, lambda a, b: F.slice(lines, a + 1, b - a)))
    return F.array_join(F.coalesce(others, F.col(lines)), "\n")
