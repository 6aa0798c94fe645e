"""Preparation of a training corpus: filter, deduplicate, decontaminate and mix documents.

``run(spark, folder)`` applies the stages in turn to the folder's ``documents`` table. Each
takes the session, the documents its predecessor kept and the folder, which also holds
``labels`` and ``benchmark``. Documents are followed by their doc_id: rows without one are
dropped by the first stage, and of rows that repeat one the second stage keeps a single one.
Empty tables pass through, and further columns are kept as they are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.llm.decontamination import contamination
from revlens.llm.mixing import mix_sources
from revlens.llm.near_duplicates import near_duplicates
from revlens.llm.quality_model import score_quality, train_quality
from revlens.llm.storage import RunTables
from revlens.llm.suffix_dedup import repeated_spans


def _keep(documents: DataFrame, ids: DataFrame) -> DataFrame:
    """Documents whose id is in ``ids``, which grow with the corpus and are never broadcast."""
    ids = ids.select(F.col("doc_id").alias("kept_id")).distinct().hint("merge").alias("ids")
    documents = documents.alias("documents")
    return documents.join(ids, F.col("documents.doc_id") == F.col("ids.kept_id"), "left_semi")


def drop_poor(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    model = train_quality(documents, spark.read.parquet(f"{folder}/labels.parquet"))
    return _keep(documents, score_quality(documents, model).where("score >= 0.3"))


def keep_one_of_each(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near copies, and all that have no copy."""
    return _keep(documents, near_duplicates(documents).where("kept")).dropDuplicates(["doc_id"])


#: Bytes, read as Latin-1, that a cut left of a UTF-8 character at the start or end of a piece of text.
BROKEN_CHARACTER = r"^[\x80-\xBF]+|([\xC0-\xDF]|[\xE0-\xEF][\x80-\xBF]?|[\xF0-\xF7][\x80-\xBF]{0,2})\z"


def cut_repeats(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Cut passages that stood in an earlier document; drop documents that are cut to nothing.

    A character of which a cut leaves a part is cut too. Documents without an id stay whole.
    """
    cut = repeated_spans(documents).where(F.size("spans") > 0).select("doc_id", "spans")
    cut = cut.dropDuplicates(["doc_id"]).hint("merge").alias("cut")
    both = documents.alias("documents").join(cut, F.col("documents.doc_id") == F.col("cut.doc_id"), "left")
    left = F.when(F.col("cut.spans").isNotNull(), _whole_characters(F.col("documents.text"), F.col("cut.spans")))
    both = both.select(F.struct("documents.*").alias("whole"), left.alias("left")).where("left is null or left <> ''")
    changed = {
        "text": F.coalesce("left", "whole.text"),
        "n_chars": F.coalesce(F.char_length("left").cast("long"), "whole.n_chars"),
    }
    return both.select(*(changed.get(c, F.col(f"whole.`{c}`")).alias(c) for c in documents.columns))


def _whole_characters(text: Column, spans: Column) -> Column:
    """What of a text lies outside the spans, given in bytes, without parts of characters."""
    octets = text.cast("binary")
    starts = F.concat(F.array(F.lit(0).cast("long")), F.transform(spans, lambda s: s["end"]))
    ends = F.concat(F.transform(spans, lambda s: s["first"]), F.array(F.octet_length(octets).cast("long")))
    piece = lambda a, b: F.decode(F.substring(octets, (a + 1).cast("int"), (b - a).cast("int")), "ISO-8859-1")
    pieces = F.zip_with(starts, ends, lambda a, b: F.regexp_replace(piece(a, b), BROKEN_CHARACTER, ""))
    return F.encode(F.array_join(pieces, ""), "ISO-8859-1").cast("string")


def drop_contaminated(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Drop documents that share a span of ten words with a benchmark item."""
    found = contamination(documents, spark.read.parquet(f"{folder}/benchmark.parquet"))
    return _keep(documents, found.where("n_hit = 0"))


def mix(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Repeat or leave out documents until their sources have their weights; adds or replaces mix_copy, from 1."""
    taken = mix_sources(documents).where("copies > 0").select("doc_id", "copies").hint("merge").alias("taken")
    both = documents.alias("documents").join(taken, F.col("documents.doc_id") == F.col("taken.doc_id"))
    own = [F.col(f"documents.`{c}`") for c in documents.columns if c.lower() != "mix_copy"]
    return both.select(*own, F.explode(F.sequence(F.lit(1), F.col("taken.copies").cast("int"))).alias("mix_copy"))


STAGES = [
    ("quality", drop_poor),
    ("near duplicates", keep_one_of_each),
    ("repeated passages", cut_repeats),
    ("decontamination", drop_contaminated),
    ("mixing", mix),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """The finished corpus; every stage's documents are stored before the next one reads them."""
    tables = RunTables(spark, "corpus")
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in STAGES:
        documents = tables.store(stage(spark, documents, folder))
    return documents
