"""Ready-made runs of the corpus operators over a folder of tables, with production settings.

Each takes the session and the folder that holds ``documents``, ``benchmark``, ``labels``
and ``pages`` as Parquet, and reduces long results (spans, id lists, texts) to counts and
digests.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.llm import (
    decontamination,
    hard_negatives,
    license_scan,
    line_rules,
    mixing,
    near_duplicates,
    quality_model,
    secret_scan,
    suffix_dedup,
    token_alignment,
    toxicity,
    url_filter,
)


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def contaminated_documents(spark: SparkSession, root: str) -> DataFrame:
    """Words of each document that also stand in a benchmark item, in spans of ten or more."""
    found = decontamination.contamination(_table(spark, root, "documents"), _table(spark, root, "benchmark"))
    digest = F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256")
    return found.select("doc_id", "n_words", "n_hit", "n_items", digest, (F.col("n_hit") > 0).alias("contaminated"))


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that share at least 80% of their four-word shingles."""
    return near_duplicates.near_duplicates(_table(spark, root, "documents"), width=4)


def mixed_documents(spark: SparkSession, root: str) -> DataFrame:
    """How many words a weighted mix of all sources takes from each document."""
    mixed = mixing.mix_sources(_table(spark, root, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", "taken", "source", "copies")


def documents_without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """What is left of each document once 100-byte strings that stood earlier are cut."""
    cut = suffix_dedup.repeated_spans(_table(spark, root, "documents"))
    n_removed = F.col("n_bytes") - F.octet_length("kept")
    return cut.select(
        "doc_id", "n_bytes", n_removed.cast("long").alias("n_removed"), F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def _scored(scores: DataFrame, folds: int, fold: int) -> DataFrame:
    held_out = _fold(folds) == fold
    return scores.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def _fold(folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def toxic_documents(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document, by a model that never saw the labels of a quarter of them."""
    documents, labels = _table(spark, root, "documents"), _table(spark, root, "labels")
    model = toxicity.train_toxicity(documents, labels.where(_fold(4) != 2))
    return _scored(toxicity.score_toxicity(documents, model), 4, 2)


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality of every document, by a model that never saw the labels of a fifth of them."""
    documents, labels = _table(spark, root, "documents"), _table(spark, root, "labels")
    model = quality_model.train_quality(documents, labels.where(_fold(5) != 0))
    return _scored(quality_model.score_quality(documents, model), 5, 0)


def rule_checked_documents(spark: SparkSession, root: str) -> DataFrame:
    """Word, symbol and repetition counts of each document, whether it passes all rules and a digest of what is left."""
    checked = line_rules.line_rules(_table(spark, root, "documents"))
    return checked.withColumn("left_sha256", F.sha2("left", 256)).drop("left")


#: Verdicts for whole domains and sections; they also label the URLs that the trees learn from.
URL_RULES = (
    url_filter.Rule("block", "net", "/"),
    url_filter.Rule("allow", "example.net", "/en/"),
    url_filter.Rule("block", "example.com", "/de/"),
    url_filter.Rule("allow", "org", "/fr/"),
)


def filtered_urls(spark: SparkSession, root: str) -> DataFrame:
    """Allow or block every page by rules, and by what URLs under those rules look like."""
    pages = _table(spark, root, "pages")
    ruled = url_filter.matching_rule(*url_filter.url_parts(F.col("url")), URL_RULES)
    labelled = pages.select("url", ruled.alias("found")).where("found is not null").select("url", "found.verdict")
    return url_filter.filter_urls(pages, labelled, URL_RULES)


def licensed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Licence phrases and notices of every document."""
    found = license_scan.scan_licenses(_table(spark, root, "documents"))
    return found.withColumns({c: F.array_join(c, ",") for c in ("base_labels", "labels")})


def mined_hard_negatives(spark: SparkSession, root: str) -> DataFrame:
    """For every fiftieth vector and its nearest rows of one label, the nearest fit rows of other labels.

    Every seventh row moves to the next of ten labels first, so that mining meets labels that
    disagree with the vectors.
    """
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    vectors = _table(spark, root, "embeddings").select("vec_id", F.col("embedding").alias("vector"), label.alias("label"))
    return hard_negatives.hard_negatives(vectors, F.col("vec_id") % 50 == 0)


def documents_with_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Places of credentials in every document, with counts and a digest of the general kinds."""
    found = secret_scan.scan_secrets(_table(spark, root, "documents"))
    joined = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    kinds = [rule.kind for rule in secret_scan.GENERAL_RULES]
    of = lambda *wanted: F.filter("spans", lambda s: s["kind"].isin(*wanted))
    counts = [F.size(of(kind)).cast("long").alias(f"n_{kind}") for kind in kinds]
    return found.select("doc_id", *counts, F.sha2(joined(of(*kinds)), 256).alias("base_sha256"), joined("spans").alias("spans"))


def aligned_tokens(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """How the tokens of two public tokenizers match in every document, and how common their links are.

    ``tokenizers`` is the folder of the vocabulary files, by default that of the setting TOKENIZER_DIR.
    """
    folder = tokenizers or os.environ["TOKENIZER_DIR"]
    files = (os.path.join(folder, name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"))
    aligned = token_alignment.align_tokens(_table(spark, root, "documents"), *files)
    digest = F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("").alias("groups_sha256")
    rated = token_alignment.rate_links(aligned.select("row", "doc_id", "n_a", "n_b", "n_groups", "n_links", digest, "pairs", "times"))
    return rated.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
