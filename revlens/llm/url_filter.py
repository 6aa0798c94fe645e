"""URL filtering by host and path rules, and by boosted trees for what no rule covers."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revlens.llm.sql_words import lower_ascii
from revlens.llm.storage import RunTables

FEATURES = (
    "url_length", "host_length", "host_labels", "depth", "digit_ratio", "entropy", "hyphens", "parameters", "suffix_blocked", "section_blocked",
)


class Rule(NamedTuple):
    """A verdict for a host with its subdomains, on paths that start with ``path``."""

    verdict: str
    host: str
    path: str


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both empty if it is null or has no ``://``."""
    at = F.coalesce(F.instr(url, "://"), F.lit(0))
    rest = F.when(at > 0, F.substr(url, at + 3)).otherwise("")
    return lower_ascii(F.regexp_extract(rest, r"^([^/?#]*)", 1)), F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def matching_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """The longest fitting rule as a struct (rule, verdict), null if none fits."""
    found = F.lit(None).cast("struct<rule: string, verdict: string>")
    for rule in sorted(rules, key=lambda r: (len(r.host + r.path), r)):
        fits = ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path)
        found = F.when(fits, F.struct(F.lit(rule.host + rule.path).alias("rule"), F.lit(rule.verdict).alias("verdict"))).otherwise(found)
    return found


def filter_urls(pages: DataFrame, labelled: DataFrame, rules: Sequence[Rule] = (), most_rows: int = 20000) -> DataFrame:
    """Allow or block every URL of ``pages`` (page_id, url).

    The longest fitting rule decides. Other URLs are judged by gradient-boosted trees over
    lexical features and by how often ``labelled`` (url, verdict) blocks their host's suffix
    and first section. These shares count all labelled rows. The trees are trained on at most
    ``most_rows`` distinct URLs with their verdicts, picked by hash and weighted by their
    rows. If those all have one verdict it holds for all, and without any the rest is
    allowed. Null and odd URLs are judged like others.

    Returns page_id, host, path, rule, verdict, one row per input row. Ids may repeat or be
    null; other columns are ignored.
    """
    tables = RunTables(pages.sparkSession, "urls")
    known = labelled.where("verdict in ('allow', 'block')").select("url", (F.col("verdict") == "block").cast("double").alias("label"))
    known = tables.store(known.groupBy("url", "label").agg(F.count("*").cast("double").alias("rows")))
    shares = known.select("label", "rows", *_groups(F.col("url")))
    rate = (F.sum(F.col("label") * F.col("rows")) + 1) / (F.sum("rows") + 2)
    suffixes = tables.store(shares.groupBy("suffix").agg(rate.alias("suffix_blocked")))
    sections = tables.store(shares.groupBy("section").agg(rate.alias("section_blocked")))
    known = tables.store(known.orderBy(F.xxhash64("url"), "url", "label").limit(most_rows))
    kinds = [r[0] for r in known.select("label").distinct().collect()]

    host, path = url_parts(F.col("url"))
    parts = pages.select("page_id", F.col("url").cast("string").alias("url")).select("page_id", "url", host.alias("host"), path.alias("path"))
    parts = parts.withColumn("found", matching_rule(F.col("host"), F.col("path"), rules))
    if len(kinds) == 2:
        assemble = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
        training = assemble.transform(_features(known, suffixes, sections)).select("features", "label", "rows")
        model = GBTClassifier(maxIter=15, maxDepth=4, seed=7, weightCol="rows").fit(tables.store(training))
        judged = model.transform(assemble.transform(_features(parts, suffixes, sections)))
        learned = F.when(F.col("prediction") == 1, "block").otherwise("allow")
    else:
        judged, learned = parts, F.lit("block" if kinds == [1.0] else "allow")
    return judged.select("page_id", "host", "path", F.col("found.rule").alias("rule"), F.coalesce("found.verdict", learned).alias("verdict"))


def _groups(url: Column) -> tuple[Column, Column]:
    """The last label of the host and the first section of the path."""
    host, path = url_parts(url)
    return F.substring_index(host, ".", -1).alias("suffix"), F.regexp_extract(path, r"^/([^/]*)", 1).alias("section")


def _features(urls: DataFrame, suffixes: DataFrame, sections: DataFrame) -> DataFrame:
    url = F.coalesce("url", F.lit(""))
    host, path = url_parts(url)
    count = lambda text, letter: F.char_length(text) - F.char_length(F.replace(text, F.lit(letter), F.lit("")))
    letters = F.split(url, "")
    frequency = lambda c: F.size(F.filter(letters, lambda x: x == c)) / F.greatest(F.size(letters), F.lit(1))
    entropy = F.aggregate(F.array_distinct(letters), F.lit(0.0), lambda total, c: total - frequency(c) * F.log2(frequency(c)))
    digits = F.char_length(url) - F.char_length(F.translate(url, "0123456789", ""))
    return (
        urls.withColumns(
            {
                "url_length": F.char_length(url),
                "host_length": F.char_length(host),
                "host_labels": count(host, "."),
                "depth": count(path, "/"),
                "digit_ratio": digits / F.greatest(F.char_length(url), F.lit(1)),
                "entropy": entropy,
                "hyphens": count(host, "-"),
                "parameters": count(url, "="),
                "suffix": _groups(url)[0],
                "section": _groups(url)[1],
            }
        )
        .join(suffixes, "suffix", "left")
        .join(sections, "section", "left")
        .fillna(0.5, ["suffix_blocked", "section_blocked"])
    )
