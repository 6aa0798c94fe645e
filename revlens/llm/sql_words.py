"""Word arrays and hashed word windows as built-in column expressions."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: What separates words of digits, letters and all characters beyond ASCII, once lower-cased.
NOT_ALPHANUMERIC = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
BLANKS = r"[\x20\x09-\x0D]+"


def lower_ascii(text: Column) -> Column:
    """Lower-case A-Z only; texts of ASCII alone take the faster general function."""
    ascii_only = F.octet_length(text) == F.char_length(text)
    return F.when(ascii_only, F.lower(text)).otherwise(F.translate(text, ascii_uppercase, ascii_lowercase))


def split_words(text: Column, separators: str) -> Column:
    """Words between separators, an empty array for a null text."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), separators), "")


def indexes(n: Column) -> Column:
    """The array 1..n, empty if ``n`` is below one."""
    return F.when(n >= 1, F.sequence(F.lit(1), n)).otherwise(F.array().cast("array<int>"))


def hashed_runs(rows: DataFrame, words: str, length: int, to: str) -> DataFrame:
    """Add column ``to``: a hash of every run of ``length`` consecutive words, in order.

    Runs are doubled step by step from pairs of neighbouring hashes, so each step is one
    pass over the array.
    """
    rows = rows.withColumn(to, F.transform(words, lambda w: F.xxhash64(w)))
    have = 1
    while have < length:
        more = min(have, length - have)
        rows = rows.withColumn(to, F.zip_with(to, _from(to, more), lambda a, b: F.xxhash64(a, b)))
        have += more
    return rows.withColumn(to, F.slice(to, 1, F.greatest(F.size(words) - length + 1, F.lit(0))))


def _from(values: str, skipped: int) -> Column:
    return F.slice(values, skipped + 1, F.size(values))
