"""Bounded samples of labelled documents for models that are trained in one place."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def labelled_sample(documents: DataFrame, labels: DataFrame, label: str, most_rows: int) -> DataFrame:
    """Texts with their 0/1 ``label``, for ``most_rows`` labelled ids at most, picked by hash.

    The picked labels are bounded by ``most_rows`` and so may be broadcast.
    """
    picked = labels.select(F.col("doc_id").cast("long").alias("doc_id"), F.col(label).cast("int").alias("label"))
    picked = picked.where("doc_id is not null and label in (0, 1)").orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(most_rows)
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return texts.join(F.broadcast(picked), "doc_id").select("doc_id", "text", "label")
