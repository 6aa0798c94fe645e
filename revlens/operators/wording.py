"""What reviews say: texts that several reviewers posted, and words that mark bad reviews."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens.functions import columns as C


def copied_texts(lines: DataFrame) -> DataFrame:
    """Review texts posted by two or more reviewers, alike but for case, blanks and punctuation.

    Texts are compared by a digest of their letters and digits, so groups are formed without
    moving those. Repeats of one reviewer and item are merged first, which keeps stock phrases small.
    """
    letters = F.lower(F.regexp_replace("reviewText", r"[^\p{L}\p{Nd}]", ""))
    posts = (
        lines.select(letters.alias("letters"), "reviewText", "reviewerID", "asin")
        .where("letters <> ''")
        .groupBy(F.sha2("letters", 256).alias("digest"), "reviewerID", "asin")
        .agg(F.min("reviewText").alias("text"), F.count(F.lit(1)).alias("n"))
    )
    return (
        posts.groupBy("digest")
        .agg(
            F.min("text").alias("sample_text"),
            F.count_distinct("reviewerID").alias("reviewers"),
            F.count_distinct("asin").alias("items"),
            F.sum("n").alias("n"),
        )
        .where("reviewers >= 2")
        .drop("digest")
    )


def complaint_words(reviews: DataFrame) -> DataFrame:
    """Per category, words of reviews with 1 or 2 stars and their share there and among 4 or 5 stars.

    Words are runs of letters in lower case and count once per review.
    """
    rated = reviews.where(F.col("review_text").isNotNull() & F.col("rating").isin(1.0, 2.0, 4.0, 5.0))
    rated = rated.select("category", "review_text", (F.col("rating") <= 2).alias("low"))
    sides = [F.count_if("low").alias("n_low"), F.count_if(~F.col("low")).alias("n_high")]
    totals = rated.groupBy("category").agg(*sides).toDF("category", "all_low", "all_high")
    words = F.array_distinct(F.transform(F.regexp_extract_all("review_text", F.lit(r"\p{L}+"), F.lit(0)), F.lower))
    counts = rated.select("category", "low", F.explode(words).alias("word")).groupBy("category", "word").agg(*sides)
    return (
        counts.where("n_low > 0")
        .join(totals, "category")
        .select(
            "category",
            "word",
            "n_low",
            "n_high",
            C.pct("n_low", "all_low").alias("pct_low"),
            C.pct("n_high", "all_high").alias("pct_high"),
        )
    )
