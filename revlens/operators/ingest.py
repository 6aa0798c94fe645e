"""Cleaning of landed lines into ratings, reviews, products and the fact table.

Each step is a narrow projection or filter except the fact builds (one equi-join
on ``item_id``) and the de-duplication helpers (one aggregation each).

``build_facts`` leaves the join to the planner: the product side is broadcast only
when Spark measures it below its broadcast threshold, otherwise adaptive execution
splits the partition of a hot item along the map outputs that feed it.
``build_facts_spread``, used where facts are stored for all later analyses, does not
depend on those settings: it finds the hot items from pre-aggregated counts and
spreads their reviews over many join tasks itself.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens import schemas
from revlens.functions import columns as C


_EPOCH_DAY = dt.date(1970, 1, 1)


def ratings_from_lines(lines: DataFrame) -> DataFrame:
    """Dated, categorised rating rows, one per landed line (repeats stay).

    ``review_date`` is the UTC day of the epoch text, NULL unless the text is a
    plain integer; ``category`` is NULL when the file name has no ``ratings_``.
    """
    return lines.select(
        "reviewer_id",
        "item_id",
        F.col("rating").cast("double").alias("rating"),
        C.utc_day_from_text("unixReviewTime").alias("review_date"),
        C.rating_category("source_file").alias("category"),
    )


def _review_columns(lines: DataFrame) -> DataFrame:
    return lines.select(
        F.col("reviewerID").alias("reviewer_id"),
        F.col("asin").alias("item_id"),
        F.col("reviewerName").alias("reviewer_name"),
        "helpful",
        F.col("reviewText").alias("review_text"),
        F.col("overall").cast("double").alias("rating"),
        "summary",
        C.utc_day("unixReviewTime").alias("review_date"),
        C.review_category("source_file").alias("category"),
    )


def epoch_bounds(start=None, end=None):
    """Predicate on ``unixReviewTime`` equal to a UTC review day within ``[start, end]``.

    It reads the stored column directly, so the Parquet scan can skip row groups
    whose time range lies outside the period. None when there is no bound.
    """
    from revlens.operators.scope import as_date

    cond = None
    for bound, inclusive_end in ((as_date(start), False), (as_date(end), True)):
        if bound is None:
            continue
        day = (bound - _EPOCH_DAY).days
        c = (
            F.col("unixReviewTime") < F.lit((day + 1) * C.SECONDS_PER_DAY)
            if inclusive_end
            else F.col("unixReviewTime") >= F.lit(day * C.SECONDS_PER_DAY)
        )
        cond = c if cond is None else cond & c
    return cond


def reviews_from_lines(lines: DataFrame, start=None, end=None) -> DataFrame:
    """Categorised review rows; lines whose file names no category are left out.

    With ``start`` or ``end``, only lines whose review day lies in the period are kept.
    """
    bounds = epoch_bounds(start, end)
    if bounds is not None:
        lines = lines.where(bounds)
    return _review_columns(lines).where(F.col("category").isNotNull())


def quarantined_review_lines(lines: DataFrame) -> DataFrame:
    """The landed lines ``reviews_from_lines`` leaves out, unchanged."""
    return lines.where(C.review_category("source_file").isNull())


def products_with_paths(lines: DataFrame) -> DataFrame:
    """Complete product rows with the taxonomy as a list of ``paths``.

    A line is kept when asin, title, price, brand and categories are all present
    and categories parses as a list of lists of strings. Empty brands survive.
    """
    paths = C.taxonomy_paths("categories")
    return lines.where(
        F.col("asin").isNotNull()
        & F.col("title").isNotNull()
        & F.col("price").isNotNull()
        & F.col("brand").isNotNull()
        & paths.isNotNull()
    ).select(
        F.col("asin").alias("item_id"),
        "title",
        C.to_cents("price").alias("price"),
        "brand",
        paths.alias("paths"),
    )


def products_from_lines(lines: DataFrame) -> DataFrame:
    """``products_with_paths`` with the taxonomy flattened to the text ``categories``."""
    flat = C.taxonomy_text("paths").alias("categories")
    return products_with_paths(lines).select("item_id", "title", "price", "brand", flat)


def build_facts(reviews: DataFrame, products: DataFrame) -> DataFrame:
    """One row per review and matching product row: the table all analyses read.

    Reviews without a product vanish; a product listed twice doubles its reviews.
    """
    r = reviews.select(
        "item_id", "reviewer_id", "reviewer_name", "helpful", "rating", "summary", "review_date", "category"
    )
    p = products.select("item_id", "title", "price", "brand", "categories")
    return r.join(p, "item_id", "inner").select(*schemas.FACT_COLUMNS)


# An item is hot when it holds more than this share of all reviews; at most
# 1 / share items can be hot, which bounds the broadcast list of hot items.
HOT_ITEM_SHARE = 0.001


def build_facts_spread(reviews: DataFrame, products: DataFrame, hot_share: float = HOT_ITEM_SHARE) -> DataFrame:
    """``build_facts`` with the reviews of hot items spread over many join tasks.

    Review counts per item are pre-aggregated, and an item gets as many buckets as it holds
    shares of ``hot_share``: one, unless it is hot. Reviews are dealt round-robin into their
    item's buckets and product rows are copied once per bucket, so no bucket holds more than
    about ``hot_share`` of all reviews, even when all of them are identical copies.
    """
    r = reviews.select(
        "item_id", "reviewer_id", "reviewer_name", "helpful", "rating", "summary", "review_date", "category"
    )
    p = products.select("item_id", "title", "price", "brand", "categories")
    counts = r.groupBy("item_id").agg(F.count(F.lit(1)).alias("_n"))
    shares = F.ceil(F.col("_n") / (counts.select(F.sum("_n")).scalar() * F.lit(hot_share))).cast("int")
    hot = F.broadcast(counts.select("item_id", shares.alias("_buckets")).where(F.col("_buckets") > 1))
    buckets = F.coalesce("_buckets", F.lit(1))
    # The bucket comes from the row's position, which a re-run over the same input reproduces.
    dealt = F.pmod(F.monotonically_increasing_id(), buckets.cast("bigint")).cast("int")
    r = r.join(hot, "item_id", "left").withColumn("_bucket", dealt).drop("_buckets")
    p = p.join(hot, "item_id", "left").withColumn("_bucket", F.explode(F.sequence(F.lit(0), buckets - 1))).drop("_buckets")
    return r.join(p, ["item_id", "_bucket"]).select(*schemas.FACT_COLUMNS)


def facts_from_lines(review_lines: DataFrame, product_lines: DataFrame, start=None, end=None) -> DataFrame:
    """``build_facts`` straight from landed review and product lines, optionally for one period."""
    return build_facts(reviews_from_lines(review_lines, start, end), products_from_lines(product_lines))


def helpful_votes(facts: DataFrame) -> DataFrame:
    """Split the helpfulness pair into ``votes_helpful`` and ``votes_total`` integers."""
    helpful, total = C.vote_pair("helpful")
    return facts.select("item_id", "reviewer_id", "helpful", helpful.alias("votes_helpful"), total.alias("votes_total"))


def dedup_review_lines(lines: DataFrame) -> DataFrame:
    """One row per distinct landed line (ignoring ``landed_at``), with its first arrival.

    NULLs compare equal, as grouping treats them. Partial aggregation removes
    copies inside each input partition before the shuffle.
    """
    keys = [c for c in lines.columns if c != "landed_at"]
    return lines.groupBy(*keys).agg(F.min("landed_at").alias("landed_at")).select(*lines.columns)


def rating_line_problems(lines: DataFrame) -> DataFrame:
    """Rating lines that cannot yield a dated, categorised rating, with the first reason.

    Reasons, checked in order: ``bad_time``, ``no_category``, ``no_rating``.
    """
    reason = (
        F.when(~C.epoch_text_is_valid("unixReviewTime"), F.lit("bad_time"))
        .when(C.rating_category("source_file").isNull(), F.lit("no_category"))
        .when(F.col("rating").isNull(), F.lit("no_rating"))
    )
    return (
        lines.select("reviewer_id", "item_id", "unixReviewTime", "source_file", reason.alias("reason"))
        .where(F.col("reason").isNotNull())
    )


def current_products(products: DataFrame) -> DataFrame:
    """One row per item: the greatest listing by (title, price, brand, categories).

    The choice among differing listings is arbitrary but deterministic, so a
    re-run gives the same table.
    """
    best = F.max(F.struct("title", "price", "brand", "categories")).alias("p")
    return products.groupBy("item_id").agg(best).select("item_id", "p.*")
