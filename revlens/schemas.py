"""Fixed schemas of the landed inputs and of the fact table.

Reading with a declared schema avoids a schema-inference pass over the files and
keeps column types stable whatever a single file happens to contain.
"""

from __future__ import annotations

from pyspark.sql import types as T

# One line of a written-review file (JSON Lines), as landed.
REVIEW_LINE = T.StructType(
    [
        T.StructField("reviewerID", T.StringType()),
        T.StructField("asin", T.StringType()),
        T.StructField("reviewerName", T.StringType()),
        T.StructField("helpful", T.StringType()),
        T.StructField("reviewText", T.StringType()),
        T.StructField("overall", T.DoubleType()),
        T.StructField("summary", T.StringType()),
        T.StructField("unixReviewTime", T.LongType()),
        T.StructField("reviewTime", T.StringType()),
    ]
)

# One line of a headerless ratings CSV file, as landed (four fields).
RATING_LINE = T.StructType(
    [
        T.StructField("reviewer_id", T.StringType()),
        T.StructField("item_id", T.StringType()),
        T.StructField("rating", T.DoubleType()),
        T.StructField("unixReviewTime", T.StringType()),
    ]
)

# One product metadata line (JSON Lines); related and salesRank are never read.
PRODUCT_LINE = T.StructType(
    [
        T.StructField("asin", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("price", T.DoubleType()),
        T.StructField("brand", T.StringType()),
        T.StructField("categories", T.StringType()),
    ]
)

RATINGS = T.StructType(
    [
        T.StructField("reviewer_id", T.StringType()),
        T.StructField("item_id", T.StringType()),
        T.StructField("rating", T.DoubleType()),
        T.StructField("review_date", T.DateType()),
        T.StructField("category", T.StringType()),
    ]
)

REVIEWS = T.StructType(
    [
        T.StructField("reviewer_id", T.StringType()),
        T.StructField("item_id", T.StringType()),
        T.StructField("reviewer_name", T.StringType()),
        T.StructField("helpful", T.StringType()),
        T.StructField("review_text", T.StringType()),
        T.StructField("rating", T.DoubleType()),
        T.StructField("summary", T.StringType()),
        T.StructField("review_date", T.DateType()),
        T.StructField("category", T.StringType()),
    ]
)

PRODUCTS = T.StructType(
    [
        T.StructField("item_id", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("price", T.DecimalType(12, 2)),
        T.StructField("brand", T.StringType()),
        T.StructField("categories", T.StringType()),
    ]
)

FACTS = T.StructType(
    [
        T.StructField("item_id", T.StringType()),
        T.StructField("reviewer_id", T.StringType()),
        T.StructField("reviewer_name", T.StringType()),
        T.StructField("helpful", T.StringType()),
        T.StructField("rating", T.DoubleType()),
        T.StructField("summary", T.StringType()),
        T.StructField("review_date", T.DateType()),
        T.StructField("category", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("price", T.DecimalType(12, 2)),
        T.StructField("brand", T.StringType()),
        T.StructField("categories", T.StringType()),
    ]
)

FACT_COLUMNS = [f.name for f in FACTS.fields]
