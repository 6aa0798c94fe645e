"""Report sinks and readers, incremental loads and streaming queries, checked
against the batch analyses they must reproduce."""

import os
from collections import Counter
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from revlens.operators import brands, ingest
from revlens.plans import catalog, incremental
from revlens.sources import reports, tables
from revlens.streaming import landing

from .helpers import assert_same_bag

SLICES = 4


def sliced_lines(spark, root):
    """Landed review lines numbered by equal slices of their landing time."""
    lines = tables.review_texts(spark, root)
    stamp = F.unix_micros("landed_at")
    lo = lines.select(F.min(stamp)).scalar()
    hi = lines.select(F.max(stamp)).scalar()
    width = F.greatest((hi - lo) / F.lit(SLICES), F.lit(1.0))
    return lines.withColumn("_slice", F.least(F.floor((stamp - lo) / width), F.lit(SLICES - 1)).cast("int"))


def bag(df):
    return Counter(tuple(r) for r in df.collect())


def test_csv_round_trip_keeps_empty_text_apart_from_null(spark, sf001, scratch):
    report = brands.brand_sales(catalog.facts(spark, sf001))
    # Made-up awkward brands: quotes, commas, a line break, blanks and the empty brand.
    extra = spark.createDataFrame(
        [('say "hi", ok', 2010, 1, Decimal("1.00"), 1.0), ("two\nlines", None, 1, Decimal("2.00"), 2.0),
         (" padded ", 2011, 1, Decimal("3.00"), 3.0), ("", None, 2, Decimal("0.00"), 0.0)],
        "brand string, year int, n bigint, sales decimal(22,2), avg_price double",
    )
    report = report.unionByName(extra)
    path = reports.write_report_csv(report, f"{scratch}/brand_sales")
    back = reports.read_report_csv(spark, path, "brand string, year int, n bigint, sales decimal(22,2), avg_price double")
    assert bag(back) == bag(report)
    assert back.where(F.col("brand") == "").count() > 0 and back.where(F.col("year").isNull()).count() > 0


def test_split_extracts_match_columns_by_name(spark, scratch):
    # Two made-up extracts with columns in different orders and one unreadable value.
    os.makedirs(f"{scratch}/x")
    with open(f"{scratch}/x/a.json", "w") as fh:
        fh.write('{"columns": ["category", "count", "sale"], "index": [0, 1], "data": [["A", 3, 10.5], ["B", "n/a", 2]]}')
    with open(f"{scratch}/x/b.json", "w") as fh:
        fh.write('{"columns": ["sale", "category", "count"], "index": [0],\n "data": [[7.25, "C", 4]]}')
    fields = {"category": ("category", "string"), "n": ("count", "bigint"), "sales": ("sale", "double")}
    rows = sorted(tuple(r) for r in reports.read_split_extracts(spark, f"{scratch}/x", fields).collect())
    assert rows == [("A", 3, 10.5), ("B", None, 2.0), ("C", 4, 7.25)]


def test_incremental_load_with_restart_equals_batch(spark, sf001, scratch):
    lines = sliced_lines(spark, sf001)
    products = tables.product_meta(spark, sf001)
    facts_root = f"{scratch}/facts"
    for s in range(SLICES):
        visible = lines.where(F.col("_slice") <= s).drop("_slice")
        incremental.append_new_lines(spark, visible, products, facts_root)
        incremental.append_new_lines(spark, visible, products, facts_root)
    assert incremental.append_new_lines(spark, lines.drop("_slice"), products, facts_root) is None
    assert bag(incremental.read_facts(spark, facts_root)) == bag(catalog.facts(spark, sf001))


def test_product_merge_keeps_one_row_per_item_and_newest_listing(spark, sf001, scratch):
    products = ingest.products_from_lines(tables.product_meta(spark, sf001))
    root = f"{scratch}/products"
    incremental.merge_products(spark, products, root)
    # A made-up re-listing with a new price must win over the stored row.
    first = products.orderBy("item_id").limit(1).withColumn("price", F.lit(Decimal("999.99")).cast("decimal(12,2)"))
    assert incremental.merge_products(spark, first, root) == 2
    merged = incremental.read_products(spark, root)
    ids = [r.item_id for r in merged.collect()]
    assert len(ids) == len(set(ids))
    assert set(ids) == {r.item_id for r in products.select("item_id").distinct().collect()}
    item = first.first().item_id
    assert merged.where(F.col("item_id") == item).first().price == Decimal("999.99")
    agree = products.groupBy("item_id").agg(F.count_distinct("title", "price", "brand", "categories").alias("k"))
    single = products.join(agree.where("k = 1"), "item_id").where(F.col("item_id") != item).dropDuplicates()
    assert bag(merged.join(single.select("item_id"), "item_id", "left_semi")) == bag(single.select(*merged.columns))


@pytest.fixture(scope="module")
def landed(spark, sf001, tmp_path_factory):
    """Landing folder filled slice by slice; yields a function that lands up to a slice."""
    folder = str(tmp_path_factory.mktemp("landing"))
    lines = sliced_lines(spark, sf001).persist()

    def land(upto):
        for s in range(upto + 1):
            path = f"{folder}/slice-{s:03d}"
            if not os.path.exists(path):
                lines.where(F.col("_slice") == s).drop("_slice").write.parquet(path)
        return f"{folder}/*"

    return land


def _two_sittings(spark, landed, start):
    for upto in (1, SLICES - 1):
        for q in start(landing.review_line_stream(spark, landed(upto), files_per_batch=2)):
            q.awaitTermination()


def test_streaming_ingest_survives_restart(spark, sf001, landed, scratch):
    _two_sittings(
        spark, landed, lambda s: landing.start_review_ingest(s, f"{scratch}/rows", f"{scratch}/q", f"{scratch}/ck")
    )
    lines = tables.review_texts(spark, sf001)
    assert bag(landing.read_ingested_reviews(spark, f"{scratch}/rows")) == bag(ingest.reviews_from_lines(lines))
    quarantined = spark.read.parquet(f"{scratch}/q")
    assert quarantined.count() + ingest.reviews_from_lines(lines).count() == lines.count()


def test_roll_up_keeps_counts_and_limits_what_readers_read(spark, sf001, landed, scratch):
    out, ck = f"{scratch}/five", f"{scratch}/ck-five"
    stream = landing.review_line_stream(spark, landed(1), files_per_batch=1)
    landing.start_partial_counts(stream, landing.five_star_partials, out, ck).awaitTermination()
    before = bag(landing.read_five_star_watch(spark, out))
    through = landing.roll_up_partials(spark, out, landing.FIVE_STAR_KEYS)
    assert through is not None and bag(landing.read_five_star_watch(spark, out)) == before
    stream = landing.review_line_stream(spark, landed(SLICES - 1), files_per_batch=1)
    landing.start_partial_counts(stream, landing.five_star_partials, out, ck).awaitTermination()
    landing.roll_up_partials(spark, out, landing.FIVE_STAR_KEYS)
    reviews = ingest.reviews_from_lines(tables.review_texts(spark, sf001))
    five = reviews.groupBy("reviewer_id").agg(F.count("rating").alias("n"), F.count_if(F.col("rating") == 5.0).alias("n5"))
    want = five.where("n5 > 0").select("reviewer_id", "n", "n5", (F.lit(100.0) * F.col("n5") / F.col("n")).alias("p"))
    assert_same_bag(landing.read_five_star_watch(spark, out), [tuple(r) for r in want.collect()])


def test_prolific_view_applies_the_candidate_rule_to_running_counts(spark):
    # Made-up running counts: (n, n_five) of (50, 50), (51, 36), (60, 42), (1, 1).
    watch = spark.createDataFrame(
        [("R0", 50, 50, 100.0), ("R1", 51, 36, 100.0 * 36 / 51), ("R2", 60, 42, 70.0), ("R3", 1, 1, 100.0)],
        "reviewer_id string, n bigint, n_five bigint, pct_five double",
    )
    assert [r.reviewer_id for r in landing.prolific_five_star_reviewers(watch).collect()] == ["R1"]
