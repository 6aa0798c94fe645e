"""Physical-plan properties: no Python evaluation, one scan per input for fused
aggregates, filters that reach the Parquet scan, and windows only over aggregates."""

import pytest

from revlens import schemas
from revlens.operators import brands, scope, suspects
from revlens.plans import catalog, jobs


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")

QUERIES = [
    "build_review_facts", "parse_helpful_votes", "rating_by_category_year", "title_leaderboard", "price_rating_by_item",
    "brand_leaderboard", "brand_vs_unbranded", "reviewer_category_share", "category_correlation", "all_suspects_cadence",
    "review_intervals", "evidence_breakdown", "approx_top_titles", "approx_price_quantiles_by_category",
]


@pytest.mark.parametrize("name", QUERIES)
def test_no_python_evaluation(spark, sf0001, name):
    text = plan_text(getattr(catalog, name)(spark, sf0001))
    assert not any(node in text for node in PYTHON_NODES)


@pytest.mark.parametrize(
    "build",
    [
        lambda f: brands.brand_vs_unbranded(f),
        lambda f: suspects.five_star_profile(f, "2003-01-01", "2015-12-31"),
    ],
)
def test_fused_aggregates_scan_each_input_once(spark, sf0001, build):
    df = build(catalog.facts(spark, sf0001))
    text = df._jdf.queryExecution().executedPlan().toString()
    assert text.count("review_texts.parquet") <= 1


def test_scoped_read_of_stored_facts_pushes_filters(spark, sf0001, scratch):
    path = jobs.store_facts(catalog.facts(spark, sf0001), f"{scratch}/facts")
    stored = spark.read.schema(schemas.FACTS).parquet(path)
    scoped = scope.scope_reviews(stored, "Home_Electronics", "2005-01-01", "2012-12-31").select("title", "rating")
    text = scoped._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(category), IsNotNull(review_date), EqualTo(category,Home_Electronics)" in text
    assert "ReadSchema: struct<rating:double,review_date:date,category:string,title:string>" in text


def test_windows_run_over_aggregates_only(spark, sf0001):
    f = catalog.facts(spark, sf0001)
    for df in (brands.branded_items(f), suspects.review_intervals(f), suspects.category_focus(f)):
        text = plan_text(df)
        window_at = text.find("Window [")
        aggregate_at = text.find("HashAggregate", window_at)
        assert window_at == -1 or aggregate_at > window_at


@pytest.mark.parametrize(
    "name", ["item_net_score", "price_rating_by_item", "price_threshold", "branded_items", "unbranded_items", "taxonomy_sales_rollup"]
)
def test_reviews_are_summed_per_item_before_the_product_join(spark, sf0001, name):
    text = getattr(catalog, name)(spark, sf0001)._jdf.queryExecution().optimizedPlan().toString()
    lines = text.splitlines()
    scans = [i for i, line in enumerate(lines) if "reviewerID#" in line and "Relation" in line]
    joins = [i for i, line in enumerate(lines) if "Join Inner" in line]
    assert scans and joins
    for scan in scans:
        join = max(i for i in joins if i < scan)
        assert any("Aggregate" in line for line in lines[join:scan])


def test_period_reaches_the_landed_scan(spark, sf0001):
    old = spark.conf.get("spark.sql.maxMetadataStringLength")
    spark.conf.set("spark.sql.maxMetadataStringLength", "2000")
    try:
        df = catalog.rating_by_category_year(spark, sf0001)
        text = df._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.maxMetadataStringLength", old)
    assert "GreaterThanOrEqual(unixReviewTime,1041379200)" in text
    assert "LessThan(unixReviewTime,1451606400)" in text


def test_hot_item_partition_is_split_when_products_are_not_broadcast(spark):
    import os

    from revlens.operators import ingest
    from revlens.sources import tables

    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
        "spark.sql.shuffle.partitions": "16",
    }
    old = {k: spark.conf.get(k) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        # Many input splits, as a large table has: skew splitting works along map outputs.
        root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
        reviews = ingest.reviews_from_lines(tables.review_texts(spark, root)).repartition(16)
        facts = ingest.build_facts(reviews, ingest.products_from_lines(tables.product_meta(spark, root)))
        facts.collect()
        text = facts._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in old.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
    assert "SortMergeJoin(skew=true)" in text


@pytest.mark.parametrize("name", ["most_active_reviewer", "top_spending_reviewer", "broadest_reviewer", "top_titles_by_year", "top_titles_by_month"])
def test_reviews_are_read_once(spark, sf0001, name):
    text = getattr(catalog, name)(spark, sf0001)._jdf.queryExecution().optimizedPlan().toString()
    assert sum("reviewerID#" in line and "Relation" in line for line in text.splitlines()) == 1


def test_stored_openings_cover_candidates_only(spark, sf001):
    facts = catalog.facts(spark, sf001, *catalog.PERIOD)
    openings = suspects.candidate_openings(facts, *catalog.PERIOD)
    candidates = {r.reviewer_id for r in catalog.suspect_candidates(spark, sf001).collect()}
    assert {r.reviewer_id for r in openings.select("reviewer_id").distinct().collect()} <= candidates and openings.count() > 0
