"""Hand-worked boundary cases on small rows built here (all made up for the tests)."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from revlens import schemas
from revlens.functions import columns as C
from revlens.operators import brands, ingest, scope, seasonality, suspects

D = dt.date


def facts_of(spark, rows):
    """Fact rows from (item, reviewer, rating, date, category, title, price, brand[, summary])."""
    full = []
    for r in rows:
        item, reviewer, rating, day, category, title, price, brand = r[:8]
        summary = r[8] if len(r) > 8 else "ok"
        full.append(
            (item, reviewer, "name", "[0, 0]", rating, summary, day, category, title,
             None if price is None else Decimal(str(price)), brand, "x")
        )
    return spark.createDataFrame(full, schemas.FACTS)


def test_rating_day_is_utc_in_any_session_zone(spark):
    lines = spark.createDataFrame(
        [("U1", "P1", 5.0, "1400025600", "/landing/ratings/ratings_Home_and_Garden.csv"),
         ("U1", "P1", 5.0, "1400068800", "/x/ratings_Home_and_Garden.csv"),
         ("U2", "P2", None, " 1381", "/x/ratings_A.csv"),
         ("U3", "P3", 4.0, "13814O0000", "/x/other.csv"),
         ("U4", "P4", 4.0, "-86400", "/x/ratings_B.csv")],
        "reviewer_id string, item_id string, rating double, unixReviewTime string, source_file string",
    )
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        rows = ingest.ratings_from_lines(lines).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert [r.review_date for r in rows] == [D(2014, 5, 14), D(2014, 5, 14), None, None, D(1969, 12, 31)]
    assert [r.category for r in rows] == ["Home_and_Garden", "Home_and_Garden", "A", None, "B"]
    problems = {(r.item_id, r.reason) for r in ingest.rating_line_problems(lines).collect()}
    assert problems == {("P2", "bad_time"), ("P3", "bad_time")}


def test_review_category_rules(spark):
    lines = spark.createDataFrame(
        [("/landing/reviews/batch=1/reviews_Kitchen_and_Dining_5.json",),
         ("/landing/reviews/batch=1/part-00012.json",),
         ("/a/reviews_X_5.json/reviews_Y.json",),
         ("/a/reviews__5.json",)],
        "source_file string",
    )
    got = [r.c for r in lines.select(ingest.C.review_category("source_file").alias("c")).collect()]
    assert got == ["Kitchen_and_Dining", None, None, ""]


def test_taxonomy_is_a_json_list_of_lists_of_strings(spark):
    # Made-up taxonomy texts, the second half deliberately malformed.
    good = ['[["a", "b"],["c"]]', "[]", "[[]]", ' [ [ "a\\"]" ] ] ', '[["' + "x" * 50_000 + '"]]', "[" + ",".join(['["a"]'] * 5_000) + "]"]
    bad = ["[['a']]", '[["a"]] junk', '[["a"],null]', '[["a",1]]', '[["a"],]', '["a"]', "", "n/a"]
    rows = spark.createDataFrame([(t,) for t in good + bad], "text string")
    parsed = {r.text: r.paths for r in rows.select("text", C.taxonomy_paths("text").alias("paths")).collect()}
    assert all(parsed[t] is not None for t in good)
    assert all(parsed[t] is None for t in bad)


def test_products_keep_empty_brand_and_flatten_taxonomy(spark):
    lines = spark.createDataFrame(
        [("P1", "Kettle", 19.99, "Acme", '[["a", "b"], ["c"]]'),
         ("P2", "Pan", 5.0, "", "[]"),
         ("P3", "Pot", 5.0, None, "[]"),
         ("P4", "Cup", 5.0, "Acme", "not json"),
         ("P5", "Mug", None, "Acme", "[]")],
        "asin string, title string, price double, brand string, categories string",
    )
    rows = sorted(tuple(r) for r in ingest.products_from_lines(lines).collect())
    assert rows == [("P1", "Kettle", Decimal("19.99"), "Acme", '"a","b"],["c"'), ("P2", "Pan", Decimal("5.00"), "", "[]")]


def test_facts_drop_unmatched_and_double_repeated_products(spark):
    reviews = spark.createDataFrame(
        [("U1", "P1", None, None, None, 5.0, "s", D(2010, 1, 1), "C"),
         ("U1", "P9", None, None, None, 5.0, "s", D(2010, 1, 1), "C")],
        schemas.REVIEWS,
    )
    products = spark.createDataFrame(
        [("P1", "T", Decimal("1.00"), "B", "x"), ("P1", "T", Decimal("2.00"), "B", "x")], schemas.PRODUCTS
    )
    assert ingest.build_facts(reviews, products).count() == 2


def test_vote_pairs(spark):
    df = spark.createDataFrame(
        [("[2,3]",), ("[2, 3]",), ("junk",), ("[3]",), ("[1, 2, 3]",), ("{}",), ("",), (None,), ("[x, 2]",)],
        "helpful string",
    ).select("helpful", F.lit("i").alias("item_id"), F.lit("r").alias("reviewer_id"))
    got = [(r.votes_helpful, r.votes_total) for r in ingest.helpful_votes(df).collect()]
    assert got == [(2, 3), (2, 3)] + [(None, None)] * 7


def test_scope_bounds_are_inclusive_and_drop_null_dates(spark):
    f = facts_of(
        spark,
        [("i", "r", 5.0, D(2005, 1, 1), "C", "t", 1, "b"), ("i", "r", 5.0, D(2012, 12, 31), "C", "t", 1, "b"),
         ("i", "r", 5.0, D(2004, 12, 31), "C", "t", 1, "b"), ("i", "r", 5.0, D(2013, 1, 1), "C", "t", 1, "b"),
         ("i", "r", 5.0, None, "C", "t", 1, "b"), ("i", "r", 5.0, D(2006, 1, 1), "c", "t", 1, "b")],
    )
    assert scope.scope_reviews(f, "C", "2005-01-01", "2012-12-31").count() == 2
    unbounded = scope.scope_reviews(f).where(F.col("year").isNull())
    assert unbounded.count() == 1


def test_brand_comparison_drops_one_sided_categories(spark):
    f = facts_of(
        spark,
        [("i", "r", 5.0, D(2010, 1, 1), "X", "t", 10, "Acme"), ("j", "r", 5.0, D(2010, 1, 1), "X", "t", 20, ""),
         ("k", "r", 5.0, D(2010, 1, 1), "Y", "t", 30, "Acme"), ("l", "r", 5.0, D(2010, 1, 1), "Y", "t", 30, " ")],
    )
    rows = [tuple(r) for r in brands.brand_vs_unbranded(f).collect()]
    assert rows == [("X", 1, 10.0, 1, 20.0)]


def test_branded_items_price_covers_all_brands_of_item(spark):
    f = facts_of(
        spark,
        [("i", "r", 5.0, D(2010, 1, 1), "X", "t", 10, "Acme"), ("i", "r", 5.0, D(2010, 1, 1), "X", "t", 20, "")],
    )
    assert [tuple(r) for r in brands.branded_items(f).collect()] == [("i", "Acme", 1, 15.0)]
    assert [tuple(r) for r in brands.unbranded_items(f).collect()] == [("i", "", 1, 15.0)]


def test_correlation_common_months_and_undefined_pairs(spark):
    counts = {"A": [1, 2, 3], "B": [2, 4, 6], "C": [3, 2, 1], "D": [2, 2, 2]}
    rows = []
    for cat, per_month in counts.items():
        for month, n in enumerate(per_month, start=1):
            rows += [("i", "r", 5.0, D(2010, month, 1), cat, "t", 1, "b")] * n
    rows.append(("i", "r", 5.0, D(2010, 4, 1), "A", "t", 1, "b"))
    f = facts_of(spark, rows)
    matrix = seasonality.category_month_matrix(f)
    assert matrix.count() == 12
    pairs = {(r.category_a, r.category_b): r.corr for r in seasonality.category_correlation(matrix).collect()}
    assert pairs[("A", "B")] == 1.0 and pairs[("A", "C")] == -1.0 and pairs[("C", "A")] == -1.0
    assert pairs[("A", "D")] is None and pairs[("D", "B")] is None
    wide = seasonality.correlation_matrix(seasonality.category_correlation(matrix)).collect()
    assert [r.category for r in wide] == ["A", "B", "C", "D"] and all(r[r.category] == 1.0 for r in wide)


def _profile_facts(spark, profile):
    """Reviewers with (n rated, n five-star) on distinct days within 2010."""
    rows = []
    for idx, (n, fives) in enumerate(profile):
        for k in range(n):
            day = D(2010, 1, 1) + dt.timedelta(days=k % 300)
            rows.append(("i", f"R{idx}", 5.0 if k < fives else 3.0, day, "C", "t", 1, "b", "Great buy"))
    return facts_of(spark, rows)


def test_candidates_use_mean_of_five_star_reviewers(spark):
    f = _profile_facts(spark, [(50, 50), (51, 36), (60, 42), (1, 1), (500, 0)])
    got = [r.reviewer_id for r in suspects.suspect_candidates(suspects.five_star_profile(f)).collect()]
    assert got == ["R1"]


def test_no_candidates_gives_empty_chain(spark):
    f = _profile_facts(spark, [(60, 60), (200, 1)])
    assert suspects.suspect_candidates(suspects.five_star_profile(f)).count() == 0
    assert suspects.dominant_summary_prefix(f).count() == 0
    assert suspects.prime_suspect(f).count() == 0
    history = suspects.suspect_history(f)
    assert history.count() == 0
    verdict = suspects.cadence_verdict(history)
    assert verdict.count() == 0 and suspects.suspect_evidence(history, verdict).count() == 0


@pytest.mark.parametrize("gap,mean,flag", [(39, 19.5, True), (40, 20.0, False)])
def test_cadence_counts_leading_zero(spark, gap, mean, flag):
    f = facts_of(
        spark,
        [("i", "R", 5.0, D(2010, 1, 1), "C", "t", 1, "b"), ("i", "R", 5.0, D(2010, 1, 1) + dt.timedelta(days=gap), "C", "t", 1, "b")],
    )
    v = suspects.cadence_verdict(f).first()
    assert (v.avg_gap_days, v.max_gap_days, v.suspicious) == (mean, gap, flag)
    gaps = sorted(r.gap_days for r in suspects.review_intervals(f).collect())
    assert gaps == [0, gap]


def test_intervals_with_same_day_reviews_and_boundary(spark):
    f = facts_of(
        spark,
        [("i", "R", 5.0, D(2010, 12, 30), "C", "t", 1, "b")] * 2 + [("i", "R", 5.0, D(2011, 1, 2), "C", "t", 1, "b")],
    )
    from collections import Counter

    rows = Counter((r.review_date, r.prev_date, r.gap_days) for r in suspects.review_intervals(f).collect())
    assert rows == Counter(
        [(D(2010, 12, 30), None, 0), (D(2010, 12, 30), D(2010, 12, 30), 0), (D(2011, 1, 2), D(2010, 12, 30), 3)]
    )
    drill = suspects.interval_drilldown(suspects.review_intervals(f), 2011).collect()
    assert [(r.review_date, r.gap_days) for r in drill] == [(D(2011, 1, 2), 3)]


def test_leaderboard_skips_first_rank(spark):
    rows = [("i", "r", 5.0, D(2010, 1, 1), "C", "t", 1, "")] * 9
    rows += [("i", "r", 5.0, D(2010, 1, 1), "C", "t", 1, "A")] * 5 + [("i", "r", 5.0, D(2010, 1, 1), "C", "t", 1, "B")] * 3
    f = facts_of(spark, rows)
    assert [r.brand for r in brands.brand_leaderboard(f).collect()] == ["A", "B"]
    assert [r.brand for r in brands.brand_leaderboard(f, skip=0).collect()] == ["", "A", "B"]


def test_sum_of_yearly_mean_prices_beside_true_mean(spark):
    f = facts_of(
        spark,
        [("i", "r", 5.0, D(2010, 1, 1), "C", "t", 10, "A")] + [("i", "r", 5.0, D(2011, 1, 1), "C", "t", 20, "A")] * 3,
    )
    r = brands.brand_volume_vs_price(f).first()
    assert (r.n, r.avg_price, r.sum_yearly_avg_price) == (4, 17.5, 30.0)


def test_category_focus_ties_to_smallest_category(spark):
    f = facts_of(spark, [("i", "R", 5.0, D(2010, 1, 1), c, "t", 1, "b") for c in ("Y", "X", "Z", "Z")])
    r = suspects.category_focus(f).first()
    assert (r.category, r.n, r.pct_reviews) == ("Z", 2, 50.0)


def test_evidence_breakdown_counts_sum_per_dimension(spark):
    f = facts_of(spark, [("i", "R", 5.0, D(2010, 1, 1), "X", "t", 1, ""), ("i", "R", 5.0, D(2010, 1, 2), "Y", "t", 1, "A")])
    rows = suspects.evidence_breakdown(f).collect()
    per_dim = {}
    for r in rows:
        per_dim[r.dimension] = per_dim.get(r.dimension, 0) + r.n
    assert per_dim == {"day": 2, "category": 2, "brand": 2}
    assert ("R", "brand", "", 1) in [tuple(r) for r in rows]


def test_hot_reviewer_day_is_regenerated_in_chunks(spark):
    # Made-up reviewer with seven reviews on one day and two on the next.
    rows = [("i", "R", 5.0, D(2010, 1, 1), "C", "t", 1, "b")] * 7 + [("i", "R", 5.0, D(2010, 1, 3), "C", "t", 1, "b")] * 2
    f = facts_of(spark, rows)
    chunked = suspects.review_intervals(f, rows_per_chunk=3).collect()
    plain = suspects.review_intervals(f).collect()
    from collections import Counter

    assert Counter(map(tuple, chunked)) == Counter(map(tuple, plain))
    assert sorted(r.gap_days for r in chunked) == [0] * 8 + [2]


def test_spread_join_equals_plain_join_for_hot_items(spark, sf001):
    from revlens.sources import tables

    reviews = ingest.reviews_from_lines(tables.review_texts(spark, sf001))
    products = ingest.products_from_lines(tables.product_meta(spark, sf001))
    from collections import Counter

    plain = Counter(map(tuple, ingest.build_facts(reviews, products).collect()))
    # Tiny buckets force many buckets for the hot item and for repeated lines.
    spread = ingest.build_facts_spread(reviews, products, hot_share=0.002)
    assert Counter(map(tuple, spread.collect())) == plain


def test_models_of_empty_tables_return_no_rows(spark):
    from revlens.operators import recommend, scoring

    scores = scoring.fake_reviewer_scores(facts_of(spark, []))
    assert scores.columns[-1] == "score" and scores.count() == 0
    ratings = spark.createDataFrame([], "reviewer_id string, item_id string, rating double")
    predicted = recommend.predicted_ratings(ratings)
    assert predicted.columns == ["reviewer_id", "item_id", "rating", "prediction"] and predicted.count() == 0
