"""Ready-made runs of each analysis over a folder of landed tables.

Every function takes ``(spark, root)``, where ``root`` holds the ``review_texts``,
``review_ratings`` and ``product_meta`` tables, builds the fact table lazily and
returns the analysis as a DataFrame with the dashboards' default selections.
Functions whose analysis stores reports write them to a fresh folder under the
session's checkpoint root and return the main report.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.operators import brands, ingest, popularity, pricing, ratings, reviewers, scope, seasonality, suspects
from revlens.operators import affinity, approx, taxonomy, wording
from revlens.operators import item_totals as totals
from revlens.sources import tables

# Default selections of the dashboards: the review period, the focus categories
# of the title, trend and brand views, and the drill-down years.
PERIOD = ("2003-01-01", "2015-12-31")
TITLE_PERIOD = ("2005-01-01", "2012-12-31")
TITLE_CATEGORY = "Home_Electronics"
TREND_CATEGORY = "Books_and_Journals"
BRAND_CATEGORY = "Kitchen_and_Dining"
TIMELINE_CATEGORY = "Home_Electronics"
DRILLDOWN_YEAR = 2012
INTERVAL_YEAR = 2011


def facts(spark: SparkSession, root: str, start=None, end=None) -> DataFrame:
    """The fact table built from the landed review and product lines, optionally for one period.

    A period is applied to the landed epoch column, so the scan skips what lies outside it.
    """
    return ingest.facts_from_lines(tables.review_texts(spark, root), tables.product_meta(spark, root), start, end)


def item_totals(spark: SparkSession, root: str, category=None, start=None, end=None) -> DataFrame:
    """Review totals per item and product listing, summed before products are joined."""
    reviews = ingest.reviews_from_lines(tables.review_texts(spark, root), start, end)
    if category is not None:
        reviews = reviews.where(F.col("category") == F.lit(category))
    return totals.item_totals_from_reviews(reviews, ingest.products_from_lines(tables.product_meta(spark, root)))


# Sources and preparation


def ingest_products(spark: SparkSession, root: str) -> DataFrame:
    return ingest.products_from_lines(tables.product_meta(spark, root))


def ingest_ratings(spark: SparkSession, root: str) -> DataFrame:
    return ingest.ratings_from_lines(tables.review_ratings(spark, root))


def ingest_reviews(spark: SparkSession, root: str) -> DataFrame:
    return ingest.reviews_from_lines(tables.review_texts(spark, root))


def build_review_facts(spark: SparkSession, root: str) -> DataFrame:
    return facts(spark, root)


def parse_helpful_votes(spark: SparkSession, root: str) -> DataFrame:
    return ingest.helpful_votes(facts(spark, root))


def scope_reviews(spark: SparkSession, root: str) -> DataFrame:
    scoped = scope.scope_reviews(facts(spark, root, *TITLE_PERIOD), TITLE_CATEGORY, *TITLE_PERIOD)
    return scoped.select(*scope.SCOPED_COLUMNS)


def distinct_categories(spark: SparkSession, root: str) -> DataFrame:
    return scope.dimension_values(facts(spark, root), "category")


def review_line_dedup(spark: SparkSession, root: str) -> DataFrame:
    return ingest.dedup_review_lines(tables.review_texts(spark, root))


def ratings_line_validation(spark: SparkSession, root: str) -> DataFrame:
    return ingest.rating_line_problems(tables.review_ratings(spark, root))


# Ratings


def category_rating_report(spark: SparkSession, root: str) -> DataFrame:
    return ratings.rating_by_category(facts(spark, root, *PERIOD), None, *PERIOD)


def rating_by_category_year(spark: SparkSession, root: str) -> DataFrame:
    return ratings.rating_by_category_year(facts(spark, root, *PERIOD), None, *PERIOD)


def rating_by_category_year_month(spark: SparkSession, root: str) -> DataFrame:
    return ratings.rating_by_category_year_month(facts(spark, root, *PERIOD), None, *PERIOD)


def title_rating_report(spark: SparkSession, root: str) -> DataFrame:
    return ratings.rating_by_title(facts(spark, root, *TITLE_PERIOD), TITLE_CATEGORY, *TITLE_PERIOD)


def rating_by_title_year(spark: SparkSession, root: str) -> DataFrame:
    return ratings.rating_by_title_year(facts(spark, root, *TITLE_PERIOD), TITLE_CATEGORY, *TITLE_PERIOD)


def rating_by_title_month(spark: SparkSession, root: str) -> DataFrame:
    return ratings.rating_by_title_month(facts(spark, root, *TITLE_PERIOD), TITLE_CATEGORY, *TITLE_PERIOD)


def item_net_score(spark: SparkSession, root: str) -> DataFrame:
    return ratings.item_net_scores(item_totals(spark, root))


def category_net_score(spark: SparkSession, root: str) -> DataFrame:
    return ratings.net_score_by_category(facts(spark, root))


def category_rating_ranking(spark: SparkSession, root: str) -> DataFrame:
    return ratings.category_rating_ranking(category_rating_report(spark, root))


def category_rating_trend(spark: SparkSession, root: str) -> DataFrame:
    return ratings.category_rating_trend(facts(spark, root, *PERIOD), TREND_CATEGORY, *PERIOD, year=DRILLDOWN_YEAR)


def title_leaderboard(spark: SparkSession, root: str) -> DataFrame:
    return ratings.title_leaderboard(title_rating_report(spark, root))


def report_page(spark: SparkSession, root: str) -> DataFrame:
    from revlens.operators.drilldown import report_page as page

    report = rating_by_category_year_month(spark, root)
    return page(
        report,
        where=F.col("category") == F.lit(TITLE_CATEGORY),
        order_by=[F.col("year").desc(), F.col("month").desc()],
        columns=["year", "month", "n", "avg_rating"],
        page=0,
        size=10,
    )


# Price


def price_rating_by_item(spark: SparkSession, root: str) -> DataFrame:
    return pricing.item_price_profile(item_totals(spark, root))


def price_rating_by_category(spark: SparkSession, root: str) -> DataFrame:
    return pricing.price_rating_by_category(facts(spark, root))


def price_threshold(spark: SparkSession, root: str) -> DataFrame:
    return pricing.price_threshold(price_rating_by_item(spark, root))


# Popularity


def popularity_report(spark: SparkSession, root: str) -> DataFrame:
    return popularity.sales_by_category(facts(spark, root, *PERIOD), None, *PERIOD)


def sales_by_category_year(spark: SparkSession, root: str) -> DataFrame:
    return popularity.sales_by_category_year(facts(spark, root, *PERIOD), None, *PERIOD)


def sales_by_category_year_month(spark: SparkSession, root: str) -> DataFrame:
    return popularity.sales_by_category_year_month(facts(spark, root, *PERIOD), None, *PERIOD)


def top_titles(spark: SparkSession, root: str) -> DataFrame:
    return popularity.top_titles(facts(spark, root, *PERIOD), None, *PERIOD)


def top_titles_by_year(spark: SparkSession, root: str) -> DataFrame:
    return popularity.top_titles_by_year(facts(spark, root, *PERIOD), None, *PERIOD)


def top_titles_by_month(spark: SparkSession, root: str) -> DataFrame:
    return popularity.top_titles_by_month(facts(spark, root, *PERIOD), None, *PERIOD)


def top_categories(spark: SparkSession, root: str) -> DataFrame:
    return popularity.top_categories(popularity_report(spark, root))


def category_sales_trend(spark: SparkSession, root: str) -> DataFrame:
    return popularity.category_sales_trend(sales_by_category_year(spark, root), TREND_CATEGORY)


def monthly_sales_drilldown(spark: SparkSession, root: str) -> DataFrame:
    return popularity.monthly_sales_drilldown(sales_by_category_year_month(spark, root), DRILLDOWN_YEAR)


# Brands


def brand_effect_report(spark: SparkSession, root: str) -> DataFrame:
    return brands.brand_sales(facts(spark, root, *PERIOD), None, *PERIOD)


def brand_sales_by_year(spark: SparkSession, root: str) -> DataFrame:
    return brands.brand_sales_by_year(facts(spark, root, *PERIOD), None, *PERIOD)


def brand_sales_by_year_month(spark: SparkSession, root: str) -> DataFrame:
    return brands.brand_sales_by_year_month(facts(spark, root, *PERIOD), None, *PERIOD)


def brand_vs_unbranded(spark: SparkSession, root: str) -> DataFrame:
    return brands.brand_vs_unbranded(facts(spark, root, *PERIOD), None, *PERIOD)


def branded_items(spark: SparkSession, root: str) -> DataFrame:
    return brands.branded_item_counts(item_totals(spark, root, BRAND_CATEGORY, *PERIOD))


def unbranded_items(spark: SparkSession, root: str) -> DataFrame:
    return brands.unbranded_item_counts(item_totals(spark, root, BRAND_CATEGORY, *PERIOD))


def brand_leaderboard(spark: SparkSession, root: str) -> DataFrame:
    return brands.brand_leaderboard(facts(spark, root, *PERIOD), None, *PERIOD, year=DRILLDOWN_YEAR)


def category_brand_leaderboard(spark: SparkSession, root: str) -> DataFrame:
    return brands.brand_leaderboard(facts(spark, root, *PERIOD), BRAND_CATEGORY, *PERIOD, year=DRILLDOWN_YEAR)


def brand_volume_vs_price(spark: SparkSession, root: str) -> DataFrame:
    return brands.brand_volume_vs_price(facts(spark, root, *PERIOD), None, *PERIOD)


def brand_timeline(spark: SparkSession, root: str) -> DataFrame:
    f = facts(spark, root, *PERIOD)
    leader = brands.top_brand(f, TIMELINE_CATEGORY, *PERIOD)
    return brands.brand_timeline(f, TIMELINE_CATEGORY, leader, *PERIOD, year=DRILLDOWN_YEAR)


# Reviewers


def reviewer_category_share(spark: SparkSession, root: str) -> DataFrame:
    return reviewers.reviewer_category_share(facts(spark, root))


def most_active_reviewer(spark: SparkSession, root: str) -> DataFrame:
    return reviewers.most_active_reviewer(facts(spark, root))


def top_spending_reviewer(spark: SparkSession, root: str) -> DataFrame:
    return reviewers.top_spending_reviewer(facts(spark, root))


def broadest_reviewer(spark: SparkSession, root: str) -> DataFrame:
    return reviewers.broadest_reviewer(facts(spark, root))


def reviewer_activity_bands(spark: SparkSession, root: str) -> DataFrame:
    return reviewers.reviewer_activity_bands(facts(spark, root, *PERIOD), *PERIOD)


# Seasonal correlation


def category_year_month_matrix(spark: SparkSession, root: str) -> DataFrame:
    return seasonality.category_year_month_matrix(facts(spark, root))


def category_month_matrix(spark: SparkSession, root: str) -> DataFrame:
    return seasonality.category_month_matrix(facts(spark, root))


def category_correlation(spark: SparkSession, root: str) -> DataFrame:
    """Pair correlations from the month matrix, checkpointed once: both sides of the
    pairing and the matrix export read the same small table."""
    from revlens.plans import jobs

    return jobs.correlation_pairs(facts(spark, root))


def correlation_matrix(spark: SparkSession, root: str) -> DataFrame:
    return seasonality.correlation_matrix(category_correlation(spark, root))


def correlation_profile(spark: SparkSession, root: str) -> DataFrame:
    return seasonality.correlation_profile(category_correlation(spark, root), TITLE_CATEGORY)


# Suspicious reviewers


def five_star_profile(spark: SparkSession, root: str) -> DataFrame:
    return suspects.five_star_profile(facts(spark, root, *PERIOD), *PERIOD)


def suspect_candidates(spark: SparkSession, root: str) -> DataFrame:
    return suspects.suspect_candidates(five_star_profile(spark, root))


def _openings(spark: SparkSession, root: str, f: DataFrame) -> DataFrame:
    """The candidates' openings in the period, checkpointed so that both picks read them."""
    from revlens.plans.workspace import checkpoint_root

    checkpoint_root(spark)
    return suspects.candidate_openings(f, *PERIOD).checkpoint()


def dominant_summary_prefix(spark: SparkSession, root: str) -> DataFrame:
    f = facts(spark, root, *PERIOD)
    return suspects.dominant_summary_prefix(f, *PERIOD, openings=_openings(spark, root, f))


def prime_suspect(spark: SparkSession, root: str) -> DataFrame:
    f = facts(spark, root, *PERIOD)
    return suspects.prime_suspect(f, *PERIOD, openings=_openings(spark, root, f))


def suspect_history(spark: SparkSession, root: str) -> DataFrame:
    """The prime suspect's reviews, checkpointed: every later step of the chain reads them."""
    f = facts(spark, root, *PERIOD)
    suspect = suspects.prime_suspect(f, *PERIOD, openings=_openings(spark, root, f))
    return suspects.suspect_history(f, *PERIOD, suspect=suspect).checkpoint()


def category_focus(spark: SparkSession, root: str) -> DataFrame:
    return suspects.category_focus(suspect_history(spark, root))


def review_intervals(spark: SparkSession, root: str) -> DataFrame:
    return suspects.review_intervals(suspect_history(spark, root))


def suspect_verdict(spark: SparkSession, root: str) -> DataFrame:
    return suspects.cadence_verdict(suspect_history(spark, root))


def suspect_evidence(spark: SparkSession, root: str) -> DataFrame:
    history = suspect_history(spark, root)
    return suspects.suspect_evidence(history, suspects.cadence_verdict(history))


def evidence_breakdown(spark: SparkSession, root: str) -> DataFrame:
    return suspects.evidence_breakdown(suspect_evidence(spark, root))


def interval_drilldown(spark: SparkSession, root: str) -> DataFrame:
    return suspects.interval_drilldown(review_intervals(spark, root), INTERVAL_YEAR)


def all_suspects_cadence(spark: SparkSession, root: str) -> DataFrame:
    return suspects.all_suspects_cadence(facts(spark, root, *PERIOD), *PERIOD)


def prime_suspect_share(spark: SparkSession, root: str) -> DataFrame:
    f = facts(spark, root)
    suspect = suspects.prime_suspect(f, *PERIOD, openings=_openings(spark, root, f))
    return reviewers.reviewer_category_share(f, F.broadcast(suspect.select("reviewer_id")))


# Taxonomy, wording and affinity


def taxonomy_sales_rollup(spark: SparkSession, root: str) -> DataFrame:
    reviews = ingest.reviews_from_lines(tables.review_texts(spark, root))
    return taxonomy.taxonomy_sales(reviews, ingest.products_with_paths(tables.product_meta(spark, root)))


def copied_review_texts(spark: SparkSession, root: str) -> DataFrame:
    return wording.copied_texts(tables.review_texts(spark, root))


def complaint_words_by_category(spark: SparkSession, root: str) -> DataFrame:
    return wording.complaint_words(ingest.reviews_from_lines(tables.review_texts(spark, root)))


def coordinated_reviewer_pairs(spark: SparkSession, root: str) -> DataFrame:
    return affinity.coordinated_reviewers(tables.app_ratings(spark, root))


def items_liked_together(spark: SparkSession, root: str) -> DataFrame:
    return affinity.items_liked_together(tables.app_ratings(spark, root))


# Approximate answers at scale


def approx_distinct_reviewers_by_category(spark: SparkSession, root: str) -> DataFrame:
    return approx.distinct_reviewers_by_category(facts(spark, root))


def approx_price_quantiles_by_category(spark: SparkSession, root: str) -> DataFrame:
    return approx.price_quantiles_by_category(facts(spark, root))


def approx_top_titles(spark: SparkSession, root: str) -> DataFrame:
    return approx.top_titles(facts(spark, root))


# Jobs that store their reports. Each writes into a fresh folder under the
# session's checkpoint root and returns its main report as read back from storage.


def _run(spark: SparkSession, name: str) -> str:
    from revlens.plans.workspace import new_run_folder

    return new_run_folder(spark, name)


def category_rating_reports(spark: SparkSession, root: str) -> DataFrame:
    from revlens.plans import jobs
    from revlens.sources import reports

    paths = jobs.rating_reports(facts(spark, root, *PERIOD), _run(spark, "category_rating_reports"), None, *PERIOD)
    return reports.read_report_json(spark, paths["avg_rating"], jobs.RATING_SCHEMA.format(key="category"))


def title_rating_reports(spark: SparkSession, root: str) -> DataFrame:
    from revlens.plans import jobs
    from revlens.sources import reports

    out = _run(spark, "title_rating_reports")
    paths = jobs.rating_reports(facts(spark, root, *TITLE_PERIOD), out, TITLE_CATEGORY, *TITLE_PERIOD)
    return reports.read_report_json(spark, paths["avg_rating"], jobs.RATING_SCHEMA.format(key="title"))


def popularity_reports(spark: SparkSession, root: str) -> DataFrame:
    from revlens.plans import jobs
    from revlens.sources import reports

    paths = jobs.popularity_reports(facts(spark, root, *PERIOD), _run(spark, "popularity_reports"), *PERIOD)
    return reports.read_report_json(spark, paths["sales"], jobs.SALES_SCHEMA)


def top_title_reports(spark: SparkSession, root: str) -> DataFrame:
    from revlens.plans import jobs
    from revlens.sources import reports

    paths = jobs.top_title_reports(facts(spark, root, *PERIOD), _run(spark, "top_title_reports"), None, *PERIOD)
    return reports.read_report_json(spark, paths["top_titles"], "title string, n bigint")


def brand_effect_reports(spark: SparkSession, root: str) -> DataFrame:
    from revlens.plans import jobs
    from revlens.sources import reports

    paths = jobs.brand_effect_reports(facts(spark, root, *PERIOD), _run(spark, "brand_effect_reports"), None, *PERIOD)
    schema = "brand string, year int, n bigint, sales decimal(22,2), avg_price double"
    return reports.read_report_json(spark, paths["brand_sales"], schema)


def brand_count_reports(spark: SparkSession, root: str) -> DataFrame:
    from revlens.plans import jobs
    from revlens.sources import reports

    paths = jobs.brand_count_reports(facts(spark, root, *PERIOD), _run(spark, "brand_count_reports"), None, *PERIOD)
    schema = "category string, n_branded bigint, avg_price_branded double, n_unbranded bigint, avg_price_unbranded double"
    return reports.read_report_json(spark, paths["brand_vs_no_brand"], schema)


def category_brand_reports(spark: SparkSession, root: str) -> DataFrame:
    from revlens.plans import jobs

    out = _run(spark, "category_brand_reports")
    paths = jobs.category_brand_reports(facts(spark, root, *PERIOD), out, *PERIOD)
    schema = "category string, brand string, year int, n bigint, sales decimal(22,2), avg_price double"
    return jobs.read_by_category(spark, paths["brand_sales"], schema=schema)


def category_top_title_reports(spark: SparkSession, root: str) -> DataFrame:
    from revlens.plans import jobs
    from revlens.sources import reports

    out = _run(spark, "category_top_title_reports")
    paths = jobs.category_top_title_reports(facts(spark, root, *PERIOD), out, *PERIOD)
    schema = "category string, title string, year int, n bigint"
    return reports.read_report_csv(spark, paths["top_titles_yearly"], schema).drop(jobs.CATEGORY_FOLDER)


def item_price_tiers(spark: SparkSession, root: str) -> DataFrame:
    from revlens.plans import jobs
    from revlens.sources import reports

    paths = jobs.price_tier_reports(price_rating_by_item(spark, root), _run(spark, "item_price_tiers"), "item")
    profile = reports.read_report_json(spark, paths["item_price_profile"], jobs.PRICE_SCHEMA.format(key="item_id"))
    return pricing.price_tiers(profile)


def category_price_tiers(spark: SparkSession, root: str) -> DataFrame:
    from revlens.plans import jobs
    from revlens.sources import reports

    paths = jobs.price_tier_reports(price_rating_by_category(spark, root), _run(spark, "category_price_tiers"), "category")
    profile = reports.read_report_json(spark, paths["category_price_profile"], jobs.PRICE_SCHEMA.format(key="category"))
    return pricing.price_tiers(profile)


def featured_reviewer_reports(spark: SparkSession, root: str) -> DataFrame:
    from revlens.plans import jobs
    from revlens.sources import reports

    paths = jobs.featured_reviewer_reports(facts(spark, root), _run(spark, "featured_reviewer_reports"))
    schema = (
        "reviewer_id string, category string, n bigint, spend decimal(22,2), pct_reviews double, pct_spend double"
    )
    return reports.read_report_json(spark, paths["most_active"], schema)


def category_correlation_job(spark: SparkSession, root: str) -> DataFrame:
    from revlens.plans import jobs

    pairs = jobs.correlation_pairs(facts(spark, root))
    jobs.write_correlation_matrix(pairs, _run(spark, "category_correlation_job"))
    return pairs


def fake_review_detection_job(spark: SparkSession, root: str) -> DataFrame:
    from revlens.plans import jobs
    from revlens.sources import reports

    paths = jobs.fake_review_detection(facts(spark, root, *PERIOD), _run(spark, "fake_review_detection_job"), *PERIOD)
    return reports.read_report_json(spark, paths["verdict"], jobs.VERDICT_SCHEMA)


def ingest_ratings_job(spark: SparkSession, root: str) -> DataFrame:
    from revlens import schemas
    from revlens.plans import jobs
    from revlens.sources import reports

    path = jobs.ingest_ratings_job(tables.review_ratings(spark, root), f"{_run(spark, 'ingest_ratings_job')}/ratings")
    return reports.read_report_csv(spark, path, schemas.RATINGS)


def ingest_reviews_job(spark: SparkSession, root: str) -> DataFrame:
    from revlens import schemas
    from revlens.plans import jobs
    from revlens.sources import reports

    out = _run(spark, "ingest_reviews_job")
    paths = jobs.ingest_reviews_job(tables.review_texts(spark, root), f"{out}/reviews", f"{out}/quarantine")
    return reports.read_report_json(spark, paths["reviews"], schemas.REVIEWS)


def store_review_facts(spark: SparkSession, root: str) -> DataFrame:
    from revlens import schemas
    from revlens.plans import jobs

    lines = tables.review_texts(spark, root)
    spread = ingest.build_facts_spread(
        ingest.reviews_from_lines(lines), ingest.products_from_lines(tables.product_meta(spark, root))
    )
    out = _run(spark, "build_review_facts")
    ingest.quarantined_review_lines(lines).write.parquet(f"{out}/quarantined_review_lines")
    path = jobs.store_facts(spread, f"{out}/facts")
    return spark.read.schema(schemas.FACTS).parquet(path)


def report_json_roundtrip(spark: SparkSession, root: str) -> DataFrame:
    from revlens.plans import jobs
    from revlens.sources import reports

    report = ratings.rating_by_category(facts(spark, root))
    path = reports.write_report_json(report, reports.report_folder(_run(spark, "report_json_roundtrip"), "avg_rating"))
    return reports.read_report_json(spark, path, jobs.RATING_SCHEMA.format(key="category"))


def report_csv_roundtrip(spark: SparkSession, root: str) -> DataFrame:
    from revlens.sources import reports

    report = brands.brand_sales(facts(spark, root))
    path = reports.write_report_csv(report, reports.report_folder(_run(spark, "report_csv_roundtrip"), "brand_sales"))
    schema = "brand string, year int, n bigint, sales decimal(22,2), avg_price double"
    return reports.read_report_csv(spark, path, schema)


def nightly_report_refresh(spark: SparkSession, root: str) -> DataFrame:
    from revlens.plans import jobs
    from revlens.sources import reports

    paths = jobs.nightly_report_refresh(
        spark,
        tables.review_texts(spark, root),
        tables.review_ratings(spark, root),
        tables.product_meta(spark, root),
        _run(spark, "nightly_report_refresh"),
        *PERIOD,
    )
    return reports.read_report_json(spark, paths["popularity.sales"], jobs.SALES_SCHEMA)


# Graph, model and scoring analyses


def suspect_ring_components(spark: SparkSession, root: str) -> DataFrame:
    from revlens.operators import rings

    return rings.suspect_rings(facts(spark, root, *PERIOD), *PERIOD)


def fake_reviewer_classifier(spark: SparkSession, root: str) -> DataFrame:
    from revlens.operators import scoring

    return scoring.fake_reviewer_scores(facts(spark, root))


def rating_matrix_factorization(spark: SparkSession, root: str) -> DataFrame:
    """Every rated (reviewer, item) pair with the rating the fitted factors predict."""
    from revlens.operators import recommend

    return recommend.predicted_ratings(ingest.ratings_from_lines(tables.review_ratings(spark, root)))
