"""Each ready-made analysis equals its independent SQL statement on DuckDB."""

import pytest

from revlens.plans import catalog, catalog_sql

from .helpers import assert_same_bag, duck

PAIRS = {
    "ingest_products": catalog_sql.INGEST_PRODUCTS,
    "ingest_ratings": catalog_sql.INGEST_RATINGS,
    "ingest_reviews": catalog_sql.INGEST_REVIEWS,
    "build_review_facts": catalog_sql.BUILD_REVIEW_FACTS,
    "parse_helpful_votes": catalog_sql.PARSE_HELPFUL_VOTES,
    "scope_reviews": catalog_sql.SCOPE_REVIEWS,
    "distinct_categories": catalog_sql.DISTINCT_CATEGORIES,
    "review_line_dedup": catalog_sql.REVIEW_LINE_DEDUP,
    "ratings_line_validation": catalog_sql.RATINGS_LINE_VALIDATION,
    "category_rating_report": catalog_sql.CATEGORY_RATING_REPORT,
    "rating_by_category_year": catalog_sql.RATING_BY_CATEGORY_YEAR,
    "rating_by_category_year_month": catalog_sql.RATING_BY_CATEGORY_YEAR_MONTH,
    "title_rating_report": catalog_sql.TITLE_RATING_REPORT,
    "rating_by_title_year": catalog_sql.RATING_BY_TITLE_YEAR,
    "rating_by_title_month": catalog_sql.RATING_BY_TITLE_MONTH,
    "item_net_score": catalog_sql.ITEM_NET_SCORE,
    "category_net_score": catalog_sql.CATEGORY_NET_SCORE,
    "category_rating_ranking": catalog_sql.CATEGORY_RATING_RANKING,
    "category_rating_trend": catalog_sql.CATEGORY_RATING_TREND,
    "title_leaderboard": catalog_sql.TITLE_LEADERBOARD,
    "report_page": catalog_sql.REPORT_PAGE,
    "price_rating_by_item": catalog_sql.PRICE_RATING_BY_ITEM,
    "price_rating_by_category": catalog_sql.PRICE_RATING_BY_CATEGORY,
    "price_threshold": catalog_sql.PRICE_THRESHOLD,
    "popularity_report": catalog_sql.POPULARITY_REPORT,
    "sales_by_category_year": catalog_sql.SALES_BY_CATEGORY_YEAR,
    "sales_by_category_year_month": catalog_sql.SALES_BY_CATEGORY_YEAR_MONTH,
    "top_titles": catalog_sql.TOP_TITLES,
    "top_titles_by_year": catalog_sql.TOP_TITLES_BY_YEAR,
    "top_titles_by_month": catalog_sql.TOP_TITLES_BY_MONTH,
    "top_categories": catalog_sql.TOP_CATEGORIES,
    "category_sales_trend": catalog_sql.CATEGORY_SALES_TREND,
    "monthly_sales_drilldown": catalog_sql.MONTHLY_SALES_DRILLDOWN,
    "brand_effect_report": catalog_sql.BRAND_EFFECT_REPORT,
    "brand_sales_by_year": catalog_sql.BRAND_SALES_BY_YEAR,
    "brand_sales_by_year_month": catalog_sql.BRAND_SALES_BY_YEAR_MONTH,
    "brand_vs_unbranded": catalog_sql.BRAND_VS_UNBRANDED,
    "branded_items": catalog_sql.BRANDED_ITEMS,
    "unbranded_items": catalog_sql.UNBRANDED_ITEMS,
    "brand_leaderboard": catalog_sql.BRAND_LEADERBOARD,
    "category_brand_leaderboard": catalog_sql.CATEGORY_BRAND_LEADERBOARD,
    "brand_volume_vs_price": catalog_sql.BRAND_VOLUME_VS_PRICE,
    "brand_timeline": catalog_sql.BRAND_TIMELINE,
    "reviewer_category_share": catalog_sql.REVIEWER_CATEGORY_SHARE,
    "most_active_reviewer": catalog_sql.MOST_ACTIVE_REVIEWER,
    "top_spending_reviewer": catalog_sql.TOP_SPENDING_REVIEWER,
    "broadest_reviewer": catalog_sql.BROADEST_REVIEWER,
    "prime_suspect_share": catalog_sql.PRIME_SUSPECT_SHARE,
    "category_month_matrix": catalog_sql.CATEGORY_MONTH_MATRIX,
    "category_correlation": catalog_sql.CATEGORY_CORRELATION,
    "correlation_profile": catalog_sql.CORRELATION_PROFILE,
    "five_star_profile": catalog_sql.FIVE_STAR_PROFILE,
    "suspect_candidates": catalog_sql.SUSPECT_CANDIDATES,
    "dominant_summary_prefix": catalog_sql.DOMINANT_SUMMARY_PREFIX,
    "prime_suspect": catalog_sql.PRIME_SUSPECT,
    "suspect_history": catalog_sql.SUSPECT_HISTORY,
    "category_focus": catalog_sql.CATEGORY_FOCUS,
    "review_intervals": catalog_sql.REVIEW_INTERVALS,
    "suspect_verdict": catalog_sql.SUSPECT_VERDICT,
    "suspect_evidence": catalog_sql.SUSPECT_EVIDENCE,
    "evidence_breakdown": catalog_sql.EVIDENCE_BREAKDOWN,
    "interval_drilldown": catalog_sql.INTERVAL_DRILLDOWN,
    "all_suspects_cadence": catalog_sql.ALL_SUSPECTS_CADENCE,
    "category_brand_reports": catalog_sql.CATEGORY_BRAND_REPORTS,
    "category_top_title_reports": catalog_sql.CATEGORY_TOP_TITLE_REPORTS,
    "category_year_month_matrix": catalog_sql.CATEGORY_YEAR_MONTH_MATRIX,
    "complaint_words_by_category": catalog_sql.COMPLAINT_WORDS_BY_CATEGORY,
    "coordinated_reviewer_pairs": catalog_sql.COORDINATED_REVIEWER_PAIRS,
    "copied_review_texts": catalog_sql.COPIED_REVIEW_TEXTS,
    "items_liked_together": catalog_sql.ITEMS_LIKED_TOGETHER,
    "reviewer_activity_bands": catalog_sql.REVIEWER_ACTIVITY_BANDS,
    "taxonomy_sales_rollup": catalog_sql.TAXONOMY_SALES_ROLLUP,
}

# Sets with rows a query must not return empty (two empty results match trivially).
MAY_BE_EMPTY = {"interval_drilldown"}


@pytest.mark.parametrize("root_name", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(PAIRS))
def test_query_matches_sql(spark, name, root_name):
    import os

    root = os.path.join(os.environ["TEST_DATA_DIR"], root_name)
    if not os.path.exists(root):
        pytest.skip(f"no table set at {root}")
    got = getattr(catalog, name)(spark, root)
    want = duck(root).sql(PAIRS[name]).fetchall()
    n = assert_same_bag(got, want)
    if name not in MAY_BE_EMPTY:
        assert n > 0
