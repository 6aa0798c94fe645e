"""Raw landing files read back into the same rows as the landed tables, and the
stored outputs of the report jobs."""

import glob
import os
from collections import Counter

from pyspark.sql import functions as F

from revlens import schemas
from revlens.operators import ingest, suspects
from revlens.plans import catalog, jobs
from revlens.sources import landing, reports, tables


def bag(df):
    return Counter(tuple(r) for r in df.collect())


def _categories(df, column):
    return [r[0] for r in df.select(column).distinct().collect() if r[0] is not None]


def test_raw_rating_files_give_the_same_rows(spark, sf0001, scratch):
    rows = ingest.ratings_from_lines(tables.review_ratings(spark, sf0001)).where(F.col("category").isNotNull())
    lines = tables.review_ratings(spark, sf0001).withColumn("_c", ingest.C.rating_category("source_file"))
    for c in _categories(lines, "_c"):
        part = lines.where(F.col("_c") == c).select("reviewer_id", "item_id", "rating", "unixReviewTime")
        part.write.option("nullValue", None).csv(f"{scratch}/ratings/ratings_{c}.csv")
    read = ingest.ratings_from_lines(landing.read_rating_files(spark, f"{scratch}/ratings"))
    # An empty epoch text is read from CSV as NULL; both give no date.
    assert bag(read) == bag(rows)


def test_raw_review_files_give_the_same_rows(spark, sf0001, scratch):
    lines = tables.review_texts(spark, sf0001).withColumn("_c", ingest.C.review_category("source_file"))
    for c in _categories(lines, "_c"):
        lines.where(F.col("_c") == c).select(*schemas.REVIEW_LINE.fieldNames()).write.json(
            f"{scratch}/reviews/batch=1/reviews_{c}_5.json"
        )
    read = ingest.reviews_from_lines(landing.read_review_files(spark, f"{scratch}/reviews"))
    assert bag(read) == bag(ingest.reviews_from_lines(tables.review_texts(spark, sf0001)))


def test_raw_product_file_with_nested_json(spark, scratch):
    # Made-up product lines as the metadata files carry them: nested JSON values.
    os.makedirs(f"{scratch}/meta")
    with open(f"{scratch}/meta/part-0.json", "w") as fh:
        fh.write('{"asin": "P1", "title": "Kettle", "price": 19.99, "related": {"also_bought": ["P2"]}, '
                 '"salesRank": {"Kitchen": 12}, "brand": "Acme", "categories": [["Kitchen", "Kettles"], ["Deals"]]}\n')
        fh.write('{"asin": "P2", "title": "Pan", "price": 5, "brand": "", "categories": []}\n')
        fh.write('{"asin": "P3", "title": "Pot", "price": 5, "categories": [["Kitchen"]]}\n')
    got = sorted(tuple(r) for r in ingest.products_from_lines(landing.read_product_files(spark, f"{scratch}/meta")).collect())
    assert [g[0] for g in got] == ["P1", "P2"]
    assert got[0][4] == '"Kitchen","Kettles"],["Deals"' and got[1][4] == "[]"


def test_rating_job_writes_headerless_csv(spark, sf0001, scratch):
    lines = tables.review_ratings(spark, sf0001)
    path = jobs.ingest_ratings_job(lines, f"{scratch}/ratings")
    first = open(sorted(glob.glob(f"{path}/*.csv"))[0]).readline()
    assert not first.startswith("reviewer_id")
    assert bag(reports.read_report_csv(spark, path, schemas.RATINGS)) == bag(ingest.ratings_from_lines(lines))


def test_review_job_quarantines_lines_without_category(spark, sf0001, scratch):
    lines = tables.review_texts(spark, sf0001)
    paths = jobs.ingest_reviews_job(lines, f"{scratch}/reviews", f"{scratch}/quarantine")
    kept = reports.read_report_json(spark, paths["reviews"], schemas.REVIEWS).count()
    held = spark.read.json(paths["quarantine"]).count()
    assert kept + held == lines.count() and held > 0


def test_report_families_and_detection_outputs(spark, sf001, scratch):
    facts = catalog.facts(spark, sf001)
    rating_paths = jobs.rating_reports(facts, scratch, "Home_Electronics", "2005-01-01", "2012-12-31")
    assert set(os.path.basename(p) for p in rating_paths.values()) == {
        "Home_Electronics_avg_rating_2005-01-01_2012-12-31",
        "Home_Electronics_avg_rating_yearly_2005-01-01_2012-12-31",
        "Home_Electronics_avg_rating_monthly_2005-01-01_2012-12-31",
    }
    per_title = reports.read_report_json(spark, rating_paths["avg_rating"], jobs.RATING_SCHEMA.format(key="title"))
    yearly = reports.read_report_json(spark, rating_paths["avg_rating_yearly"], "title string, year int, n bigint, avg_rating double")
    assert per_title.agg(F.sum("n")).first()[0] == yearly.agg(F.sum("n")).first()[0]
    top = jobs.top_title_reports(facts, scratch, "Home_Electronics", "2003-01-01", "2015-12-31")
    assert glob.glob(f"{top['top_titles']}/*.csv")
    det = jobs.fake_review_detection(facts, scratch, "2003-01-01", "2015-12-31")
    verdict = reports.read_report_json(spark, det["verdict"], jobs.VERDICT_SCHEMA).collect()
    evidence = reports.read_report_json(spark, det["evidence"], "reviewer_id string")
    assert len(verdict) == 1 and (evidence.count() > 0) == verdict[0].suspicious
    history = suspects.suspect_history(facts, "2003-01-01", "2015-12-31")
    intervals = spark.read.json(det["intervals"])
    assert intervals.count() == history.count()


def test_per_category_reports_cover_every_category(spark, sf001, scratch):
    facts = catalog.facts(spark, sf001)
    paths = jobs.per_category_reports(facts, scratch, "2003-01-01", "2015-12-31")
    top = jobs.read_by_category(spark, paths["top_titles"])
    per_cat = top.groupBy("category").count().collect()
    scoped_categories = set(_categories(facts.where(F.col("review_date").between("2003-01-01", "2015-12-31")), "category"))
    assert {r.category for r in per_cat} == scoped_categories
    assert all(r["count"] <= 10 for r in per_cat)


def test_file_paths_keep_plus_and_blanks(spark, scratch):
    # Made-up category names with a plus sign and a blank in the file name.
    for name in ("C++ Books", "Toys & Play"):
        folder = f"{scratch}/r/ratings_{name}.csv"
        os.makedirs(folder)
        with open(f"{folder}/part-0.csv", "w") as fh:
            fh.write("U1,P1,5.0,1400025600\n")
    rows = ingest.ratings_from_lines(landing.read_rating_files(spark, f"{scratch}/r")).collect()
    assert sorted(r.category for r in rows) == ["C++ Books", "Toys & Play"]


def test_per_category_item_lists_match_single_category_runs(spark, sf001, scratch):
    from revlens.operators import brands

    facts = catalog.facts(spark, sf001)
    paths = jobs.per_category_reports(facts, scratch, "2003-01-01", "2015-12-31")
    stored = jobs.read_by_category(spark, paths["with_brand"], "Kitchen_and_Dining")
    got = bag(stored.select("item_id", "brand", "n", "avg_price"))
    want = bag(brands.branded_items(facts, "Kitchen_and_Dining", "2003-01-01", "2015-12-31"))
    assert got == want and got


def test_detection_rerun_leaves_no_earlier_evidence(spark, sf001, scratch):
    facts = catalog.facts(spark, sf001)
    first = jobs.fake_review_detection(facts, scratch)
    assert reports.read_report_json(spark, first["evidence"], "reviewer_id string").count() > 0
    again = jobs.fake_review_detection(facts.limit(0), scratch)
    assert again["evidence"] == first["evidence"]
    assert reports.read_report_json(spark, again["evidence"], "reviewer_id string").count() == 0


def test_per_category_output_keeps_an_empty_category(spark, scratch):
    # Made-up facts of an empty category name next to a normal one.
    from decimal import Decimal
    import datetime as dt

    rows = [("i", "r", "n", "[0, 0]", 5.0, "s", dt.date(2010, 1, 1), c, "t", Decimal("1.00"), "b", "x") for c in ("", "A")]
    facts = spark.createDataFrame(rows, schemas.FACTS)
    paths = jobs.per_category_reports(facts, scratch)
    got = sorted(r.category for r in jobs.read_by_category(spark, paths["avg_rating"]).collect())
    assert got == ["", "A"]
    assert [r.category for r in jobs.read_by_category(spark, paths["avg_rating"], "").collect()] == [""]
