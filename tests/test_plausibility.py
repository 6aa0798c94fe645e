"""Audit of landed lines, sales-rank check, clean ratings and volume forecast on hand-worked cases."""

import datetime as dt
import os

import pytest

from revlens.operators import audit, forecast, sales_rank, suspects

PRODUCT = "asin string, title string, price double, brand string, categories string"


def test_every_line_has_one_outcome_and_missing_facts_are_named(spark):
    path = "/landing/reviews_Toys_5.json"
    lines = [("A", path), ("A", path), ("B", path), ("C", path), ("A", "/landing/part-1.json")]
    products = [("A", "t", 1.0, "", '[["Toys"]]')] * 2 + [("B", None, 1.0, "b", '[["Toys"]]')]
    found = audit.landing_audit(spark.createDataFrame(lines, "asin string, source_file string"), spark.createDataFrame(products, PRODUCT))
    assert {tuple(r) for r in found.collect()} == {
        ("Toys", "in_facts", 2, 4), ("Toys", "incomplete_product", 1, 0), ("Toys", "no_product", 1, 0), (None, "no_category", 1, 0),
    }
    stored = spark.createDataFrame([("Toys",)] * 3 + [("Books",)], "category string")
    assert {tuple(r) for r in audit.unexplained_facts(found, stored).collect()} == {("Toys", 4, 3), ("Books", 0, 1)}
    assert audit.unexplained_facts(found, spark.createDataFrame([("Toys",)] * 4, "category string")).count() == 0


def test_rank_correlation_of_the_worked_example_and_odd_ranks(spark):
    ranks = [("A", '{"Toys": 10}'), ("B", '{"Toys": 20, "Books": 3}'), ("B", '{"Toys": 90}'), ("C", '{"Toys": 30}')]
    ranks += [("D", None), ("D", "[1]"), ("D", "{}"), ("D", '{"Toys": "first"}'), ("D", '{"Toys": 1.5}'), ("D", "junk"), (None, '{"Toys": 1}')]
    totals = spark.createDataFrame([("A", 5, 5), ("B", 5, 8), ("C", 1, 9)], "item_id string, n long, sales int")
    totals = totals.withColumn("sales", totals.sales.cast("decimal(22,2)"))
    found = sales_rank.proxy_correlation(spark.createDataFrame(ranks, "asin string, salesRank string"), totals)
    assert {tuple(r) for r in found.collect()} == {("Toys", 3, -0.866, 1.0), ("Books", 1, None, None)}


def test_clean_rating_of_the_worked_example(spark):
    day = dt.date(2010, 5, 1)
    rows = [("S", "X", 5.0, day), ("a", "X", 3.0, day), ("b", "X", 4.0, day), ("S", "Y", 5.0, day), ("a", "Z", None, day), ("a", "Z", 2.0, None)]
    facts = spark.createDataFrame(rows, "reviewer_id string, item_id string, rating double, review_date date")
    verdicts = spark.createDataFrame([("S", True), ("a", False), ("b", None)], "reviewer_id string, suspicious boolean")
    found = suspects.ratings_without(facts, verdicts, "2010-01-01", "2010-12-31")
    assert {tuple(r) for r in found.collect()} == {("X", 3, 4.0, 1, 3.5), ("Y", 1, 5.0, 1, None)}


def test_forecast_reads_nothing_of_the_months_it_predicts(spark):
    past = [("Toys", dt.date(2012, m, 3)) for m in range(1, 13) for _ in range(m)] + [("Old", dt.date(2001, 2, 3)), ("Toys", None)]
    future = [("Toys", dt.date(2013, 4, 30))] * 7 + [("New", dt.date(2013, 1, 1)), ("Toys", dt.date(2014, 1, 1))]
    of = lambda rows: {(r.category, r.year, r.month): r for r in forecast.forecast_volume(spark.createDataFrame(rows, "category string, review_date date"), 2013, 1).collect()}
    known, blind = of(past + future), of(past)
    assert set(known) == {(c, 2013, m) for c in ("Toys", "Old") for m in range(1, 13)}
    assert all(known[k].forecast == pytest.approx(blind[k].forecast) for k in known)
    assert (known["Toys", 2013, 4].n, known["Toys", 2013, 4].last_year, known["Old", 2013, 2].forecast) == (7, 4, 0)
    assert of([]) == {}
