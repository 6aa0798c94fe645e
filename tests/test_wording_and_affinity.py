"""Hand-worked cases of copied texts, complaint words and reviewers who move together.

All reviews, names and ratings here are made up for the tests.
"""

import datetime as dt

from revlens.operators import affinity, wording


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_reviewers_meet_up_to_the_last_second(spark):
    start, late = dt.datetime(2014, 1, 1), dt.timedelta(hours=72)
    schema = "item_id string, reviewer_id string, rating double, rated_at timestamp"
    lines = [(f"i{n}", who, None, start + wait) for n in range(4) for who, wait in (("P", late), ("Q", dt.timedelta()))]
    lines += [lines[0], ("i0", "R", 5.0, None)]
    assert rows(affinity.coordinated_reviewers(spark.createDataFrame(lines, schema))) == [("P", "Q", 4)]
    lines = [(i, who, r, at + dt.timedelta(seconds=1) if (i, who) == ("i3", "P") else at) for i, who, r, at in lines]
    assert rows(affinity.coordinated_reviewers(spark.createDataFrame(lines, schema))) == []


def test_copies_differ_only_in_case_and_punctuation(spark):
    lines = [("Great pan!", "A", "x"), ("great PAN", "B", "y"), ("great PAN", "B", "y"), ("?!", "A", "x"), ("?!", "B", "x"), (None, "C", "x")]
    copies = wording.copied_texts(spark.createDataFrame(lines, "reviewText string, reviewerID string, asin string"))
    assert rows(copies) == [("Great pan!", 2, 2, 3)]


def test_complaint_words_count_once_per_review(spark):
    reviews = [("c", "Broke. broke!", 1.0), ("c", "Never broke", 5.0), ("c", "so so", 3.0), ("c", None, 1.0)]
    words = wording.complaint_words(spark.createDataFrame(reviews, "category string, review_text string, rating double"))
    assert rows(words) == [("c", "broke", 1, 1, 100.0, 100.0)]
