"""Re-delivered review lines are passed on once, across restarts."""

import datetime as dt

from revlens.streaming import landing


def line(summary, landed_at, reviewer="A1"):
    return (reviewer, "B1", None, "[1, 2]", "text", 5.0, summary, 1_300_000_000, None, "/landing/reviews_Books_5.json", landed_at)


def test_a_copy_after_a_restart_is_left_out(spark, scratch):
    first = dt.datetime(2014, 1, 1, 12)
    deliveries = [
        [line("good", first), line("good", first), line(None, first), line("", first)],
        [line("good", first + dt.timedelta(days=2)), line("new", first + dt.timedelta(days=2))],
        [line("good", first + dt.timedelta(days=7)), line("Good", first + dt.timedelta(days=7)), line(None, first + dt.timedelta(days=7))],
    ]
    for day, lines in enumerate(deliveries):
        spark.createDataFrame(lines, landing.LANDED_REVIEW_LINE).coalesce(1).write.parquet(f"{scratch}/landing/day-{day}")
        stream = landing.review_line_stream(spark, f"{scratch}/landing/*")
        landing.start_line_dedup(stream, f"{scratch}/out", f"{scratch}/checkpoint").awaitTermination()
    found = spark.read.schema(landing.LANDED_REVIEW_LINE).parquet(f"{scratch}/out")
    assert found.columns == landing.LANDED_REVIEW_LINE.names
    assert sorted((r.summary is None, r.summary or "") for r in found.collect()) == [(False, ""), (False, "Good"), (False, "good"), (False, "new"), (True, "")]


def test_lines_of_long_ago_are_forgotten(spark, scratch):
    first = dt.datetime(2014, 1, 1)
    for day in range(0, 120, 20):
        spark.createDataFrame([line(f"s{day}", first + dt.timedelta(days=day))], landing.LANDED_REVIEW_LINE).write.parquet(f"{scratch}/landing/{day:03d}")
        query = landing.start_line_dedup(landing.review_line_stream(spark, f"{scratch}/landing/*"), f"{scratch}/out", f"{scratch}/checkpoint")
        query.awaitTermination()
    assert spark.read.parquet(f"{scratch}/out").count() == 6
    assert query.lastProgress["stateOperators"][0]["numRowsTotal"] <= 2
