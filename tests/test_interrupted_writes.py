"""Stored tables after a write that stopped half-way, and single odd values, on made-up rows."""

import datetime as dt
import os
import shutil

from pyspark.sql import functions as F

from revlens.functions import columns as C
from revlens.plans import catalog, incremental
from revlens.sources import reports, tables
from tests.helpers import normalise


def bag(df):
    return normalise([tuple(r) for r in df.collect()])


def test_half_written_run_is_repeated_in_full(spark, sf0001, scratch):
    lines, products = tables.review_texts(spark, sf0001), tables.product_meta(spark, sf0001)
    whole, torn = f"{scratch}/whole", f"{scratch}/torn"
    incremental.append_new_lines(spark, lines.repartition(4), products, whole)
    os.makedirs(f"{torn}/run=1")
    part = next(f for f in sorted(os.listdir(f"{whole}/run=1")) if f.startswith("part-"))
    shutil.copy(f"{whole}/run=1/{part}", f"{torn}/run=1/{part}")
    incremental.append_new_lines(spark, lines, products, torn)
    assert bag(incremental.read_facts(spark, torn)) == bag(catalog.facts(spark, sf0001))
    stored = incremental.read_quarantine(spark, torn).count()
    assert stored == lines.where(C.review_category("source_file").isNull()).count()


def test_lines_that_land_at_the_newest_moment_later_are_added(spark, sf0001, scratch):
    moment = F.lit(dt.datetime(2014, 1, 1, tzinfo=dt.timezone.utc))
    lines = tables.review_texts(spark, sf0001).withColumn("landed_at", moment)
    early = lines.where(F.pmod(F.xxhash64("reviewerID"), F.lit(2)) == 0)
    products = tables.product_meta(spark, sf0001)
    for seen in (early, lines, lines):
        incremental.append_new_lines(spark, seen, products, f"{scratch}/facts")
    assert bag(incremental.read_facts(spark, f"{scratch}/facts")) == bag(catalog.facts(spark, sf0001))


def test_csv_keeps_every_text(spark, scratch):
    texts = ["a\r\nb", "a\rb", "a\nb", "\\N", "\\\\N", "\\", "", None, 'say "x", y', " "]
    rows = spark.createDataFrame(list(enumerate(texts)), "i int, t string").coalesce(1)
    path = reports.write_report_csv(rows, f"{scratch}/csv")
    assert bag(reports.read_report_csv(spark, path, rows.schema)) == bag(rows)


def test_oversized_price_is_no_price(spark):
    prices = spark.createDataFrame([(1e11,), (2.5,)], "p double").select(C.to_cents("p")).collect()
    assert [str(r[0]) for r in prices] == ["None", "2.50"]
