"""Structured Streaming over landed review lines.

Lines arrive as Parquet files in a landing folder. Every query keeps its progress
in a checkpoint folder, so a stopped query resumes where it left off:

- ``start_review_ingest`` reads each micro-batch once and appends its categorised
  rows and its quarantined lines, each into a folder named by the batch id.
- ``start_line_dedup`` passes re-delivered lines on only once.
- The counting queries write one small partial aggregate per micro-batch into a
  folder named by the batch id, and readers add the partials up. The partials are
  tiny compared with the lines, and no state grows in the query. ``roll_up_partials``
  sums the partials so far into one folder, so a long-running stream's readers read
  that roll-up and the few batches after it.

A replayed micro-batch (after a stop or a lost executor) replaces its own folders,
so results stay exact across restarts.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from revlens import schemas
from revlens.functions import columns as C
from revlens.operators import ingest
from revlens.sources.committed import committed_values

# A landed review line as stored in the landing folder.
LANDED_REVIEW_LINE = T.StructType(
    schemas.REVIEW_LINE.fields
    + [T.StructField("source_file", T.StringType()), T.StructField("landed_at", T.TimestampType())]
)

# A line is late when it lands more than seven days after the end of its review day.
LATE_AFTER_DAYS = 8


def review_line_stream(spark: SparkSession, landing: str, files_per_batch: int | None = None) -> DataFrame:
    """Landed review lines as a stream, oldest files first."""
    reader = spark.readStream.schema(LANDED_REVIEW_LINE)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(landing)


def _trigger(writer, once: bool):
    return writer.trigger(availableNow=True) if once else writer.trigger(processingTime="1 minute")


def start_review_ingest(lines: DataFrame, rows_out: str, quarantine_out: str, checkpoint: str, once: bool = True) -> list[StreamingQuery]:
    """Append categorised review rows and quarantined lines from one pass over the stream.

    Each micro-batch is read once and written to both outputs under its batch id;
    a replayed batch replaces its own folders, so restarts neither lose nor repeat lines.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        ingest.reviews_from_lines(batch).write.mode("overwrite").parquet(f"{rows_out.rstrip('/')}/batch_id={batch_id}")
        ingest.quarantined_review_lines(batch).write.mode("overwrite").parquet(
            f"{quarantine_out.rstrip('/')}/batch_id={batch_id}"
        )
        batch.unpersist()

    return [_trigger(lines.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint), once).start()]


def start_line_dedup(lines: DataFrame, out: str, checkpoint: str, days: int = 7, once: bool = True) -> StreamingQuery:
    """Append every review line to ``out`` once, although copies of it land up to ``days`` days after the first.

    Copies are equal in all columns but ``landed_at``, NULL being equal to NULL. A digest of
    each line is remembered until no copy can land in time any more, also across restarts.
    Lines must land in the order of ``landed_at``, give or take ``days`` days.
    """
    content = F.to_json(F.struct(*(c for c in lines.columns if c != "landed_at")), {"ignoreNullFields": "false"})
    seen_once = (
        lines.withColumn("line_digest", F.unhex(F.sha2(content, 256)))
        .withWatermark("landed_at", f"{days} days")
        .dropDuplicatesWithinWatermark(["line_digest"])
        .drop("line_digest")
    )
    return _trigger(seen_once.writeStream.format("parquet").option("path", out).option("checkpointLocation", checkpoint), once).start()


def start_partial_counts(
    lines: DataFrame, summarise: Callable[[DataFrame], DataFrame], out: str, checkpoint: str, once: bool = True
) -> StreamingQuery:
    """Write ``summarise(batch)`` of every micro-batch to ``out/batch_id=<id>``, replacing it on replay."""

    def write(batch: DataFrame, batch_id: int) -> None:
        summarise(batch).write.mode("overwrite").parquet(f"{out.rstrip('/')}/batch_id={batch_id}")

    return _trigger(lines.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint), once).start()


def start_landing_counters(
    lines: DataFrame, products: DataFrame, out_root: str, checkpoint: str, once: bool = True
) -> StreamingQuery:
    """All three running counts from one pass over the stream.

    Each micro-batch is read once and its daily counts, five-star counts and
    per-category-and-year rating partials go to ``out_root/daily``, ``/five_star``
    and ``/category_year``, each under the batch id; the ``read_*`` functions
    below add them up.
    """
    summaries = {
        "daily": daily_count_partials,
        "five_star": five_star_partials,
        "category_year": category_year_partials(products),
    }

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        for name, summarise in summaries.items():
            summarise(batch).write.mode("overwrite").parquet(f"{out_root.rstrip('/')}/{name}/batch_id={batch_id}")
        batch.unpersist()

    return _trigger(lines.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint), once).start()


def daily_count_partials(batch: DataFrame) -> DataFrame:
    """Per (category, day): lines counted on time and lines that came late."""
    day = C.utc_day("unixReviewTime")
    closes = F.timestamp_seconds((F.floor(F.col("unixReviewTime") / C.SECONDS_PER_DAY) + LATE_AFTER_DAYS) * C.SECONDS_PER_DAY)
    lines = batch.where(F.col("unixReviewTime").isNotNull()).select(
        C.review_category("source_file").alias("category"),
        day.alias("review_date"),
        # A day beyond the calendar has no closing time either.
        F.when(day.isNotNull(), F.col("landed_at") > closes).alias("late"),
    )
    return (
        lines.where(F.col("category").isNotNull())
        .groupBy("category", "review_date")
        .agg(F.count_if(~F.col("late")).alias("n"), F.count_if(F.col("late")).alias("late"))
    )


def five_star_partials(batch: DataFrame) -> DataFrame:
    """Per reviewer: rated lines and five-star lines of categorised lines."""
    return (
        batch.where(C.review_category("source_file").isNotNull())
        .groupBy(F.col("reviewerID").alias("reviewer_id"))
        .agg(F.count("overall").alias("n"), F.count_if(F.col("overall") == F.lit(5.0)).alias("n_five"))
    )


def category_year_partials(products: DataFrame) -> Callable[[DataFrame], DataFrame]:
    """Per (category, year) of facts: rows, rating sum and rated rows, joining the batch to products."""

    def summarise(batch: DataFrame) -> DataFrame:
        facts = ingest.build_facts(ingest.reviews_from_lines(batch), products)
        return facts.groupBy("category", F.year("review_date").cast("int").alias("year")).agg(
            F.count(F.lit(1)).alias("n"), F.sum("rating").alias("rating_sum"), F.count("rating").alias("rated")
        )

    return summarise


ROLLUP_SUFFIX = "_rollup"


def _rollup_root(out: str) -> str:
    return out.rstrip("/") + ROLLUP_SUFFIX


def _latest_rollup(spark: SparkSession, out: str) -> int | None:
    return max(committed_values(spark, _rollup_root(out), "through"), default=None)


def _partials(spark: SparkSession, out: str) -> DataFrame:
    """The newest roll-up (if any) plus the partials of the batches after it."""
    through = _latest_rollup(spark, out)
    batches = spark.read.parquet(out)
    if through is None:
        return batches.drop("batch_id")
    # The batch-id filter prunes folders, so already rolled-up batches are not read.
    newer = batches.where(F.col("batch_id") > F.lit(through)).drop("batch_id")
    rolled = spark.read.parquet(f"{_rollup_root(out)}/through={through}")
    return rolled.unionByName(newer)


def roll_up_partials(spark: SparkSession, out: str, keys: list[str]) -> int | None:
    """Sum every partial so far into a new roll-up folder keyed by the last batch id.

    Readers then read that roll-up and only the batches after it. Nothing is
    deleted; a roll-up that stops half-way is simply not seen, and the next one
    replaces it.
    """
    through = spark.read.parquet(out).agg(F.max("batch_id")).first()[0]
    if through is None:
        return None
    current = _partials(spark, out)
    measures = [c for c in current.columns if c not in keys]
    summed = current.groupBy(*keys).agg(*[F.sum(c).alias(c) for c in measures])
    summed.write.mode("overwrite").parquet(f"{_rollup_root(out)}/through={through}")
    return through


# Group keys of each kind of partial, for roll-ups.
DAILY_KEYS = ["category", "review_date"]
FIVE_STAR_KEYS = ["reviewer_id"]
CATEGORY_YEAR_KEYS = ["category", "year"]


def read_daily_counts(spark: SparkSession, out: str) -> DataFrame:
    """Lines counted on time per (category, day); days with only late lines have no row."""
    totals = _partials(spark, out).groupBy("category", "review_date").agg(F.sum("n").alias("n"))
    return totals.where(F.col("n") > 0).select("category", "review_date", F.col("n").cast("bigint"))


def read_late_counts(spark: SparkSession, out: str) -> DataFrame:
    """Late lines per (category, day), kept apart from the counts."""
    totals = _partials(spark, out).groupBy("category", "review_date").agg(F.sum("late").alias("late"))
    return totals.where(F.col("late") > 0).select("category", "review_date", F.col("late").cast("bigint"))


def read_five_star_watch(spark: SparkSession, out: str) -> DataFrame:
    totals = _partials(spark, out).groupBy("reviewer_id").agg(F.sum("n").alias("n"), F.sum("n_five").alias("n_five"))
    return totals.where(F.col("n_five") > 0).select(
        "reviewer_id", F.col("n").cast("bigint"), F.col("n_five").cast("bigint"), C.pct("n_five", "n").alias("pct_five")
    )


def prolific_five_star_reviewers(watch: DataFrame, min_reviews: int = 50, min_pct: float = 70.0) -> DataFrame:
    """Reviewers whose running counts already meet the suspect-candidate rule.

    ``watch`` is the running five-star table; the mean volume is taken over it, as
    the batch rule takes it over reviewers with a five-star rating.
    """
    from revlens.operators.suspects import suspect_candidates

    return suspect_candidates(watch, min_reviews, min_pct)


def read_category_year_rating(spark: SparkSession, out: str) -> DataFrame:
    totals = _partials(spark, out).groupBy("category", "year").agg(
        F.sum("n").alias("n"), F.sum("rating_sum").alias("_rs"), F.sum("rated").alias("_rc")
    )
    return totals.select("category", "year", F.col("n").cast("bigint"), C.mean_of("_rs", "_rc").alias("avg_rating"))


def read_ingested_reviews(spark: SparkSession, rows_out: str) -> DataFrame:
    """Rows appended by the ingest query, without the batch id."""
    return spark.read.schema(schemas.REVIEWS).parquet(rows_out).select(*schemas.REVIEWS.fieldNames())
