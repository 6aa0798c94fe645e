"""Suspicious-reviewer detection.

The chain narrows facts to prolific five-star reviewers (candidates), finds the
summary opening they repeat most, picks the candidate who uses it most (the prime
suspect), and judges that reviewer's review cadence. Every intermediate value is a
DataFrame: thresholds are scalar subqueries and picks are one-row ordered limits,
so nothing is collected and an empty stage simply yields empty results.

Cadence works on one row per (reviewer, day), never on a reviewer's raw rows, so a
reviewer with a huge share of all reviews costs at most one row per active day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revlens import schemas
from revlens.functions import columns as C
from revlens.operators.measures import ranked_slice
from revlens.operators.scope import DateLike, scope_reviews

FIVE_STARS = 5.0


def dated_facts(facts: DataFrame, start: DateLike = None, end: DateLike = None) -> DataFrame:
    """Facts within ``[start, end]`` that carry a review date."""
    return scope_reviews(facts, None, start, end).where(F.col("review_date").isNotNull())


def five_star_profile(facts: DataFrame, start: DateLike = None, end: DateLike = None) -> DataFrame:
    """Per reviewer: rated reviews, five-star reviews and their share; only reviewers with a five."""
    d = dated_facts(facts, start, end)
    agg = d.groupBy("reviewer_id").agg(
        F.count("rating").alias("n"), F.count_if(F.col("rating") == F.lit(FIVE_STARS)).alias("n_five")
    )
    return agg.where(F.col("n_five") > 0).select("reviewer_id", "n", "n_five", C.pct("n_five", "n").alias("pct_five"))


def suspect_candidates(profile: DataFrame, min_reviews: int = 50, min_pct: float = 70.0) -> DataFrame:
    """Profile rows with n at least the profile's mean n, n above ``min_reviews`` and
    a five-star share above ``min_pct``."""
    mean_n = profile.select(F.avg("n")).scalar()
    return profile.where(
        (F.col("n") >= mean_n) & (F.col("n") > F.lit(min_reviews)) & (F.col("pct_five") > F.lit(float(min_pct)))
    ).orderBy(F.col("pct_five").desc(), "reviewer_id")


def candidate_reviews(
    facts: DataFrame, start: DateLike = None, end: DateLike = None, min_reviews: int = 50, min_pct: float = 70.0
) -> DataFrame:
    """Dated facts written by suspect candidates, at any rating."""
    cands = suspect_candidates(five_star_profile(facts, start, end), min_reviews, min_pct).select("reviewer_id")
    return dated_facts(facts, start, end).join(cands, "reviewer_id", "left_semi")


def candidate_openings(facts: DataFrame, start: DateLike = None, end: DateLike = None, length: int = 10, **thresholds) -> DataFrame:
    """How often each suspect candidate opens a summary the same way: reviewer_id, prefix, n.

    Candidates come first, so that nothing is kept of all other reviewers but their profile.
    NULL summaries have no opening.
    """
    written = candidate_reviews(facts, start, end, **thresholds).where(F.col("summary").isNotNull())
    return written.groupBy("reviewer_id", C.summary_prefix("summary", length).alias("prefix")).agg(F.count(F.lit(1)).alias("n"))


def dominant_summary_prefix(
    facts: DataFrame, start: DateLike = None, end: DateLike = None, openings: DataFrame | None = None, **options
) -> DataFrame:
    """One row: the commonest opening of candidates' summaries and its count; none if nobody qualifies.

    Ties go to the smallest opening. ``openings`` are stored ``candidate_openings``; without
    them, they are counted with ``options``.
    """
    openings = openings or candidate_openings(facts, start, end, **options)
    counts = openings.groupBy("prefix").agg(F.sum("n").alias("n"))
    return ranked_slice(counts, [F.col("n").desc(), F.col("prefix").asc()], 1)


def prime_suspect(
    facts: DataFrame, start: DateLike = None, end: DateLike = None, openings: DataFrame | None = None, **options
) -> DataFrame:
    """One row: the candidate with the most summaries that open with the dominant opening."""
    openings = openings or candidate_openings(facts, start, end, **options)
    dominant = dominant_summary_prefix(facts, openings=openings)
    hits = openings.join(F.broadcast(dominant.select("prefix")), "prefix")
    return ranked_slice(hits, [F.col("n").desc(), F.col("reviewer_id").asc()], 1).select("reviewer_id", "prefix", "n")


def reviews_of(facts: DataFrame, reviewers: DataFrame) -> DataFrame:
    """Fact rows of the given reviewers (a DataFrame with ``reviewer_id``)."""
    return facts.join(reviewers.select("reviewer_id"), "reviewer_id", "left_semi").select(*schemas.FACT_COLUMNS)


def suspect_history(
    facts: DataFrame, start: DateLike = None, end: DateLike = None, suspect: DataFrame | None = None, **options
) -> DataFrame:
    """All dated reviews of the prime suspect in the range, oldest first; empty without one."""
    chosen = suspect if suspect is not None else prime_suspect(facts, start, end, **options)
    return reviews_of(dated_facts(facts, start, end), F.broadcast(chosen.select("reviewer_id"))).orderBy("review_date")


def category_focus(history: DataFrame) -> DataFrame:
    """Per reviewer: the category with most rows (ties to the smallest) and its share."""
    per = history.groupBy("reviewer_id", "category").agg(F.count(F.lit(1)).alias("n"))
    w = Window.partitionBy("reviewer_id")
    ranked = per.select(
        "*",
        F.sum("n").over(w).alias("_total"),
        F.row_number().over(w.orderBy(F.col("n").desc(), F.col("category").asc())).alias("_rank"),
    )
    return ranked.where(F.col("_rank") == 1).select(
        "reviewer_id", "category", "n", C.pct("n", "_total").alias("pct_reviews")
    )


def _review_days(history: DataFrame) -> DataFrame:
    """One row per (reviewer, day) with the number of reviews and the previous active day."""
    per_day = history.where(F.col("review_date").isNotNull()).groupBy("reviewer_id", "review_date").agg(
        F.count(F.lit(1)).alias("_copies")
    )
    w = Window.partitionBy("reviewer_id").orderBy("review_date")
    return per_day.withColumn("_prev_day", F.lag("review_date").over(w))


# Reviews of one reviewer on one day that are regenerated in one piece.
ROWS_PER_CHUNK = 1_000_000


def _copies_of_days(days: DataFrame, rows_per_chunk: int) -> DataFrame:
    """One row per review again, numbered 1..copies within its (reviewer, day).

    Days are cut into chunks, and a shuffle of the small chunk rows spreads these over tasks
    before each expands, so a hot reviewer-day never lands in one task.
    """
    cols = ["reviewer_id", "review_date", "_prev_day"]
    chunk = F.explode(F.sequence(F.lit(0), F.floor((F.col("_copies") - 1) / rows_per_chunk))).alias("_chunk")
    chunks = days.select(*cols, "_copies", chunk).repartition("reviewer_id", "review_date", "_chunk")
    first = F.col("_chunk") * rows_per_chunk + 1
    last = F.least(F.col("_copies"), (F.col("_chunk") + 1) * rows_per_chunk)
    return chunks.select(*cols, F.explode(F.sequence(first, last)).alias("_copy"))


def review_intervals(history: DataFrame, rows_per_chunk: int = ROWS_PER_CHUNK) -> DataFrame:
    """Per review: the previous review's date and the whole days since it (0 for the first).

    Reviews on one day follow each other with a gap of 0, so only the first review
    of a day reaches back to the previous active day; which same-day row that is
    does not change the bag of rows.
    """
    rows = _copies_of_days(_review_days(history), rows_per_chunk)
    first = F.col("_copy") == 1
    return rows.select(
        "reviewer_id",
        "review_date",
        F.when(first, F.col("_prev_day")).otherwise(F.col("review_date")).alias("prev_date"),
        F.when(first, F.coalesce(F.datediff("review_date", "_prev_day"), F.lit(0))).otherwise(F.lit(0)).alias("gap_days"),
        F.year("review_date").cast("int").alias("year"),
        F.month("review_date").cast("int").alias("month"),
    )


def cadence_verdict(history: DataFrame, max_avg_gap: float = 20.0) -> DataFrame:
    """Per reviewer: mean gap (the leading 0 included), largest gap and the verdict.

    Gaps add up to the span from first to last day, so the mean is span / reviews;
    the verdict is suspicious when that mean is strictly below ``max_avg_gap``.
    """
    days = _review_days(history)
    agg = days.groupBy("reviewer_id").agg(
        F.sum("_copies").alias("_n"),
        F.datediff(F.max("review_date"), F.min("review_date")).alias("_span"),
        F.max(F.coalesce(F.datediff("review_date", "_prev_day"), F.lit(0))).cast("int").alias("max_gap_days"),
    )
    return agg.select(
        "reviewer_id",
        C.mean_of("_span", "_n").alias("avg_gap_days"),
        "max_gap_days",
        (C.mean_of("_span", "_n") < F.lit(float(max_avg_gap))).alias("suspicious"),
    )


def all_suspects_cadence(
    facts: DataFrame, start: DateLike = None, end: DateLike = None, max_avg_gap: float = 20.0, **thresholds
) -> DataFrame:
    """The cadence verdict of every suspect candidate at once."""
    return cadence_verdict(candidate_reviews(facts, start, end, **thresholds), max_avg_gap).orderBy("reviewer_id")


def suspect_evidence(history: DataFrame, verdict: DataFrame) -> DataFrame:
    """History rows of reviewers judged suspicious, without vote and taxonomy columns."""
    flagged = verdict.where(F.col("suspicious")).select("reviewer_id")
    kept = [c for c in history.columns if c not in ("helpful", "categories")]
    return history.join(flagged, "reviewer_id", "left_semi").select(*kept)


def evidence_breakdown(evidence: DataFrame) -> DataFrame:
    """Evidence counts per reviewer and day, category and brand, in one aggregation."""
    dims = F.array(
        F.struct(F.lit("day").alias("dimension"), F.date_format("review_date", "yyyy-MM-dd").alias("value")),
        F.struct(F.lit("category").alias("dimension"), F.col("category").alias("value")),
        F.struct(F.lit("brand").alias("dimension"), F.col("brand").alias("value")),
    )
    exploded = evidence.select("reviewer_id", F.inline(dims))
    return (
        exploded.groupBy("reviewer_id", "dimension", "value")
        .agg(F.count(F.lit(1)).alias("n"))
        .orderBy("reviewer_id", "dimension", F.col("n").desc(), "value")
    )


def interval_drilldown(intervals: DataFrame, year: int, month: int | None = None) -> DataFrame:
    """Interval rows of one year (and month), filtered after the gaps were computed."""
    cond = F.col("year") == F.lit(int(year))
    if month is not None:
        cond = cond & (F.col("month") == F.lit(int(month)))
    return intervals.where(cond).select("reviewer_id", "review_date", "gap_days").orderBy("reviewer_id", "review_date")


def ratings_without(facts: DataFrame, verdicts: DataFrame, start: DateLike = None, end: DateLike = None) -> DataFrame:
    """Every item's mean rating with and without the reviewers whose verdict is suspicious.

    Counts rated facts of the range; ``clean_rating`` is NULL for an item that only they rated.
    """
    flagged = verdicts.where("suspicious").select("reviewer_id", F.lit(True).alias("_suspect"))
    rated = dated_facts(facts, start, end).where(F.col("rating").isNotNull()).select("reviewer_id", "item_id", "rating")
    suspect = F.col("_suspect").isNotNull()
    return rated.join(flagged, "reviewer_id", "left").groupBy("item_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("rating").alias("avg_rating"),
        F.count_if(suspect).alias("n_suspect"),
        F.avg(F.when(~suspect, F.col("rating"))).alias("clean_rating"),
    )


def facts_without(facts: DataFrame, verdicts: DataFrame) -> DataFrame:
    """All facts but those of reviewers whose verdict is suspicious."""
    return facts.join(verdicts.where("suspicious").select("reviewer_id"), "reviewer_id", "left_anti").select(*schemas.FACT_COLUMNS)
