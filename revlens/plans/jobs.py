"""Batch jobs that store reports.

A report family (per key, per key and year, per key and month) is computed from
one aggregation at the finest grain; the coarser reports roll up that small
result, so the facts are scanned once per family. The fine aggregate is persisted
only while its reports are written, and the reports of a family are written as
concurrent jobs. The only value that decides what to write is the detection
verdict, a single row.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from revlens import schemas
from revlens.functions import columns as C
from revlens.operators import brands, ingest, popularity, pricing, reviewers, scope, seasonality, suspects
from revlens.operators.measures import by_n_then_key, ranked_slice
from revlens.plans.workspace import checkpoint_root
from revlens.sources import reports as io

RATING_SCHEMA = "{key} string, n bigint, avg_rating double"
PRICE_SCHEMA = "{key} string, n bigint, avg_rating double, avg_price double"
SALES_SCHEMA = "category string, n bigint, sales decimal(22,2)"


class _Persisted:
    """Persist a DataFrame for the duration of a ``with`` block, filled up front so
    that concurrent writes read the cache instead of each computing it."""

    def __init__(self, df: DataFrame):
        self.df = df

    def __enter__(self) -> DataFrame:
        cached = self.df.persist(StorageLevel.MEMORY_AND_DISK)
        cached.count()
        return cached

    def __exit__(self, *exc) -> None:
        self.df.unpersist()


def _write_each(outputs: dict, write) -> dict[str, str]:
    """Write several reports of one family as concurrent Spark jobs."""
    from concurrent.futures import ThreadPoolExecutor

    with ThreadPoolExecutor(max_workers=max(1, len(outputs))) as pool:
        futures = {name: pool.submit(write, df, path) for name, (df, path) in outputs.items()}
        return {name: f.result() for name, f in futures.items()}


def _fine_ratings(scoped: DataFrame, key: str) -> DataFrame:
    return scoped.groupBy(key, "year", "month").agg(
        F.count(F.lit(1)).alias("n"), F.sum("rating").alias("_rs"), F.count("rating").alias("_rc")
    )


def _roll_ratings(fine: DataFrame, keys: list[str]) -> DataFrame:
    return fine.groupBy(*keys).agg(F.sum("n").alias("n"), C.mean_of(F.sum("_rs"), F.sum("_rc")).alias("avg_rating"))


def rating_reports(facts: DataFrame, out_root: str, category=None, start=None, end=None) -> dict[str, str]:
    """Per-key, per-year and per-month rating reports as JSON Lines folders.

    For one category the key is the title and months pool the years; for all
    categories the key is the category and months keep the years apart.
    """
    key = "title" if category is not None else "category"
    scoped = scope.scope_reviews(facts, category, start, end)
    month_keys = [key, "month"] if category is not None else [key, "year", "month"]
    with _Persisted(_fine_ratings(scoped, key)) as fine:
        paths = {
            "avg_rating": _roll_ratings(fine, [key]).orderBy(*by_n_then_key(key)),
            "avg_rating_yearly": _roll_ratings(fine, [key, "year"]).orderBy(F.col(key).desc(), F.col("year").desc()),
            "avg_rating_monthly": _roll_ratings(fine, month_keys).orderBy(*[F.col(k).desc() for k in month_keys]),
        }
        return _write_each(
            {name: (df, io.report_folder(out_root, name, category, start, end)) for name, df in paths.items()},
            io.write_report_json,
        )


def popularity_reports(facts: DataFrame, out_root: str, start=None, end=None) -> dict[str, str]:
    """Per-category, per-year and per-month volume and sales reports for all categories."""
    scoped = scope.scope_reviews(facts, None, start, end)
    fine_df = scoped.groupBy("category", "year", "month").agg(F.count(F.lit(1)).alias("n"), F.sum("price").alias("sales"))

    def roll(f, keys):
        return f.groupBy(*keys).agg(F.sum("n").alias("n"), F.sum("sales").cast("decimal(22,2)").alias("sales"))

    with _Persisted(fine_df) as fine:
        paths = {
            "sales": roll(fine, ["category"]).orderBy(*by_n_then_key("category")),
            "sales_yearly": roll(fine, ["category", "year"]).orderBy(F.col("category").desc(), F.col("year").desc()),
            "sales_monthly": roll(fine, ["category", "year", "month"]).orderBy(
                F.col("category").desc(), F.col("month").desc(), F.col("year").desc()
            ),
        }
        return _write_each(
            {name: (df, io.report_folder(out_root, name, None, start, end)) for name, df in paths.items()},
            io.write_report_json,
        )


def top_title_reports(facts: DataFrame, out_root: str, category=None, start=None, end=None, k: int = 10) -> dict[str, str]:
    """The top titles and their yearly and monthly counts; CSV for one category, JSON for all."""
    write = (lambda df, p: io.write_report_csv(df, p)) if category is not None else io.write_report_json
    with _Persisted(popularity.title_periods(facts, category, start, end)) as periods:
        titles = periods.groupBy("title").agg(F.sum("n").alias("n"))
        out = {
            "top_titles": ranked_slice(titles, by_n_then_key("title"), k),
            "top_titles_yearly": popularity.top_title_series(periods, "year", k),
            "top_titles_monthly": popularity.top_title_series(periods, "month", k),
        }
        return _write_each(
            {name: (df, io.report_folder(out_root, name, category, start, end)) for name, df in out.items()}, write
        )


def brand_effect_reports(facts: DataFrame, out_root: str, category=None, start=None, end=None) -> dict[str, str]:
    """Brand-year report with mean price, plus the yearly and monthly series per brand."""
    scoped = scope.scope_reviews(facts, category, start, end)
    fine_df = scoped.groupBy("brand", "year", "month").agg(F.count(F.lit(1)).alias("n"), F.sum("price").alias("sales"))
    with _Persisted(fine_df) as fine:
        yearly = fine.groupBy("brand", "year").agg(
            F.sum("n").alias("n"), F.sum("sales").cast("decimal(22,2)").alias("sales")
        )
        monthly = fine.select("brand", "year", "month", "n", F.col("sales").cast("decimal(22,2)").alias("sales"))
        out = {
            "brand_sales": yearly.withColumn("avg_price", C.mean_of("sales", "n")),
            "brand_sales_yearly": yearly,
            "brand_sales_monthly": monthly,
        }
        return _write_each(
            {name: (df, io.report_folder(out_root, name, category, start, end)) for name, df in out.items()},
            io.write_report_json,
        )


def brand_count_reports(facts: DataFrame, out_root: str, category=None, start=None, end=None) -> dict[str, str]:
    """Branded against unbranded per category (JSON); for one category also both item lists (CSV)."""
    paths = {
        "brand_vs_no_brand": io.write_report_json(
            brands.brand_vs_unbranded(facts, category, start, end),
            io.report_folder(out_root, "brand_vs_no_brand", category, start, end),
        )
    }
    if category is not None:
        paths["with_brand"] = io.write_report_csv(
            brands.branded_items(facts, category, start, end), io.report_folder(out_root, "with_brand", category, start, end)
        )
        paths["without_brand"] = io.write_report_csv(
            brands.unbranded_items(facts, category, start, end),
            io.report_folder(out_root, "without_brand", category, start, end),
        )
    return paths


def price_tier_reports(profile: DataFrame, out_root: str, grain: str = "item", fraction: float = 0.75) -> dict[str, str]:
    """A price profile of items or categories (the ``grain``) and its high and low tiers."""
    with _Persisted(pricing.price_tiers(profile, fraction)) as tiers:
        outputs = {
            f"{grain}_price_profile": (tiers.drop("tier"), f"{out_root}/{grain}_price_profile"),
            f"{grain}_high_price": (tiers.where(F.col("tier") == "high"), f"{out_root}/{grain}_high_price"),
            f"{grain}_low_price": (tiers.where(F.col("tier") == "low"), f"{out_root}/{grain}_low_price"),
        }
        return _write_each(outputs, io.write_report_json)


def featured_reviewer_reports(facts: DataFrame, out_root: str) -> dict[str, str]:
    """Category splits of the most active, the biggest-spending and the broadest reviewer."""
    with _Persisted(reviewers.reviewer_categories(facts)) as splits:
        outputs = {
            "most_active": (reviewers.most_active_reviewer(facts, splits), f"{out_root}/featured_most_active"),
            "top_spender": (reviewers.top_spending_reviewer(facts, splits), f"{out_root}/featured_top_spender"),
            "broadest": (reviewers.broadest_reviewer(facts, splits), f"{out_root}/featured_broadest"),
        }
        return _write_each(outputs, io.write_report_json)


def correlation_pairs(facts: DataFrame) -> DataFrame:
    """Pair correlations of the seasonal counts, checkpointed to the shared folder.

    The month matrix has at most 12 rows per category; checkpointing it lets the
    pairing read it twice without scanning facts twice.
    """
    checkpoint_root(facts.sparkSession)
    matrix = seasonality.category_month_matrix(facts).checkpoint()
    return seasonality.category_correlation(matrix).checkpoint()


def write_correlation_matrix(pairs: DataFrame, out_root: str) -> dict[str, str]:
    """The labelled square correlation matrix as one CSV file with a header row."""
    matrix = seasonality.correlation_matrix(pairs).coalesce(1)
    return {"correlation": io.write_report_csv(matrix, f"{out_root}/category_correlation", header=True)}


def correlation_report(facts: DataFrame, out_root: str) -> dict[str, str]:
    return write_correlation_matrix(correlation_pairs(facts), out_root)


def fake_review_detection(facts: DataFrame, out_root: str, start=None, end=None, **options) -> dict[str, str]:
    """Judge the prime suspect's cadence and store the intervals, the verdict and the evidence.

    Evidence is empty unless the verdict is suspicious, so a run never leaves that of an
    earlier one in place; with no prime suspect every output is empty and nothing fails.
    """
    checkpoint_root(facts.sparkSession)
    # The openings of the candidates alone are stored; both picks read them.
    openings = suspects.candidate_openings(facts, start, end, **options).checkpoint()
    suspect = suspects.prime_suspect(facts, openings=openings)
    history_df = suspects.suspect_history(facts, start, end, suspect=suspect)
    with _Persisted(history_df) as history:
        paths = {
            "intervals": io.write_report_json(
                suspects.review_intervals(history), io.report_folder(out_root, "suspect_intervals", None, start, end)
            ),
            "focus": io.write_report_json(
                suspects.category_focus(history), io.report_folder(out_root, "suspect_focus", None, start, end)
            ),
        }
        verdict = suspects.cadence_verdict(history)
        paths["verdict"] = io.write_report_json(verdict, io.report_folder(out_root, "suspect_verdict", None, start, end))
        paths["evidence"] = io.write_report_json(
            suspects.suspect_evidence(history, verdict), io.report_folder(out_root, "suspect_evidence", None, start, end)
        )
        return paths


VERDICT_SCHEMA = "reviewer_id string, avg_gap_days double, max_gap_days int, suspicious boolean"


def ingest_ratings_job(rating_lines: DataFrame, out: str) -> str:
    """Dated, categorised ratings stored as a headerless CSV folder."""
    return io.write_report_csv(ingest.ratings_from_lines(rating_lines), out)


def ingest_reviews_job(review_lines: DataFrame, out: str, quarantine: str) -> dict[str, str]:
    """Categorised reviews as JSON Lines, and the lines without a category in quarantine."""
    return {
        "reviews": io.write_report_json(ingest.reviews_from_lines(review_lines), out),
        "quarantine": io.write_report_json(ingest.quarantined_review_lines(review_lines), quarantine),
    }


# Upper bound on rows per stored fact file, so no task writes one huge file.
FACT_ROWS_PER_FILE = 5_000_000


def store_facts(facts: DataFrame, out: str) -> str:
    """Store facts as Parquet, sorted within files by category and date so that row-group
    statistics let scoped reads skip most of a file."""
    (
        facts.sortWithinPartitions("category", "review_date")
        .write.mode("overwrite")
        .option("maxRecordsPerFile", FACT_ROWS_PER_FILE)
        .parquet(out)
    )
    return out


def per_category_reports(facts: DataFrame, out_root: str, start=None, end=None, k: int = 10) -> dict[str, str]:
    """Every single-category report for all categories at once, partitioned by category.

    Each report is one aggregation keyed by category as well, so adding categories
    adds rows, not jobs. Top titles per category use a per-group limit.
    """
    s = scope.scope_reviews(facts, None, start, end)
    titles = s.groupBy("category", "title", "year", "month").agg(
        F.count(F.lit(1)).alias("n"), F.sum("rating").alias("_rs"), F.count("rating").alias("_rc")
    )
    out: dict[str, str] = {}
    with _Persisted(titles) as t:
        per_title = _roll_ratings(t, ["category", "title"])
        out["avg_rating"] = _write_by_category(per_title, f"{out_root}/by_category_avg_rating")
        out["avg_rating_yearly"] = _write_by_category(
            _roll_ratings(t, ["category", "title", "year"]), f"{out_root}/by_category_avg_rating_yearly"
        )
        out["avg_rating_monthly"] = _write_by_category(
            _roll_ratings(t, ["category", "title", "month"]), f"{out_root}/by_category_avg_rating_monthly"
        )
        top = _top_of_category(per_title, k)
        out["top_titles"] = _write_by_category(top, f"{out_root}/by_category_top_titles")
        for name, series in _top_title_series(t, top).items():
            out[name] = _write_by_category(series, io.report_folder(out_root, name, "by_category", start, end))
    out |= category_brand_reports(facts, out_root, start, end)
    # Item lists per category: rows per (item, brand) and the item's mean price over
    # all its rows in the category; the window spans one item's few brand rows.
    per_item = s.groupBy("category", "item_id", "brand").agg(F.count(F.lit(1)).alias("n"), F.sum("price").alias("_sales"))
    w = Window.partitionBy("category", "item_id")
    items = per_item.select(
        "category", "item_id", "brand", "n", C.mean_of(F.sum("_sales").over(w), F.sum("n").over(w)).alias("avg_price")
    )
    unbranded = F.col("brand") == F.lit(brands.UNBRANDED)
    out["with_brand"] = _write_by_category(items.where(~unbranded), f"{out_root}/by_category_with_brand")
    out["without_brand"] = _write_by_category(items.where(unbranded), f"{out_root}/by_category_without_brand")
    return out


def _top_of_category(per_title: DataFrame, k: int) -> DataFrame:
    rank = F.row_number().over(Window.partitionBy("category").orderBy(F.col("n").desc(), F.col("title")))
    return per_title.select("category", "title", "n", rank.alias("_rank")).where(F.col("_rank") <= k).drop("_rank")


def _top_title_series(counts: DataFrame, top: DataFrame) -> dict[str, DataFrame]:
    chosen = counts.join(top.select("category", "title"), ["category", "title"], "left_semi")
    periods = {"top_titles_yearly": "year", "top_titles_monthly": "month"}
    return {
        name: chosen.groupBy("category", "title", period).agg(F.sum("n").alias("n")) for name, period in periods.items()
    }


def category_top_title_reports(facts: DataFrame, out_root: str, start=None, end=None, k: int = 10) -> dict[str, str]:
    """Yearly and monthly counts (CSV) of each category's ``k`` most reviewed titles."""
    counts = (
        scope.scope_reviews(facts, None, start, end)
        .groupBy("category", "title", "year", "month")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    with _Persisted(counts) as c:
        per_title = c.groupBy("category", "title").agg(F.sum("n").alias("n"))
        return {
            name: io.write_report_csv(
                _by_folder(series), io.report_folder(out_root, name, "by_category", start, end), partition=CATEGORY_FOLDER
            )
            for name, series in _top_title_series(c, _top_of_category(per_title, k)).items()
        }


def category_brand_reports(facts: DataFrame, out_root: str, start=None, end=None) -> dict[str, str]:
    """Each category's brand-and-year report with mean prices, and its yearly and monthly brand series."""
    brand_months = (
        scope.scope_reviews(facts, None, start, end)
        .groupBy("category", "brand", "year", "month")
        .agg(F.count(F.lit(1)).alias("n"), F.sum("price").cast("decimal(22,2)").alias("sales"))
    )
    with _Persisted(brand_months) as monthly:
        yearly = monthly.groupBy("category", "brand", "year").agg(
            F.sum("n").alias("n"), F.sum("sales").cast("decimal(22,2)").alias("sales")
        )
        outputs = {
            "brand_sales": yearly.withColumn("avg_price", C.mean_of("sales", "n")),
            "brand_sales_yearly": yearly,
            "brand_sales_monthly": monthly,
        }
        return {
            name: _write_by_category(rows, io.report_folder(out_root, name, "by_category", start, end))
            for name, rows in outputs.items()
        }


# Folder column of per-category outputs: the category behind a fixed prefix, so an
# empty category still gets a folder of its own. The rows keep ``category`` itself.
CATEGORY_FOLDER = "category_folder"
# Tasks, and so files, over which the rows of one category are spread.
FILES_PER_CATEGORY = 8


def _by_folder(df: DataFrame) -> DataFrame:
    folder = F.concat(F.lit("c_"), F.col("category"))
    share = F.pmod(F.xxhash64(*df.columns), F.lit(FILES_PER_CATEGORY))
    return df.withColumn(CATEGORY_FOLDER, folder).repartition(CATEGORY_FOLDER, share)


def _write_by_category(df: DataFrame, path: str) -> str:
    _by_folder(df).write.mode("overwrite").partitionBy(CATEGORY_FOLDER).json(path)
    return path


def read_by_category(spark: SparkSession, path: str, category: str | None = None, schema: str | None = None) -> DataFrame:
    """Rows of a JSON output kept by category, for one category (only its folder is read) or all."""
    rows = (spark.read.schema(schema) if schema else spark.read).json(path)
    if category is not None:
        rows = rows.where(F.col(CATEGORY_FOLDER) == F.lit("c_" + category))
    return rows.drop(CATEGORY_FOLDER)


# Report families written at the same time by the nightly refresh. Each family is a
# few small jobs; running several at once keeps the cluster busy between them.
CONCURRENT_FAMILIES = 4


def _run_together(tasks: dict, workers: int) -> dict[str, str]:
    """Run independent write steps as concurrent Spark jobs; merge their output paths."""
    from concurrent.futures import ThreadPoolExecutor

    paths: dict[str, str] = {}
    with ThreadPoolExecutor(max_workers=workers) as pool:
        futures = {name: pool.submit(fn) for name, fn in tasks.items()}
        for name, future in futures.items():
            result = future.result()
            if isinstance(result, dict):
                paths.update({f"{name}.{k}": v for k, v in result.items()})
            else:
                paths[name] = result
    return paths


def nightly_report_refresh(
    spark: SparkSession,
    review_lines: DataFrame,
    rating_lines: DataFrame,
    product_lines: DataFrame,
    out_root: str,
    start=None,
    end=None,
    workers: int = CONCURRENT_FAMILIES,
) -> dict[str, str]:
    """Ingest both file kinds, rebuild and store facts, then rewrite every report.

    Reports for all categories come from the stored facts; single-category reports
    are written for every category at once, partitioned by category. Independent
    steps run as concurrent Spark jobs.
    """
    facts_df = ingest.build_facts_spread(ingest.reviews_from_lines(review_lines), ingest.products_from_lines(product_lines))
    paths = _run_together(
        {
            "ratings": lambda: ingest_ratings_job(rating_lines, f"{out_root}/ratings"),
            "ingest": lambda: ingest_reviews_job(review_lines, f"{out_root}/reviews", f"{out_root}/quarantine"),
            "facts": lambda: store_facts(facts_df, f"{out_root}/facts"),
        },
        workers,
    )
    facts = spark.read.schema(schemas.FACTS).parquet(paths["facts"])
    reports = f"{out_root}/reports"
    paths.update(
        _run_together(
            {
                "rating": lambda: rating_reports(facts, reports, None, start, end),
                "popularity": lambda: popularity_reports(facts, reports, start, end),
                "top_titles": lambda: top_title_reports(facts, reports, None, start, end),
                "brand": lambda: brand_effect_reports(facts, reports, None, start, end),
                "brand_count": lambda: brand_count_reports(facts, reports, None, start, end),
                "item_price": lambda: price_tier_reports(pricing.price_rating_by_item(facts), reports, "item"),
                "category_price": lambda: price_tier_reports(pricing.price_rating_by_category(facts), reports, "category"),
                "featured": lambda: featured_reviewer_reports(facts, reports),
                "correlation": lambda: correlation_report(facts, reports),
                "suspect": lambda: fake_review_detection(facts, reports, start, end),
                "category": lambda: per_category_reports(facts, reports, start, end),
            },
            workers,
        )
    )
    return paths
