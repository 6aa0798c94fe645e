"""Brand effect: volume, sales and price level per brand and period, branded against
unbranded items, and the brand dashboard's leaderboards and timelines.

Brands compare exactly (case, blanks and Unicode count); the empty brand ``''``
means unbranded and is a group of its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revlens.functions import columns as C
from revlens.operators.item_totals import item_totals, weighted_stats
from revlens.operators.measures import by_n_then_key, ranked_slice, sales_stats
from revlens.operators.scope import DateLike, scope_reviews

UNBRANDED = ""


def brand_sales(facts: DataFrame, category=None, start: DateLike = None, end: DateLike = None) -> DataFrame:
    """Volume, sales and mean price (sales / n) per brand and calendar year."""
    s = scope_reviews(facts, category, start, end)
    order = [F.col("year").desc(), F.col("n").desc(), F.col("brand")] if category is not None else by_n_then_key("brand", "year")
    return (
        s.groupBy("brand", "year")
        .agg(*sales_stats())
        .withColumn("avg_price", C.mean_of("sales", "n"))
        .orderBy(*order)
    )


def brand_sales_by_year(facts: DataFrame, category=None, start: DateLike = None, end: DateLike = None) -> DataFrame:
    """The yearly volume and sales series of every brand."""
    return _brand_years(facts, category, start, end).orderBy(F.col("brand").desc(), F.col("year").desc())


def _brand_years(facts: DataFrame, category, start: DateLike, end: DateLike) -> DataFrame:
    return scope_reviews(facts, category, start, end).groupBy("brand", "year").agg(*sales_stats())


def brand_sales_by_year_month(facts: DataFrame, category=None, start: DateLike = None, end: DateLike = None) -> DataFrame:
    """The monthly volume and sales series of every brand, years kept apart."""
    s = scope_reviews(facts, category, start, end)
    order = [F.col("brand").desc(), F.col("month").desc(), F.col("year").desc()]
    return s.groupBy("brand", "year", "month").agg(*sales_stats()).orderBy(*order)


def _items_by_brand(totals: DataFrame) -> DataFrame:
    """Per (item, brand): rows and the item's mean price over all its rows.

    The window that spreads the item's totals holds a handful of rows per item, however hot.
    """
    per = totals.groupBy("item_id", "brand").agg(*weighted_stats())
    w = Window.partitionBy("item_id")
    return per.select("item_id", "brand", "n", C.mean_of(F.sum("sales").over(w), F.sum("n").over(w)).alias("avg_price"))


def branded_items(facts: DataFrame, category=None, start: DateLike = None, end: DateLike = None) -> DataFrame:
    """Review counts per item and non-empty brand, with the item's overall mean price."""
    return branded_item_counts(item_totals(scope_reviews(facts, category, start, end)))


def branded_item_counts(totals: DataFrame) -> DataFrame:
    """``branded_items`` from totals per item."""
    return _items_by_brand(totals).where(F.col("brand") != F.lit(UNBRANDED)).orderBy(*by_n_then_key("item_id", "brand"))


def unbranded_items(facts: DataFrame, category=None, start: DateLike = None, end: DateLike = None) -> DataFrame:
    """Review counts of the unbranded rows per item, with the item's overall mean price."""
    return unbranded_item_counts(item_totals(scope_reviews(facts, category, start, end)))


def unbranded_item_counts(totals: DataFrame) -> DataFrame:
    """``unbranded_items`` from totals per item."""
    return _items_by_brand(totals).where(F.col("brand") == F.lit(UNBRANDED)).orderBy(*by_n_then_key("item_id"))


def brand_vs_unbranded(facts: DataFrame, category=None, start: DateLike = None, end: DateLike = None) -> DataFrame:
    """Per category, volume and mean price of branded against unbranded reviews.

    One aggregation with conditional measures; categories lacking either side are dropped.
    """
    s = scope_reviews(facts, category, start, end)
    unbranded = F.col("brand") == F.lit(UNBRANDED)
    agg = s.groupBy("category").agg(
        F.count_if(~unbranded).alias("n_branded"),
        F.sum(F.when(~unbranded, F.col("price"))).alias("_sales_b"),
        F.count_if(unbranded).alias("n_unbranded"),
        F.sum(F.when(unbranded, F.col("price"))).alias("_sales_u"),
    )
    return (
        agg.where((F.col("n_branded") > 0) & (F.col("n_unbranded") > 0))
        .select(
            "category",
            "n_branded",
            C.mean_of("_sales_b", "n_branded").alias("avg_price_branded"),
            "n_unbranded",
            C.mean_of("_sales_u", "n_unbranded").alias("avg_price_unbranded"),
        )
        .orderBy("category")
    )


def brand_totals(brand_years: DataFrame, year: int | None = None) -> DataFrame:
    """Re-aggregate a brand-and-year report per brand, optionally for one year.

    ``avg_price`` is sales / n over the kept years; ``sum_yearly_avg_price`` adds
    the yearly mean prices in year order, as the brand dashboard's price view does.
    """
    rows = brand_years if year is None else brand_years.where(F.col("year") == F.lit(int(year)))
    yearly = F.array_sort(F.collect_list(F.struct(F.col("year"), C.mean_of("sales", "n").alias("p"))))
    return (
        rows.groupBy("brand")
        .agg(F.sum("n").alias("n"), F.sum("sales").alias("sales"), yearly.alias("_yearly"))
        .select(
            "brand",
            "n",
            "sales",
            C.mean_of("sales", "n").alias("avg_price"),
            F.aggregate("_yearly", F.lit(0.0), lambda acc, x: acc + x["p"]).alias("sum_yearly_avg_price"),
        )
    )


def brand_leaderboard(
    facts: DataFrame,
    category=None,
    start: DateLike = None,
    end: DateLike = None,
    year: int | None = None,
    k: int = 20,
    skip: int = 1,
) -> DataFrame:
    """Brands ranked by review volume, ranks ``skip + 1`` to ``skip + k`` (2 to 21 by default).

    The ranking is by n even where the dashboard shows sales or price.
    """
    totals = brand_totals(_brand_years(facts, category, start, end), year)
    return ranked_slice(totals, by_n_then_key("brand"), k, skip)


def brand_volume_vs_price(
    facts: DataFrame, category=None, start: DateLike = None, end: DateLike = None, year: int | None = None
) -> DataFrame:
    """Every brand's volume against its price level, uncut."""
    totals = brand_totals(_brand_years(facts, category, start, end), year)
    return totals.select("brand", "n", "avg_price", "sum_yearly_avg_price").orderBy(*by_n_then_key("brand"))


def brand_timeline(
    facts: DataFrame, category: str, brand, start: DateLike = None, end: DateLike = None, year: int | None = None
) -> DataFrame:
    """One brand's volume and sales in one category, per year or per month of one year.

    ``brand`` is a name or a one-row DataFrame with a ``brand`` column, so a brand
    chosen by another query stays inside the plan.
    """
    s = scope_reviews(facts, category, start, end).where(F.col("year").isNotNull())
    if isinstance(brand, DataFrame):
        s = s.join(F.broadcast(brand.select("brand").limit(1)), "brand", "left_semi")
    else:
        s = s.where(F.col("brand") == F.lit(brand))
    if year is None:
        period = F.col("year")
    else:
        s = s.where(F.col("year") == F.lit(int(year)))
        period = F.col("month")
    return s.groupBy(period.alias("period")).agg(*sales_stats()).orderBy("period")


def top_brand(facts: DataFrame, category=None, start: DateLike = None, end: DateLike = None) -> DataFrame:
    """One row: the brand with the most scoped rows, ties by brand ascending."""
    s = scope_reviews(facts, category, start, end)
    counts = s.groupBy("brand").agg(F.count(F.lit(1)).alias("n"))
    return ranked_slice(counts, by_n_then_key("brand"), 1).select("brand")
