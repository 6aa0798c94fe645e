"""Web-archive records that only say "not modified", resolved to the response they confirm."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revlens.llm.sql_words import lower_ascii
from revlens.llm.storage import RunTables

#: Headers that describe the stored body; a "not modified" answer may not change them.
BODY_HEADERS = ("content-encoding", "content-length", "content-range", "content-type", "transfer-encoding", "trailer")


def canonical_url(url: Column) -> Column:
    """One spelling per address: no scheme, ``www.``, default port, fragment or last slash; sorted parameters."""
    rest = F.regexp_replace(F.regexp_replace(F.trim(url), r"#.*$", ""), r"^[A-Za-z][A-Za-z0-9+.-]*://", "")
    host = F.regexp_replace(lower_ascii(F.regexp_extract(rest, r"^([^/?]*)", 1)), r"^www\.|:(80|443)$", "")
    path = F.regexp_replace(F.regexp_extract(rest, r"^[^/?]*([^?]*)", 1), r"/+$", "")
    query = F.array_join(F.array_sort(F.split(F.regexp_extract(rest, r"\?(.*)$", 1), "&")), "&")
    return F.concat(host, path, F.when(query != "", F.concat(F.lit("?"), query)).otherwise(""))


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Give every "not modified" record (status 304) the body of the response it confirms.

    ``records`` holds record_id, url, captured_at, status, headers (map of text) and body.
    The response is the latest full one (status 200) of the same canonical URL that was
    captured before. Each validator that the record carries, ETag (weak or strong) or
    Last-Modified, must equal the response's. The record's headers then replace the
    response's, except those that describe the body. A name that is repeated in other case
    is one header whose values are joined.

    Returns one row per revisit: record_id, url, captured_at, original_id, state
    (``resolved``, ``changed`` if a validator differs, ``missing`` without an earlier
    response), headers and body (both null unless resolved). Revisits without a URL or a
    time are missing. Of responses at one time the greatest record_id counts. Record ids
    must be unique among full responses; other columns are ignored.

    Captures of one URL are searched per day first, then over the last response of each
    earlier day, so the captures of a busy URL are spread over tasks.
    """
    tables = RunTables(records.sparkSession, "revisits")
    tag = F.regexp_replace(F.trim(F.element_at("names", "etag")), "^W/", "")
    captures = (
        records.where("status in (200, 304)")
        .select("record_id", "captured_at", "url", "status", F.map_from_entries(_lowered("headers")).alias("names"))
        .select(
            "record_id", "url", "captured_at", "status", canonical_url(F.col("url")).alias("address"),
            F.unix_micros("captured_at").alias("at"), F.to_date("captured_at").alias("day"),
            tag.alias("etag"), F.trim(F.element_at("names", "last-modified")).alias("modified"),
        )
    )
    captures = tables.store(captures)
    full = F.when((F.col("status") == 200) & F.col("at").isNotNull(), F.struct("at", "record_id", "etag", "modified"))
    days = captures.where("address is not null and day is not null").groupBy("address", "day").agg(F.max(full).alias("newest"))
    by_day = Window.partitionBy("address").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = days.select("address", "day", F.max("newest").over(by_day).alias("carried"))
    by_time = Window.partitionBy("address", "day").orderBy("at").rangeBetween(Window.unboundedPreceding, -1)
    found = captures.withColumn("today", F.max(full).over(by_time)).where("status = 304").join(days, ["address", "day"], "left")
    found = found.withColumn("original", F.coalesce("today", "carried"))
    agrees = lambda own, other: F.col(own).isNull() | F.col(own).eqNullSafe(F.col(f"original.{other}"))
    state = F.when(F.col("original").isNull(), "missing").when(agrees("etag", "etag") & agrees("modified", "modified"), "resolved").otherwise("changed")
    found = found.select("record_id", "url", "captured_at", F.col("original.record_id").alias("original_id"), state.alias("state"))
    found = tables.store(found.withColumn("body_id", F.when(F.col("state") == "resolved", F.col("original_id"))))

    bodies = records.where("status = 200").select(F.col("record_id").alias("body_id"), F.col("headers").alias("stored"), "body")
    updates = records.where("status = 304").select("record_id", F.col("headers").alias("sent"))
    found = found.join(updates.dropDuplicates(["record_id"]), "record_id", "left").join(bodies, "body_id", "left")
    return found.select("record_id", "url", "captured_at", "original_id", "state", _merged("stored", "sent").alias("headers"), "body")


def _lowered(headers: str) -> Column:
    """Entries of a header map under lower-cased names; values of one name are joined by commas, null if all are."""
    entries = F.map_entries(F.coalesce(F.col(headers), F.create_map().cast("map<string,string>")))
    of = lambda name: F.transform(F.filter(entries, lambda e: (F.lower(e["key"]) == name) & e["value"].isNotNull()), lambda e: e["value"])
    joined = lambda name: F.when(F.size(of(name)) > 0, F.array_join(of(name), ", "))
    names = F.array_distinct(F.transform(entries, lambda e: F.lower(e["key"])))
    return F.transform(names, lambda name: F.struct(name.alias("key"), joined(name).alias("value")))


def _merged(stored: str, sent: str) -> Column:
    """Stored headers, replaced or joined by those sent that do not describe the body; names lower-cased."""
    allowed = F.filter(_lowered(sent), lambda e: ~e["key"].isin(*BODY_HEADERS))
    kept = F.filter(_lowered(stored), lambda e: ~F.exists(allowed, lambda a: a["key"] == e["key"]))
    return F.when(F.col("body_id").isNotNull(), F.map_from_entries(F.concat(kept, allowed)))
