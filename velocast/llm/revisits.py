"""Resolve not-modified revisits of a web archive to the response that they stand for.

A revisit record says that a page hadn't changed (status 304) and has no body of its own. Its
content is that of the latest earlier full response of the same address, if the validators
agree, with the headers that a 304 answer may update taken from the revisit.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from velocast.llm.url_filters import address

#: Headers that a not-modified answer may replace in the stored response.
UPDATED_HEADERS = ("cache-control", "content-location", "date", "etag", "expires", "last-modified", "vary")
#: Width of the time blocks in which captures of one address are ordered.
BLOCK = "day"


def _lower_keys(headers: Column) -> Column:
    """Headers with lower-case names; of names that differ in case only, the first counts."""
    entries = F.map_entries(F.coalesce(headers, F.create_map().cast("map<string,string>")))
    named = F.transform(entries, lambda e: F.struct(F.lower(e["key"]).alias("key"), e["value"].alias("value")))
    return F.map_from_entries(F.filter(named, lambda e, i: ~F.exists(
        F.slice(named, F.lit(1), i), lambda o: o["key"] == e["key"])))


def _agree(name: str) -> Column:
    """False if both sides have the validator ``name`` and it differs (weak tags compare as strong)."""
    mine, theirs = (F.regexp_replace(F.element_at(c, F.lit(name)), "^W/", "") for c in ("headers", "full_headers"))
    return F.coalesce(mine == theirs, F.lit(True))


def latest_full(captures: DataFrame) -> DataFrame:
    """Each revisit of ``captures`` with full_id, the latest earlier full response of its address.

    ``captures`` has capture_id, url_key, captured_at and full (boolean). Captures are ordered within blocks of
    time, and blocks by one row each, so no address is ordered in one task however often it was
    captured. Of responses at one time the greatest id counts; one at the revisit's own time isn't earlier.
    """
    c = captures.filter("url_key is not null and captured_at is not null").withColumn(
        "block", F.date_trunc(BLOCK, "captured_at"))
    found = F.when(F.col("full"), F.struct("captured_at", "capture_id"))
    in_block = (Window.partitionBy("url_key", "block").orderBy("captured_at", "full", "capture_id")
                .rowsBetween(Window.unboundedPreceding, -1))
    by_block = Window.partitionBy("url_key").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    carried = c.groupBy("url_key", "block").agg(F.max(found).alias("last")).select(
        "url_key", "block", F.max("last").over(by_block).alias("carried"))
    c = c.withColumn("latest", F.max(found).over(in_block)).filter(~F.col("full"))
    return c.join(carried, ["url_key", "block"]).select(
        "capture_id", F.coalesce("latest", "carried")["capture_id"].alias("full_id"))


def resolve_revisits(captures: DataFrame) -> DataFrame:
    """Resolve the revisits among ``captures``.

    ``captures`` has capture_id (unique), url, captured_at, status, headers (map of strings) and payload. Status 304
    marks a revisit and 200 a full response; other records play no part. Returns a row for each revisit: capture_id, url,
    captured_at, full_id, state, headers and payload. ``state`` is resolved; changed, if ETag or Last-Modified
    differs from the stored response's; or missing, if no earlier full response is known (also for a null url or
    time). Only resolved rows have a payload and merged headers; the others keep the revisit's own headers.
    """
    rows = captures.filter("status in (200, 304) and capture_id is not null").select(
        "capture_id", "url", "captured_at", (F.col("status") == 200).alias("full"), "headers", "payload")
    places = latest_full(rows.select("capture_id", address(F.col("url")).alias("url_key"), "captured_at", "full"))
    stored = rows.filter("full").select(F.col("capture_id").alias("full_id"), _lower_keys(F.col("headers")).alias("full_headers"),
                                        F.col("payload").alias("full_payload"))
    revisits = rows.filter(~F.col("full")).select("capture_id", "url", "captured_at", _lower_keys(F.col("headers")).alias("headers"))
    joined = revisits.join(places, "capture_id", "left").join(stored, "full_id", "left")
    state = (F.when(F.col("full_headers").isNull(), "missing")
             .when(_agree("etag") & _agree("last-modified"), "resolved").otherwise("changed"))
    joined = joined.withColumn("state", state)
    resolved = F.col("state") == "resolved"
    fresh = F.map_filter("headers", lambda k, v: k.isin(*UPDATED_HEADERS) & v.isNotNull())
    merged = F.map_concat(F.map_filter("full_headers", lambda k, v: ~F.map_contains_key(fresh, k)), fresh)
    return joined.select("capture_id", "url", "captured_at", "full_id", "state",
                         F.when(resolved, merged).otherwise(F.col("headers")).alias("headers"),
                         F.when(resolved, F.col("full_payload")).alias("payload"))
