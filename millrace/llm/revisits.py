"""Resolve "not modified" captures of a web archive.

A crawler that asks for a page again may get the answer 304: nothing new, no
body. Such a capture stands for the latest earlier full response of the same
address. It is resolved by an as-of join, after checking that the validators
(ETag, Last-Modified) of both agree, and takes over the body and the headers,
updated by those that a 304 response may change.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Headers that describe the body or the connection. A 304 response has no body,
# so its values for these say nothing about the stored one.
FIXED_HEADERS = (
    "connection",
    "content-encoding",
    "content-length",
    "content-range",
    "content-type",
    "keep-alive",
    "proxy-authenticate",
    "te",
    "trailer",
    "transfer-encoding",
    "upgrade",
)


def canonical_url(url: Column) -> Column:
    """Scheme and host in lower case, without default port and fragment, and
    with ``/`` for an empty path. Other strings only lose their fragment."""
    parts = r"^\s*([A-Za-z][A-Za-z0-9+.-]*)://([^/?#]*)([^?#]*)(\?[^#]*)?"
    scheme, host = F.lower(F.regexp_extract(url, parts, 1)), F.lower(F.regexp_extract(url, parts, 2))
    port = F.when(scheme == "http", F.regexp_replace(host, ":80$", "")).when(scheme == "https", F.regexp_replace(host, ":443$", ""))
    path = F.regexp_extract(url, parts, 3)
    whole = F.concat(scheme, F.lit("://"), F.coalesce(port, host), F.when(path == "", "/").otherwise(path), F.regexp_extract(url, parts, 4))
    return F.when(scheme == "", F.regexp_replace(url, "#.*$", "")).otherwise(whole)


def named_in_lower_case(headers: Column) -> Column:
    """Header names in lower case; of names that then agree the last counts."""
    entries = F.coalesce(F.map_entries(headers), F.array().cast("array<struct<key: string, value: string>>"))
    names = F.array_distinct(F.transform(entries, lambda e: F.lower(e["key"])))
    return F.map_from_arrays(
        names, F.transform(names, lambda n: F.element_at(F.filter(entries, lambda e: F.lower(e["key"]) == n), -1)["value"])
    )


def merged_headers(stored: Column, update: Column) -> Column:
    """The stored headers with what a 304 response may change."""
    allowed = F.map_filter(update, lambda k, _: ~k.isin(*FIXED_HEADERS))
    kept = F.map_filter(stored, lambda k, _: ~F.array_contains(F.map_keys(allowed), k))
    return F.map_concat(kept, allowed)


def resolve_revisits(captures: DataFrame) -> DataFrame:
    """One row per 304 capture: ``capture_id``, ``url`` (canonical),
    ``fetched_at``, ``original_id``, ``outcome``, ``headers`` and ``body``.

    ``captures`` has ``capture_id`` (unique), ``url``, ``fetched_at``,
    ``status``, ``headers`` (a map of strings) and ``body``. ``outcome`` is
    ``resolved``, ``changed`` if a validator that both sides name differs, or
    ``missing`` if no full response (status 200) came before. Only resolved
    rows have headers and a body. Captures at the same time are in the order of
    their ids. Captures without an address or a time are ``missing``.
    """
    headers = named_in_lower_case(F.col("headers"))
    rows = captures.where("status in (200, 304)").select(
        "capture_id", canonical_url(F.col("url")).alias("url"), "fetched_at", "status", headers.alias("headers")
    )
    # Captures without an address or a time have no original; nor do they meet.
    facts = rows.where("url is not null and fetched_at is not null").select(
        "capture_id",
        "url",
        "fetched_at",
        (F.col("status") == 304).alias("revisit"),
        F.regexp_replace(F.col("headers")["etag"], "^W/", "").alias("etag"),
        F.col("headers")["last-modified"].alias("modified"),
    ).withColumn("day", F.to_date("fetched_at"))
    full = F.when(~F.col("revisit"), F.struct("fetched_at", "capture_id", "etag", "modified"))
    # An address may have any number of captures, so its history is cut by day:
    # the last full response of the day so far, or else of the days before.
    today = Window.partitionBy("url", "day").orderBy("fetched_at", "capture_id")
    before = Window.partitionBy("url").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = facts.groupBy("url", "day").agg(F.max(full).alias("latest"))
    days = days.select("url", "day", F.last("latest", ignorenulls=True).over(before).alias("earlier"))
    found = (
        facts.withColumn("same_day", F.last(full, ignorenulls=True).over(today))
        .where("revisit")
        .join(days, ["url", "day"], "left")
        .withColumn("original", F.coalesce("same_day", "earlier"))
    )
    differs = F.coalesce(F.col("etag") != F.col("original.etag"), F.lit(False)) | F.coalesce(
        F.col("modified") != F.col("original.modified"), F.lit(False)
    )
    outcome = F.when(F.col("original").isNull(), "missing").when(differs, "changed").otherwise("resolved")
    judged = found.select("capture_id", outcome.alias("outcome"), F.col("original.capture_id").alias("original_id"))
    revisits = rows.where("status = 304").join(judged, "capture_id", "left").fillna("missing", ["outcome"])
    originals = captures.where("status = 200").select(
        F.col("capture_id").alias("source_id"), headers.alias("stored"), F.col("body")
    )
    matched = (F.col("original_id") == F.col("source_id")) & (F.col("outcome") == "resolved")
    return revisits.join(originals, matched, "left").select(
        "capture_id",
        "url",
        "fetched_at",
        "original_id",
        "outcome",
        F.when(F.col("outcome") == "resolved", merged_headers(F.col("stored"), F.col("headers"))).alias("headers"),
        "body",
    )
