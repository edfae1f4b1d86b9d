"""Resolution of not-modified records in web archives.

A crawler that gets the answer "304 Not Modified" stores a revisit record without content.
The content is that of the latest earlier full response for the same canonical address, if
its validators agree.  The joined record has the earlier content and headers, updated by
those headers that such an answer may carry.

Captures of one address are cut into time slices: the last response of each slice is
carried over the later slices, and only records of one slice are compared one by one, so an
address with millions of captures is spread over many tasks.

Results for odd input: a revisit without address or time, or with no earlier response, is
``missing``; other validators make it ``changed``; either way it stays without content.
Of responses at the same time the one with the largest id counts, and a response at the
revisit's own time is not earlier.  Repeated revisits are resolved alike, and repeated
responses count once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Headers that a not-modified answer may update.
PERMITTED_HEADERS = ("cache-control", "content-location", "date", "etag", "expires", "last-modified", "vary")

SLICE = "hour"


def canonical_url(url: Column) -> Column:
    """Host in small letters without ``www.`` and default port, path without a last slash,
    query parameters in order, no scheme, no fragment."""
    bare = F.regexp_replace(F.regexp_replace(F.trim(url), "#.*$", ""), "^[A-Za-z][A-Za-z0-9+.-]*://", "")
    host = F.lower(F.regexp_extract(bare, "^[^/?]*", 0))
    rest = F.regexp_replace(bare, "^[^/?]*", "")
    query = F.array_join(F.array_sort(F.split(F.regexp_extract(rest, r"\?(.*)$", 1), "&")), "&")
    return F.concat(F.regexp_replace(F.regexp_replace(host, r"^www\d*\.", ""), ":(80|443)$", ""),
                    F.regexp_replace(F.regexp_replace(rest, r"\?.*$", ""), "/+$", ""),
                    F.when(query != "", F.concat(F.lit("?"), query)).otherwise(""))


def latest_response(captures: DataFrame) -> DataFrame:
    """Each revisit with its ``address`` and the ``response_id`` it stands for, or NULL."""
    keys = captures.select(
        "capture_id", "captured_at", "is_revisit", F.when(F.col("is_revisit"), F.col("headers")).alias("headers"),
        canonical_url(F.col("url")).alias("address"),
        F.unix_micros(F.col("captured_at").cast("timestamp")).alias("at"),
        F.date_trunc(SLICE, "captured_at").alias("slice"))
    response = F.when(~F.col("is_revisit") & F.col("at").isNotNull(), F.struct("at", "capture_id"))
    earlier_slices = Window.partitionBy("address").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    carried = (keys.where("address IS NOT NULL AND slice IS NOT NULL")
               .groupBy("address", "slice").agg(F.max(response).alias("last"))
               .select("address", "slice", F.max("last").over(earlier_slices).alias("carried")))
    earlier = Window.partitionBy("address", "slice").orderBy("at").rangeBetween(Window.unboundedPreceding, -1)
    return (keys.withColumn("near", F.max(response).over(earlier)).where("is_revisit")
            .join(carried, ["address", "slice"], "left")
            .select("capture_id", "captured_at", "address", "headers",
                    F.when(F.col("address").isNotNull() & F.col("at").isNotNull(),
                           F.coalesce("near.capture_id", "carried.capture_id")).alias("response_id")))


def _agree(revisit: Column, response: Column) -> Column:
    """Whether the validators say that the content is the same: entity tags, else dates."""
    tag = lambda headers: F.regexp_replace(headers["etag"], "^W/", "")
    return F.coalesce(tag(revisit) == tag(response),
                      revisit["last-modified"] == response["last-modified"], F.lit(False))


def resolve_revisits(captures: DataFrame) -> DataFrame:
    """One row per revisit: ``capture_id``, ``address``, ``captured_at``, ``response_id``,
    ``outcome`` (resolved, changed, missing), and the joined ``status``, ``headers`` and ``payload``.

    ``captures`` has ``capture_id``, ``url``, ``captured_at``, ``is_revisit``, ``status``,
    ``headers`` (a map with names in small letters) and ``payload``.
    """
    asked = latest_response(captures)
    full = (captures.where("NOT is_revisit").dropDuplicates(["capture_id"])
            .select(F.col("capture_id").alias("response_id"), F.col("status").alias("old_status"),
                    F.col("headers").alias("old_headers"), "payload"))
    joined = asked.join(full, "response_id", "left").withColumn(
        "outcome", F.when(F.col("response_id").isNull(), "missing")
        .when(_agree(F.col("headers"), F.col("old_headers")), "resolved").otherwise("changed"))
    new = F.map_filter("headers", lambda name, _: name.isin(*PERMITTED_HEADERS))
    old = F.map_filter("old_headers", lambda name, _: ~F.array_contains(F.map_keys(new), name))
    ok = F.col("outcome") == "resolved"
    return joined.select("capture_id", "address", "captured_at", "response_id", "outcome",
                         F.when(ok, F.col("old_status")).alias("status"),
                         F.when(ok, F.map_concat(old, new)).otherwise(F.col("headers")).alias("headers"),
                         F.when(ok, F.col("payload")).alias("payload"))
