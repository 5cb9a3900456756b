"""Resolution of not-modified captures in a web archive.

A crawler that is told "not modified" stores a revisit without a body. Its content is that of the
latest earlier full response for the same address, if the validators agree. Finding it is an as-of join:
within blocks of time a running "last response" answers most revisits, and one row per address and block
carries the rest forward, so that an address captured very often spreads over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Query parameters that don't change what a page shows.
TRACKING = r"(?:utm_[a-z]+|gclid|fbclid)"
#: Header fields of a not-modified answer that never replace stored ones: they describe the message, not the page.
NOT_MERGED = ("connection", "content-encoding", "content-length", "content-range", "content-type", "keep-alive", "proxy-authenticate",
              "proxy-authorization", "te", "trailer", "transfer-encoding", "upgrade")


def canonical_url(url: Column) -> Column:
    """Address without scheme, leading www., default port, fragment, tracking parameters and final slash; parameters sorted."""
    plain = F.regexp_replace(F.trim(url), "#.*$", "")
    host = F.regexp_replace(F.regexp_replace(F.lower(F.regexp_extract(plain, r"^(?:[A-Za-z][A-Za-z0-9+.-]*://)?([^/?]*)", 1)), r"^www\.", ""), r":(?:80|443)$", "")
    path = F.regexp_replace(F.regexp_extract(plain, r"^(?:[A-Za-z][A-Za-z0-9+.-]*://)?[^/?]*([^?]*)", 1), "/+$", "")
    query = F.filter(F.array_sort(F.split(F.regexp_extract(plain, r"\?(.*)$", 1), "&")), lambda x: (x != "") & ~x.rlike(f"^{TRACKING}(?:=|$)"))
    return F.concat(host, path, F.when(F.size(query) > 0, F.concat(F.lit("?"), F.array_join(query, "&"))).otherwise(""))


def merged_headers(stored: Column, update: Column) -> Column:
    """Stored header fields, replaced or completed by the permitted ones of `update`; names in lower case."""
    def lower(h: Column) -> Column:
        return F.transform_keys(F.coalesce(h, F.create_map().cast("map<string,string>")), lambda k, _: F.lower(k))

    new = F.map_filter(lower(update), lambda k, _: ~k.isin(*NOT_MERGED))
    return F.map_concat(F.map_filter(lower(stored), lambda k, _: ~F.map_contains_key(new, k)), new)


def resolve_revisits(records: DataFrame, block_seconds: int = 86_400) -> DataFrame:
    """Find the content of every revisit record.

    `records` has record_id, url, captured_at, kind ('response' or 'revisit'), etag, last_modified, headers
    (map) and body. Returns one row per revisit: record_id, url_key, outcome, response_id, headers and
    body. The latest full response up to the revisit's time counts, of equally late ones the one with the largest id.
    Outcome is 'resolved', 'changed' when an entity tag (or, without tags, a modification date) that both
    have differs, or 'missing' when there is no earlier response; only 'resolved' has headers and body.
    Revisits without an address or time are 'missing'. Repeated revisit rows give repeated results; response
    ids are unique. Other kinds and columns are ignored.
    """
    response = F.struct("record_id", "etag", "last_modified", "headers")
    rows = records.where(F.col("kind").isin("response", "revisit")).select(
        "record_id", canonical_url(F.col("url")).alias("url_key"), "captured_at", "etag", "last_modified", "headers",
        (F.col("kind") == "response").alias("full"), F.floor(F.unix_timestamp("captured_at") / block_seconds).alias("block"))
    known = rows.where("url_key is not null and captured_at is not null").withColumn("response", F.when(F.col("full"), response))
    so_far = Window.partitionBy("url_key", "block").orderBy("captured_at", F.col("full").desc(), "record_id").rowsBetween(Window.unboundedPreceding, 0)
    within = known.withColumn("found", F.last("response", ignorenulls=True).over(so_far)).where("not full").drop("response")
    ends = known.groupBy("url_key", "block").agg(
        F.max_by("response", F.when(F.col("full"), F.struct("captured_at", "record_id"))).alias("response"))
    earlier = Window.partitionBy("url_key").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    carried = ends.select("url_key", "block", F.last("response", ignorenulls=True).over(earlier).alias("carried"))
    found = within.join(carried, ["url_key", "block"], "left").withColumn("found", F.coalesce("found", "carried"))

    both_tags = F.col("etag").isNotNull() & F.col("found.etag").isNotNull()
    weak = [F.regexp_replace(c, "^W/", "") for c in ("etag", "found.etag")]
    changed = F.when(both_tags, weak[0] != weak[1]).otherwise(F.coalesce(F.col("last_modified") != F.col("found.last_modified"), F.lit(False)))
    outcome = F.when(F.col("found").isNull(), "missing").when(changed, "changed").otherwise("resolved")
    judged = found.withColumn("outcome", outcome).select(
        "record_id", "url_key", "outcome", F.when(F.col("outcome") != "missing", F.col("found.record_id")).alias("response_id"),
        F.when(F.col("outcome") == "resolved", merged_headers(F.col("found.headers"), F.col("headers"))).alias("headers"))
    lost = rows.where("not full and (url_key is null or captured_at is null)").select(
        "record_id", "url_key", F.lit("missing").alias("outcome"), F.lit(None).cast("long").alias("response_id"),
        F.lit(None).cast("map<string,string>").alias("headers"))
    bodies = records.where("kind = 'response'").select(F.col("record_id").alias("response_id"), "body")
    resolved = judged.where("outcome = 'resolved'").join(bodies, "response_id", "left")
    columns = ["record_id", "url_key", "outcome", "response_id", "headers"]
    return resolved.select(*columns, "body").union(judged.where("outcome <> 'resolved'").union(lost).select(*columns, F.lit(None).cast("string")))
