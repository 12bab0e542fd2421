"""Resolving "not modified" revisits of a web crawl.

A crawler that gets status 304 stores a revisit record without a body. The page is the latest
earlier full response for the same canonical URL, if the validators agree, with the headers
that a 304 may update.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logweave.functions.scan import prefix_scan, with_block

#: Header fields that describe one transfer or the stored body; a 304 leaves them alone.
KEPT_HEADERS = (
    "connection", "content-encoding", "content-length", "content-range", "content-type", "keep-alive",
    "proxy-authenticate", "proxy-authorization", "te", "trailer", "transfer-encoding", "upgrade",
)


def canonical_url(url: Column) -> Column:
    """Lower-case scheme and host, no default port, user name or fragment, a path of at least
    "/", and query arguments in order."""
    bare = F.regexp_replace(F.trim(url), "#.*$", "")
    part = lambda group: F.regexp_extract(bare, r"^([A-Za-z][A-Za-z0-9+.-]*)://(?:[^/?@]*@)?([^/?]*)([^?]*)\??(.*)$", group)
    scheme = F.lower(part(1))
    host = F.lower(part(2))
    host = F.when(scheme == "http", F.regexp_replace(host, ":80$", "")).when(scheme == "https", F.regexp_replace(host, ":443$", "")).otherwise(host)
    path = F.when(part(3) == "", "/").otherwise(part(3))
    query = F.array_join(F.array_sort(F.split(part(4), "&")), "&")
    return F.when(scheme == "", bare).otherwise(F.concat(scheme, F.lit("://"), host, path, F.when(query != "", F.concat(F.lit("?"), query)).otherwise("")))


def _lower_names(headers: Column) -> Column:
    """Headers with lower-case names; of fields that then share a name, the last one."""
    entries = F.transform(F.map_entries(headers), lambda e: F.struct(F.lower(e["key"]).alias("key"), e["value"].alias("value")))
    names = F.transform(entries, lambda e: e["key"])
    last = F.filter(entries, lambda e, i: ~F.array_contains(F.slice(names, i + 2, F.size(names)), e["key"]))
    return F.coalesce(F.map_from_entries(last), F.create_map().cast("map<string,string>"))


def resolve_revisits(records: DataFrame, block_seconds: int = 86_400) -> DataFrame:
    """Find the page behind every revisit.

    ``records`` has ``record_id`` (unique), ``url``, ``captured_at`` (epoch seconds),
    ``status`` and ``headers`` (a map), and any further columns. Returns a row per record with
    status 304: ``record_id``, ``response_id``, ``outcome`` and the merged ``headers``. The
    outcome is ``resolved``, ``changed`` (the latest response has another ETag or, where no
    ETag was sent, another Last-Modified) or ``missing`` (no earlier response, or no URL or
    time). Bodies are not moved; join them by ``response_id``. Responses of the same second
    do not count as earlier. Of equal times the greater ``record_id`` is the later one.

    A URL's history is cut into blocks of time, so one URL may hold most of all records.
    """
    sent = F.col("sent")
    rows = records.where(F.col("status").isin(200, 304)).select(
        "record_id", canonical_url(F.col("url")).alias("page"), F.col("captured_at").cast("long").alias("at"),
        (F.col("status") == 200).cast("int").alias("full"), _lower_names(F.col("headers")).alias("sent"),
    ).withColumn("etag", F.regexp_replace(F.try_element_at(sent, F.lit("etag")), "^W/", ""))
    rows = rows.withColumn("modified", F.try_element_at(sent, F.lit("last-modified")))
    response = F.when(F.col("full") == 1, F.struct("at", "record_id", "etag", "modified"))
    dated = rows.where("page IS NOT NULL AND at IS NOT NULL").select("record_id", "page", "at", "full", "etag", "modified")
    known = prefix_scan(with_block(dated, "at", block_seconds), ["page"], ["at", "full", "record_id"], response, "latest")
    latest = known.where("full = 0").select(F.col("record_id").alias("revisit"), "latest")
    revisits = rows.where("full = 0").join(latest, F.col("record_id") == F.col("revisit"), "left")
    same = F.when(F.col("etag").isNotNull(), F.col("etag").eqNullSafe(F.col("latest.etag"))).otherwise(
        F.col("modified").isNull() | F.col("modified").eqNullSafe(F.col("latest.modified"))
    )
    outcome = F.when(F.col("latest").isNull(), "missing").when(same, "resolved").otherwise("changed")
    judged = revisits.select("record_id", "sent", outcome.alias("outcome"), F.when(outcome == "resolved", F.col("latest.record_id")).alias("response_id"))
    stored = rows.where("full = 1").select(F.col("record_id").alias("response_id"), F.col("sent").alias("stored"))
    update = F.map_filter("sent", lambda name, _: ~name.isin(*KEPT_HEADERS))
    merged = F.map_concat(F.map_filter("stored", lambda name, _: ~F.map_contains_key(update, name)), update)
    return judged.join(stored, "response_id", "left").select(
        "record_id", "response_id", "outcome", F.when(F.col("stored").isNotNull(), merged).otherwise(F.col("sent")).alias("headers")
    )
