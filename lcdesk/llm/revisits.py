"""Not-modified revisits of a web archive, resolved to full responses.

A crawler that is told "304 Not Modified" stores a revisit record without a page. The page is
that of the latest earlier full response for the same canonical URL, found with an
as-of join. The revisit's validators (ETag, Last-Modified) must agree with it, and the
headers that a 304 may update replace the stored ones.

One URL may hold a large share of all records. So the records are dealt out by ranges of URL and
time; each range finds earlier responses within itself, and the last
response before a range comes from one row for each URL and range.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lcdesk.llm.common import saved

#: Headers that describe the stored body or the connection; a 304 does not replace them.
KEPT_HEADERS = (
    "connection content-encoding content-length content-location content-range content-type keep-alive "
    "proxy-authenticate proxy-connection te trailer transfer-encoding upgrade"
).split()


def canonical_url(url: str | Column) -> Column:
    """One spelling for URLs that name the same page.

    Scheme and host are in lower case, a default port and the fragment are dropped, an empty
    path is ``/`` and query parameters are sorted. A string without ``://`` is only trimmed.
    """
    url = F.trim(F.col(url) if isinstance(url, str) else url)
    part = {n: F.regexp_extract(url, r"^([^:/?#]+)://([^/?#]*)([^?#]*)(\?[^#]*)?", i) for i, n in enumerate(("scheme", "host", "path", "query"), 1)}
    scheme = F.lower(part["scheme"])
    host = F.regexp_replace(F.lower(part["host"]), r":$", "")
    host = F.when(scheme == "http", F.regexp_replace(host, r":80$", "")).when(scheme == "https", F.regexp_replace(host, r":443$", "")).otherwise(host)
    path = F.when(part["path"] == "", F.lit("/")).otherwise(part["path"])
    query = F.array_join(F.array_sort(F.split(F.substring(part["query"], 2, 1 << 30), "&")), "&")
    full = F.concat(scheme, F.lit("://"), host, path, F.when(F.length(part["query"]) > 1, F.concat(F.lit("?"), query)).otherwise(F.lit("")))
    return F.when(scheme != "", full).otherwise(url)


def _named(headers: Column) -> Column:
    """Header names in lower case; of names that differ only in case, the last value counts."""
    pairs = F.map_entries(F.coalesce(headers, F.expr("cast(map() as map<string, string>)")))
    names = F.array_distinct(F.transform(pairs, lambda h: F.lower(h["key"])))

    def same(name: Column) -> Column:
        return F.filter(pairs, lambda h: F.lower(h["key"]) == name)

    return F.map_from_arrays(names, F.transform(names, lambda name: F.element_at(same(name), -1)["value"]))


def resolve_revisits(records: DataFrame) -> DataFrame:
    """One row for each capture: ``record_id``, ``url``, ``captured_at``, ``status``, ``headers``.

    Adds ``canonical_url``, ``payload_record_id`` (the record that holds the page) and ``resolution``: ``full`` for a full
    response; for a revisit ``validated``, ``unvalidated`` (no validator on both sides), ``changed`` (a validator
    differs) or ``missing`` (no earlier full response); ``other`` for other statuses. A validated or unvalidated
    revisit takes the status and the merged headers of its full response.

    A full response has status 200, a revisit 304. Header names are returned in lower case. Records with a null URL or time
    resolve to nothing. Of captures at the same time, the greater id is later; repeated
    rows stay repeated. Other columns are ignored.
    """
    spark = records.sparkSession
    rows = records.select("record_id", "url", "captured_at", "status", _named(F.col("headers")).alias("headers"), canonical_url("url").alias("canonical_url"))
    full = (F.col("status") == 200) & F.col("canonical_url").isNotNull() & F.col("captured_at").isNotNull()
    response = F.when(full, F.struct("record_id", "status", "headers"))
    order = ["canonical_url", "captured_at", "record_id"]
    ranges = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = saved(rows.repartitionByRange(ranges, *order).withColumn("range", F.spark_partition_id()))
    here = Window.partitionBy("canonical_url", "range").orderBy("captured_at", "record_id").rowsBetween(Window.unboundedPreceding, -1)
    near = ranged.withColumn("earlier", F.last(response, ignorenulls=True).over(here))
    # What each range hands on: the last full response of a URL that goes on in a later range.
    edges = ranged.groupBy("range").agg(F.max("canonical_url").alias("canonical_url")).select("canonical_url").distinct()
    ends = ranged.where(full).join(F.broadcast(edges), "canonical_url").groupBy("canonical_url", "range")
    ends = ends.agg(F.max_by(F.struct("record_id", "status", "headers"), F.struct("captured_at", "record_id")).alias("last"))
    # It is handed to the ranges up to the next one with a full response, or up to the last one that holds the URL.
    held = ranged.join(F.broadcast(edges), "canonical_url").groupBy("canonical_url").agg(F.max("range").alias("end"))
    until = F.coalesce(F.lead("range").over(Window.partitionBy("canonical_url").orderBy("range")), F.col("end"))
    handed = ends.join(held, "canonical_url").withColumn("until", until).where("range < until").select("canonical_url", "last", F.explode(F.sequence(F.col("range") + 1, F.col("until"))).alias("range"))
    handed = saved(handed.groupBy("canonical_url", "range").agg(F.first("last").alias("handed")))
    found = near.join(handed, ["canonical_url", "range"], "left").withColumn("earlier", F.coalesce("earlier", "handed"))
    own, stored = F.col("headers"), F.col("earlier.headers")
    differs, agrees = F.lit(False), F.lit(False)
    for name in ("etag", "last-modified"):
        # A weak ETag names the same page as the strong one.
        a, b = (F.regexp_replace(h[name], "^W/", "") for h in (own, stored))
        differs, agrees = differs | F.coalesce(a != b, F.lit(False)), agrees | F.coalesce(a == b, F.lit(False))
    revisit = F.col("status") == 304
    known = F.col("canonical_url").isNotNull() & F.col("captured_at").isNotNull() & F.col("earlier").isNotNull()
    resolution = (
        F.when(F.col("status") == 200, F.lit("full"))
        .when(revisit & ~known, F.lit("missing"))
        .when(revisit & differs, F.lit("changed"))
        .when(revisit, F.when(agrees, F.lit("validated")).otherwise(F.lit("unvalidated")))
        .otherwise(F.lit("other"))
    )
    found = found.withColumn("resolution", resolution)
    taken = F.col("resolution").isin("validated", "unvalidated")
    updates = F.map_filter(own, lambda name, _: ~name.isin(KEPT_HEADERS))
    merged = F.map_concat(F.map_filter(stored, lambda name, _: ~F.array_contains(F.map_keys(updates), name)), updates)
    return found.select(
        "record_id",
        "url",
        "captured_at",
        F.when(taken, F.col("earlier.status")).otherwise(F.col("status")).alias("status"),
        F.when(taken, merged).otherwise(own).alias("headers"),
        "canonical_url",
        F.when(taken, F.col("earlier.record_id")).when(F.col("resolution") == "full", F.col("record_id")).alias("payload_record_id"),
        "resolution",
    )
