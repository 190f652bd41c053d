"""Web-archive revisit records resolved to the response they stand for.

A crawler that is told "not modified" stores a revisit record without a body.
Each revisit is matched with the latest earlier full response of the same
canonical URL.  The match holds if the validators agree: the entity tags if
both records have one, else the modification dates.  The headers that a
not-modified response may update replace the stored ones.

The as-of join works day by day, with the last response of earlier days
carried forward, so that a URL captured very often is spread over many tasks.

Defined cases: revisits without a URL or date are missing their response, and
responses without them are never used; of responses at
the same instant the largest record id wins, and a response at the revisit's
own instant counts as earlier; repeated records are each resolved.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Headers that a 304 response may update.
UPDATED_HEADERS = ["cache-control", "content-location", "date", "etag", "expires", "vary"]
TRACKING = r"^(utm_\w+|gclid|fbclid)="


def canonical_url(url: Column) -> Column:
    """Lower-case host without ``www.`` and default port, no scheme, fragment or tracking
    parameters, the others in order.  A URL without ``://`` after its scheme stays as it is."""
    plain = F.regexp_replace(url, "(?s)#.*$", "")
    host = F.lower(F.regexp_extract(plain, r"^[^:/?#]+://([^/?#]*)", 1))
    host = F.regexp_replace(F.regexp_replace(host, r"^www\.", ""), r":(80|443)$", "")
    path = F.regexp_replace(F.regexp_extract(plain, r"^[^:/?#]+://[^/?#]*([^?]*)", 1), "/+$", "")
    query = F.filter(F.split(F.regexp_extract(plain, r"(?s)\?(.*)$", 1), "&"),
                     lambda p: (p != "") & ~p.rlike(TRACKING))
    canonical = F.concat(host, path, F.when(F.size(query) > 0, F.concat(
        F.lit("?"), F.array_join(F.array_sort(query), "&"))).otherwise(F.lit("")))
    return F.when(url.rlike("^[^:/?#]+://"), canonical).otherwise(url)


def parse_headers(block: Column) -> Column:
    """A header block as a map from lower-case name to value; repeated names are joined."""
    lines = F.filter(F.split(F.coalesce(block, F.lit("")), "\r?\n"), lambda line: line.contains(":"))
    pairs = F.transform(lines, lambda line: F.struct(
        F.lower(F.trim(F.substring_index(line, ":", 1))).alias("name"),
        F.trim(F.regexp_replace(line, "^[^:]*:", "")).alias("value")))
    names = F.array_distinct(F.transform(pairs, lambda p: p["name"]))
    return F.map_from_arrays(names, F.transform(names, lambda name: F.array_join(
        F.transform(F.filter(pairs, lambda p: p["name"] == name), lambda p: p["value"]), ", ")))


def resolve_revisits(records: DataFrame) -> DataFrame:
    """One row per revisit record: the response it refers to and its merged headers.

    ``records`` has ``record_id``, ``record_type`` (``response`` or
    ``revisit``), ``url``, ``captured_at`` and ``http_headers`` (text).
    ``outcome`` is ``resolved``, ``changed`` (validators differ) or ``missing``.
    """
    parsed = records.where(F.col("record_type").isin("response", "revisit")).select(
        "record_id", "record_type", "url", "captured_at", canonical_url(F.col("url")).alias("canonical"),
        F.to_date("captured_at").alias("day"), parse_headers(F.col("http_headers")).alias("headers"))
    full = F.when(F.col("record_type") == "response", F.struct("captured_at", "record_id", "headers"))
    placed = F.coalesce((F.col("url") != "") & F.col("captured_at").isNotNull(), F.lit(False))
    marked = parsed.where(placed).withColumn("full", full)
    key = F.when(F.col("record_type") == "response", F.struct("captured_at", "record_id"))
    days = marked.groupBy("canonical", "day").agg(F.max_by("full", key).alias("last"))
    earlier = Window.partitionBy("canonical").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    carried = days.select("canonical", "day", F.last("last", ignorenulls=True).over(earlier).alias("carried"))
    today = (Window.partitionBy("canonical", "day").orderBy("captured_at", "record_type", "record_id")
             .rowsBetween(Window.unboundedPreceding, 0))
    seen = marked.withColumn("seen", F.last("full", ignorenulls=True).over(today)).where(
        "record_type = 'revisit'")
    found = seen.join(carried, ["canonical", "day"], "left").select(
        "record_id", "canonical", "captured_at", "headers", F.coalesce("seen", "carried").alias("source"))
    found = found.unionByName(parsed.where(~placed & (F.col("record_type") == "revisit")).select(
        "record_id", "canonical", "captured_at", "headers"), allowMissingColumns=True)
    stored = F.col("source.headers")

    def agree(name: str) -> Column:
        return F.element_at("headers", name) == F.element_at(stored, name)

    valid = F.coalesce(agree("etag"), agree("last-modified"), F.lit(True))
    outcome = (F.when(F.col("source").isNull(), "missing").when(valid, "resolved").otherwise("changed"))
    updates = F.map_filter("headers", lambda name, _: name.isin(UPDATED_HEADERS))
    merged = F.map_concat(F.map_filter(stored, lambda name, _: ~F.coalesce(
        F.map_contains_key(updates, name), F.lit(False))), updates)
    return found.select("record_id", "canonical", "captured_at", outcome.alias("outcome"),
                        F.when(outcome == "resolved", F.col("source.record_id")).alias("refers_to"),
                        F.when(outcome == "resolved", merged).alias("headers"))
