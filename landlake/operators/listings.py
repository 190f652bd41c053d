"""Listing documents: attributes from text, question filters, crawled payloads."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from landlake.functions.attributes import (AREA_PATTERN, LOCATION_PATTERN, PRICE_PATTERN,
                                           area_from_lower, location_from_lower,
                                           price_from_lower)
from landlake.functions.json import is_json_string, parse_json, starts_like_object
from landlake.session import ensure_checkpoint_dir


def with_attributes(docs: DataFrame, text: str = "text",
                    price_pattern: str = PRICE_PATTERN,
                    area_pattern: str = AREA_PATTERN,
                    location_pattern: str = LOCATION_PATTERN) -> DataFrame:
    """Add ``price, area, location`` taken from the whole text.

    The text is lower-cased once, behind a generator, so the three patterns
    scan the same lower-cased value instead of lowering it three times.
    """
    cols = docs.columns
    lowered = docs.select(*cols, F.explode(F.array(F.lower(F.col(text)))).alias("_lower"))
    return lowered.select(
        *cols,
        price_from_lower(F.col("_lower"), price_pattern).alias("price"),
        area_from_lower(F.col("_lower"), area_pattern).alias("area"),
        location_from_lower(F.col("_lower"), location_pattern).alias("location"))


def listing_documents(corpus: DataFrame) -> DataFrame:
    """Leniently read documents with their price, area and district.

    Documents without any attribute are kept, with nulls.
    """
    return with_attributes(corpus).select("file_path", "source", "text",
                                          "price", "area", "location")


def payload_text(payload: Column) -> Column:
    """Default payload-to-text rule: the ad's subject and body.

    Joined by a blank line when both are JSON strings, else the one present;
    null when the payload is not a JSON object whose ``ad`` is an object
    holding a string subject or body.
    """
    parsed = parse_json(payload)
    subject = F.try_variant_get(parsed, "$.ad.subject", "variant")
    body = F.try_variant_get(parsed, "$.ad.body", "variant")
    subject_text = F.when(is_json_string(subject), F.variant_get(subject, "$", "string"))
    body_text = F.when(is_json_string(body), F.variant_get(body, "$", "string"))
    present = subject_text.isNotNull() | body_text.isNotNull()
    return F.when(starts_like_object(payload) & present,
                  F.concat_ws("\n\n", subject_text, body_text))


def crawled_listing_documents(stored: DataFrame,
                              to_text: Callable[[Column], Column] = payload_text) -> DataFrame:
    """Stored crawl payloads as listing documents with their attributes.

    ``to_text`` maps the payload column to the listing text; payloads it maps
    to null (truncated, empty, no subject or body) give no row.
    """
    docs = (stored.select("list_id", F.explode(F.array(to_text(F.col("payload")))).alias("text"))
            .where(F.col("text").isNotNull()))
    return with_attributes(docs).select("list_id", "text", "price", "area", "location")


def price_by_district(listings: DataFrame) -> DataFrame:
    """Count and price quartiles of the priced listings of each district."""
    from landlake.operators.stats import price_by_district as summary
    return summary(listings)


# ---------------------------------------------------------------------------
# Question filters

def location_active(location: Column) -> Column:
    return location.isNotNull() & (location != F.lit(""))


def price_cap_active(max_price: Column) -> Column:
    return max_price.isNotNull() & (max_price != F.lit(0.0))


def passes_filter(location: Column, max_price: Column,
                  doc_location: Column, doc_price: Column) -> Column:
    """A document passes a question's location and price filter.

    Location, when non-empty, must equal exactly; a non-zero cap needs a
    non-null price at most the cap (a NaN cap keeps nothing).  A null
    attribute fails an active condition.
    """
    loc_ok = ~location_active(location) | (doc_location == location)
    price_ok = ~price_cap_active(max_price) | (
        doc_price.isNotNull() & ~F.isnan(max_price) & (doc_price <= max_price))
    return F.coalesce(loc_ok & price_ok, F.lit(False))


_ALL = "*"
_PRICES_PER_BUCKET = 100_000


def _bucket_of(value: Column, bounds: list[float]) -> Column:
    if not bounds:
        return F.lit(0)
    return F.size(F.filter(F.array(*[F.lit(float(b)) for b in bounds]),
                           lambda b: b < value))


def filter_listings(questions: DataFrame, listings: DataFrame,
                    price_buckets: int = 64) -> DataFrame:
    """For each question, how many listings its location and price filter keeps.

    A theta join of questions and listings is avoided.  Listings are first
    aggregated to counts per (location key, price); each listing counts under
    its own location and under the all-locations key "*".  Questions without a
    cap look up the total of their key.  Questions with a cap need the number
    of listings with price <= cap under their key.  Those counts are computed
    once per distinct (key, cap): prices are cut into quantile buckets, whole
    buckets below the cap's come from a dense per-key prefix table, and the
    cap's own bucket is resolved by a running sum over the union of listing
    prices and caps, ordered by price with listings first so that an equal
    price passes.  Every window is partitioned by key or (key, bucket), and
    a hot cap shared by many questions is computed once.
    """
    docs = listings.select("location", "price")
    keyed = docs.select(F.explode(F.array(
        F.when(F.col("location").isNotNull(), F.concat(F.lit("L:"), F.col("location"))),
        F.lit(_ALL))).alias("key"), "price").where(F.col("key").isNotNull())
    # The listing texts are scanned once: the small per-(key, price) table
    # is checkpointed to the shared folder and feeds both the quantiles and
    # the counts.
    ensure_checkpoint_dir(listings.sparkSession)
    by_price = keyed.groupBy("key", "price").agg(F.count(F.lit(1)).alias("n")).checkpoint()
    totals = by_price.groupBy("key").agg(F.sum("n").alias("total"))

    q = questions.select(
        "query_id",
        F.when(location_active(F.col("location")),
               F.concat(F.lit("L:"), F.col("location"))).otherwise(F.lit(_ALL)).alias("key"),
        price_cap_active(F.col("max_price")).alias("capped"),
        F.col("max_price").alias("cap"))

    uncapped = (q.where(~F.col("capped")).join(totals, "key", "left")
                .select("query_id", F.coalesce("total", F.lit(0)).alias("n_passing")))
    capped_q = q.where(F.col("capped"))
    nan_caps = capped_q.where(F.isnan("cap")).select("query_id", F.lit(0).alias("n_passing"))
    capped_q = capped_q.where(~F.isnan("cap"))

    priced = by_price.where(F.col("price").isNotNull() & ~F.isnan("price"))
    # At least ``price_buckets`` buckets, and more as distinct prices grow,
    # so that one (key, bucket) window holds a bounded number of prices.
    price_buckets = max(price_buckets, -(-priced.count() // _PRICES_PER_BUCKET))
    probs = [i / price_buckets for i in range(1, price_buckets)]
    bounds = sorted(set(priced.approxQuantile("price", probs, 0.001))) if probs else []
    n_buckets = len(bounds) + 1

    priced = priced.withColumn("bucket", _bucket_of(F.col("price"), bounds))
    caps = (capped_q.select("key", "cap").distinct()
            .withColumn("bucket", _bucket_of(F.col("cap"), bounds)))

    bucket_totals = priced.groupBy("key", "bucket").agg(F.sum("n").alias("bn"))
    grid = (totals.select("key", F.explode(F.sequence(F.lit(0), F.lit(n_buckets - 1))).alias("bucket"))
            .join(bucket_totals, ["key", "bucket"], "left")
            .fillna(0, ["bn"]))
    prefix = grid.select(
        "key", "bucket",
        (F.sum("bn").over(Window.partitionBy("key").orderBy("bucket")
                          .rowsBetween(Window.unboundedPreceding, Window.currentRow))
         - F.col("bn")).alias("below"))

    events = priced.select("key", "bucket", "price", "n", F.lit(0).alias("is_cap")).unionByName(
        caps.select("key", "bucket", F.col("cap").alias("price"),
                    F.lit(0).cast("bigint").alias("n"), F.lit(1).alias("is_cap")))
    running = events.select(
        "key", "bucket", "is_cap", F.col("price").alias("cap"),
        F.sum("n").over(Window.partitionBy("key", "bucket").orderBy("price", "is_cap")
                        .rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("within"))
    cap_counts = (running.where(F.col("is_cap") == 1)
                  .join(prefix, ["key", "bucket"], "left")
                  .select("key", "cap", (F.col("within") + F.coalesce("below", F.lit(0))).alias("n")))
    capped = (capped_q.join(cap_counts, ["key", "cap"], "left")
              .select("query_id", F.coalesce("n", F.lit(0)).alias("n_passing")))

    return (uncapped.unionByName(nan_caps).unionByName(capped)
            .select("query_id", F.col("n_passing").cast("bigint")))
