"""Incremental listing collection over request and response logs.

A round discovers ids on list pages, fetches details for ids without a stored
payload, drops ids whose detail is gone (404) and stores the payloads that
came back.  All steps are joins and aggregates keyed by ``list_id``, which
is compared as an exact string everywhere.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from landlake.functions.json import (is_json_integer, is_json_object, is_json_string,
                                     json_number, parse_json, variant_type)
from landlake.operators.ordering import global_running_sum

# Stored columns of a crawl state; payloads are kept apart, since they never change.
STATE_COLUMNS = ["list_id", "known", "stored", "stored_round", "last_outcome", "outcome"]


def parsed_bodies(df: DataFrame, text: str = "body") -> DataFrame:
    """Add ``_json``, the body parsed once behind a generator.

    Of members that repeat a name, the last one counts.  Spark has only a
    session setting for that, which stays on, since the rows are parsed later.
    """
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    return df.select("*", F.explode(F.array(parse_json(F.col(text)))).alias("_json"))


def successful_pages(pages: DataFrame) -> DataFrame:
    """Distinct list-page responses with status 200 and a JSON object body."""
    parsed = parsed_bodies(pages.dropDuplicates(["fetch_id"]))
    return parsed.where((F.col("status") == 200) & is_json_object(F.col("body"), F.col("_json")))


def listing_ads(pages: DataFrame) -> DataFrame:
    """The rows of successful pages, one per ``ad`` with an id, its ``position`` and ``list_id``.

    A JSON integer id gives its decimal digits and a JSON string id itself;
    ads that are not objects or whose id is null or of another type are
    skipped, as are failed responses.
    """
    ok = successful_pages(pages)
    ads = ok.select(*pages.columns, F.posexplode(
        F.try_variant_get(F.col("_json"), "$.ads", "array<variant>")).alias("position", "ad"))
    ident = ads.select("*", F.explode(F.array(
        F.try_variant_get(F.col("ad"), "$.list_id", "variant"))).alias("_id"))
    usable = ident.where(is_json_integer(F.col("_id")) | is_json_string(F.col("_id")))
    return usable.select(*pages.columns, F.col("position").cast("int"), "ad",
                         F.variant_get(F.col("_id"), "$", "string").alias("list_id"))


def extract_listing_ids(pages: DataFrame) -> DataFrame:
    """``fetch_id, round_id, page, position, list_id`` of each ad with an id."""
    return listing_ads(pages).select("fetch_id", "round_id", "page", "position", "list_id")


def page_ids(pages: DataFrame, round_id: int | None = None) -> DataFrame:
    """Distinct ids shown on successful pages (of one round, if given)."""
    ids = extract_listing_ids(pages if round_id is None else
                              pages.where(F.col("round_id") == round_id))
    return ids.select("list_id").distinct()


def listed_ids(pages: DataFrame, round_id: int) -> DataFrame:
    """``page, list_id`` of every id on a successful page of a round, and a row without an id for each such page."""
    visited = pages.where(F.col("round_id") == round_id)
    return extract_listing_ids(visited).select("page", "list_id").unionByName(
        successful_pages(visited).select("page", F.lit(None).cast("string").alias("list_id"))).distinct()


def accumulate_ids(known: DataFrame, pages: DataFrame) -> DataFrame:
    """Every saved or shown id with the round it first appeared (0 = saved)."""
    saved = known.select("list_id", F.lit(0).alias("round_id"))
    shown = extract_listing_ids(pages).select("list_id", "round_id")
    return (saved.unionByName(shown).groupBy("list_id")
            .agg(F.min("round_id").cast("int").alias("first_round")))


def discovery_by_page(known: DataFrame, pages: DataFrame, round_id: int) -> DataFrame:
    """Per successful page of a round: new ids and the running known total.

    An id counts on the first page of the round that shows it, unless it was
    already known.  The running total is a window over the round's pages,
    one row per page.
    """
    return discovery_of_listed(known, listed_ids(pages, round_id))


def discovery_of_listed(known: DataFrame, listed: DataFrame) -> DataFrame:
    """``discovery_by_page`` from the ids that the round's pages list (see ``listed_ids``)."""
    visited, shown = listed.select("page").distinct(), listed.where("list_id is not null")
    known_ids = known.select("list_id").distinct()
    fresh = (shown.join(known_ids, "list_id", "left_anti")
             .groupBy("list_id").agg(F.min("page").alias("page")))
    per_page = fresh.groupBy("page").agg(F.count(F.lit(1)).alias("new_ids"))
    n_known = known_ids.count()
    rows = visited.join(per_page, "page", "left").fillna(0, ["new_ids"])
    running = global_running_sum(rows, [F.asc("page")], "new_ids", "_running")
    return running.select(F.col("page").cast("int"), F.col("new_ids").cast("bigint"),
                          (F.col("_running") + F.lit(n_known)).cast("bigint").alias("total_ids"))


def classify_outcome(status, body, parsed):
    """ok (200 with a JSON body), gone (404) or retry (anything else)."""
    return (F.when((status == 200) & parsed.isNotNull(), F.lit("ok"))
            .when(status == 404, F.lit("gone"))
            .otherwise(F.lit("retry")))


def classify_responses(details: DataFrame) -> DataFrame:
    """``fetch_id, round_id, list_id, outcome`` per distinct detail request."""
    parsed = parsed_bodies(details.dropDuplicates(["fetch_id"]))
    return parsed.select("fetch_id", "round_id", "list_id",
                         classify_outcome(F.col("status"), F.col("body"), F.col("_json"))
                         .alias("outcome"))


def latest_details(details: DataFrame, round_id: int) -> DataFrame:
    """Each id's last detail response of a round, by fetch time then fetch id."""
    rows = details.where(F.col("round_id") == round_id)
    latest = rows.groupBy("list_id").agg(F.max_by(
        F.struct("status", "body"), F.struct("fetched_at", "fetch_id")).alias("r"))
    parsed = parsed_bodies(latest.select("list_id", F.col("r.status").alias("status"),
                                   F.col("r.body").alias("body")))
    return parsed.select("list_id", "body", classify_outcome(
        F.col("status"), F.col("body"), F.col("_json")).alias("outcome"))


def initial_state(known: DataFrame, stored: DataFrame) -> DataFrame:
    """Crawl state from the saved id set and payload table."""
    k = known.select("list_id", F.lit(True).alias("known"), F.lit(False).alias("stored"),
                     F.lit(None).cast("string").alias("payload"))
    s = stored.select("list_id", F.lit(False).alias("known"), F.lit(True).alias("stored"),
                      "payload")
    merged = k.unionByName(s).groupBy("list_id").agg(
        F.max("known").alias("known"), F.max("stored").alias("stored"),
        F.max("payload").alias("payload"))
    return merged.select("list_id", "known", "stored", "payload",
                         F.when(F.col("stored"), F.lit(0)).cast("int").alias("stored_round"),
                         F.lit(None).cast("string").alias("last_outcome"))


def load_crawl_state(known: DataFrame, stored: DataFrame) -> DataFrame:
    """One row per id in either table: known, stored, payload, readable payload."""
    state = initial_state(known, stored)
    parsed = parsed_bodies(state, "payload")
    return parsed.select(
        "list_id", F.col("known").alias("is_known"), F.col("stored").alias("is_stored"),
        "payload",
        F.when(F.col("stored"), is_json_object(F.col("payload"), F.col("_json")))
         .alias("payload_ok"))


def crawl_step(state: DataFrame, pages: DataFrame, details: DataFrame,
               round_id: int) -> DataFrame:
    """Apply one round to a crawl state; returns the state plus ``outcome``.

    Frontier F = (known or shown this round) minus stored.  An id in F takes
    the outcome of its latest detail response of the round, or
    ``not_fetched``; stored ids report ``stored_before``.  Gone ids leave the
    known set, ok bodies become stored payloads (never replacing one).
    """
    return apply_outcomes(state, page_ids(pages, round_id), latest_details(details, round_id), round_id)


def apply_outcomes(state: DataFrame, shown: DataFrame, fetched: DataFrame, round_id: int) -> DataFrame:
    """The state after a round that showed the ids ``shown`` and gave the outcomes ``fetched``."""
    shown = shown.select("list_id", F.lit(True).alias("shown"))
    merged = (state.join(shown, "list_id", "full_outer")
              .select("list_id",
                      F.coalesce("known", F.lit(False)).alias("known"),
                      F.coalesce("stored", F.lit(False)).alias("stored"),
                      F.coalesce("shown", F.lit(False)).alias("shown"),
                      "payload", "stored_round", "last_outcome"))
    frontier = (F.col("known") | F.col("shown")) & ~F.col("stored")
    joined = merged.join(fetched.withColumnRenamed("body", "fetched_body")
                         .withColumnRenamed("outcome", "fetched_outcome"), "list_id", "left")
    outcome = (F.when(F.col("stored"), F.lit("stored_before"))
               .when(frontier, F.coalesce("fetched_outcome", F.lit("not_fetched"))))
    step = joined.select("*", outcome.alias("outcome"), frontier.alias("in_frontier"))
    ok = F.col("outcome") == "ok"
    return step.select(
        "list_id",
        ((F.col("known") | F.col("shown")) & ~F.coalesce(F.col("outcome") == "gone", F.lit(False)))
        .alias("known"),
        (F.col("stored") | F.coalesce(ok, F.lit(False))).alias("stored"),
        F.when(F.col("stored"), F.col("payload")).when(ok, F.col("fetched_body")).alias("payload"),
        F.when(F.col("stored"), F.col("stored_round"))
         .when(ok, F.lit(round_id)).cast("int").alias("stored_round"),
        F.when(F.col("in_frontier"), F.col("outcome")).otherwise(F.col("last_outcome"))
         .alias("last_outcome"),
        "outcome")


def crawl_round(known: DataFrame, stored: DataFrame, pages: DataFrame,
                details: DataFrame, round_id: int = 1) -> DataFrame:
    """``list_id, outcome, known_after, stored_after, payload`` after one round."""
    step = crawl_step(initial_state(known, stored), pages, details, round_id)
    return step.select("list_id", "outcome", F.col("known").alias("known_after"),
                       F.col("stored").alias("stored_after"), "payload")


def open_ids(state: DataFrame, shown: DataFrame) -> DataFrame:
    """Ids that are known to ``state`` or in ``shown`` and have no stored payload."""
    return (state.where(F.col("known") & ~F.col("stored")).select("list_id").unionByName(shown).distinct()
            .join(state.where(F.col("stored")).select("list_id"), "list_id", "left_anti"))


def crawl_frontier(known: DataFrame, stored: DataFrame, pages: DataFrame,
                   round_id: int = 1) -> DataFrame:
    """Ids known or shown this round that have no stored payload."""
    candidates = known.select("list_id").unionByName(page_ids(pages, round_id)).distinct()
    return candidates.join(stored.select("list_id"), "list_id", "left_anti")


def crawl_progress(known: DataFrame, stored: DataFrame, pages: DataFrame,
                   round_id: int = 1) -> DataFrame:
    """``known, stored, pending`` counts of a round, from one pass per input."""
    return progress_counts(known, stored, page_ids(pages, round_id))


def progress_counts(known: DataFrame, stored: DataFrame, shown: DataFrame) -> DataFrame:
    """``crawl_progress`` from the ids ``shown`` in the round."""
    ids = (known.select("list_id", F.lit(1).alias("k"), F.lit(0).alias("s"))
           .unionByName(shown.select("list_id", F.lit(1).alias("k"), F.lit(0).alias("s")))
           .unionByName(stored.select("list_id", F.lit(0).alias("k"), F.lit(1).alias("s"))))
    per_id = ids.groupBy("list_id").agg(F.max("k").alias("k"), F.max("s").alias("s"))
    return per_id.agg(
        F.count_if(F.col("k") == 1).alias("known"),
        F.count_if(F.col("s") == 1).alias("stored"),
        F.count_if((F.col("k") == 1) & (F.col("s") == 0)).alias("pending"))


def drop_gone_ids(known: DataFrame, stored: DataFrame, pages: DataFrame,
                  details: DataFrame, round_id: int = 1) -> DataFrame:
    return (crawl_round(known, stored, pages, details, round_id)
            .where(F.col("known_after")).select("list_id"))


def merge_raw_listings(known: DataFrame, stored: DataFrame, pages: DataFrame,
                       details: DataFrame, round_id: int = 1) -> DataFrame:
    """Stored payloads plus this round's ok bodies, one per id, insert-only."""
    step = crawl_round(known, stored, pages, details, round_id)
    fetched = step.where(F.col("outcome") == "ok").select(
        "list_id", "payload", F.lit("fetched").alias("origin"))
    return stored.select("list_id", "payload", F.lit("stored").alias("origin")).unionByName(fetched)


def page_requests(spark, url_template: str, start: int, end: int, limit: int = 20) -> DataFrame:
    """``page, url`` for list pages ``[start, end)``.

    ``url_template`` holds ``{offset}`` (``page * limit``) and optionally
    ``{limit}`` and ``{page}``, e.g. ``.../ad-listing?region_v2=12000&cg=1000
    &o={offset}&limit={limit}``.  Pages are generated by ``spark.range``.
    """
    pages = spark.range(start, end).select(F.col("id").cast("int").alias("page"))
    url = F.lit(url_template)
    url = F.replace(url, F.lit("{offset}"), (F.col("page") * F.lit(limit)).cast("string"))
    url = F.replace(url, F.lit("{limit}"), F.lit(str(limit)))
    url = F.replace(url, F.lit("{page}"), F.col("page").cast("string"))
    return pages.select("page", url.alias("url"))


def detail_requests(ids: DataFrame, url_template: str) -> DataFrame:
    """``list_id, url`` with ``{list_id}`` of the template filled in."""
    return ids.select("list_id", F.replace(F.lit(url_template), F.lit("{list_id}"),
                                           F.col("list_id")).alias("url"))


def listing_price_history(details: DataFrame) -> DataFrame:
    """Per listing and round: the price of its latest ok payload and the change.

    ``price`` is the payload's ``ad.price`` when it is a JSON number;
    ``previous_price`` is the price in the listing's previous round with an
    ok payload, and ``changed`` says whether the two differ.  The window is
    partitioned by listing, so each group holds one row per round.
    """
    parsed = parsed_bodies(details.where(F.col("status") == 200)).where(F.col("_json").isNotNull())
    price = json_number(F.col("_json"), "$.ad.price")
    latest = (parsed.select("list_id", "round_id", "fetched_at", "fetch_id", price.alias("price"))
              .groupBy("list_id", "round_id")
              .agg(F.max_by(F.struct("price"), F.struct("fetched_at", "fetch_id")).alias("latest")))
    priced = latest.select("list_id", "round_id", "latest.price")
    order = Window.partitionBy("list_id").orderBy("round_id")
    previous = F.lag("price").over(order)
    return priced.select(
        "list_id", F.col("round_id").cast("int"), "price", previous.alias("previous_price"),
        (F.col("price") != previous).alias("changed"))


def stale_listings(state: DataFrame, pages: DataFrame) -> DataFrame:
    """Stored listings that need a fresh detail fetch, which crawl rounds never give them.

    ``state`` holds ``list_id, stored_after, stored_round, payload``.  A payload
    without an ad is "unreadable"; a "price" differs from the one on the last
    list page, of a later round than the payload's, that shows the listing.
    """
    stored = parsed_bodies(state.where("stored_after").select("list_id", "stored_round", "payload"), "payload").select(
        "list_id", "stored_round", json_number(F.col("_json"), "$.ad.price").alias("stored_price"),
        F.coalesce(variant_type(F.try_variant_get("_json", "$.ad", "variant")).startswith("OBJECT"),
                   F.lit(False)).alias("readable"))
    ads = listing_ads(pages).select("list_id", "round_id", "fetched_at", "fetch_id", "position",
                                    json_number(F.col("ad"), "$.price").alias("price"))
    last = (ads.join(stored.select("list_id", "stored_round"), "list_id")
            .where(F.col("round_id") > F.col("stored_round")).groupBy("list_id")
            .agg(F.max_by(F.struct("price"), F.struct("fetched_at", "fetch_id", -F.col("position"))).alias("ad")))
    shown = F.col("ad.price")
    reason = F.when(~F.col("readable"), "unreadable").when(
        F.col("ad").isNotNull() & ~shown.eqNullSafe(F.col("stored_price")), "price")
    return stored.join(last, "list_id", "left").select(
        "list_id", reason.alias("reason"), "stored_price", shown.alias("shown_price")).where("reason is not null")
