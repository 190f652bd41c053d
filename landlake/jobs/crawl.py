"""Jobs over the crawl state tables and request logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landlake.jobs.tables import read_table
from landlake.operators import crawl, market
from landlake.plans import crawl as crawl_plans
from landlake.session import new_run_dir

ROUND = 1


def _inputs(spark: SparkSession, data_dir: str):
    return (read_table(spark, data_dir, "known_ids"), read_table(spark, data_dir, "stored_listings"),
            read_table(spark, data_dir, "page_responses"),
            read_table(spark, data_dir, "detail_responses"))


def load_crawl_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Saved crawl state per id: known, stored, its payload and whether that payload is a JSON object."""
    known, stored, _, _ = _inputs(spark, data_dir)
    return crawl.load_crawl_state(known, stored)


def extract_listing_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listing ids on every successful list-page response, with their position on the page."""
    return crawl.extract_listing_ids(read_table(spark, data_dir, "page_responses"))


def accumulate_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Saved ids and ids shown on any successful page, with the round each first appeared (0 = saved)."""
    known, _, pages, _ = _inputs(spark, data_dir)
    return crawl.accumulate_ids(known, pages)


def discovery_by_page(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per successful page of round 1: ids new to the round and the running total of known ids."""
    known, _, pages, _ = _inputs(spark, data_dir)
    return crawl.discovery_by_page(known, pages, ROUND)


def crawl_frontier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ids known or shown in round 1 that still lack a stored payload, so need a detail fetch."""
    known, stored, pages, _ = _inputs(spark, data_dir)
    return crawl.crawl_frontier(known, stored, pages, ROUND)


def classify_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outcome of each distinct detail request: ok, gone (404) or retry."""
    return crawl.classify_responses(read_table(spark, data_dir, "detail_responses"))


def drop_gone_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """The known id set after round 1: saved and shown ids minus those whose detail was gone."""
    return crawl.drop_gone_ids(*_inputs(spark, data_dir), ROUND)


def merge_raw_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored payloads after round 1: the saved ones plus the ok bodies, insert-only."""
    return crawl.merge_raw_listings(*_inputs(spark, data_dir), ROUND)


def crawl_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of round 1: ids known, ids stored, ids pending a detail fetch."""
    known, stored, pages, _ = _inputs(spark, data_dir)
    return crawl.crawl_progress(known, stored, pages, ROUND)


def crawl_round(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round 1 run and committed in waves; per id its outcome, whether it is still known, stored, and its payload."""
    store = crawl_plans.commit_crawl_round(spark, new_run_dir(spark, "crawl"),
                                           *_inputs(spark, data_dir), ROUND)
    return store.state_with_payloads().select(
        "list_id", "outcome", F.col("known").alias("known_after"), F.col("stored").alias("stored_after"), "payload")


def save_crawl_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Commit round 1 and return the committed known-id snapshot."""
    store = crawl_plans.commit_crawl_round(spark, new_run_dir(spark, "crawl"),
                                           *_inputs(spark, data_dir), ROUND)
    return store.known_ids()


def crawl_history_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every logged round replayed in order from the saved state, committed per round; the final state."""
    known, stored, pages, details = _inputs(spark, data_dir)
    rounds = [r["round_id"] for r in pages.select("round_id").union(
        details.select("round_id")).distinct().collect()]
    return crawl_plans.replay_history(spark, new_run_dir(spark, "crawl"), known, stored,
                                      pages, details, rounds)


# List-page endpoint of the classifieds API: region and category fixed,
# offset and page size filled per request.
LIST_URL = ("https://api.listings.example.test/v1/public/ad-listing"
            "?region_v2=12000&cg=1000&o={offset}&limit={limit}")


def page_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """List-page requests covering every page the round-1 log asked for."""
    pages = read_table(spark, data_dir, "page_responses").where("round_id = 1")
    last = pages.agg({"page": "max"}).first()[0]
    return crawl.page_requests(spark, LIST_URL, 0, 0 if last is None else last + 1)


def listing_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price of every listing in each round with an ok detail, and its change."""
    return crawl.listing_price_history(read_table(spark, data_dir, "detail_responses"))


def market_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number and median prices of the listings fetched in each round, by district and size band, with subtotals."""
    return market.market_report(read_table(spark, data_dir, "detail_responses"))


def stale_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored listings whose payload is unreadable or whose price later list pages contradict."""
    return crawl.stale_listings(crawl_history_replay(spark, data_dir), read_table(spark, data_dir, "page_responses"))
