"""Crawl rounds over logged (or freshly fetched) responses, committed wave by wave."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pyspark.sql import types as T

from landlake.operators import crawl
from landlake.sinks.crawl_state import CrawlStore

_RESPONSE_FIELDS = [T.StructField("url", T.StringType()), T.StructField("status", T.IntegerType()),
                    T.StructField("body", T.StringType()), T.StructField("error", T.StringType()),
                    T.StructField("fetched_at", T.TimestampType()),
                    T.StructField("fetch_id", T.LongType()), T.StructField("round_id", T.IntegerType())]
# Stored columns of the live page and detail logs.
_PAGE_LOG = T.StructType([T.StructField("page", T.IntegerType())] + _RESPONSE_FIELDS)
_DETAIL_LOG = T.StructType([T.StructField("list_id", T.StringType())] + _RESPONSE_FIELDS)


# A round's responses to its open ids, in folders by wave.
_ASKED = ("list_id string, round_id int, status int, body string, fetched_at timestamp, fetch_id bigint, wave bigint")

# Commits within a round; each covers an equal share of its ids.
WAVES = 4


def run_round(store: CrawlStore, known: DataFrame, stored: DataFrame, pages: DataFrame,
              details: DataFrame, round_id: int, waves: int = WAVES, with_reports: bool = True) -> None:
    """Run one round from the last committed state, or from the saved tables.

    The round's pages are parsed once.  The ids to fetch are found once and
    dealt to waves by hash, and so are their responses.  Every wave commits its
    outcomes and payloads, so a stopped round resumes with the first wave that
    is missing, and a committed round is left as it is.
    """
    if store.last_round() >= round_id:
        return
    state, log, spark = store.state(), store.round_log(round_id), store.spark
    first = state is None
    if first:
        state = crawl.initial_state(known, stored)

    progress = log.current()
    if progress is None:
        parts = []
        if first:
            parts.append(log.new_data_path())
            (stored.groupBy("list_id").agg(F.max("payload").alias("payload"))
             .select("list_id", F.lit("stored_before").alias("outcome"), "payload").write.parquet(parts[0]))
        listed_path, asked_path = log.new_data_path(), log.new_data_path()
        crawl.listed_ids(pages, round_id).write.parquet(listed_path)
        ids = crawl.open_ids(state, _shown(spark.read.parquet(listed_path)))
        wave = F.pmod(F.xxhash64("list_id"), F.lit(waves)).alias("wave")
        (details.where(F.col("round_id") == round_id).join(ids, "list_id", "left_semi")
         .select("list_id", "round_id", "status", "body", "fetched_at", "fetch_id", wave)
         .write.partitionBy("wave").parquet(asked_path))
        progress = log.commit_path(listed_path, {"waves": waves, "done": 0, "parts": parts, "asked": asked_path})
    listed, done = log.read(progress), progress["properties"]
    asked = spark.read.schema(_ASKED).parquet(done["asked"])
    for wave in range(done["done"], done["waves"]):
        path = log.new_data_path()
        crawl.latest_details(asked.where(F.col("wave") == wave), round_id).select(
            "list_id", "outcome", F.when(F.col("outcome") == "ok", F.col("body")).alias("payload")
        ).write.parquet(path)
        done = done | {"done": wave + 1, "parts": [*done["parts"], path]}
        log.commit_path(progress["data_path"], done, progress["rows"])

    no_text = F.lit(None).cast("string")
    outcomes = (store.read_parts(done["parts"]).where(F.col("outcome") != "stored_before")
                .select("list_id", "outcome", no_text.alias("body")))
    step = crawl.apply_outcomes(state.withColumn("payload", no_text), _shown(listed), outcomes, round_id)
    reports = _round_reports(state, listed) if with_reports else None
    store.commit_round(step, round_id, done["parts"], reports)


def commit_crawl_round(spark: SparkSession, store_root: str, known: DataFrame,
                       stored: DataFrame, pages: DataFrame, details: DataFrame,
                       round_id: int = 1) -> CrawlStore:
    """Run one round from the saved tables; its discovery and progress counts are committed too."""
    store = CrawlStore(spark, store_root)
    run_round(store, known, stored, pages, details, round_id)
    return store


def _shown(listed: DataFrame) -> DataFrame:
    return listed.where("list_id is not null").select("list_id").distinct()


def _round_reports(state: DataFrame, listed: DataFrame) -> dict:
    """Per-page discovery and progress counts of a round, from its start state."""
    known_ids = state.where(F.col("known")).select("list_id")
    stored_ids = state.where(F.col("stored")).select("list_id")
    return {"discovery": crawl.discovery_of_listed(known_ids, listed),
            "progress": crawl.progress_counts(known_ids, stored_ids, _shown(listed))}


def replay_history(spark: SparkSession, store_root: str, known: DataFrame,
                   stored: DataFrame, pages: DataFrame, details: DataFrame,
                   rounds: list[int], with_reports: bool = False) -> DataFrame:
    """Apply the rounds in order, committing after each; resumes after a stop.

    Each round starts from the state the previous commit wrote, read back
    from storage, so lineage never grows with the number of rounds.  With
    ``with_reports`` every round also commits its discovery and progress
    counts.
    """
    store = CrawlStore(spark, store_root)
    for round_id in sorted(rounds):
        run_round(store, known, stored, pages, details, round_id, with_reports=with_reports)
    final = (crawl.initial_state(known, stored) if store.last_commit() is None
             else store.state_with_payloads())
    return final.select("list_id", F.col("known").alias("known_after"),
                        F.col("stored").alias("stored_after"), "stored_round",
                        "last_outcome", "payload")


def _logged(responses: DataFrame, round_id: int) -> DataFrame:
    """Fetch results as log rows: a stable fetch id and the round."""
    return responses.select(
        "*", F.xxhash64("url", "fetched_at").alias("fetch_id"),
        F.lit(round_id).alias("round_id"))


def crawl_live_round(spark: SparkSession, store_root: str, known: DataFrame,
                     stored: DataFrame, transport, round_id: int, list_url: str,
                     detail_url: str, pages: tuple[int, int] = (0, 3), limit: int = 20,
                     wave_size: int = 20, rate_per_second: float = 1.25) -> DataFrame:
    """One live round: fetch list pages, then the frontier in waves.

    The page responses and every wave of detail responses are written and
    committed as soon as they arrive (stream ``round<R>-pages`` and
    ``round<R>-details``, one batch per wave), so a stopped round resumes
    with the waves it has not committed yet and never refetches the others.
    Ids are assigned to waves by hash, which keeps the assignment stable
    across restarts.  When all waves are in, the round's state is committed
    like a logged round and returned.
    """
    from landlake.operators.fetch import fetch_responses
    from landlake.sinks.attempts import AttemptTable

    store = CrawlStore(spark, store_root)
    state = store.state() if store.last_round() else None
    if store.last_round() >= round_id:
        return store.state_with_payloads()
    if state is None:
        state = crawl.initial_state(known, stored)

    page_log = AttemptTable(spark, f"{store.root}/responses/pages")
    page_stream = f"round{round_id}"
    commits = page_log.commits()
    done = set() if commits is None else {
        r["batch_id"] for r in commits.where(F.col("stream") == page_stream).collect()}
    if 0 not in done:
        requests = crawl.page_requests(spark, list_url, pages[0], pages[1], limit)
        fetched = fetch_responses(requests, transport, rate_per_second=rate_per_second)
        page_log.write(_logged(fetched, round_id), page_stream, 0)
    page_rows = page_log.read(_PAGE_LOG).where(F.col("stream") == page_stream)

    shown = crawl.page_ids(page_rows, round_id)
    frontier = crawl.open_ids(state, shown)
    n_waves = max(1, -(-frontier.count() // wave_size))
    detail_log = AttemptTable(spark, f"{store.root}/responses/details")
    detail_stream = f"round{round_id}-waves{n_waves}"
    commits = detail_log.commits()
    done = set() if commits is None else {
        r["batch_id"] for r in commits.where(F.col("stream") == detail_stream).collect()}
    waves = frontier.withColumn("wave", F.pmod(F.xxhash64("list_id"), F.lit(n_waves)))
    for wave in range(n_waves):
        if wave in done:
            continue
        requests = crawl.detail_requests(waves.where(F.col("wave") == wave), detail_url)
        fetched = fetch_responses(requests, transport, rate_per_second=rate_per_second)
        detail_log.write(_logged(fetched, round_id), detail_stream, wave)
    details = detail_log.read(_DETAIL_LOG).where(F.col("stream") == detail_stream)

    run_round(store, known, stored, page_rows, details, round_id, waves=1)
    return store.state_with_payloads()
