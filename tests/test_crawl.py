import json

import pytest
from pyspark.sql import functions as F

from landlake.jobs import crawl as jobs
from landlake.operators import crawl
from landlake.plans import crawl as plans


def _loads(text):
    try:
        return True, json.loads(text)
    except (TypeError, ValueError):
        return False, None


class Replay:
    """The crawl rules written out in plain Python over collected rows."""

    def __init__(self, known, stored, pages, details):
        self.K, self.S = set(known), dict(stored)
        self.P = {r.fetch_id: r for r in pages}
        self.D = {r.fetch_id: r for r in details}

    def page_ids(self, rnd=None):
        out = []
        for f, r in self.P.items():
            if rnd is not None and r.round_id != rnd:
                continue
            ok, o = _loads(r.body)
            if r.status != 200 or not ok or not isinstance(o, dict):
                continue
            ads = o.get("ads")
            for i, a in enumerate(ads if isinstance(ads, list) else []):
                v = a.get("list_id") if isinstance(a, dict) else None
                if isinstance(v, bool) or v is None:
                    continue
                if isinstance(v, (int, str)):
                    out.append((f, r.round_id, r.page, i, str(v)))
        return out

    def outcome(self, r):
        if r.status == 200 and _loads(r.body)[0]:
            return "ok"
        return "gone" if r.status == 404 else "retry"

    def initial(self):
        return {i: dict(known=i in self.K, stored=i in self.S, payload=self.S.get(i),
                        stored_round=0 if i in self.S else None, last_outcome=None)
                for i in self.K | set(self.S)}

    def step(self, state, rnd):
        shown = {x[4] for x in self.page_ids(rnd)}
        latest = {}
        for r in self.D.values():
            if r.round_id == rnd:
                cur = latest.get(r.list_id)
                if cur is None or (r.fetched_at, r.fetch_id) > (cur.fetched_at, cur.fetch_id):
                    latest[r.list_id] = r
        new, outs = {}, {}
        for i in set(state) | shown:
            s = state.get(i, dict(known=False, stored=False, payload=None,
                                  stored_round=None, last_outcome=None))
            known = s["known"] or i in shown
            if s["stored"]:
                o = "stored_before"
            elif known:
                o = self.outcome(latest[i]) if i in latest else "not_fetched"
            else:
                o = None
            ok = o == "ok"
            new[i] = dict(known=known and o != "gone", stored=s["stored"] or ok,
                          payload=s["payload"] if s["stored"] else (latest[i].body if ok else None),
                          stored_round=s["stored_round"] if s["stored"] else (rnd if ok else None),
                          last_outcome=o if known and not s["stored"] else s["last_outcome"])
            outs[i] = o
        return new, outs


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, spark, data_root):
    d = f"{data_root}/{request.param}"
    known = [r.list_id for r in spark.read.parquet(f"{d}/known_ids.parquet").collect()]
    stored = {r.list_id: r.payload for r in spark.read.parquet(f"{d}/stored_listings.parquet").collect()}
    pages = spark.read.parquet(f"{d}/page_responses.parquet").collect()
    details = spark.read.parquet(f"{d}/detail_responses.parquet").collect()
    return d, Replay(known, stored, pages, details)


def test_listing_ids(spark, tables):
    d, rp = tables
    got = sorted(tuple(r) for r in jobs.extract_listing_ids(spark, d).collect())
    assert got == sorted(rp.page_ids())


def test_round_one(spark, tables):
    d, rp = tables
    s1, o1 = rp.step(rp.initial(), 1)
    got = {r.list_id: (r.outcome, r.known_after, r.stored_after, r.payload)
           for r in jobs.crawl_round(spark, d).collect()}
    assert got == {i: (o1[i], v["known"], v["stored"], v["payload"]) for i, v in s1.items()}
    assert {r.list_id for r in jobs.drop_gone_ids(spark, d).collect()} == \
        {i for i, v in s1.items() if v["known"]}
    frontier = {i for i in rp.K | {x[4] for x in rp.page_ids(1)} if i not in rp.S}
    assert {r.list_id for r in jobs.crawl_frontier(spark, d).collect()} == frontier
    p = jobs.crawl_progress(spark, d).first()
    assert (p.known, p.stored, p.pending) == (len(rp.K | {x[4] for x in rp.page_ids(1)}),
                                              len(rp.S), len(frontier))
    merged = {r.list_id: (r.payload, r.origin) for r in jobs.merge_raw_listings(spark, d).collect()}
    expected = {i: (p, "stored") for i, p in rp.S.items()}
    expected.update({i: (s1[i]["payload"], "fetched") for i, o in o1.items() if o == "ok"})
    assert merged == expected


def test_history_replay(spark, tables):
    d, rp = tables
    state = rp.initial()
    for rnd in (1, 2, 3):
        state, _ = rp.step(state, rnd)
    got = {r.list_id: (r.known_after, r.stored_after, r.stored_round, r.last_outcome, r.payload)
           for r in jobs.crawl_history_replay(spark, d).collect()}
    assert got == {i: (v["known"], v["stored"], v["stored_round"], v["last_outcome"], v["payload"])
                   for i, v in state.items()}


def test_discovery_and_accumulation(spark, tables):
    d, rp = tables
    seen, total, expected = set(rp.K), len(rp.K), []
    visited = sorted({r.page for r in rp.P.values() if r.round_id == 1 and r.status == 200
                      and isinstance(_loads(r.body)[1], dict)})
    by_page = {}
    for x in rp.page_ids(1):
        by_page.setdefault(x[2], set()).add(x[4])
    for p in visited:
        new = by_page.get(p, set()) - seen
        seen |= new
        total += len(new)
        expected.append((p, len(new), total))
    assert sorted(tuple(r) for r in jobs.discovery_by_page(spark, d).collect()) == expected
    first = {}
    for x in rp.page_ids():
        first[x[4]] = min(first.get(x[4], 99), x[1])
    first.update({i: 0 for i in rp.K})
    assert {r.list_id: r.first_round for r in jobs.accumulate_ids(spark, d).collect()} == first


def test_state_and_classification(spark, tables):
    d, rp = tables
    got = {r.list_id: tuple(r)[1:] for r in jobs.load_crawl_state(spark, d).collect()}
    expected = {}
    for i in rp.K | set(rp.S):
        ok = isinstance(_loads(rp.S[i])[1], dict) if i in rp.S else None
        expected[i] = (i in rp.K, i in rp.S, rp.S.get(i), ok)
    assert got == expected
    assert {r.fetch_id: r.outcome for r in jobs.classify_responses(spark, d).collect()} == \
        {f: rp.outcome(r) for f, r in rp.D.items()}


def _page(fetch_id, page, ids, status=200):
    # Made-up list-page responses for the test.
    ads = [{"list_id": i} if i is not None else {"subject": "no id"} for i in ids]
    return (fetch_id, 1, page, "u", status, json.dumps({"ads": ads}) if status == 200 else None,
            None, "2026-03-01 00:00:00")


def test_one_round_scenario(spark, scratch):
    known = spark.createDataFrame([("1",), ("2",)], "list_id string")
    stored = spark.createDataFrame([("1", '{"ad": {}}')], "list_id string, payload string")
    schema = ("fetch_id bigint, round_id int, page int, url string, status int, body string, "
              "error string, fetched_at string")
    pages = spark.createDataFrame([_page(1, 0, [2, 3, None]), _page(2, 1, [], status=500),
                                   _page(3, 2, [3, 4, 5])], schema) \
        .withColumn("fetched_at", F.to_timestamp("fetched_at"))
    rows = [(10, 1, "2", "u", 200, '{"ad": {"list_id": 2}}', None, "2026-03-01 00:00:01"),
            (11, 1, "5", "u", 200, '{"ad": {"list_id": 5}}', None, "2026-03-01 00:00:02"),
            (12, 1, "3", "u", 404, None, None, "2026-03-01 00:00:03"),
            (13, 1, "4", "u", 500, None, None, "2026-03-01 00:00:04")]
    details = spark.createDataFrame(rows, schema.replace("page int", "list_id string")) \
        .withColumn("fetched_at", F.to_timestamp("fetched_at"))
    disc = sorted(tuple(r) for r in crawl.discovery_by_page(known, pages, 1).collect())
    assert disc == [(0, 1, 3), (2, 2, 5)]
    assert {r.list_id for r in crawl.crawl_frontier(known, stored, pages).collect()} == {"2", "3", "4", "5"}
    state = {r.list_id: r for r in crawl.crawl_round(known, stored, pages, details).collect()}
    assert {i for i, r in state.items() if r.stored_after} == {"1", "2", "5"}
    assert {i for i, r in state.items() if r.known_after} == {"1", "2", "4", "5"}
    assert {i for i, r in state.items() if r.outcome == "retry"} == {"4"}
    store = plans.commit_crawl_round(spark, f"{scratch}/crawl", known, stored, pages, details)
    assert {r.list_id for r in store.known_ids().collect()} == {"1", "2", "4", "5"}
    assert sorted(tuple(r) for r in store.report("discovery").collect()) == [(0, 1, 3), (2, 2, 5)]
    assert tuple(store.report("progress").first()) == (5, 1, 4)
    assert {r.list_id for r in store.payloads().collect()} == {"1", "2", "5"}
    again = plans.commit_crawl_round(spark, f"{scratch}/crawl", known, stored, pages, details)
    assert sorted(r.list_id for r in again.payloads().collect()) == ["1", "2", "5"]


def test_stopped_round_resumes_with_the_missing_waves(spark, medium, scratch, monkeypatch):
    inputs = [spark.read.parquet(f"{medium}/{name}.parquet")
              for name in ("known_ids", "stored_listings", "page_responses", "detail_responses")]
    look_up, calls = crawl.latest_details, []

    def stops_once(details, round_id):
        calls.append(round_id)
        if len(calls) == 3:
            raise ConnectionError("stopped")
        return look_up(details, round_id)

    monkeypatch.setattr(crawl, "latest_details", stops_once)
    with pytest.raises(ConnectionError):
        plans.commit_crawl_round(spark, f"{scratch}/stopped", *inputs)
    store = plans.commit_crawl_round(spark, f"{scratch}/stopped", *inputs)
    assert len(calls) == plans.WAVES + 1
    monkeypatch.undo()
    whole = crawl.crawl_round(*inputs)
    got = store.state_with_payloads().select(
        "list_id", "outcome", F.col("known").alias("known_after"), F.col("stored").alias("stored_after"), "payload")
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, whole.collect()))

    # The next round adds only the payloads it fetched.
    before = set(store.last_commit()["properties"]["payload_parts"])
    plans.run_round(store, *inputs, 2)
    added = [p for p in store.last_commit()["properties"]["payload_parts"] if p not in before]
    assert "payload" not in store.state().columns
    assert (store.read_parts(added).where("payload is not null").count()
            == store.state().where("stored_round = 2").count() > 0)


def test_page_requests(spark):
    rows = crawl.page_requests(spark, "http://h/list?o={offset}&limit={limit}&p={page}", 1, 4).collect()
    assert [(r.page, r.url) for r in rows] == [(1, "http://h/list?o=20&limit=20&p=1"),
                                               (2, "http://h/list?o=40&limit=20&p=2"),
                                               (3, "http://h/list?o=60&limit=20&p=3")]
    ids = spark.createDataFrame([("7",)], "list_id string")
    assert crawl.detail_requests(ids, "http://h/ad/{list_id}").first().url == "http://h/ad/7"


def test_listing_price_history(spark, medium):
    rows = spark.read.parquet(f"{medium}/detail_responses.parquet").collect()
    latest = {}
    for r in rows:
        if r.status != 200 or not _loads(r.body)[0]:
            continue
        key = (r.list_id, r.round_id)
        if key not in latest or (r.fetched_at, r.fetch_id) > (latest[key].fetched_at, latest[key].fetch_id):
            latest[key] = r
    expected = {}
    for (lid, rnd), r in latest.items():
        ok, o = _loads(r.body)
        if not ok:
            continue
        price = o.get("ad", {}).get("price") if isinstance(o, dict) and isinstance(o.get("ad"), dict) else None
        expected[(lid, rnd)] = float(price) if isinstance(price, (int, float)) and not isinstance(price, bool) else None
    got = {(r.list_id, r.round_id): r for r in jobs.listing_price_history(spark, medium).collect()}
    assert {k: v.price for k, v in got.items()} == expected
    for (lid, rnd), r in got.items():
        earlier = [k for k in expected if k[0] == lid and k[1] < rnd]
        prev = expected[max(earlier, key=lambda k: k[1])] if earlier else None
        assert r.previous_price == prev
