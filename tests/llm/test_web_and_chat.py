"""URL, conversation and web-archive operators on small made-up rows."""

from landlake.llm.conversations import render_conversations
from landlake.llm.revisits import resolve_revisits
from landlake.llm.url_filter import judge_urls

RULES = {"com/": "allow", "bad.com/x/": "block", "net/es/": "block"}


def test_rules_and_parts_of_urls(spark):
    urls = ["http://A.Bad.com/x/1?q#f", "https://bad.com/y", "http://notbad.com/x/", "http://s.net/es/", "http://com",
            "ftp://h.org/es/2", "no scheme", "", None]
    df = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    got = {r.row.page_id: (r.host, r.path, r.rule, r.verdict) for r in judge_urls(df, RULES).collect()}
    assert got[0] == ("a.bad.com", "/x/1", "bad.com/x/", "block")
    assert got[1][2:] == ("com/", "allow")
    assert got[2][2:] == ("com/", "allow")
    assert got[3][2:] == ("net/es/", "block")
    assert got[4][:3] == ("com", "", None)
    assert got[6][:3] == got[7][:3] == got[8][:3] == ("", "", None)
    assert len(got) == len(urls) and all(v[3] in ("allow", "block") for v in got.values())
    assert judge_urls(df.limit(0), RULES).count() == 0


def test_a_token_of_most_urls_keeps_its_rules(spark):
    urls = [f"http://s{i}.net/es/{i}" for i in range(60)] + [f"http://s{i}.com/a{i}/" for i in range(40)]
    df = spark.createDataFrame([(i, url) for i, url in enumerate([*urls, "http://new.org/es/1"])],
                               "page_id long, url string")
    got = {r.row.page_id: (r.rule, r.verdict) for r in judge_urls(df, RULES).collect()}
    assert got[100] == (None, "block")


def test_rules_from_deeper_paths_and_queries(spark):
    """The only thing that tells these made-up URLs apart is a later part of the path, or a name in the query."""
    urls = [f"http://s{i}.net/es/{'promo' if i % 2 else 'shop'}/{i}?ref={i}" for i in range(60)]
    urls += [f"http://s{i}.com/a{i}/home/?id={i}" for i in range(40)]
    asked = ["http://new.org/zz/promo/1", "http://new.org/zz/home/1", "http://new.org/?x=1&ref", "http://new.org/promo"]
    df = spark.createDataFrame(list(enumerate(urls + asked)), "page_id long, url string")
    got = {r.row.page_id: r.verdict for r in judge_urls(df, RULES).collect()}
    assert [got[100 + i] for i in range(4)] == ["block", "allow", "block", "allow"]


def test_snapshots_and_copies_of_conversations_go(spark):
    full = ["hi", "hello", "bye", "ciao"]
    rows = [(1, t, "user", full[t]) for t in range(2)] + [(2, t, "user", full[t]) for t in range(4)]
    rows += [(3, t, "user", full[t]) for t in range(4)] + [(4, 0, "user", "hi"), (4, 1, "user", "other")]
    rows += [(4, 1, "user", "other"), (5, None, None, None), (None, 0, "user", "lost")]
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    got = {r.conv_id: (r.n_turns, r.text) for r in render_conversations(df).collect()}
    assert set(got) == {2, 4, 5}
    assert got[4] == (2, "<|user|>\nhi\n<|user|>\nother\n")
    assert got[5] == (1, "<|unknown|>\n\n")
    assert render_conversations(df.limit(0)).count() == 0


def test_revisits_take_the_latest_earlier_response(spark):
    def record(i, kind, url, at, *headers):
        return i, kind, url, at, "\r\n".join(["HTTP/1.1 200", *headers])

    rows = [
        record(1, "response", "http://www.a.org/p?b=1&a=2", "2026-01-01 00:00:00", "ETag: x", "Server: s", "Date: d1"),
        record(2, "response", "http://a.org/p?a=2&b=1&utm_source=q", "2026-01-03 00:00:00", "ETag: y"),
        record(3, "revisit", "https://A.org/p?a=2&b=1#top", "2026-01-02 10:00:00", "ETag: x", "Date: d2", "Server: t"),
        record(4, "revisit", "http://a.org/p?a=2&b=1", "2026-01-03 10:00:00", "ETag: x"),
        record(5, "revisit", "http://a.org/other", "2026-01-03 10:00:00"),
        (6, "revisit", None, None, None),
    ]
    df = spark.createDataFrame(rows, "record_id long, record_type string, url string, at string, http_headers string")
    got = {r.record_id: r for r in resolve_revisits(
        df.selectExpr("*", "cast(at as timestamp) as captured_at")).collect()}
    assert (got[3].outcome, got[3].refers_to) == ("resolved", 1)
    assert got[3].headers == {"etag": "x", "server": "s", "date": "d2"}
    assert [got[i].outcome for i in (4, 5, 6)] == ["changed", "missing", "missing"]


def test_revisits_match_only_their_own_url(spark):
    day = "2026-01-0{} 00:00:00".format
    rows = [(1, "response", "dns:a.org", day(1)), (2, "response", "urn:x:1", day(2)), (3, "response", None, day(2)),
            (4, "response", "b.org/p", None), (5, "response", "", day(2)),
            (11, "revisit", "dns:a.org", day(3)), (12, "revisit", "urn:x:2", day(3)), (13, "revisit", None, day(3)),
            (14, "revisit", "b.org/p", None), (15, "revisit", "b.org/p", day(3)), (16, "revisit", "", day(3)),
            (17, "revisit", "dns:a.org", None)]
    df = spark.createDataFrame(rows, "record_id long, record_type string, url string, at string").selectExpr(
        "*", "cast(at as timestamp) as captured_at", "'' as http_headers")
    got = {r.record_id: (r.outcome, r.refers_to) for r in resolve_revisits(df).collect()}
    assert got == {11: ("resolved", 1)} | {i: ("missing", None) for i in range(12, 18)}
