import json
import math

from landlake.jobs import listings as jobs
from landlake.operators.listings import filter_listings

# The expected attributes come from a scanner that starts at each unit word
# and walks back over blanks to the number before it.

CASES = [
    ("Giá 2.5 tỷ, DT 70 m2, Quận 9", (2_500_000_000, 70, "quận 9")),
    ("3 TỶ 250 triệu; 70m2", (3_000_000_000, 70, None)),
    ("70.5m2 quận9", (None, 5, "quận9")),
    ("giá cũ 3.1 tỷ, nay còn 2.8 tỷ", (3_100_000_000, None, None)),
    ("850 triệu, 70 m², quận Bình Thạnh", (None, None, None)),
]


def _number_before(text, end):
    while end and text[end - 1].isspace():
        end -= 1
    start = end
    while start and text[start - 1].isdecimal():
        start -= 1
    return start, end


def _positions(text, word):
    at = text.find(word)
    while at >= 0:
        yield at
        at = text.find(word, at + 1)


def _expected(text):
    low, price, area, district = text.lower(), None, None, None
    for at in _positions(low, "tỷ"):
        start, end = _number_before(low, at)
        if start < end:
            if start and low[start - 1] == ".":
                start = min(start, _number_before(low, start - 1)[0]) if low[start - 2:start - 1].isdecimal() else start
            price = round(float(low[start:end]) * 1e9)
            break
    for at in _positions(low, "m2"):
        start, end = _number_before(low, at)
        if start < end:
            area = int(low[start:end]) if int(low[start:end]) < 2 ** 63 else None
            break
    for at in _positions(low, "quận"):
        number = end = at + len("quận")
        while low[number:number + 1].isspace():
            number += 1
        end = number
        while low[end:end + 1].isdecimal():
            end += 1
        if end > number:
            district = low[at:end]
            break
    return price, area, district


def test_scanner_on_known_texts():
    for text, attributes in CASES:
        assert _expected(text) == attributes


def test_listing_documents_match_python(spark, medium):
    files = {r.path: bytes(r.content) for r in spark.read.parquet(f"{medium}/text_files.parquet").collect()}
    rows = jobs.listing_documents(spark, medium).collect()
    assert len(rows) == sum(1 for p in files if "." in p.rsplit("/", 1)[-1])
    for r in rows:
        text = files["/srv/listings/docs/" + r.file_path].decode("utf-8", "ignore")
        text = text.replace("\r\n", "\n").replace("\r", "\n")
        assert r.text == text
        assert (r.price, r.area, r.location) == _expected(text), r.file_path


def _brute_force(questions, docs):
    out = {}
    for q in questions:
        n = 0
        for d in docs:
            ok = True
            if q["location"] not in (None, ""):
                ok = ok and d["location"] == q["location"]
            if q["max_price"] is not None and q["max_price"] != 0:
                ok = ok and d["price"] is not None and not math.isnan(q["max_price"]) \
                    and d["price"] <= q["max_price"]
            n += ok
        out[q["query_id"]] = n
    return out


def test_filter_listings_on_tables(spark, medium):
    docs = [r.asDict() for r in jobs.listing_documents(spark, medium).collect()]
    questions = [r.asDict() for r in spark.read.parquet(f"{medium}/questions.parquet").collect()]
    got = {r.query_id: r.n_passing for r in jobs.filter_listings(spark, medium).collect()}
    assert got == _brute_force(questions, docs)


def test_filter_edge_cases(spark):
    docs = [("quận 9", 2e9), ("quận 9", 3e9), ("quận 9", None), ("quận 2", 1e9),
            (None, 5e9), ("quận 9", 3e9)]
    qs = [(1, "quận 9", 3e9), (2, "Quận 9", None), (3, "quận 9 ", 9e9), (4, "", 0.0),
          (5, None, float("nan")), (6, None, -1.0), (7, None, 1e9), (8, "quận 99", None),
          (9, "quận 9", None), (10, None, 2.5e9), (11, "quận 2", 1e9)]
    ddf = spark.createDataFrame(docs, "location string, price double")
    qdf = spark.createDataFrame(qs, "query_id bigint, location string, max_price double")
    got = {r.query_id: r.n_passing for r in filter_listings(qdf, ddf, price_buckets=3).collect()}
    expected = _brute_force([dict(query_id=a, location=b, max_price=c) for a, b, c in qs],
                            [dict(location=a, price=b) for a, b in docs])
    assert got == expected


def test_crawled_listing_documents(spark, medium):
    stored = spark.read.parquet(f"{medium}/stored_listings.parquet").collect()
    expected = {}
    for r in stored:
        try:
            o = json.loads(r.payload)
        except ValueError:
            continue
        if not isinstance(o, dict) or not isinstance(o.get("ad"), dict):
            continue
        parts = [v for v in (o["ad"].get("subject"), o["ad"].get("body")) if isinstance(v, str)]
        if parts:
            expected[r.list_id] = "\n\n".join(parts)
    got = {r.list_id: r for r in jobs.crawled_listing_documents(spark, medium).collect()}
    assert {k: v.text for k, v in got.items()} == expected
    for r in got.values():
        assert (r.price, r.area, r.location) == _expected(r.text)


def test_price_by_district(spark, medium):
    docs = [r for r in jobs.listing_documents(spark, medium).collect()
            if r.location is not None and r.price is not None]
    got = {r.location: r for r in jobs.price_by_district(spark, medium).collect()}
    by_loc = {}
    for r in docs:
        by_loc.setdefault(r.location, []).append(r.price)
    assert set(got) == set(by_loc)
    for loc, prices in by_loc.items():
        row = got[loc]
        assert (row.listings, row.min_price, row.max_price) == (len(prices), min(prices), max(prices))
        assert row.min_price <= row.p25 <= row.median <= row.p75 <= row.max_price
