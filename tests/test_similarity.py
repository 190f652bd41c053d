import hashlib
import math
import tracemalloc

import numpy as np
import pandas as pd
import pytest

from landlake.jobs import retrieval as jobs
from landlake.operators.embedding import hashing_encoder


def _unusable(v):
    return v is None or any(x is None or math.isnan(x) for x in v)


def cosine(a, b):
    if _unusable(a) or _unusable(b) or len(a) != len(b):
        return 0.0
    na, nb = math.sqrt(sum(x * x for x in a)), math.sqrt(sum(x * x for x in b))
    if na == 0 or nb == 0:
        return 0.0
    return round(sum(x * y for x, y in zip(a, b)) / (na * nb), 6)


VECTORS = [(1, [1.0, 0.0]), (2, [0.9, 0.1]), (3, [0.0, 1.0]), (4, None), (5, [0.0, 0.0]),
           (6, [1.0, float("nan")]), (7, [1.0, 0.0, 0.0]), (8, [1.0, 0.0]), (9, [-1.0, 0.2])]


def _encode(text):
    v = [0] * 256
    for t in text.lower().split():
        v[int(hashlib.md5(t.encode()).hexdigest()[:8], 16) % 256] += 1
    return v


@pytest.mark.parametrize("filtered", [False, True])
def test_similarity_join_on_tables(spark, medium, filtered):
    chunks = [(c.file_path, c.chunk_id, _encode(c.text), c.location, c.price)
              for c in jobs.chunk_documents(spark, medium).collect()]
    job = jobs.filtered_similarity_join if filtered else jobs.similarity_join
    got = {(r.query_id, r.rank): (r.file_path, r.chunk_id, r.score) for r in job(spark, medium).collect()}
    expected = {}
    for q in spark.read.parquet(f"{medium}/questions.parquet").collect():
        k = 5 if q.k is None else q.k
        qv = _encode(q.question)
        cands = []
        for fp, cid, v, loc, price in chunks:
            if filtered and q.location not in (None, "") and loc != q.location:
                continue
            if filtered and q.max_price is not None and q.max_price != 0 and (
                    price is None or math.isnan(q.max_price) or not price <= q.max_price):
                continue
            cands.append((-cosine(qv, v), fp.encode(), cid, fp))
        for rank, (s, _, cid, fp) in enumerate(sorted(cands)[:max(k, 0)], 1):
            expected[(q.query_id, rank)] = (fp, cid, -s)
    assert got == expected


def test_knn_and_top_k_on_tables(spark, medium):
    vecs = {r.vec_id: r.embedding for r in spark.read.parquet(f"{medium}/embeddings.parquet").collect()}
    got = {(r.vec_id, r.rank): (r.neighbour_id, r.score) for r in jobs.knn_self_join(spark, medium).collect()}
    ids = sorted(vecs)
    for a in ids[::7]:
        ranked = sorted((-cosine(vecs[a], vecs[b]), b) for b in ids if b != a)[:5]
        assert [got[(a, r)] for r in range(1, 6)] == [(b, -s) for s, b in ranked]
    top = [tuple(r) for r in jobs.top_k_search(spark, medium).collect()]
    ranked = sorted((-cosine(vecs[0], vecs[b]), b) for b in ids)[:5]
    assert top == [(i, b, -s) for i, (s, b) in enumerate(ranked, 1)]


def test_hashing_encoder_counts_the_tokens_of_every_text():
    texts = [" ".join(f"Phố{i % j}" for j in range(1, i % 9)) for i in range(2500)] + ["", None]
    assert hashing_encoder(256).model()(texts).tolist() == [_encode(text or "") for text in texts]
