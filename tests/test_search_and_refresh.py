"""Hybrid search and index refresh against plain Python."""

import datetime as dt
import math
from collections import Counter, defaultdict

import numpy as np
import pytest

from landlake.jobs import lake, retrieval
from landlake.operators.chunking import split_text
from landlake.operators.embedding import hashing_encoder

FOLDERS = pytest.mark.parametrize("folder", ["sf0.01", "odd"])


def _ranks(scores, depth):
    return {chunk: rank for rank, (_, chunk) in enumerate(sorted((-s, c) for c, s in scores.items())[:depth], 1)}


def _hybrid(questions, chunks):
    encode = hashing_encoder(256).load()
    keys = [(c.file_path, c.chunk_id) for c in chunks]
    terms = [Counter(c.text.lower().split()) for c in chunks]
    vectors = encode([c.text for c in chunks]).astype(float)
    vectors /= np.maximum(np.linalg.norm(vectors, axis=1), 1e-300)[:, None]
    holders = defaultdict(list)
    for i, counts in enumerate(terms):
        for term in counts:
            holders[term].append(i)
    mean = sum(c.total() for c in terms) / len(chunks)
    out = {}
    for q in questions:
        k = 5 if q.k is None else q.k
        if k <= 0:
            continue
        by_words = defaultdict(float)
        for term in sorted(set(q.question.lower().split())):
            n = len(holders[term])
            for i in holders[term]:
                f = terms[i][term]
                by_words[keys[i]] += (math.log(1 + (len(chunks) - n + 0.5) / (n + 0.5)) * 2.2 * f
                                      / (f + 0.3 + 0.9 * terms[i].total() / mean))
        vector = encode([q.question])[0].astype(float)
        similar = dict(zip(keys, np.round(vectors @ (vector / max(np.linalg.norm(vector), 1e-300)), 6)))
        lists = [_ranks({c: round(s, 6) for c, s in by_words.items()}, max(50, k)), _ranks(similar, max(50, k))]
        fused = {c: round(sum(1 / (60 + ranks[c]) for ranks in lists if c in ranks), 12) for c in lists[0] | lists[1]}
        for chunk, rank in _ranks(fused, k).items():
            out[q.query_id, rank] = (*chunk, fused[chunk])
    return out


@FOLDERS
def test_hybrid_search_of_all_questions(spark, data_root, folder):
    d = f"{data_root}/{folder}"
    got = {(r.query_id, r.rank): (r.file_path, r.chunk_id, r.score) for r in retrieval.hybrid_search(spark, d).collect()}
    expected = _hybrid(spark.read.parquet(f"{d}/questions.parquet").collect(), retrieval.chunk_documents(spark, d).collect())
    assert got.keys() == expected.keys()
    assert all(got[k][:2] == expected[k][:2] and abs(got[k][2] - expected[k][2]) < 2e-12 for k in got)


@FOLDERS
def test_refreshed_index_equals_a_new_one(spark, data_root, folder):
    d = f"{data_root}/{folder}"
    got = {(r.file_path, r.chunk_id): r for r in lake.refresh_index(spark, d).collect()}
    expected = {(r.file_path, r.chunk_id): r for r in lake.index_lake_documents(spark, d).collect()}
    newest = {}
    for r in lake.valid_messages(spark, d).collect():
        if r.kafka_timestamp < dt.datetime(2026, 4, 15) and r.file_path is not None:
            at = (r.kafka_timestamp, r.partition, r.offset)
            newest[r.file_path] = max(newest.get(r.file_path, (at, r.content)), (at, r.content))
    old = {part for _, text in newest.values() for part in split_text(text)}
    assert got.keys() == expected.keys() and {r.reused for r in got.values()} == {True, False}
    for key, r in got.items():
        assert tuple(r)[:8] == tuple(expected[key])
        assert r.reused == (r.text in old)
