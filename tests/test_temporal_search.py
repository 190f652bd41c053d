"""Search among the versions of a question's time, against plain Python."""

import datetime as dt

import numpy as np
import pytest

from landlake.jobs import lake
from landlake.operators.chunking import split_text
from landlake.operators.embedding import hashing_encoder

T0 = dt.datetime(2026, 4, 1)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_hits_come_from_current_versions(spark, data_root, folder):
    d, encode = f"{data_root}/{folder}", hashing_encoder(256).load()
    got = {(r.query_id, r.rank): (r.file_path, r.version, r.chunk_id, r.score) for r in lake.search_as_of(spark, d).collect()}
    chunks = [(v, i, part) for v in lake.document_history(spark, d).collect() for i, part in enumerate(split_text(v.content))]
    vectors = encode([part for *_, part in chunks]).astype(float)
    vectors /= np.maximum(np.linalg.norm(vectors, axis=1), 1e-300)[:, None]
    expected = {}
    for q in spark.read.parquet(f"{d}/questions.parquet").collect():
        vector = encode([q.question])[0].astype(float)
        scores = np.round(vectors @ (vector / max(np.linalg.norm(vector), 1e-300)), 6)
        current = sorted((-s, v.file_path, v.version, i) for s, (v, i, _) in zip(scores, chunks)
                         if v.valid_from <= q.asked_at and (v.valid_to is None or q.asked_at < v.valid_to))
        for rank, (s, path, version, i) in enumerate(current[:5 if q.k is None else max(0, q.k)], 1):
            expected[q.query_id, rank] = (path, version, i, -s)
    assert expected and got == expected
