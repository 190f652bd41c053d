"""The corpus pipeline: what each stage does to a small corpus, and a run that goes on after a failure."""

import os

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline


def test_stages_keep_rows_and_columns(spark, small, scratch):
    encoded = {r.doc_id: r for r in corpus_pipeline.run(spark, small, scratch).collect()}
    tables = [spark.read.parquet(f"{small}/documents.parquet")]
    tables += [corpus_pipeline.VersionedTable(spark, f"{scratch}/{i}").read() for i in range(4)]
    texts = [{r.doc_id: r.text for r in table.collect()} for table in tables]
    assert all(table.columns == tables[0].columns for table in tables)
    for before, after in zip(texts[:3], texts[1:4]):
        assert after and after.items() <= before.items()
    assert len(texts[3]) < len(texts[0]) and texts[4].keys() == texts[3].keys() and texts[4] != texts[3]
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    assert encoded.keys() == texts[4].keys()
    for doc_id, text in texts[4].items():
        ids = np.frombuffer(encoded[doc_id].ids, "<u4").tolist()
        assert ids == library.encode(text, add_special_tokens=False).ids and len(ids) == encoded[doc_id].n_tokens


def test_a_failed_run_goes_on_with_the_failed_stage(spark, small, scratch, monkeypatch):
    calls = []

    def stage(name):
        def run(spark, docs, data_dir):
            calls.append(name)
            if name == "second" and calls.count(name) == 1:
                raise ConnectionError("stopped")
            return docs.limit(5)
        return name, run

    monkeypatch.setattr(corpus_pipeline, "STAGES", [stage("first"), stage("second"), stage("third")])
    with pytest.raises(ConnectionError):
        corpus_pipeline.run(spark, small, scratch)
    assert corpus_pipeline.run(spark, small, scratch).count() == 5
    assert calls == ["first", "second", "second", "third"]
