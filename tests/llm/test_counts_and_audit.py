"""Token counts and the filter audit against plain Python on small rows, made up for the tests."""

import itertools
import os
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from landlake.llm import filter_audit, token_counts

TEXTS = [None, "", " \n\t ", "one", "two words", "two words", "a  b   c \n d <|endoftext|> e ", " déjà vu — ça va?\r\n",
         "x\x00y z\x1cq r  s", "日本 語 ǅ ½ ²x 12a don't I'll", "the same line\nthe same line\n" * 300,
         "longer " * 20_000, "▁ x▁ <s> <0x0A>", "one"]


def _library_count(path, text):
    if path.endswith(".model"):
        return len(SentencePieceProcessor(model_file=path).encode(text))
    return len(Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids)


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json", "piece_bpe_32k.model"])
@pytest.mark.parametrize("broadcast", [0, 1000])
def test_counts_equal_the_library(spark, scratch, monkeypatch, name, broadcast):
    monkeypatch.setattr(token_counts, "BROADCAST_DIGESTS", broadcast)
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    df = spark.createDataFrame([(i, t, "own value") for i, t in enumerate(TEXTS)],
                               "doc_id long, text string, n_tokens string")
    for r in token_counts.count_tokens(df, path, scratch).collect():
        text = TEXTS[r.row.doc_id] or ""
        assert (r.n_bytes, r.n_tokens) == (len(text.encode()), _library_count(path, text)), text
        assert r.row.n_tokens == "own value"


def test_only_new_texts_are_encoded(spark, scratch, monkeypatch):
    encoded, encode = [], token_counts._encoded
    monkeypatch.setattr(token_counts, "_encoded",
                        lambda texts, d: (encoded.extend(r.text for r in texts.collect()), encode(texts, d))[1])
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")

    def count(rows, path=path):
        encoded.clear()
        df = spark.createDataFrame(rows, "doc_id long, text string")
        found = Counter((r.row.doc_id, r.n_tokens) for r in token_counts.count_tokens(df, path, scratch).collect())
        return found, sorted(encoded)

    assert count([(1, "a b"), (2, "a b"), (2, None), (None, "a b")]) == (
        Counter([(1, 2), (2, 2), (2, 0), (None, 2)]), ["", "a b"])
    assert count([(1, "a b"), (3, "a b c"), (4, "")]) == (Counter([(1, 2), (3, 3), (4, 0)]), ["a b c"])
    assert count([(1, "a b c")]) == (Counter([(1, 3)]), [])
    assert count([]) == (Counter(), [])
    assert count([(1, "a b")], os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))[1] == ["a b"]


def _audit(rows, labels):
    """Every order applied document by document."""
    failed = []
    for doc_id, text, source in rows:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        failed.append({f for f, fails in zip("ABCDE", [
            len(words) < 200, 100 * len(set(words)) < 50 * len(words),
            100 * len(re.findall("[A-Z]", text)) > 2 * len(text), re.search(r"[#$%&*|]", text),
            any(i is not None and doc_id is not None and i < doc_id and (t or "") == text for i, t, _ in rows)]) if fails})
    out, total = {}, Counter()
    for part in {source or "" for *_, source in rows}:
        docs = [(f, labels.get(i, (0, 0))) for f, (i, _, source) in zip(failed, rows) if (source or "") == part]
        for order in map("".join, itertools.permutations("ABCDE")):
            left = docs
            for step, letter in enumerate(order, 1):
                gone = [d for d in left if letter in d[0]]
                before, left = left, [d for d in left if letter not in d[0]]
                out[part, order, step] = (
                    len(left), len(gone), sum(letter in f for f, _ in docs) - len(gone), sum(f == {letter} for f, _ in docs),
                    sum(q for _, (q, _) in gone), sum(t for _, (_, t) in gone))
                total[part, letter] += len(gone)
    return {k: (*v, total[k[0], k[1][k[2] - 1]]) for k, v in out.items()}


def test_audit_of_all_orders(spark):
    long = " ".join(f"w{i}" for i in range(250))
    rows = [(1, long, "a"), (2, long, "b"), (3, long, "a"), (3, long, "a"), (None, long, "a"), (4, "x y", None),
            (5, "X # " * 300, "a"), (6, long.upper(), "b"), (7, None, ""), (8, "", "b"), (9, long + " é|", "a"),
            (10, "same " * 400, "b"), (11, "same " * 400, "c"), (0, "A" + "b" * 49, "c"), (12, "A" + "b" * 48, "c")]
    marks = {1: (1, 0), 3: (1, 1), 5: (0, 1), 6: (1, 0), 11: (1, 1), 99: (1, 1)}
    df = spark.createDataFrame(rows, "doc_id long, text string, source string").withColumn("part", F.lit(5))
    labels = spark.createDataFrame([(i, q, t) for i, (q, t) in marks.items()] + [(1, 0, None)],
                                   "doc_id long, quality int, toxic int")
    got = {tuple(r[:3]): tuple(r[3:]) for r in filter_audit.audit_filters(df, labels).collect()}
    assert got == _audit(rows, marks)
    assert filter_audit.audit_filters(df.limit(0), labels).count() == 0
