"""Text operators against plain Python on small rows.

All texts, benchmark items and special tokens here are made up for the tests.
"""

import collections
import os
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from landlake.llm import (byte_bpe, decontamination, language_model, lexicon, near_duplicates, quality_model,
                          quality_rules, shingles, token_store)

WORDS = [f"w{i}" for i in range(400)]
LONG = " ".join(WORDS)
TEXTS = [
    None, "", " \n\t ", "one", "two words", LONG, LONG, LONG.replace("w200 ", "other "), LONG.upper(),
    " ".join(WORDS[:200] + ["x"] * 200), "a  b   c \n d <|endoftext|> e ", "déjà vu — ça va? 123 don't",
    "the same line\nthe same line\nthe same line\n", "$$$ *** " * 40, " ".join(reversed(WORDS)),
]


@pytest.fixture(scope="module")
def documents(spark):
    rows = [(i, t, "own value", 1.5) for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, score string, n_words double")


def _words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def test_quality_measures(documents):
    for r in quality_rules.judge_quality(documents).collect():
        text = TEXTS[r.row.doc_id] or ""
        words, windows = _words(text), collections.defaultdict(list)
        for k in range(len(words) - 2):
            windows[tuple(words[k:k + 3])].append(k)
        lines = [line for line in text.split("\n") if _words(line)]
        repeated = len({k + j for at in windows.values() if len(at) > 1 for k in at for j in range(3)})
        assert (r.n_words, r.word_chars, r.n_dup_lines, r.n_repeat_words) == (
            len(words), sum(map(len, words)), len(lines) - len(set(lines)), repeated), text
        assert r.kept <= (not r.base_failed)


def test_repeated_words_beyond_packed_positions(spark, monkeypatch):
    texts = [" ".join(WORDS[:300] + ["again"] + WORDS[290:300]), " ".join(["a b c d"] * 90), LONG]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    whole = {r.row.doc_id: r.n_repeat_words for r in quality_rules.judge_quality(df).collect()}
    monkeypatch.setattr(quality_rules, "POSITION_BITS", 8)
    assert {r.row.doc_id: r.n_repeat_words for r in quality_rules.judge_quality(df).collect()} == whole
    assert whole == {0: 20, 1: 360, 2: 0}


def test_quality_filter_keeps_rows_unchanged(documents):
    kept = quality_rules.keep_good_documents(documents)
    assert kept.columns == documents.columns
    assert {r.doc_id for r in kept.collect()} == {5, 6, 7, 8, 9, 14}
    assert quality_rules.keep_good_documents(documents.limit(0)).count() == 0


def _components(texts):
    sets = {}
    for i, text in enumerate(texts):
        words = (text or "").encode().lower().split()
        sets[i] = frozenset(tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))) if words else frozenset()
    part, links = {i: i for i in sets}, {i: set() for i in sets}
    for _ in sets:
        for i in sets:
            for j in sets:
                common = len(sets[i] & sets[j])
                if common and 100 * common >= 80 * len(sets[i] | sets[j]):
                    part[i] = part[j] = min(part[i], part[j])
                    links[i].add(j)
    return {i: (len(sets[i]), part[i], len(links[i] - {i})) for i in sets}


def test_shingles_of_texts_hashed_in_pieces(monkeypatch):
    texts = [(text or "").encode() for text in TEXTS] + [b"x" * 500 + b" end", b"A b", b"a\x0bB ", b"a b c d e a b c d e a"]
    whole = [found.tolist() for found in shingles.shingle_sets(texts)]
    monkeypatch.setattr(shingles, "HASHED_BYTES", 100)
    assert [found.tolist() for found in shingles.shingle_sets(texts)] == whole
    windows = [{tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
               for words in (text.lower().split() for text in texts)]
    assert [len(found) for found in whole] == [len(found) for found in windows]
    assert len({s for found in whole for s in found}) == len(set().union(*windows))


def test_near_duplicates_match_all_pairs(spark, documents):
    got = {r.doc_id: (r.n_shingles, r.component_id, r.n_links) for r in near_duplicates.near_duplicates(documents).collect()}
    assert got == _components(TEXTS)
    assert near_duplicates.near_duplicates(documents.limit(0)).count() == 0


def test_near_copies_of_growing_distance(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK_CLASSES", 7)
    random, texts = np.random.default_rng(3), []
    for _ in range(60):
        words = list(WORDS[:120])
        for at in random.choice(120, random.integers(0, 7), replace=False):
            words[at] = f"new{random.integers(1_000_000)}"
        texts.append(" ".join(words))
    long = [f"long{i}" for i in range(1200)]
    texts += [" ".join(long[:end]) for end in (1024, 1028, 1029, 1100, 1200, 900, 820)]
    texts.append(" ".join(long[:600] + WORDS))
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: (r.n_shingles, r.component_id, r.n_links) for r in near_duplicates.near_duplicates(df).collect()}
    assert got == _components(texts)
    assert near_duplicates.keep_one_of_each(df).count() == len({c for _, c, _ in got.values()})


def test_one_row_stays_of_rows_without_or_with_repeated_ids(spark):
    near, other = LONG.replace("w200 ", "other "), " ".join(reversed(WORDS))
    rows = [(None, "alone without an id"), (None, None), (3, near), (3, other), (1, LONG), (5, "copy"), (5, "copy"),
            (None, LONG), (None, "")]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    kept = [tuple(r) for r in near_duplicates.keep_one_of_each(df).collect()]
    assert collections.Counter(kept) == collections.Counter(
        [(None, "alone without an id"), (None, None), (3, other), (1, LONG), (5, "copy"), (None, "")])
    found = collections.Counter(map(tuple, near_duplicates.near_duplicates(df).select(
        "doc_id", "component_id", "n_links").collect()))
    assert found == collections.Counter([(None, None, 0)] * 3 + [(3, 1, 2), (3, 1, 0), (1, 1, 2), (None, 1, 2)]
                                        + [(5, 5, 1)] * 2)


def test_benchmark_passages_are_found_and_cut(spark, documents):
    passage = " ".join(WORDS[20:40])
    items = spark.createDataFrame([("a", passage), ("b", "Two, WORDS!"), ("b", "nowhere to be found"), (None, "one"),
                                   ("c", None), ("d", "")], "item_id string, text string")
    found = {r.row.doc_id: r for r in decontamination.find_benchmark_text(documents, items).collect()}
    assert (found[5].n_hit, found[5].item_ids) == (20, ["a"])
    assert (found[4].n_hit, found[4].item_ids, found[4].clean_text) == (2, ["b"], "")
    assert found[0].n_words == 0 and found[3].n_hit == 0
    clean = decontamination.remove_benchmark_text(documents, items)
    assert clean.columns == documents.columns
    assert clean.where("doc_id = 5").first().text == " ".join(WORDS[:20]) + "  " + " ".join(WORDS[40:])
    assert not decontamination.find_benchmark_text(clean, items).where("n_hit > 0").count()


def test_byte_bpe_equals_the_library(documents):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    for r in byte_bpe.encode_documents(documents, path).collect():
        ids = library.encode(TEXTS[r.row.doc_id] or "", add_special_tokens=False).ids
        assert np.frombuffer(r.ids, "<u4").tolist() == ids
        assert r.decoded == library.decode(ids, skip_special_tokens=False)


def test_lexicon_finds_its_words_and_no_others(tmp_path):
    words = {w.encode(): np.array([i, i + 1]) for i, w in enumerate(["", "car", "cars", "star", "stars", "é"])}
    lexicon.save(lexicon.build(words), tmp_path / "words")
    saved = lexicon.Lexicon(tmp_path / "words")
    asked = [*words, b"ca", b"carss", b"x"]
    ranks = saved.ranks(asked)
    assert [r >= 0 for r in ranks] == [w in words for w in asked]
    assert all((saved.ids_of(r) == words[w]).all() for w, r in zip(asked, ranks) if r >= 0)


def test_packed_ids_give_any_token():
    ids = np.random.default_rng(1).choice([0, 5, 255, 256, 70_000, 2 ** 31], 5000)
    packed = token_store.PackedIds(token_store.pack(ids))
    assert all(packed.token(i) == ids[i] for i in range(0, 5000, 7))
    for start, end in ((0, 5000), (0, 0), (513, 514), (7, 4099), (5000, 5000)):
        assert (packed.slice(start, end) == ids[start:end]).all()


def test_token_store_round_trip(spark, documents, scratch):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    library, folder = Tokenizer.from_file(path), f"{scratch}/tokens"
    token_store.write_tokens(documents, path, 1, folder)
    starts = {r.segment: r.first for r in token_store.segment_starts(spark, folder).collect()}
    at = 0
    for r in token_store.read_tokens(spark, folder).orderBy("doc_id").collect():
        ids = library.encode(TEXTS[r.doc_id] or "", add_special_tokens=False).ids + [1]
        assert np.frombuffer(r.ids, "<u4").tolist() == ids
        assert starts[r.segment] + r.start == at
        at += len(ids)


def test_quality_model_on_held_out_documents(spark, medium):
    documents = spark.read.parquet(f"{medium}/documents.parquet")
    labels = spark.read.parquet(f"{medium}/labels.parquet").select("doc_id", F.col("quality").alias("label"))
    fold = F.crc32(F.col("doc_id").cast("string")) % 5
    rows = quality_model.document_statistics(documents).join(labels, "doc_id").withColumn("calibrate", fold == 4)
    model = quality_model.train(rows.where(fold != 0))
    scored = quality_model.score_statistics(rows.where(fold == 0), model).join(labels, "doc_id").collect()
    right = [(r.score >= quality_model.KEEP_SCORE) == bool(r.label) for r in scored]
    assert sum(right) / len(right) >= 0.9
    assert all(0 <= r.score <= 1 for r in scored)
    assert quality_model.train(rows.where("false").union(rows.withColumn("calibrate", F.lit(True)))).weights.any() == 0
    none = quality_model.train(rows.limit(0))
    assert quality_model.score_statistics(rows, none).agg(F.min("score"), F.max("score")).first() == (0.5, 0.5)


def test_language_model_beats_word_counts(spark, medium):
    documents = spark.read.parquet(f"{medium}/documents.parquet").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 10 == 0
    scored = language_model.score_texts(documents, documents.where(~held_out)).collect()
    texts = {r.doc_id: (r.text or "").encode().lower().split() + [None] for r in documents.collect()}
    counts = collections.Counter(w for i, t in texts.items() if zlib.crc32(str(i).encode()) % 10 for w in t)
    total = sum(counts.values())
    held = [r for r in scored if zlib.crc32(str(r.row.doc_id).encode()) % 10 == 0]
    assert sum(r.score for r in held) > sum(r.base_score for r in held)
    for r in scored:
        tokens = texts[r.row.doc_id]
        expected = sum(np.log10((counts[w] + 0.1) / (total + 0.1 * (len(counts) + 1))) for w in tokens)
        assert (r.n_tokens, r.n_known) == (len(tokens), sum(counts[w] > 0 for w in tokens))
        assert abs(r.base_score - expected) < 1e-6 * abs(expected)


def test_likelihood_does_not_depend_on_other_texts(spark, documents):
    texts = ["one", "", "two words", LONG, "", "two words", "one", LONG, "w1 w2 w3", "two words"]
    together = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1)
    got = {r.row.doc_id: r.score for r in language_model.score_texts(together, documents).collect()}
    spread = {r.row.doc_id: r.score for r in language_model.score_texts(
        together.repartition(len(texts), "doc_id"), documents).collect()}
    for i, text in enumerate(texts):
        assert got[i] == pytest.approx(got[texts.index(text)], rel=1e-6)
        assert got[i] == pytest.approx(spread[i], rel=1e-6)


def test_without_training_texts_all_words_are_equally_likely(documents):
    for r in language_model.score_texts(documents, documents.limit(0)).collect():
        assert (r.n_known, r.train_tokens) == (0, 0)
        assert r.base_score == pytest.approx(0)


def test_context_ends_at_the_start_of_a_text():
    texts = [[5, 6, 7, 8], [9], [5, 6, 7, 8], [5, 6]]
    starts = np.cumsum([0, *map(len, texts[:-1])])
    found = language_model.BranchModel.contexts(np.concatenate(texts), starts)
    alone = [language_model.BranchModel.contexts(np.array(t), np.array([0])) for t in texts]
    assert (found == np.concatenate(alone, 1)).all()
