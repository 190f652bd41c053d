"""Token alignment against the tokenizer libraries and all pairs of tokens, on small rows made up for the tests."""

import hashlib
import os
from collections import Counter, defaultdict

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from landlake.llm import token_alignment
from landlake.llm.merges import byte_letters

TEXTS = [None, "", " ", "one", "two words", "two words", "Straße déjà—vu", "a  b   c \n d <|endoftext|> <s> <0x0A> e ",
         "a ▁ b", "日本 語 🙂🙂 x🙂y ½", "internationalisation " * 40 + "x" * 300 + " antidisestablishmentarianism" * 9,
         " ".join(f"w{i}ç=={i * i}" for i in range(150)), "\tone", "don't I'll 12345 67", "ends with blanks   "]


def _paths():
    return [os.path.join(os.environ["TOKENIZER_DIR"], n) for n in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


def _expected(texts):
    """Everything from whole texts, by comparing all tokens of a document."""
    a_file, b_file = _paths()
    library, model = Tokenizer.from_file(a_file), SentencePieceProcessor(model_file=b_file)
    library.encode_special_tokens = True
    back = {letter: b for b, letter in byte_letters().items()}
    docs, held = [], defaultdict(int)
    for text in texts:
        data = (" " + (text or "")).encode()
        a = library.encode(" " + (text or ""), add_special_tokens=False).ids if text else []
        b = model.encode(text) if text else []
        spelt_a = [bytes(back[c] for c in library.id_to_token(i)) for i in a]
        spelt_b = [bytes([int(model.id_to_piece(i)[3:5], 16)]) if model.is_byte(i)
                   else model.id_to_piece(i).replace("▁", " ").encode() for i in b]
        if b"".join(spelt_a) != data or b"".join(spelt_b) != data:
            docs.append([])
            continue
        ends_a, ends_b = np.cumsum([len(t) for t in spelt_a]), np.cumsum([len(t) for t in spelt_b])
        cuts = sorted(set(ends_a) & set(ends_b))
        groups = [([i for i, e in zip(a, ends_a) if low < e <= high], [i for i, e in zip(b, ends_b) if low < e <= high])
                  for low, high in zip([0, *cuts], cuts)]
        docs.append(groups)
        for pair in {(x, y) for ga, gb in groups for x in ga for y in gb}:
            held[pair] += 1
    best = defaultdict(int)
    for (x, _), n in held.items():
        best[x] = max(best[x], n)
    out = []
    for groups in docs:
        links = [(x, y) for ga, gb in groups for x in ga for y in gb]
        text = ";".join(",".join(map(str, ga)) + "|" + ",".join(map(str, gb)) for ga, gb in groups)
        out.append((sum(len(ga) for ga, _ in groups), sum(len(gb) for _, gb in groups), len(groups), len(links),
                    sum(held[p] == best[p[0]] for p in links), sum(held[p] for p in links),
                    hashlib.sha256(text.encode()).hexdigest() if text else "", text))
    return out


@pytest.mark.parametrize("size", [7, 40, 200_000])
def test_alignment_whatever_the_ranges(spark, monkeypatch, size):
    monkeypatch.setattr(token_alignment, "RANGE_CHARACTERS", size)
    monkeypatch.setattr(token_alignment, "JOINED_TOGETHER", 3)
    monkeypatch.setattr(token_alignment, "BROADCAST_PAIRS", 300)
    df = spark.createDataFrame([(i, t, "own") for i, t in enumerate(TEXTS)], "doc_id long, text string, groups string")
    got = token_alignment.align_tokens(df, *_paths(), keep_groups=True).collect()
    expected = _expected(TEXTS)
    assert len(got) == len(TEXTS)
    for r in got:
        assert (r.n_a, r.n_b, r.n_groups, r.n_links, r.n_best, r.count_sum, r.groups_sha256, r.groups.decode()) == (
            expected[r.row.doc_id]), TEXTS[r.row.doc_id]


def test_repeated_and_missing_rows(spark):
    df = spark.createDataFrame([(1, "one"), (1, "one"), (None, "one"), (None, None)], "doc_id long, text string")
    got = Counter((r.row.doc_id, r.n_links, r.count_sum) for r in token_alignment.align_tokens(df, *_paths()).collect())
    assert got == Counter({(1, 1, 3): 2, (None, 1, 3): 1, (None, 0, 0): 1})
    assert token_alignment.align_tokens(df.limit(0), *_paths()).count() == 0


def test_joining_fragments_is_associative():
    with open(_paths()[0], encoding="utf-8") as definition, open(_paths()[1], "rb") as model:
        aligner = token_alignment.Aligner(definition.read(), model.read())
    word = "internationalisation==" * 3
    whole = aligner.part_of_word(word, 0, None)
    parts = [aligner.part_of_word(word, at, at + 5) for at in range(0, len(word) + 1, 5)]

    def tree(parts):
        if len(parts) == 1:
            return parts[0]
        middle = len(parts) // 2 + len(parts) % 3 % 2
        return aligner.join(tree(parts[:middle]), tree(parts[middle:]))

    for joined in (tree(parts), tree([parts[0], tree(parts[1:])]), tree([tree(parts[:-1]), parts[-1]])):
        assert (joined.head, joined.tail, joined.whole.text) == (whole.head, whole.tail, whole.whole.text)


def test_words_aligned_together_are_those_aligned_apart():
    """Words made up for the test, some of which the tokens don't spell."""
    a_file, b_file = _paths()
    with open(a_file, encoding="utf-8") as definition, open(b_file, "rb") as model:
        aligner = token_alignment.Aligner(definition.read(), model.read())
    words = ["unbelievable", "", "▁", "nhà-phố,", "a\u2581b", "\ufb01ne", "x" * 300, "12,5m2", "<s>", "\n\n", "日本", "ends"]
    for together in (words, ["▁"], []):
        counts, groups, links = aligner.align_words(together)
        for k, (a, b, exact) in enumerate(aligner.encode(together)):
            apart = aligner.close(aligner.groups_of(a, b)) if exact else token_alignment.Groups()
            assert (counts[k].tolist(), groups[k], links[k]) == ([*apart.counts.tolist(), not exact], apart.text, apart.links)
        assert len(counts) == len(groups) == len(links) == len(together)
