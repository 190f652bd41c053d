"""Words merged in bulk against the tokenizer library."""

import os
import random

import pytest

from landlake.llm.batches import WordTokenizer
from landlake.llm.byte_bpe import ByteBpe
from landlake.llm.token_store import WordEndBpe

# Characters made up into words: contractions, digits, accents, marks, white space and special tokens.
PARTS = [*"abstTHE .,'-_$|09²½éÉçñßİıД中\x00\x01\n\t", "'s", "'LL", "the", "tion", "<|endoftext|>", "ộ", "é"]


@pytest.mark.parametrize("kind, name", [(ByteBpe, "byte_bpe_50k.json"), (WordEndBpe, "word_bpe_49k.json")])
def test_bulk_merges_equal_the_library(spark, medium, kind, name):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as source:
        definition = source.read()
    pick = random.Random(5)
    words = ["".join(pick.choices(PARTS, k=pick.randint(0, 9))) for _ in range(20_000)]
    texts = [r.text for r in spark.read.parquet(f"{medium}/documents.parquet").collect() if r.text]
    words += [word for text in texts for word in text.split(" ")]
    if kind is WordEndBpe:                       # its words hold no white space
        words = [part for word in words for part in word.split()]
    words = sorted(set(words))
    expected = list(WordTokenizer(definition).encode(words))
    assert [w for w, a, b in zip(words, kind(definition).encode(words), expected) if a != b] == []
