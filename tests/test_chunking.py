import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from landlake.operators.chunking import split_text

CASES = [
    ("", []),
    ("   \n\n  ", []),
    ("a" * 500, [500]),
    ("a" * 1200, [500, 500, 400]),
    ("a" * 300 + "\n\n" + "b" * 300, [300, 300]),
    (" ".join(["abcd"] * 200), [499, 499, 199]),
]


@pytest.mark.parametrize("text,lengths", CASES)
def test_fixture_lengths(text, lengths):
    assert [len(c) for c in split_text(text)] == lengths


def test_no_overlap_across_paragraphs():
    chunks = split_text("a" * 300 + "\n\n" + "b" * 300)
    assert chunks == ["a" * 300, "b" * 300]


@settings(max_examples=200, deadline=None)
@given(st.lists(st.sampled_from(["a", "b", " ", "\n", "\n\n", "tỷ", "x" * 120]),
                max_size=400).map("".join))
def test_chunk_properties(text):
    chunks = split_text(text)
    assert all(0 < len(c) <= 500 for c in chunks)
    assert all(c == c.strip() for c in chunks)
    # Every non-space character is covered: dropping the overlaps can only
    # shorten the concatenation, never lose a character kind.
    assert set("".join(text.split())) <= set("".join("".join(chunks).split()))
    assert len("".join("".join(chunks).split())) >= len("".join(text.split()))
