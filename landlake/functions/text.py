"""Text decoding and normalisation expressions."""

from __future__ import annotations

import sys
import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F


def _decimal_digit_table() -> tuple[str, str]:
    """Every Unicode decimal digit (category Nd) and its ASCII value.

    Built from the Unicode database so that full-width and other script
    digits parse with their numeric values.
    """
    source, target = [], []
    for code in range(sys.maxunicode + 1):
        char = chr(code)
        if code > 0x7F and unicodedata.category(char) == "Nd":
            source.append(char)
            target.append(str(unicodedata.decimal(char)))
    return "".join(source), "".join(target)


_DIGITS_FROM, _DIGITS_TO = _decimal_digit_table()


def fold_digits(col: Column) -> Column:
    """Replace every non-ASCII decimal digit by its ASCII digit."""
    return F.translate(col, _DIGITS_FROM, _DIGITS_TO)


def as_text(binary: Column) -> Column:
    return binary.cast("string")


def is_valid_utf8(binary: Column) -> Column:
    return F.is_valid_utf8(as_text(binary))


def decode_strict(binary: Column) -> Column:
    """UTF-8 text, or null when the bytes are not valid UTF-8."""
    text = as_text(binary)
    return F.when(F.is_valid_utf8(text), text)


def decode_replacing(binary: Column) -> Column:
    """UTF-8 text with each invalid sequence replaced by U+FFFD."""
    return F.make_valid_utf8(as_text(binary))


def decode_dropping(binary: Column) -> Column:
    """UTF-8 text with every invalid byte sequence dropped.

    Valid input is passed through untouched.  Invalid input is repaired, which
    marks every bad sequence with U+FFFD, and the marks are removed.  U+FFFD
    characters of the text itself are written with an escape meanwhile.
    """
    text = as_text(binary)
    escape, mark = "\ufdd0", "\ufffd"
    steps = [(escape, escape + "a"), (mark, escape + "b")]
    escaped = text
    for plain, code in steps:
        escaped = F.replace(escaped, F.lit(plain), F.lit(code))
    repaired = F.replace(F.make_valid_utf8(escaped), F.lit(mark), F.lit(""))
    for plain, code in reversed(steps):
        repaired = F.replace(repaired, F.lit(code), F.lit(plain))
    return F.when(F.is_valid_utf8(text), text).otherwise(repaired)


def unify_newlines(text: Column) -> Column:
    """CRLF and lone CR become LF."""
    return F.regexp_replace(text, "\r\n?", "\n")
