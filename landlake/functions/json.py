"""JSON tests on response bodies and payloads, via the variant type."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


_END = "end of the landlake value"


def parse_json(text: Column) -> Column:
    """A variant of the JSON text, or null when it is not exactly one JSON value.

    The parser ignores what follows a value, so the text is parsed as the first
    of two array elements and the second one must be found behind it.
    """
    pair = F.try_variant_get(F.try_parse_json(F.concat(F.lit("["), text, F.lit(f',"{_END}"]'))),
                             "$", "array<variant>")
    complete = (F.size(pair) == 2) & (F.try_variant_get(F.get(pair, F.lit(1)), "$", "string") == _END)
    return F.when(complete, F.get(pair, F.lit(0)))


def starts_like_object(text: Column) -> Column:
    """The first non-blank character is an opening brace."""
    return F.regexp_like(text, F.lit(r"^[ \t\r\n]*\{"))


def is_json_object(text: Column, parsed: Column) -> Column:
    """The text parses as JSON and that JSON is an object."""
    return parsed.isNotNull() & starts_like_object(text)


def variant_type(value: Column) -> Column:
    return F.schema_of_variant(value)


def is_json_integer(value: Column) -> Column:
    """The variant holds a JSON integer (any width, including big ones).

    A number such as 110.0 is stored as a decimal without digits after the
    point; only integers too large for 64 bits are such decimals as well.
    """
    kind = F.schema_of_variant(value)
    large = F.abs(F.try_variant_get(value, "$", "decimal(38,0)")) > F.lit(2 ** 63 - 1)
    return (kind.isin("TINYINT", "SMALLINT", "INT", "BIGINT")
            | (kind.rlike(r"^DECIMAL\(\d+,0\)$") & F.coalesce(large, F.lit(False))))


def is_json_string(value: Column) -> Column:
    return F.schema_of_variant(value) == F.lit("STRING")


def is_json_number(value: Column) -> Column:
    """The variant holds a JSON number (integer, decimal or floating point)."""
    kind = F.schema_of_variant(value)
    return kind.isin("TINYINT", "SMALLINT", "INT", "BIGINT", "FLOAT", "DOUBLE") | kind.startswith("DECIMAL(")


def json_number(value: Column, path: str) -> Column:
    """The JSON number at ``path`` as a double, or null when there is none."""
    found = F.try_variant_get(value, path, "variant")
    return F.when(is_json_number(found), F.variant_get(found, "$", "double"))
