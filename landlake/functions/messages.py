"""Message key and value encodings of a document."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from landlake.functions.text import decode_replacing
from landlake.schemas import DOCUMENT_SCHEMA


def message_key(domain: Column, filename: Column) -> Column:
    """UTF-8 bytes of ``domain + "_" + filename``; not unique across folders."""
    return F.concat(domain, F.lit("_"), filename).cast("binary")


def message_value(domain: Column, filename: Column, content: Column,
                  file_path: Column) -> Column:
    """UTF-8 JSON object of the four document fields, non-ASCII unescaped."""
    doc = F.struct(domain.alias("domain"), filename.alias("filename"),
                   content.alias("content"), file_path.alias("file_path"))
    return F.to_json(doc, {"ignoreNullFields": "false"}).cast("binary")


def parse_document(value: Column) -> Column:
    """The document struct of a message value.

    The bytes are decoded with invalid sequences replaced by U+FFFD and parsed
    as one JSON object against the fixed schema.  Member names are
    case-sensitive; a non-string member gives its compact JSON text; anything
    that is not one JSON object gives nulls in every field.
    """
    # As the first of two array elements; text behind the value breaks or lengthens the array.
    pair = F.from_json(F.concat(F.lit("["), decode_replacing(value), F.lit(',{"domain":"end"}]')),
                       T.ArrayType(DOCUMENT_SCHEMA))
    # The lambda's argument is computed once; a repeated expression would be parsed again each time.
    documents = F.transform(F.array(pair), lambda found: F.when(
        (F.size(found) == 2) & (F.get(found, F.lit(1))["domain"] == "end"), F.get(found, F.lit(0))))
    return F.get(documents, F.lit(0))
