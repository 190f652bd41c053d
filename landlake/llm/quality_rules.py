"""Rule-based document quality filter, evaluated as a short-circuit cascade.

Every document gets a few base measures.  Documents that pass the base test
then meet the optional rules one after another and leave at the first rule
that rejects them.  A small sample decides the order: rules that reject most
per unit of measured time come first.  The order never changes which
documents are kept, only how much work it takes to reject the others.

Everything is a column expression, so the whole filter runs inside the scan
of the documents, without a shuffle.

Defined cases: a null or blank text has no words and fails the base test;
repeated rows are judged separately and alike; other columns are ignored.
"""

from __future__ import annotations

import time
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACE = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
SAMPLE_SHARE = 0.05
SAMPLE_ROWS = 2000
# A packed window holds its position in the low bits and its hash above them.
POSITION_BITS = 24


@dataclass(frozen=True)
class Rule:
    """A named test over ``text`` and the base measures; true rejects."""

    name: str
    rejects: Column


def default_rules() -> list[Rule]:
    text, words = F.col("text"), F.col("n_words")
    marks = (F.octet_length(text) - F.octet_length(F.replace(text, F.lit("!"), F.lit(""))))
    return [
        Rule("symbols", F.col("n_symbols") * 10 > words),
        Rule("repeated_lines", F.col("n_dup_lines") * 2 > F.col("n_lines")),
        Rule("word_length", (F.col("word_chars") > words * 15) | (F.col("word_chars") < words * 2)),
        Rule("exclamations", marks * 2 > words),
    ]


def _spaced(text: Column) -> Column:
    """``text`` with every ASCII white-space character turned into a blank."""
    for other in SPACE[1:]:
        text = F.replace(text, F.lit(other), F.lit(" "))
    return text


def _repeated_words(hashes: Column, windows: Column) -> Column:
    """Words inside three-word windows that occur at least twice in the text.

    ``hashes`` has a 64-bit hash per word and ``windows`` one per window.  Texts
    without a repeated window stop at the distinct count.  In the others the
    windows are sorted as longs (hash above, position below), so equal ones
    become neighbours, which count as equal only if their word hashes are.  A
    text with more windows than such positions can name sorts pairs instead.
    """
    low = (1 << POSITION_BITS) - 1

    def counted(ordered: Column, position, close) -> Column:
        def same(a: Column, b: Column) -> Column:
            i, j = position(a).cast("int"), position(b).cast("int")
            equal = close(a, b)
            for k in range(3):
                equal = equal & (F.get(hashes, i + k) == F.get(hashes, j + k))
            return F.coalesce(equal, F.lit(False))

        in_run = F.filter(ordered, lambda v, k: same(v, F.get(ordered, k + 1)) | same(v, F.get(ordered, k - 1)))
        at = F.flatten(F.transform(in_run, lambda v: F.array(position(v), position(v) + 1, position(v) + 2)))
        return F.size(F.array_distinct(at))

    def bound(ordered: Column, position, close) -> Column:
        """transform over a one-element array binds the sorted windows to a name."""
        return F.element_at(F.transform(F.array(F.sort_array(ordered)), lambda o: counted(o, position, close)), 1)

    packed = F.transform(windows, lambda window, i: window.bitwiseAND(F.lit(-1 << POSITION_BITS))
                         .bitwiseOR(i.cast("long")))
    pairs = F.transform(windows, lambda window, i: F.struct(window.alias("window"), i.alias("at")))
    return (F.when(F.size(F.array_distinct(windows)) == F.size(windows), F.lit(0))
            .when(F.size(windows) <= low + 1, bound(packed, lambda v: v.bitwiseAND(F.lit(low)),
                                                    lambda a, b: a.bitwiseXOR(b).between(0, low)))
            .otherwise(bound(pairs, lambda v: v["at"], lambda a, b: a["window"] == b["window"])))


def measure(documents: DataFrame, text_column: str = "text") -> DataFrame:
    """``row`` (the input row as a struct), ``text`` and the base measures of every row."""
    text = F.coalesce(F.col(text_column).cast("string"), F.lit(""))
    base = documents.select(F.struct("*").alias("row"), text.alias("text"))
    spaced = base.select("row", "text", _spaced(F.col("text")).alias("spaced"))
    blanks = F.octet_length("spaced") - F.octet_length(F.replace("spaced", F.lit(" "), F.lit("")))
    split = spaced.select(
        "row", "text", (F.char_length("text") - blanks).alias("word_chars"),
        F.transform(F.array_remove(F.split("spaced", " "), ""), lambda word: F.xxhash64(word)).alias("words"),
        F.filter(F.split("text", "\n"), lambda line: F.btrim(line, F.lit(SPACE)) != "").alias("lines"))
    symbols = F.when(F.col("text").rlike("[#*$%&|<>]"), F.char_length("text")
                     - F.char_length(F.translate("text", SYMBOLS, ""))).otherwise(F.lit(0))
    following = [F.slice("words", k, F.greatest(F.size("words") - 2, F.lit(0))) for k in (1, 2, 3)]
    windowed = split.withColumn("windows", F.zip_with(
        F.zip_with(following[0], following[1], lambda a, b: a.bitwiseXOR(F.shiftleft(b, 1))),
        following[2], lambda ab, c: ab.bitwiseXOR(F.shiftleft(c, 2))))
    measures = {"n_words": F.size("words"), "word_chars": F.col("word_chars"), "n_symbols": symbols,
                "n_lines": F.size("lines"),
                "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
                "n_repeat_words": _repeated_words(F.col("words"), F.col("windows"))}
    # inline() keeps later filters above the measures; pushed below them, they
    # would compute every measure a second time
    return windowed.select("row", "text", F.inline(F.array(F.struct(
        *[c.cast("long").alias(name) for name, c in measures.items()]))))


def base_failed() -> Column:
    return ((F.col("n_words") < MIN_WORDS)
            | (F.col("n_repeat_words") * 100 > F.col("n_words") * MAX_REPEAT_PERCENT))


def cascade_order(documents: DataFrame, rules: list[Rule], text_column: str = "text") -> list[Rule]:
    """``rules`` by rejections per second on a sample, best first.

    The sample only orders the rules; every rule still applies to every row.
    """
    sample = (documents.select(text_column).sample(SAMPLE_SHARE, seed=7).limit(SAMPLE_ROWS))
    measured = measure(sample, text_column).drop("row").where(~base_failed()).persist()
    try:
        measured.count()
        worth = {}
        for rule in rules:
            start = time.perf_counter()
            rejected = measured.where(rule.rejects).count()
            worth[rule.name] = rejected / (time.perf_counter() - start)
    finally:
        measured.unpersist()
    return sorted(rules, key=lambda rule: (-worth[rule.name], rule.name))


def judge_quality(documents: DataFrame, rules: list[Rule] | None = None,
                  text_column: str = "text") -> DataFrame:
    """``row``, the base measures, ``base_failed``, ``rejected_by`` and ``kept`` of every row.

    ``rejected_by`` names the first rule of the cascade that rejects the
    document and is null for kept documents and for those failing the base test.
    """
    ordered = cascade_order(documents, default_rules() if rules is None else rules, text_column)
    verdict = F.when(base_failed(), F.lit(None).cast("string"))
    for rule in ordered:
        verdict = verdict.when(rule.rejects, F.lit(rule.name))
    judged = measure(documents, text_column).select(
        "row", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        base_failed().alias("base_failed"), verdict.alias("rejected_by"))
    return judged.withColumn("kept", ~F.col("base_failed") & F.col("rejected_by").isNull())


def keep_good_documents(documents: DataFrame, rules: list[Rule] | None = None) -> DataFrame:
    """The rows of ``documents`` that the base test and every rule accept, unchanged."""
    return judge_quality(documents, rules).where("kept").select("row.*")
