"""Which tokens of two tokenizers stand for the same text.

Both tokenizers cut a text, after the blank that one of them puts before it,
into tokens with byte ranges.  Where tokens of both start at the same byte, a
new group begins; every token of a group is linked with every token that the
other tokenizer has there.  How often two ids are linked, over all documents,
tells which id of one vocabulary best stands for an id of the other.

Tokens never reach over a single blank between visible characters, so words are
aligned once and remembered.  A long document is cut into byte ranges, wherever
they fall, which different tasks align.  A range gives a fragment: the tokens
before its first common start, whole groups, and the tokens from its last
common start on.  Joining fragments is associative, so a tree of Spark tasks
composes them, whatever the number of ranges.

Defined cases: a text that is null or empty, or that the tokens of either
tokenizer don't spell byte by byte (a literal "▁", for example), has no tokens;
special tokens written in a text are plain text; rows that repeat an id or a
text each count as a document.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass, field
from functools import lru_cache, reduce
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from landlake.llm.batches import text_bytes
from landlake.llm.byte_bpe import ByteBpe
from landlake.llm.sentence_pieces import BLANK_BETWEEN, PieceBpe, words_behind_blanks
from landlake.session import new_run_dir, ship_package

CACHE_WORDS = 300_000
TEXTS_TOGETHER = 200
# Words that are aligned at once.
WORDS_TOGETHER = 20_000
# Characters of a document that one task aligns; longer documents are cut into ranges.
RANGE_CHARACTERS = 200_000
# Fragments that one task joins.
JOINED_TOGETHER = 16
# Linked ids that are counted together in a task, and whose counts are broadcast at a time.
COUNTED_TOGETHER = 16_000_000
BROADCAST_PAIRS = 4_000_000

Tokens = tuple[list[int], list[int]]


@dataclass
class Groups:
    """Whole groups: how many tokens, groups and links, the groups as text, and every link as one number."""
    counts: np.ndarray = field(default_factory=lambda: np.zeros(4, np.int64))
    text: bytes = b""
    links: bytes = b""

    def __add__(self, other: Groups) -> Groups:
        return Groups(self.counts + other.counts, b";".join(filter(None, (self.text, other.text))),
                      self.links + other.links)


@dataclass
class Fragment:
    """The tokens that start in a range of a document; ``whole`` is None without a common start there."""
    head: Tokens = ([], [])
    whole: Groups | None = None
    tail: Tokens = ([], [])
    exact: bool = True


class Aligner:
    """Aligns texts word by word; aligned words stay in a cache of bounded size."""

    def __init__(self, definition: str, model: bytes):
        self.a, self.b = ByteBpe(definition, special=False), PieceBpe(model)
        self.size_a = {i: len(token) for i, token in self.a.bytes_of.items()}
        self.size_b = list(map(len, self.b.bytes_of))
        ids = max(max(self.size_a) + 1, len(self.size_b))
        # Numbers that hold every pair of ids.
        self.link_type = "<u4" if (max(self.size_a) + 1) * len(self.size_b) <= 1 << 32 else "<u8"
        self.sizes = np.zeros((2, ids), np.int64)
        self.sizes[0, list(self.size_a)] = list(self.size_a.values())
        self.sizes[1, :len(self.size_b)] = self.size_b
        # Every id as text, with each character that can follow it there.
        self.written = [b"%d%c" % (i, end) for end in b",|;" for i in range(ids)]
        self.written_size = np.array(list(map(len, self.written)))
        self.place: dict[str, int] = {}

    def groups_of(self, a: list[int], b: list[int]) -> list[Tokens]:
        """The groups of tokens that cover the same bytes."""
        found, i, j = [], 0, 0
        while i < len(a):
            first_a, first_b = i, j
            ahead = self.size_a[a[i]] - self.size_b[b[j]]
            i, j = i + 1, j + 1
            while ahead:
                if ahead < 0:
                    ahead += self.size_a[a[i]]
                    i += 1
                else:
                    ahead -= self.size_b[b[j]]
                    j += 1
            found.append((a[first_a:i], b[first_b:j]))
        return found

    def close(self, groups: list[Tokens]) -> Groups:
        base = len(self.size_b)
        links = np.array([x * base + y for a, b in groups for x in a for y in b], self.link_type)
        text = ";".join([",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in groups])
        return Groups(np.array([sum(len(a) for a, _ in groups), sum(len(b) for _, b in groups),
                                len(groups), len(links)]), text.encode(), links.tobytes())

    def encode(self, words: list[str]) -> list[tuple[list[int], list[int], bool]]:
        """Both tokenizers' ids of every word with a blank before it, and whether they spell it."""
        out = []
        for word, a, b in zip(words, self.a.encode(" " + w for w in words), self.b.encode(words)):
            a, b, spelt = np.frombuffer(a, "<u4").tolist(), np.frombuffer(b, "<u4").tolist(), (" " + word).encode()
            out.append((a, b, b"".join(map(self.b.bytes_of.__getitem__, b)) == spelt
                        and b"".join(map(self.a.bytes_of.__getitem__, a)) == spelt))
        return out

    def align_words(self, words: list[str]) -> tuple[np.ndarray, list[bytes], list[bytes]]:
        """The counts, groups and links of every word; the fifth count is 1, and all else empty, if it isn't spelt.

        The words are aligned as one text, in which all tokens have their place.
        """
        spelt = [(" " + word).encode() for word in words]
        length, number = np.array(list(map(len, spelt)), np.int64), np.arange(len(words))
        found_a = list(self.a.encode(" " + word for word in words))
        sides = [(np.frombuffer(b"".join(found_a), "<u4").astype(np.int64), np.array(list(map(len, found_a)), np.int64) // 4),
                 self.b.encode_joined(words)]
        exact, owners = np.ones(len(words), bool), [np.repeat(number, n) for _, n in sides]
        for (ids, _), owner, sizes in zip(sides, owners, self.sizes):
            exact &= np.bincount(owner, sizes[ids], len(words)) == length
        # Words of the right length are compared byte by byte.
        expected = np.frombuffer(b"".join(compress(spelt, exact)), np.uint8)
        byte_owner, differs = np.repeat(number[exact], length[exact]), np.zeros(len(words), bool)
        for (ids, _), owner, bytes_of in zip(sides, owners, (self.a.bytes_of, self.b.bytes_of)):
            got = np.frombuffer(b"".join(map(bytes_of.__getitem__, ids[exact[owner]].tolist())), np.uint8)
            differs[byte_owner[got != expected]] = True
        exact &= ~differs

        (a, b), (owner_a, owner_b) = zip(*[(ids[exact[owner]], owner[exact[owner]])
                                           for (ids, _), owner in zip(sides, owners)])
        end_a, end_b = np.cumsum(self.sizes[0, a]), np.cumsum(self.sizes[1, b])
        ends = np.intersect1d(end_a, end_b, assume_unique=True)
        group_a, group_b = np.searchsorted(ends, end_a), np.searchsorted(ends, end_b)
        in_a, in_b = np.bincount(group_a, minlength=len(ends)), np.bincount(group_b, minlength=len(ends))
        last_a, last_b = np.cumsum(in_a) - 1, np.cumsum(in_b) - 1

        partners = in_b[group_a]                      # every token of a group is linked with all of the other side
        nth = np.arange(partners.sum()) - np.repeat(np.cumsum(partners) - partners, partners)
        links = (np.repeat(a * len(self.size_b), partners)
                 + b[np.repeat((last_b - in_b + 1)[group_a], partners) + nth]).astype(self.link_type)

        follows_a, follows_b = np.zeros(len(a), np.int64), np.zeros(len(b), np.int64)
        follows_a[last_a], follows_b[last_b] = 1, 2
        order = np.argsort(np.concatenate((2 * group_a, 2 * group_b + 1)), kind="stable")
        entry = (np.concatenate((a, b)) + np.concatenate((follows_a, follows_b)) * self.sizes.shape[1])[order]
        text = b"".join(map(self.written.__getitem__, entry.tolist()))

        counts = np.stack([np.bincount(owner, weights, len(words)).astype(np.int64) for owner, weights in (
            (owner_a, None), (owner_b, None), (owner_a[last_a], None), (owner_a, partners))] + [~exact], axis=1)
        text_size = np.bincount(np.concatenate((owner_a, owner_b))[order], self.written_size[entry], len(words))
        # A word's groups end without the character that would follow.
        return (counts, [part[:-1] for part in _cut(text, text_size.astype(np.int64))],
                _cut(links.tobytes(), counts[:, 3] * links.itemsize))

    def align(self, texts: list[str]) -> list[Groups | None]:
        """The groups of every text; None where the tokens don't spell it."""
        if not self.place or len(self.place) >= CACHE_WORDS:
            self.place, self.texts, self.links = {}, [], []
            self.counts = np.zeros((0, 5), np.int64)          # the fifth: words that aren't spelt
        split = [words_behind_blanks(text) if text else [] for text in texts]
        unseen = list(set().union(*split).difference(self.place))
        for start in range(0, len(unseen), WORDS_TOGETHER):
            words = unseen[start:start + WORDS_TOGETHER]
            counts, groups, links = self.align_words(words)
            self.place.update(zip(words, range(len(self.place), len(self.place) + len(words))))
            self.counts = np.concatenate((self.counts, counts))
            self.texts += groups
            self.links += links
        out = []
        for words in split:
            at = list(map(self.place.__getitem__, words))
            total = self.counts[at].sum(0)
            out.append(None if total[4] else Groups(total[:4], b";".join(map(self.texts.__getitem__, at)),
                                                    b"".join(map(self.links.__getitem__, at))))
        return out

    def part_of_word(self, word: str, start: int, end: int | None) -> Fragment:
        """The tokens of a word that start from byte ``start`` up to ``end``; its blank is byte 0."""
        (a, b, exact), = self.encode([word])
        if not exact:
            return Fragment(exact=False)
        at, out = 0, Fragment()
        end = len(word.encode()) + 1 if end is None else end
        for tokens in self.groups_of(a, b):
            starts = [at + np.cumsum([0, *[size[t] for t in ids]]) for size, ids in
                      zip((self.size_a, self.size_b), tokens)]
            inside = tuple([t for t, s in zip(ids, s_) if start <= s < end] for ids, s_ in zip(tokens, starts))
            out = self.join(out, Fragment(tail=inside, whole=Groups()) if start <= at < end else Fragment(head=inside))
            at = int(starts[0][-1])
        return out

    def join(self, first: Fragment, then: Fragment) -> Fragment:
        """The fragment of both ranges, one behind the other."""
        exact = first.exact and then.exact
        if first.whole is None:
            return Fragment(_both(first.head, then.head), then.whole, then.tail, exact)
        seam = _both(first.tail, then.head)
        if then.whole is None:
            return Fragment(first.head, first.whole, seam, exact)
        whole = first.whole + self.close([seam] if seam[0] else []) + then.whole
        return Fragment(first.head, whole, then.tail, exact)

    def range(self, text: str, start: int, end: int) -> Fragment:
        """The fragment of whole words, but for ``start`` bytes of the first and what follows byte ``end`` of the last."""
        words = words_behind_blanks(text)
        first = self.part_of_word(words.pop(0), start, None) if start else Fragment()
        last = self.part_of_word(words.pop(), 0, end) if end else Fragment()
        if words:
            whole, = self.align([" ".join(words)])
            first = self.join(first, Fragment(whole=whole or Groups(), exact=whole is not None))
        return self.join(first, last)


@lru_cache(maxsize=1)
def worker_aligner(definition: str, model: bytes) -> Aligner:
    """The worker's aligner; a task finds the words that earlier tasks there have aligned."""
    return Aligner(definition, model)


def _cut(joined: bytes, sizes: np.ndarray) -> list[bytes]:
    """Consecutive parts of these sizes."""
    ends = np.cumsum(sizes).tolist()
    return [joined[start:end] for start, end in zip([0, *ends], ends)]


def _both(first: Tokens, then: Tokens) -> Tokens:
    return first[0] + then[0], first[1] + then[1]


def byte_ranges(text: str, size: int) -> list[tuple[str, int, int]]:
    """The words of about ``size`` characters each, and where in the first and last one the range starts and ends.

    A range may start anywhere in a word, unless the word is longer than half a range.
    """
    blanks = np.array([found.start() for found in BLANK_BETWEEN.finditer(text)], np.int64)
    starts, ends = np.concatenate(([0], blanks + 1)), np.concatenate((blanks, [len(text)]))
    edges = [(0, 0)]                              # a word, and the byte in it where a range starts
    for at in range(size, len(text), size):
        word = int(np.searchsorted(ends, at, "right"))
        whole = at <= starts[word] or ends[word] - starts[word] > size // 2
        edge = word, 0 if whole else 1 + len(text[starts[word]:at].encode())
        if edge > edges[-1]:
            edges.append(edge)
    edges.append((len(starts), 0))
    return [(text[starts[first]:ends[last if end else last - 1]], start, end)
            for (first, start), (last, end) in zip(edges, edges[1:])]


SUMMARY = ("n_a long, n_b long, n_groups long, n_links long, groups binary, groups_sha256 string, "
           "pairs binary, times binary")
_TOKENS = "struct<a: array<int>, b: array<int>>"
_RANGE = "key long, step long, text string, start long, end long"
FRAGMENT = (f"key long, step long, exact boolean, head {_TOKENS}, tail {_TOKENS}, "
            "whole struct<counts: array<bigint>, text: binary, links: binary>")


def _summary(found: Groups | None, link_type: str, keep_groups: bool) -> dict:
    """A document's row of SUMMARY; its linked pairs of ids are distinct, with the times they are linked."""
    found = found or Groups()
    pairs, times = np.unique(np.frombuffer(found.links, link_type), return_counts=True)
    return dict(zip(("n_a", "n_b", "n_groups", "n_links"), found.counts.tolist()),
                groups=found.text if keep_groups else None,
                groups_sha256=hashlib.sha256(found.text).hexdigest() if found.text else "",
                pairs=pairs.tobytes(), times=times.astype("<u4").tobytes())


def _row(key: int, step: int, f: Fragment) -> dict:
    whole = f.whole and {"counts": f.whole.counts.tolist(), "text": f.whole.text, "links": f.whole.links}
    return {"key": key, "step": step, "exact": f.exact, "head": dict(zip("ab", f.head)),
            "tail": dict(zip("ab", f.tail)), "whole": whole}


def _fragment(row: dict) -> Fragment:
    whole = row["whole"] and Groups(np.array(row["whole"]["counts"]), row["whole"]["text"], row["whole"]["links"])
    return Fragment(tuple(row["head"].values()), whole, tuple(row["tail"].values()), row["exact"])


def _arrow(schema: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(schema))


class _Job:
    """The alignment of one table of documents, step by step; every step is written to ``folder``."""

    def __init__(self, spark: SparkSession, tokenizer_a: str, tokenizer_b: str, keep_groups: bool):
        ship_package(spark)
        self.spark, self.folder, self.keep_groups = spark, new_run_dir(spark, "token-alignment"), keep_groups
        with open(tokenizer_a, encoding="utf-8") as definition, open(tokenizer_b, "rb") as model:
            files = definition.read(), model.read()
        aligner = Aligner(*files)
        self.link_type, self.base = aligner.link_type, len(aligner.size_b)
        self.files = spark.sparkContext.broadcast(files)

    def written(self, df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{self.folder}/{name}")
        return self.spark.read.parquet(f"{self.folder}/{name}")

    def align_short(self, rows: DataFrame) -> DataFrame:
        """``key``, ``row`` and SUMMARY of documents that one task can align."""
        files, link_type, keep, summary = self.files, self.link_type, self.keep_groups, _arrow(SUMMARY)

        def align(batches):
            aligner = worker_aligner(*files.value)
            for batch in batches:
                for start in range(0, batch.num_rows, TEXTS_TOGETHER):
                    part = batch.slice(start, TEXTS_TOGETHER)
                    texts = [text.decode("utf-8", "replace") for text in text_bytes(part.column("text"))]
                    found = pa.RecordBatch.from_pylist(
                        [_summary(groups, link_type, keep) for groups in aligner.align(texts)], summary)
                    yield pa.RecordBatch.from_arrays([part.column("key"), part.column("row"), *found.columns],
                                                     ["key", "row", *summary.names])

        row_type = rows.schema["row"].dataType.simpleString()
        return rows.mapInArrow(align, f"key long, row {row_type}, {SUMMARY}")

    def align_long(self, rows: DataFrame) -> DataFrame:
        """The same for long documents: their ranges are aligned by different tasks and joined in a tree."""
        files, link_type, keep = self.files, self.link_type, self.keep_groups
        range_type, fragment, summary = _arrow(_RANGE), _arrow(FRAGMENT), _arrow(f"key long, {SUMMARY}")
        size = RANGE_CHARACTERS

        def cut(batches):
            for batch in batches:
                for key, text in zip(batch.column("key").to_pylist(), text_bytes(batch.column("text"))):
                    ranges = byte_ranges(text.decode("utf-8", "replace"), size)
                    yield pa.RecordBatch.from_pylist(
                        [{"key": key, "step": step, "text": part, "start": start, "end": end}
                         for step, (part, start, end) in enumerate(ranges)], range_type)

        def align(batches):
            aligner = worker_aligner(*files.value)
            for batch in batches:
                for r in batch.to_pylist():
                    found = aligner.range(r["text"], r["start"], r["end"])
                    yield pa.RecordBatch.from_pylist([_row(r["key"], r["step"], found)], fragment)

        def join(part: pa.Table) -> pa.Table:
            aligner, (first, *others) = worker_aligner(*files.value), sorted(part.to_pylist(), key=lambda r: r["step"])
            found = _fragment(first)
            for other in others:
                found = aligner.join(found, _fragment(other))
            return pa.Table.from_pylist([_row(first["key"], first["step"] // JOINED_TOGETHER, found)], fragment)

        def finish(batches):
            aligner = worker_aligner(*files.value)
            for batch in batches:
                for row in batch.to_pylist():
                    # A common start with no tokens behind it ends the document.
                    f = aligner.join(_fragment(row), Fragment(whole=Groups()))
                    yield pa.RecordBatch.from_pylist(
                        [{"key": row["key"]} | _summary(f.whole if f.exact else None, link_type, keep)], summary)

        ranges = self.written(rows.select("key", "text").mapInArrow(cut, _RANGE), "ranges")
        steps = (ranges.agg(F.max("step")).first()[0] or 0) + 1
        found = self.written(ranges.repartition("key", "step").mapInArrow(align, FRAGMENT), "fragments")
        while steps > 1:
            steps = -(-steps // JOINED_TOGETHER)
            found = self.written(found.groupBy("key", F.floor(F.col("step") / JOINED_TOGETHER).alias("part"))
                                 .applyInArrow(join, FRAGMENT), f"joined-{steps}")
        return rows.select("key", "row").join(found.mapInArrow(finish, f"key long, {SUMMARY}"), "key")

    def pair_counts(self, aligned: DataFrame) -> DataFrame:
        """``pair``, in how many documents (``n``) it is linked, and whether its first id has no ``best`` other."""
        link_type, base = self.link_type, self.base

        def tally(batches):
            def flush():
                pairs, n = np.unique(np.frombuffer(b"".join(held), link_type), return_counts=True)
                return pa.RecordBatch.from_arrays([pa.array(pairs.astype(np.int64)), pa.array(n, pa.int64())],
                                                  ["pair", "n"])

            held, size = [], 0
            for batch in batches:
                for pairs in text_bytes(batch.column("pairs")):
                    held.append(pairs)
                    size += len(pairs) // 4
                if size >= COUNTED_TOGETHER:
                    yield flush()
                    held, size = [], 0
            yield flush()

        counts = self.written(aligned.select("pairs").mapInArrow(tally, "pair long, n long")
                              .groupBy("pair").agg(F.sum("n").alias("n")), "counts")
        first = F.expr(f"pair div {base}").alias("a")
        most = counts.groupBy(first).agg(F.max("n").alias("most"))       # a row for each id of the vocabulary at most
        return (counts.withColumn("a", first).join(F.broadcast(most), "a")
                .select("pair", "n", (F.col("n") == F.col("most")).alias("best")))

    def weigh(self, aligned: DataFrame, counts: DataFrame) -> DataFrame:
        """``key``, ``n_best`` and ``count_sum``: every document's links against the counts of all documents.

        The counts go to the tasks in slices of bounded size, one job each.
        """
        link_type, sums = self.link_type, []
        slices = max(1, -(-counts.count() // BROADCAST_PAIRS))
        for number in range(slices):
            part = counts.where(F.pmod(F.xxhash64("pair"), F.lit(slices)) == number).toArrow().sort_by("pair")
            shared = self.spark.sparkContext.broadcast(
                (part["pair"].to_numpy().astype(link_type), part["n"].to_numpy(), part["best"].to_numpy()))

            def weigh(batches):
                pairs, n, best = shared.value
                for batch in batches:
                    asked, times = (np.frombuffer(b"".join(text_bytes(batch.column(c))), kind)
                                    for c, kind in (("pairs", link_type), ("times", "<u4")))
                    ends = np.cumsum([len(x) // 4 for x in text_bytes(batch.column("times"))])
                    at = np.minimum(np.searchsorted(pairs, asked), max(0, len(pairs) - 1))
                    known = pairs[at] == asked if len(pairs) else np.zeros(0, bool)
                    totals = []
                    for weight in (best, n):
                        value = times * np.where(known, weight[at], 0) if len(asked) else np.zeros(0, np.int64)
                        before = np.concatenate(([0], np.cumsum(value, dtype=np.int64)))
                        totals.append(pa.array(np.diff(before[np.concatenate(([0], ends)).astype(np.int64)])))
                    yield pa.RecordBatch.from_arrays([batch.column("key"), *totals], ["key", "n_best", "count_sum"])

            sums.append(self.written(aligned.select("key", "pairs", "times").mapInArrow(
                weigh, "key long, n_best long, count_sum long"), f"weighed-{number}"))
            shared.destroy()
        return reduce(DataFrame.union, sums).groupBy("key").agg(
            F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))


def align_tokens(documents: DataFrame, tokenizer_a: str, tokenizer_b: str, text_column: str = "text",
                 keep_groups: bool = False) -> DataFrame:
    """``row`` (the input row without its text) and how its tokens of both tokenizers belong together.

    ``tokenizer_a`` is a byte-level BPE definition and ``tokenizer_b`` a
    sentence-piece model.  ``groups`` lists the groups as ``a1,a2|b1;a3|b2``; as
    it is longer than the text, it is null unless asked for, but has its digest.
    ``n_best`` counts the links to the id that is linked with the first one in
    most documents, ``count_sum`` adds up those documents over all links.
    """
    job = _Job(documents.sparkSession, tokenizer_a, tokenizer_b, keep_groups)
    text = F.col(text_column).cast("string")
    is_long = F.coalesce(F.length(text) > RANGE_CHARACTERS, F.lit(False))
    key = F.monotonically_increasing_id()
    row = F.struct(*[c for c in documents.columns if c != text_column]).alias("row")
    long = job.written(documents.where(is_long).select((-1 - key).alias("key"), row, text.alias("text")), "long")
    short = documents.where(~is_long).select(key.alias("key"), row, text.alias("text"))
    job.align_short(short).write.parquet(f"{job.folder}/aligned")
    job.align_long(long).select("key", "row", *_arrow(SUMMARY).names).write.mode("append").parquet(
        f"{job.folder}/aligned")
    aligned = documents.sparkSession.read.parquet(f"{job.folder}/aligned")
    weights = job.weigh(aligned, job.pair_counts(aligned))
    return aligned.drop("pairs", "times").join(weights, "key").drop("key")
