"""Log-probabilities of texts under a hashed maximum-entropy language model.

Words belong to classes: every frequent word to one of its own, the others to
one per word ending.  The classes, sorted by their endings, are the leaves of a
tree whose branches part 16 ways.  A word's probability is that of each branch on
the way to its class, given the words before it, times that of the word within
its class, for which relative frequencies are the exact solution.

A branch's softmax starts from the frequencies of the classes below it and adds
hashed weights of the last word, of the one before it (a skip) and of both
together.  Tasks train copies of the weights over all training texts and the
copies are averaged.  Depth and number of weights grow with the vocabulary.

Words are known by 64-bit hashes.  Their counts stay in a table.  The most
frequent words go to every worker; the counts of all others are joined to the
texts that use them.

Defined cases: a null or empty text is a single end token; without training
texts all counts are zero and every word is equally likely; a text's score does
not depend on its neighbours.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landlake.llm.batches import most_frequent, summed, text_bytes
from landlake.llm.shingles import HASHED_BYTES, WordHasher
from landlake.session import new_run_dir, ship_package

END = 0                       # stands for the hash and the ending of the end token
SMOOTHING = 0.1
BRANCHES = 16
ROWS_PER_ROOT = 64            # rows of hashed weights by the square root of the number of words
FREQUENT_WORDS = 200_000      # words whose counts every worker holds
COUNTED_TOKENS = 2_000_000    # that a task counts together
BATCH_TOKENS = 16_384
STEP = 1.0
CAUTION = 4.0                 # squared gradients that a weight is taken to have had: rare features learn slowly
LIMIT = 15.0                  # of any weight
_FACTOR = np.uint64(0x9E3779B97F4A7C15)

# A number per byte, the same for both cases of A-Z, and 0 for white space.
_LETTERS = np.arange(1, 257)
_LETTERS[65:91] += 32
_LETTERS[[0x20, *range(0x09, 0x0E)]] = 0


@dataclass
class Tokens:
    """The tokens of some texts: word hashes, endings, and where each text starts."""

    words: np.ndarray
    endings: np.ndarray
    starts: np.ndarray


def _tokens(group: list[bytes], hasher: WordHasher) -> Tokens:
    joined = b"\n" + b"\n".join(group) + b"\n"
    starts, words = hasher.hashes(joined)
    letters = _LETTERS[np.frombuffer(joined, np.uint8)]
    last = np.flatnonzero((letters[:-1] > 0) & (letters[1:] == 0))
    second = letters[last - 1]
    endings = (letters[last] * 257 + second) * 257 + np.where(second > 0, letters[last - 2], 0)
    edges = np.searchsorted(starts, np.cumsum([1] + [len(text) + 1 for text in group]))
    return Tokens(np.insert(words.view(np.int64), edges[1:], END), np.insert(endings, edges[1:], END),
                  edges[:-1] + np.arange(len(group)))


def tokens_of(texts: Iterable[bytes]) -> Iterator[Tokens]:
    """The tokens of all texts in order, about a megabyte of texts at a time."""
    hasher, group, size = WordHasher(), [], 0
    for text in texts:
        group.append(text)
        size += len(text) + 1
        if size >= HASHED_BYTES:
            yield _tokens(group, hasher)
            group, size = [], 0
    if group:
        yield _tokens(group, hasher)


def count_words(texts: DataFrame) -> DataFrame:
    """``word`` (its hash), its ``ending`` and its count ``n`` over all texts, end tokens included."""
    def tally(batches):
        def flush():
            words, at, n = np.unique(np.concatenate([t.words for t in held]), return_index=True, return_counts=True)
            endings = np.concatenate([t.endings for t in held])[at]
            return pa.RecordBatch.from_arrays([pa.array(words), pa.array(endings), pa.array(n)], ["word", "ending", "n"])

        held, size = [], 0
        for tokens in tokens_of(text for batch in batches for text in text_bytes(batch.column("text"))):
            held.append(tokens)
            size += len(tokens.words)
            if size >= COUNTED_TOKENS:
                yield flush()
                held, size = [], 0
        if held:
            yield flush()

    return (texts.select("text").mapInArrow(tally, "word long, ending long, n long")
            .groupBy("word").agg(F.first("ending").alias("ending"), F.sum("n").alias("n")))


def _find(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The place of every value in the sorted ``keys``, and whether it is there."""
    if not len(keys):
        return np.zeros(len(values), np.intp), np.zeros(len(values), bool)
    at = np.minimum(np.searchsorted(keys, values), len(keys) - 1)
    return at, keys[at] == values


@dataclass
class Vocabulary:
    """Frequent words with their counts, and the class of every word."""

    words: np.ndarray         # sorted hashes
    counts: np.ndarray
    word_classes: np.ndarray
    endings: np.ndarray       # sorted
    ending_classes: np.ndarray
    masses: np.ndarray        # smoothed count of every class
    depth: int

    def look_up(self, tokens: Tokens) -> tuple[np.ndarray, np.ndarray]:
        """Count (-1 for words that aren't frequent) and class of every token."""
        at, known = _find(self.words, tokens.words)
        counts, classes = np.full(len(known), -1), np.zeros(len(known), np.int64)
        counts[known], classes[known] = self.counts[at[known]], self.word_classes[at[known]]
        other = np.flatnonzero(~known)
        at, known = _find(self.endings, tokens.endings[other])
        classes[other[known]] = self.ending_classes[at[known]]
        return counts, classes


def _vocabulary(counts: DataFrame, total: int, distinct: int) -> Vocabulary:
    """Half of the classes are frequent words, the others endings; class 0 has what is left."""
    depth = 1
    while BRANCHES ** (2 * depth) < distinct:
        depth += 1
    half = BRANCHES ** depth // 2
    frequent = sorted(most_frequent(counts, FREQUENT_WORDS).collect(), key=lambda row: (-row.n, row.word))
    words, word_endings, n = np.array([(r.word, r.ending, r.n) for r in frequent], np.int64).reshape(-1, 3).T
    own = np.arange(len(words)) < half
    rest = counts.where(~F.col("word").isin(words[own].tolist())) if own.any() else counts
    by_ending = rest.groupBy("ending").agg(F.sum("n").alias("n"), F.count("*").alias("words"))
    common = most_frequent(by_ending, half - 1).collect()

    # Classes in the order of their endings, so that words alike share branches.
    units = sorted([(e, 1, i) for i, e in enumerate(word_endings[own].tolist())]
                   + [(r.ending, 0, i) for i, r in enumerate(common)])
    masses = np.zeros(2 * half)
    endings, ending_classes = np.zeros(len(common), np.int64), np.zeros(len(common), np.int64)
    own_classes = np.zeros(int(own.sum()), np.int64)
    for number, (ending, is_word, i) in enumerate(units, 1):
        if is_word:
            own_classes[i], masses[number] = number, n[i] + SMOOTHING
        else:
            endings[i], ending_classes[i] = ending, number
            masses[number] = common[i].n + SMOOTHING * (common[i].words + 1)
    left = [total - n[own].sum() - sum(r.n for r in common), distinct - own.sum() - sum(r.words for r in common)]
    masses[0] = left[0] + SMOOTHING * (left[1] + 1)
    order = np.argsort(endings)
    endings, ending_classes = endings[order], ending_classes[order]
    at, known = _find(endings, word_endings)
    classes = np.where(known, ending_classes[at] if len(endings) else 0, 0)
    classes[own] = own_classes
    order = np.argsort(words)
    return Vocabulary(words[order], n[order], classes[order], endings, ending_classes, masses, depth)


class BranchModel:
    """The softmax of every branch on the way to a class."""

    def __init__(self, masses: np.ndarray, depth: int, weights: np.ndarray):
        self.depth, self.weights = depth, weights
        self.shift = np.uint64(64 - (len(weights).bit_length() - 1))
        self.frequencies = []
        for level in range(depth):
            below = masses.reshape(BRANCHES ** level, BRANCHES, -1).sum(2)
            share = below / np.maximum(below.sum(1, keepdims=True), 1e-30)
            self.frequencies.append(np.log(np.maximum(share, 1e-30)).astype(np.float32))

    @staticmethod
    def contexts(classes: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Three features per token: the last word's class, that of the one before, and both; none before a text."""
        last, skipped = np.zeros((2, len(classes)), np.uint64)
        last[1:], skipped[2:] = classes[:-1] + 1, classes[:-2] + 1
        last[starts] = skipped[starts] = 0
        second = starts + 1
        skipped[second[second < len(classes)]] = 0
        return np.stack((last * np.uint64(3), skipped * np.uint64(3) + np.uint64(1),
                         (last << np.uint64(24) | skipped) * np.uint64(3) + np.uint64(2))) * _FACTOR

    def branches(self, contexts: np.ndarray, classes: np.ndarray):
        """Per level: the features' weight rows, the branch taken, and the log-probability of each branch."""
        for level in range(self.depth):
            below = classes // BRANCHES ** (self.depth - level - 1)
            node, taken = below // BRANCHES, below % BRANCHES
            place = (node + BRANCHES ** level).astype(np.uint64)
            mixed = (contexts ^ contexts >> np.uint64(29)) + place * np.uint64(0xC2B2AE3D27D4EB4F)
            rows = ((mixed ^ mixed >> np.uint64(32)) * _FACTOR >> self.shift).astype(np.intp)
            scores = self.frequencies[level].take(node, axis=0)
            for feature in rows:
                scores += self.weights.take(feature, axis=0)
            scores -= np.log(np.exp(scores) @ np.ones((BRANCHES, 1), np.float32))
            yield rows, taken, scores

    def log_probabilities(self, classes: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Of every token's class, in natural logarithms."""
        contexts, found = self.contexts(classes, starts), np.zeros(len(classes))
        for i in range(0, len(classes), BATCH_TOKENS):
            part = slice(i, i + BATCH_TOKENS)
            for _, taken, scores in self.branches(contexts[:, part], classes[part]):
                found[part] += scores[np.arange(len(taken)), taken]
        return found


def _train(texts: DataFrame, vocabulary, size: int) -> np.ndarray:
    """Weights after one pass of gradient updates over all texts; copies are averaged by tokens seen."""
    def updates(batches):
        known = vocabulary.value
        model = BranchModel(known.masses, known.depth, np.zeros((size, BRANCHES), np.float32))
        power, seen = np.full_like(model.weights, CAUTION), 0
        for tokens in tokens_of(text for batch in batches for text in text_bytes(batch.column("text"))):
            classes = known.look_up(tokens)[1]
            contexts = model.contexts(classes, tokens.starts)
            seen += len(classes)
            for i in range(0, len(classes), BATCH_TOKENS):
                part = slice(i, i + BATCH_TOKENS)
                rows, slopes = [], []
                for row, taken, scores in model.branches(contexts[:, part], classes[part]):
                    slope = np.exp(scores)
                    slope[np.arange(len(taken)), taken] -= 1
                    rows.append(row.ravel())
                    slopes.append(np.tile(slope.T, len(row)))
                rows, slopes = np.concatenate(rows), np.concatenate(slopes, axis=1)
                total = np.stack([np.bincount(rows, slope, size) for slope in slopes], 1).astype(np.float32)
                power += total ** 2
                model.weights -= STEP * total / np.sqrt(power)
                np.clip(model.weights, -LIMIT, LIMIT, out=model.weights)
        weighted = np.append(model.weights.ravel(), np.float32(1)) * np.float32(seen)
        yield pa.RecordBatch.from_arrays([pa.array([weighted.tobytes()], pa.binary())], ["sums"])

    sums = summed(texts.select("text").mapInArrow(updates, "sums binary"), size * BRANCHES + 1, np.float32)
    return (sums[:-1] / max(sums[-1], 1)).reshape(size, BRANCHES)


def score_texts(documents: DataFrame, training: DataFrame, text_column: str = "text") -> DataFrame:
    """``row`` (the input row without its text) and log10-probabilities of every document.

    ``base_score`` comes from smoothed word counts alone, ``score`` from the
    model.  ``n_tokens`` counts words and the end token, ``n_known`` those seen
    in ``training``, and ``train_tokens`` all tokens of ``training``.
    """
    spark = documents.sparkSession
    ship_package(spark)
    folder = new_run_dir(spark, "language-model")
    learnt = training.select(F.col(text_column).cast("string").alias("text"))
    count_words(learnt).write.parquet(f"{folder}/counts")
    counts = spark.read.parquet(f"{folder}/counts")
    total, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()

    vocabulary = _vocabulary(counts, total, distinct)
    size = 1 << max(10, int(ROWS_PER_ROOT * distinct ** 0.5).bit_length())
    weights = _train(learnt, spark.sparkContext.broadcast(vocabulary), size)
    shared = spark.sparkContext.broadcast((vocabulary, weights))

    rows = documents.select(F.struct(*[c for c in documents.columns if c != text_column]).alias("row"),
                            F.col(text_column).cast("string").alias("text"))

    def score(batches):
        vocabulary, weights = shared.value
        model = BranchModel(vocabulary.masses, vocabulary.depth, weights)
        in_class = np.log10(np.maximum(vocabulary.masses, SMOOTHING))
        types = [pa.int64(), pa.int64(), pa.float64(), pa.list_(pa.int64()), pa.float64()]
        for batch in batches:
            columns = [[] for _ in types]
            for tokens in tokens_of(text_bytes(batch.column("text"))):
                counts, classes = vocabulary.look_up(tokens)
                frequent = counts >= 0
                logs = np.where(frequent, np.log10(np.maximum(counts, 0) + SMOOTHING), 0)
                of_class = model.log_probabilities(classes, tokens.starts) / np.log(10) - in_class[classes]
                sums = [np.add.reduceat(values, tokens.starts) for values in (
                    np.ones(len(counts), np.int64), frequent.astype(np.int64), logs, of_class)]
                rare = np.split(tokens.words[~frequent], np.cumsum(sums[0] - sums[1])[:-1])
                for column, values in zip(columns, (*sums[:3], rare, sums[3])):
                    column.extend(values)
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), *[pa.array(c, t) for c, t in zip(columns, types)]],
                ["row", "n_tokens", "n_frequent", "frequent_logs", "rare", "class_logs"])

    row_type = rows.schema["row"].dataType.simpleString()
    (rows.mapInArrow(score, f"row {row_type}, n_tokens long, n_frequent long, frequent_logs double, "
                            "rare array<long>, class_logs double")
     .withColumn("number", F.monotonically_increasing_id()).write.parquet(f"{folder}/scored"))
    scored = spark.read.parquet(f"{folder}/scored")
    rare = (scored.select("number", F.explode("rare").alias("word")).groupBy("number", "word").agg(
                F.count("*").alias("times")).join(counts.select("word", "n"), "word", "left")
            .groupBy("number").agg(
                F.sum(F.col("times") * F.log10(F.coalesce("n", F.lit(0)) + SMOOTHING)).alias("rare_logs"),
                F.sum(F.when(F.col("n") > 0, F.col("times")).otherwise(0)).alias("n_rare")))
    logs = F.col("frequent_logs") + F.coalesce("rare_logs", F.lit(0.0))
    return scored.join(rare, "number", "left").select(
        "row", "n_tokens", (F.col("n_frequent") + F.coalesce("n_rare", F.lit(0))).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (logs - F.col("n_tokens") * float(np.log10(total + SMOOTHING * (distinct + 1)))).alias("base_score"),
        (logs + F.col("class_logs")).alias("score"))
