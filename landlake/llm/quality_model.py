"""Document quality scores from text statistics with a kernel model.

Each text gives a short vector of statistics.  Random Fourier features turn
it into an approximation of a Gaussian kernel, a ridge regression is solved
from normal equations that tasks sum up in parallel, and an isotonic
regression on rows the ridge never saw turns its output into a probability.

Defined cases: a null or empty text has all-zero word statistics and gets a
score like any other; without both labels in the training rows every score is
the share of good ones (0.5 without any rows).
"""

from __future__ import annotations

from dataclasses import dataclass
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landlake.llm.batches import summed, text_bytes
from landlake.session import ship_package

FEATURES = 256
KERNEL_WIDTH = 3.0            # in standard deviations of the statistics
RIDGE = 1e-3
KEEP_SCORE = 0.3
CALIBRATION_STEPS = 1000      # distinct ridge outputs told apart by the calibration

_GROUPS = [b"|", b"!?", b"#$%&*<>@=+^~\\{}[]", b".,;:", b"0123456789", bytes(range(65, 91)),
           bytes(range(97, 123)), b"\n", bytes(range(128, 192)), bytes(range(192, 256))]
_LETTER_GROUPS = np.zeros((256, len(_GROUPS)))
for _column, _letters in enumerate(_GROUPS):
    _LETTER_GROUPS[list(_letters), _column] = 1.0


def statistics(text: bytes) -> np.ndarray:
    """Shares of letter groups and of repeated words, word pairs and lines, and lengths."""
    letters = np.bincount(np.frombuffer(text, np.uint8), minlength=256) @ _LETTER_GROUPS
    words = text.split()
    lines = text.split(b"\n")
    n = max(1, len(words))
    return np.concatenate((np.sqrt(letters / max(1, len(text))), [
        np.log10(1 + len(words)), sum(map(len, words)) / n / 10, len(set(words)) / n,
        len(set(zip(words, words[1:]))) / n, sum(map(eq, words, words[1:])) / n,
        len(set(lines)) / len(lines)]))


@dataclass
class QualityModel:
    mean: np.ndarray
    scale: np.ndarray
    directions: np.ndarray
    phases: np.ndarray
    weights: np.ndarray
    inputs: np.ndarray
    outputs: np.ndarray

    def features(self, stats: np.ndarray) -> np.ndarray:
        waves = np.cos((stats - self.mean) / self.scale @ self.directions + self.phases)
        return np.hstack((waves * np.sqrt(2 / waves.shape[1]), np.ones((len(stats), 1))))

    def raw(self, stats: np.ndarray) -> np.ndarray:
        return self.features(stats) @ self.weights

    def score(self, stats: np.ndarray) -> np.ndarray:
        return np.clip(np.interp(self.raw(stats), self.inputs, self.outputs), 0.0, 1.0)


def _matrix(column: pa.Array) -> np.ndarray:
    return np.array(column.to_pylist(), float).reshape(len(column), -1)


def document_statistics(documents: DataFrame, text_column: str = "text") -> DataFrame:
    """``doc_id`` and the ``stats`` of its text."""
    ship_package(documents.sparkSession)

    def measure(batches):
        for batch in batches:
            stats = [statistics(text) for text in text_bytes(batch.column("text"))]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(stats, pa.list_(pa.float64()))],
                                             ["doc_id", "stats"])

    return documents.select("doc_id", F.col(text_column).cast("string").alias("text")).mapInArrow(
        measure, f"doc_id {documents.schema['doc_id'].dataType.simpleString()}, stats array<double>")


def train(labelled: DataFrame, seed: int = 7) -> QualityModel:
    """Fit on rows of ``stats``, ``label`` (0 or 1) and ``calibrate``.

    Rows with ``calibrate`` fit the isotonic step, all others the ridge.
    """
    ship_package(labelled.sparkSession)
    labelled = labelled.where("label is not null").select("stats", F.col("label").cast("double"), "calibrate")
    width = len(statistics(b""))
    moments = labelled.agg(*[f(F.col("stats")[i]) for f in (F.avg, F.stddev_pop) for i in range(width)],
                           F.avg("label")).first()
    share = moments[-1]
    random = np.random.default_rng(seed)
    model = QualityModel(
        np.array([m or 0.0 for m in moments[:width]]), np.array([s or 1.0 for s in moments[width:-1]]),
        random.normal(0, 1 / KERNEL_WIDTH, (width, FEATURES)), random.uniform(0, 2 * np.pi, FEATURES),
        np.zeros(FEATURES + 1), np.zeros(1), np.array([0.5 if share is None else share]))
    if share in (None, 0.0, 1.0):
        return model

    def equations(batches):
        total = np.zeros((FEATURES + 1, FEATURES + 2))
        for batch in batches:
            x = model.features(_matrix(batch.column("stats")))
            total += x.T @ np.column_stack((x, batch.column("label").to_numpy()))
        yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary())], ["sums"])

    sums = summed(labelled.where("not calibrate").mapInArrow(equations, "sums binary"),
                  (FEATURES + 1) * (FEATURES + 2), float).reshape(FEATURES + 1, FEATURES + 2)
    rows = max(1.0, sums[-1, -2])
    model.weights = np.linalg.solve(sums[:, :-1] + RIDGE * rows * np.eye(FEATURES + 1) / FEATURES, sums[:, -1])

    def outputs(batches):
        for batch in batches:
            raw = np.round(model.raw(_matrix(batch.column("stats"))) * CALIBRATION_STEPS) / CALIBRATION_STEPS
            yield pa.RecordBatch.from_arrays([pa.array(raw), batch.column("label")], ["raw", "label"])

    steps = (labelled.where("calibrate").mapInArrow(outputs, "raw double, label double")
             .groupBy("raw").agg(F.avg("label").alias("label"), F.count("*").cast("double").alias("weight")))
    if not steps.isEmpty():
        fitted = IsotonicRegression(featuresCol="raw", labelCol="label", weightCol="weight").fit(steps)
        model.inputs, model.outputs = fitted.boundaries.toArray(), fitted.predictions.toArray()
    else:
        model.inputs, model.outputs = np.array([0.0, 1.0]), np.array([0.0, 1.0])
    return model


def score_statistics(stats: DataFrame, model: QualityModel) -> DataFrame:
    """``stats`` rows with their ``score``."""
    shared = stats.sparkSession.sparkContext.broadcast(model)

    def score(batches):
        for batch in batches:
            scores = shared.value.score(_matrix(batch.column("stats"))) if batch.num_rows else []
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(scores, pa.float64())],
                                             ["doc_id", "score"])

    return stats.select("doc_id", "stats").mapInArrow(
        score, f"doc_id {stats.schema['doc_id'].dataType.simpleString()}, score double")


def keep_good_documents(documents: DataFrame, model: QualityModel, least: float = KEEP_SCORE,
                        text_column: str = "text") -> DataFrame:
    """The rows of ``documents`` that score at least ``least``, unchanged."""
    ship_package(documents.sparkSession)
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def keep(batches):
        for batch in batches:
            if batch.num_rows:
                stats = np.array([statistics(text) for text in text_bytes(batch.column(text_column))])
                yield batch.filter(pa.array(shared.value.score(stats) >= least))

    return documents.mapInArrow(keep, documents.schema)
