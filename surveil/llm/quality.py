"""Text quality by regularised quadratic discriminant analysis.

Every text becomes a short vector of statistics (length, case, symbols,
repetition and so on), transformed so that each is roughly bell-shaped.  Good
and bad texts are two normal distributions over these vectors.  Their
covariances are shrunk towards the common one and towards its diagonal, so
statistics that never vary in one class do no harm.  The score compares the
Mahalanobis log-densities of a text under both.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from surveil.llm.staging import map_batches, staged, texts, type_of
from surveil.llm.words import text_runs, word_hashes
from surveil.session import ship_package

STATISTICS = ("log_words", "word_length", "upper", "symbols", "digits", "stops", "repeats", "distinct", "symbol_words")


def _among(chars: str) -> np.ndarray:
    table = np.zeros(256, dtype=bool)
    table[list(chars.encode())] = True
    return table


_UPPER = _among("ABCDEFGHIJKLMNOPQRSTUVWXYZ")
_LETTERS = _UPPER | _among("abcdefghijklmnopqrstuvwxyz")
_LETTERS[128:] = True
_DIGITS = _among("0123456789")
_STOPS = _among(".,;:?'\"()-")
_SYMBOLS = _among("!#$%&*+/<=>@[\\]^_`{|}~")


def text_statistics(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The transformed statistics of every text of a run."""
    n = len(offsets) - 1
    starts, h = word_hashes(data, offsets)
    row = np.searchsorted(offsets, starts, side="right") - 1
    words = np.bincount(row, minlength=n)
    same = np.zeros(len(h), dtype=bool)
    same[1:] = (h[1:] == h[:-1]) & (row[1:] == row[:-1])
    order = np.lexsort((h, row))
    first = np.ones(len(h), dtype=bool)
    first[1:] = (h[order][1:] != h[order][:-1]) | (row[order][1:] != row[order][:-1])
    distinct = np.bincount(row[order][first], minlength=n)

    def count(table: np.ndarray) -> np.ndarray:
        at = np.flatnonzero(table[data])
        return np.diff(np.searchsorted(at, offsets))

    letters, symbols = count(_LETTERS), np.flatnonzero(_SYMBOLS[data])
    marked = np.unique(np.searchsorted(starts, symbols, side="right") - 1)
    some, size = np.maximum(words, 1), np.maximum(np.diff(offsets), 1)
    def share(part: np.ndarray, whole: np.ndarray) -> np.ndarray:
        return np.log(0.002 + part / np.maximum(whole, 1))

    return np.stack([
        np.log1p(words), np.log1p(size / some), share(count(_UPPER), letters), share(np.diff(np.searchsorted(symbols, offsets)), size),
        share(count(_DIGITS), size), share(count(_STOPS), size), share(np.bincount(row[same], minlength=n), some),
        np.log(np.maximum(distinct, 1)) / np.log1p(some), share(np.bincount(row[marked[marked >= 0]], minlength=n), some),
    ], axis=1)


@dataclass
class QualityModel:
    """Mean, inverse Cholesky factor and log-determinant of both classes."""

    means: np.ndarray
    factors: np.ndarray
    logs: np.ndarray
    prior: float
    scale: float

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability that each row of statistics belongs to class 1."""
        if not len(self.means):
            return np.full(len(x), self.prior)
        density = [-0.5 * (((x - m) @ f.T) ** 2).sum(axis=1) - log for m, f, log in zip(self.means, self.factors, self.logs, strict=True)]
        odds = self.scale * (density[1] - density[0]) + np.log(self.prior / (1 - self.prior))
        return 1 / (1 + np.exp(-np.clip(odds, -50, 50)))


def _measured(column: pa.Array) -> np.ndarray:
    return np.concatenate([np.zeros((0, len(STATISTICS))), *(text_statistics(data, offsets) for _, data, offsets in text_runs(column))])


def measure_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, statistics)`` of every whole text; null counts as empty."""
    def each(batch: pa.RecordBatch) -> pa.RecordBatch:
        rows = _measured(batch.column("text"))
        values = pa.FixedSizeListArray.from_arrays(pa.array(rows.ravel()), rows.shape[1]).cast(pa.list_(pa.float64()))
        return pa.RecordBatch.from_arrays([batch.column("id"), values], ["id", "statistics"])

    rows = texts(docs, text_col).select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return map_batches(rows, each, f"id {type_of(docs, id_col)}, statistics array<double>").withColumnRenamed("id", id_col)


def train_quality_model(measured: DataFrame, label_col: str, common: float = 0.1, diagonal: float = 0.05,
                        scale: float = 0.5) -> QualityModel:
    """Fit both classes on all rows of ``measured`` whose label is 0 or 1.

    Only sums of the statistics and of their products leave the tasks.
    ``common`` and ``diagonal`` are the shares of the common covariance and of
    its diagonal in each class's covariance.  ``scale`` tempers the log-density
    difference, since statistics of one text are not independent.  With fewer
    than two rows in a class the score is the share of label 1 (a half without
    labels).
    """
    size = len(STATISTICS)

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((2, 1 + size + size * size))
        for batch in batches:
            x = batch.column("statistics").flatten().to_numpy().reshape(-1, size)
            y = batch.column("label").to_numpy()
            for c in (0, 1):
                own = x[y == c]
                total[c] += np.concatenate(([len(own)], own.sum(axis=0), (own.T @ own).ravel()))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())], ["place", "value"])

    ship_package(measured.sparkSession)
    rows = measured.select("statistics", F.col(label_col).cast("int").alias("label")).where("label in (0, 1)")
    summed = rows.mapInArrow(sums, "place long, value double").groupBy("place").agg(F.sum("value").alias("value")).collect()
    total = np.zeros(2 * (1 + size + size * size))
    for r in summed:
        total[r["place"]] = r["value"]
    total = total.reshape(2, -1)
    count = total[:, 0]
    prior = float((count[1] + 1) / (count.sum() + 2))
    if count.min() < 2:
        return QualityModel(np.zeros((0, size)), np.zeros((0, size, size)), np.zeros(0), prior, scale)
    means = total[:, 1: 1 + size] / count[:, None]
    own = total[:, 1 + size:].reshape(2, size, size) / count[:, None, None] - means[:, :, None] * means[:, None, :]
    pooled = (own * count[:, None, None]).sum(axis=0) / count.sum()
    factors, logs = [], []
    for c in (0, 1):
        covariance = (1 - common - diagonal) * own[c] + common * pooled + diagonal * np.diag(np.diag(pooled)) + 1e-6 * np.eye(size)
        lower = np.linalg.cholesky(covariance)
        factors.append(np.linalg.inv(lower))
        logs.append(np.log(np.diag(lower)).sum())
    return QualityModel(means, np.array(factors), np.array(logs), prior, scale)


def learn_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  label_col: str = "quality") -> tuple[QualityModel, DataFrame]:
    """Fit a model on the labelled documents; also gives the statistics of all.

    Repeated labels of one document each count; null labels and ids do not.
    """
    measured = staged(measure_texts(docs, id_col, text_col), "text_statistics")
    known = labels.select(F.col(id_col), F.col(label_col).alias("_label")).where(F.col("_label").isNotNull())
    return train_quality_model(measured.join(known, id_col), "_label"), measured


def score_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  label_col: str = "quality", least_score: float = 0.3) -> DataFrame:
    """Score every document after learning from ``labels`` (id, 0 or 1).

    One row for each row of ``docs``: its id, ``score`` (0 to 1, higher: label
    1 is likelier) and ``predicted``, 1 if the score reaches ``least_score``.
    Each text is read once.  Empty and null texts are scored like others.
    """
    model, measured = learn_quality(docs, labels, id_col, text_col, label_col)

    def each(batch: pa.RecordBatch) -> pa.RecordBatch:
        x = batch.column("statistics").flatten().to_numpy().reshape(-1, len(STATISTICS))
        return pa.RecordBatch.from_arrays([batch.column("id"), pa.array(model.score(x))], ["id", "score"])

    scored = map_batches(measured.withColumnRenamed(id_col, "id"), each, f"id {type_of(docs, id_col)}, score double")
    return scored.select(F.col("id").alias(id_col), "score", (F.col("score") >= least_score).cast("int").alias("predicted"))


def keep_good_texts(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    label_col: str = "quality", least_score: float = 0.3) -> DataFrame:
    """The documents, unchanged, whose score reaches ``least_score``."""
    model, _ = learn_quality(docs, labels, id_col, text_col, label_col)

    ship_package(docs.sparkSession)

    @F.arrow_udf("double")
    def score(column: pa.Array) -> pa.Array:
        return pa.array(model.score(_measured(column)))

    return docs.where(score(F.col(text_col).cast("string")) >= least_score)
