"""Quality scores from regularised quadratic discriminants over text statistics.

Every text is reduced to a few statistics of its characters and words, on scales
where clean prose is about normally distributed.  Each class then has a mean
and a covariance, which is drawn towards the covariance of both classes and
towards a sphere, so that rare classes don't overfit.  A score compares the
two log-densities, read from Mahalanobis distances over Cholesky factors that
are computed once.

Means and covariances are sums over all labelled rows.  They are added up on the
cluster, and only one number for each pair of statistics reaches the driver.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adpulse.llm.storage import prepare_workers, stored
from adpulse.llm.wordhash import IS_WORD, LETTERS, text_slices, word_bounds, word_hashes

SCORE = "quality"
#: How far class covariances are drawn towards the common one, and then towards a sphere.
POOLED, ROUND = 0.3, 0.01


def _kind(chars: str) -> np.ndarray:
    return np.isin(np.arange(256), list(chars.encode()))


#: Bytes that are counted, as a share of all that aren't white space.
KINDS = {
    "capitals": _kind("ABCDEFGHIJKLMNOPQRSTUVWXYZ"), "digits": _kind("0123456789"), "stops": _kind(".,;:?"),
    "quotes": _kind("'\"()-"), "symbols": IS_WORD & ~LETTERS & ~_kind(".,;:?'\"()-"),
}
#: Other statistics: words, words without letters, short words, words that repeat the last one, distinct words, the
#: most frequent word, mean and spread of word lengths, and line ends.
NAMES = [*KINDS, "words", "bare", "short", "repeats", "distinct", "most", "length", "spread", "lines"]


def _odds(part: np.ndarray, whole: np.ndarray) -> np.ndarray:
    """Smoothed log-odds of a share."""
    return np.log((part + 0.5) / (whole - part + 0.5))


def statistics(column: pa.Array) -> Iterator[np.ndarray]:
    """One line of statistics for every text, for runs of texts; null is empty."""
    for _, data, offsets in text_slices(column):
        starts, ends, first = word_bounds(data, offsets)
        count = lambda marks, at: np.diff(np.concatenate([[0], np.cumsum(marks)])[at])
        size, words = count(IS_WORD[data], offsets), np.diff(first)
        lengths = ends - starts
        letters = np.concatenate([[0], np.cumsum(LETTERS[data])])
        text, hashes = np.repeat(np.arange(len(words)), words), word_hashes(data, starts, ends)
        again = np.zeros(len(hashes), bool)
        again[1:] = (hashes[1:] == hashes[:-1]) & (text[1:] == text[:-1])
        order = np.lexsort((hashes, text))
        new = np.ones(len(order), bool)
        new[1:] = (hashes[order][1:] != hashes[order][:-1]) | (text[order][1:] != text[order][:-1])
        runs = np.flatnonzero(new)
        most = np.zeros(len(words), np.int64)
        np.maximum.at(most, text[order][runs], np.diff(runs, append=len(order)))
        mean = count(lengths, first) / np.maximum(words, 1)
        square = count(lengths.astype(float) ** 2, first) / np.maximum(words, 1)
        yield np.column_stack([
            *(_odds(count(marks[data], offsets), size) for marks in KINDS.values()),
            np.log1p(words), _odds(count(letters[ends] == letters[starts], first), words), _odds(count(lengths <= 3, first), words),
            _odds(count(again, first), words), _odds(count(new, first), words), _odds(most, words), np.log1p(mean),
            np.log1p(np.sqrt(np.maximum(square - mean ** 2, 0))), _odds(count(data == 10, offsets), np.diff(offsets)),
        ])


def _measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        values = np.concatenate([*statistics(batch.column("text")), np.zeros((0, len(NAMES)))])
        ends = pa.array(np.arange(len(batch) + 1, dtype=np.int32) * len(NAMES))
        yield pa.RecordBatch.from_arrays(
            [batch.column("id"), pa.ListArray.from_arrays(ends, pa.array(values.ravel()))], ["id", "stats"])


def text_statistics(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Id and ``stats`` (one number for each of ``NAMES``) of every row; a null text is empty."""
    prepare_workers(docs.sparkSession)
    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(
        _measured, f"id {kind}, stats array<double>").withColumnRenamed("id", id_col)


@dataclass(frozen=True)
class Gaussian:
    """A class: its mean, the inverse of its covariance's Cholesky factor, and its log-density there with its share of rows."""

    mean: np.ndarray
    whiten: np.ndarray
    peak: float

    def density(self, x: np.ndarray) -> np.ndarray:
        return self.peak - 0.5 * (((x - self.mean) @ self.whiten.T) ** 2).sum(axis=1)


def discriminants(counts: np.ndarray, sums: np.ndarray, squares: np.ndarray, pooled: float = POOLED,
                  round_: float = ROUND) -> list[Gaussian]:
    """One Gaussian for each class, from its rows' count, sum and sum of outer products."""
    size, n = sums.shape[1], np.maximum(counts, 1)[:, None]
    mean = sums / n
    scatter = squares - mean[:, :, None] * sums[:, None, :]
    common = scatter.sum(axis=0) / max(counts.sum(), 1)
    scale = np.sqrt(np.maximum(np.diag(common), 1e-6))
    out = []
    for k in range(len(counts)):
        own = (1 - pooled) * scatter[k] / n[k] + pooled * common if counts[k] > 1 else common
        own = own / np.outer(scale, scale)
        own = (1 - round_) * own + round_ * max(np.trace(own) / size, 1e-6) * np.eye(size)
        factor = np.linalg.cholesky(own)
        out.append(Gaussian(mean[k], np.linalg.inv(factor) / scale,
                            float(np.log((counts[k] + 0.5) / (counts.sum() + 1)) - np.log(np.diag(factor)).sum())))
    return out


def _moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sums of products of a leading 1 and the statistics, for each label."""
    size = len(NAMES) + 1
    total = np.zeros((2, size, size))
    for batch in batches:
        stats = batch.column("stats").flatten().to_numpy().reshape(len(batch), -1)
        x, label = np.column_stack([np.ones(len(stats)), stats]), batch.column("label").to_numpy()
        for k in (0, 1):
            total[k] += x[label == k].T @ x[label == k]
    yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())], ["place", "value"])


def fit(stats: DataFrame, labels: DataFrame, id_col: str = "doc_id", label_col: str = "quality") -> list[Gaussian]:
    """Fit both classes to all rows of ``stats`` that have a label of 0 or 1."""
    known = labels.where(F.col(label_col).isin(0, 1)).select(id_col, F.col(label_col).cast("int").alias("label"))
    sums = (stats.join(known, id_col).select("stats", "label").mapInArrow(_moments, "place long, value double")
            .groupBy("place").agg(F.sum("value").alias("value")))
    size = len(NAMES) + 1
    total = np.zeros(2 * size * size)
    for place, value in sums.collect():
        total[place] = value
    total = total.reshape(2, size, size)
    return discriminants(total[:, 0, 0], total[:, 0, 1:], total[:, 1:, 1:])


def _scorer(classes: list[Gaussian]) -> Callable:
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = batch.column("stats").flatten().to_numpy().reshape(len(batch), -1)
            low, high = (c.density(x) for c in classes)
            score = 0.5 + 0.5 * np.tanh(0.5 * (high - low))
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(score)], ["id", SCORE])
    return rows


def quality_scores(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   label_col: str = "quality") -> DataFrame:
    """Learn from labelled rows and score all: the id, and ``quality`` from 0 to 1, higher if label 1 is likelier.

    Whole texts are read, and only texts.  Null texts are empty, and empty texts
    get the score that their statistics give.  Rows that share an id share its
    label.  Labels that are null or neither 0 nor 1 teach nothing; without
    labels of a class, scores follow the other one.  Null ids are passed
    through; other columns are ignored.
    """
    stats = stored(text_statistics(docs, id_col, text_col), "text-statistics")
    kind = docs.schema[id_col].dataType.simpleString()
    return stats.withColumnRenamed(id_col, "id").mapInArrow(
        _scorer(fit(stats, labels, id_col, label_col)), f"id {kind}, {SCORE} double").withColumnRenamed("id", id_col)
