"""Whitening embeddings by a shifted Cholesky QR factorization.

The centred vectors are the rows of a tall matrix.  Each pass sums its Gram
matrix over the cluster and takes the Cholesky factor; the next pass divides
the rows by all factors so far, by triangular solves, and so comes closer to
orthogonal columns.  The first Gram matrix is shifted so that the factor exists
for nearly dependent columns too.  The product of the factors has the singular
values and right singular vectors of the whole matrix.

Entries are whole numbers of ``1 / steps``, so their sums are exact, and rows are
centred without rounding large values.  Only sums for each pair of dimensions
reach the driver, however many vectors there are.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adpulse.llm.storage import prepare_workers, stored

#: Gram passes; the first is shifted.
PASSES = 3
#: Vectors handled at once.
BLOCK = 4096
#: Smaller singular values, as a part of the largest, are rounding errors.
TINY = 1e-12


def matrices(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Array, np.ndarray]]:
    """Ids and whole-number vectors (one per line) of each batch."""
    for batch in batches:
        for part in (batch.slice(i, BLOCK) for i in range(0, len(batch), BLOCK)):
            column = part.column("vector")
            yield part.column("id"), column.flatten().to_numpy().reshape(len(column), -1)


class Spread:
    """Centre and scale of a set of whole-number vectors."""

    def __init__(self, n: int, sums: list[int]) -> None:
        self.n, self.sums, self.factors = n, sums, []
        self.whole = np.array([s // n for s in sums], np.int64)
        self.part = np.array([s % n / n for s in sums])

    def centred(self, x: np.ndarray) -> np.ndarray:
        return (x - self.whole) - self.part

    def orthogonal(self, x: np.ndarray) -> np.ndarray:
        """Centred rows, divided by every factor found so far."""
        rows = self.centred(x)
        for r in self.factors:
            rows = divided(rows, r)
        return rows

    def deviations(self, x: np.ndarray) -> list[int]:
        """Exact sum of squares of n * x - sums for every row."""
        widest = int(max(np.abs(x - self.whole).max(initial=0), 1)) + 1
        if (self.n * widest) ** 2 * x.shape[1] < 1 << 63:
            away = self.n * (x - self.whole) - np.array([s % self.n for s in self.sums], np.int64)
            return (away * away).sum(axis=1).tolist()
        return [sum((self.n * int(v) - s) ** 2 for v, s in zip(row, self.sums)) for row in x]


def divided(rows: np.ndarray, r: np.ndarray) -> np.ndarray:
    """Solve ``out @ r = rows`` for an upper triangular ``r``."""
    out = np.empty_like(rows)
    for j in range(len(r)):
        out[:, j] = (rows[:, j] - out[:, :j] @ r[:j, j]) / r[j, j]
    return out


def _sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sums over each block in every dimension, which fit in 64 bits."""
    for _, x in matrices(batches):
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(x.shape[1])), pa.array(np.full(x.shape[1], len(x))),
                                          pa.array(x.sum(axis=0))], ["i", "n", "value"])


def _gram(rows_of: Callable[[np.ndarray], np.ndarray]) -> Callable:
    """The upper triangle of the Gram matrix of a task's rows."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for _, x in matrices(batches):
            a = rows_of(x)
            total = total + a.T @ a
        if np.ndim(total):
            places = np.triu_indices(len(total))
            yield pa.RecordBatch.from_arrays([*map(pa.array, places), pa.array(total[places])], ["i", "j", "value"])
    return rows


def gram(vectors: DataFrame, rows_of: Callable[[np.ndarray], np.ndarray], size: int) -> np.ndarray:
    """Gram matrix of what ``rows_of`` makes of all vectors."""
    sums = vectors.mapInArrow(_gram(rows_of), "i long, j long, value double").groupBy("i", "j").agg(F.sum("value").alias("value"))
    out = np.zeros((size, size))
    for i, j, value in sums.collect():
        out[i, j] = out[j, i] = value
    return out


def fit(vectors: DataFrame, size: int) -> tuple[Spread, np.ndarray, np.ndarray]:
    """Centre, variances along the components (falling), and components (one per line)."""
    found = vectors.mapInArrow(_sums, "i long, n long, value long").groupBy("i").agg(
        F.sum("n"), F.sum(F.col("value").cast("decimal(28,0)"))).sort("i").collect()
    spread = Spread(found[0][1], [int(row[2]) for row in found])
    r, eps = np.eye(size), np.finfo(float).eps
    for turn in range(PASSES):
        g = gram(vectors, spread.orthogonal, size)
        shift = 11 * (spread.n + size + 1) * size * eps * np.linalg.norm(g, 2)
        if turn and np.linalg.eigvalsh(g)[0] > 0.5:
            shift = 0.0
        elif not shift:  # all vectors are equal
            break
        factor = np.linalg.cholesky(g + min(shift, np.trace(g)) * np.eye(size)).T
        spread.factors.append(factor)
        r = factor @ r
    # The columns are orthogonal now, but for those that depend on others; their Gram matrix tells which.
    weights, axes = np.linalg.eigh(gram(vectors, spread.orthogonal, size))
    _, scale, components = np.linalg.svd(np.sqrt(np.maximum(weights, 0))[:, None] * axes.T @ r)
    components *= np.sign(components[np.arange(size), np.abs(components).argmax(axis=1)])[:, None]
    return spread, scale ** 2 / spread.n, components


def whole_vectors(table: DataFrame, id_col: str, vector_col: str, steps: int, shift: int) -> DataFrame:
    """Ids and vectors in whole steps, without unusable ones."""
    usable = (F.size(vector_col) > 0) & F.forall(vector_col, lambda v: v.isNotNull() & (F.abs(v.cast("double")) < (1 << 40)))
    whole = F.when(usable, F.transform(vector_col, lambda v: F.floor(v.cast("double") * steps).cast("long") + shift))
    return table.select(F.col(id_col).alias("id"), whole.alias("vector")).where("vector IS NOT NULL")


def whitened(table: DataFrame, most: int = 32, steps: int = 64, shift: int = 1_000_000, id_col: str = "vec_id",
             vector_col: str = "embedding") -> DataFrame:
    """Project all vectors on their ``most`` main components, each with variance 1.

    An entry c counts as floor(steps * c) + shift.  Returns one row per vector and
    component: the id, ``component`` (from 1, by falling variance), ``n``
    (vectors), ``deviation`` (exact sum of squares of n times the distance from
    the mean in each dimension, a decimal), ``whitened``, ``explained`` (the
    component's share of all variance) and ``identity_error`` (how far the
    covariance of ``whitened`` is from the identity, measured on all vectors).

    Vectors that are null or empty, or hold null or non-finite entries or such
    of 2**40 and more, take no part.  If lengths differ, only vectors of the
    most frequent length do (the longest of several such).  Components without
    variance are left out, so equal vectors, a single one or none give no rows.
    Null and repeated ids are passed through; other columns are ignored.
    """
    prepare_workers(table.sparkSession)
    kind = table.schema[id_col].dataType.simpleString()
    schema = (f"`{id_col}` {kind}, component int, n long, deviation decimal(38,0), whitened double, explained double, "
              "identity_error double")
    vectors = stored(whole_vectors(table, id_col, vector_col, steps, shift), "vectors")
    length = vectors.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    if length is None:
        return table.sparkSession.createDataFrame([], schema)
    size = length["size"]
    vectors = vectors.where(F.size("vector") == size)
    spread, variances, components = fit(vectors, size)
    kept = min(most, int((variances > variances[0] * TINY ** 2).sum())) if variances[0] > 0 else 0
    explained = variances[:kept] / (variances.sum() or 1)
    axes = (components[:kept] / np.sqrt(variances[:kept])[:, None]).T
    project = lambda x: spread.centred(x) @ axes
    error = float(np.abs(gram(vectors, project, kept) / spread.n - np.eye(kept)).max()) if kept else 0.0

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, x in matrices(batches) if kept else ():
            each = np.repeat(np.arange(len(x)), kept)
            count = len(each)
            yield pa.RecordBatch.from_arrays([
                ids.take(pa.array(each)), pa.array(np.tile(np.arange(1, kept + 1, dtype=np.int32), len(x))),
                pa.array(np.full(count, spread.n)), pa.array(spread.deviations(x), pa.decimal128(38, 0)).take(pa.array(each)),
                pa.array(project(x).ravel()), pa.array(np.tile(explained, len(x))), pa.array(np.full(count, error)),
            ], [id_col, "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return vectors.mapInArrow(rows, schema)
