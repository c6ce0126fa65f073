"""Nearest neighbours by largest inner product.

Queries and vectors are cut into blocks, and every block of queries meets every
block of vectors in one matrix product.  Embeddings spread over dozens of
dimensions have no small part of the space that holds a query's neighbours: a
tree index finds them only by visiting so many leaves that it compares about as
many pairs, so all are compared and none is missed.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adpulse.llm.storage import prepare_workers, stored

#: Numbers in a block of vectors, and in the scores that are held at once.
BLOCK, SCORES = 1 << 20, 1 << 21
FOUND = pa.schema({"query_id": pa.int64(), "id": pa.int64(), "score": pa.float64()})


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    parts = [c.flatten().to_numpy(zero_copy_only=False) for c in column.chunks]
    return np.concatenate(parts).astype(np.float64).reshape(len(column), -1)


def _exact(x: np.ndarray, y: np.ndarray, row: np.ndarray, col: np.ndarray) -> np.ndarray:
    """Inner products of pairs, summed in one order, so that equal vectors score the same."""
    step = max(1, SCORES // x.shape[1])
    return np.concatenate([np.einsum("ij,ij->i", x[row[i:i + step]], y[col[i:i + step]]) for i in range(0, len(row), step)])


def _compare(k: int) -> Callable:
    """The ``k`` best of a block's vectors for each query."""
    def rows(queries: pa.Table, vectors: pa.Table) -> pa.Table:
        if not len(queries) or not len(vectors):
            return FOUND.empty_table()
        x, y, parts = _matrix(queries["vector"]), _matrix(vectors["vector"]), []
        asked, ids = queries["query_id"].to_numpy(), vectors["id"].to_numpy()
        # what rounding can change in a matrix product
        slack = 4 * np.finfo(float).eps * x.shape[1] * np.linalg.norm(x, axis=1) * np.linalg.norm(y, axis=1).max()
        last, step = max(0, len(y) - k), max(1, SCORES // len(y))
        for i in range(0, len(x), step):
            rough = x[i:i + step] @ y.T
            least = np.partition(rough, last, axis=1)[:, last] - slack[i:i + step]
            row, col = np.nonzero(rough >= least[:, None])
            score = _exact(x[i:i + step], y, row, col)
            order = np.lexsort((ids[col], -score, row))
            row, col, score = row[order], col[order], score[order]
            best = np.arange(len(row)) - np.searchsorted(row, row) < k
            parts.append(pa.table([asked[i + row[best]], ids[col[best]], score[best]], schema=FOUND))
        return pa.concat_tables(parts)
    return rows


def usable(vector: Column) -> Column:
    """Is every component a finite number, and one of them not zero?"""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    return F.coalesce(F.forall(vector, finite) & F.exists(vector, lambda x: x != 0), F.lit(False))


def nearest_neighbours(vectors: DataFrame, is_query: Column, k: int = 20, id_col: str = "vec_id",
                       vector_col: str = "embedding") -> DataFrame:
    """Find the ``k`` vectors with the largest inner product for each query row.

    Returns query_id, ``rank`` from 1, the neighbour's id and ``score`` (double
    precision).  Ties go to smaller ids, and a row isn't its own neighbour.
    All vectors have one length.  Vectors that are null, zero or hold a null or
    non-finite component take no part, nor do rows with a null id.  Ids are
    unique; of repeated rows one is used.  Other columns are ignored.

    The work grows with the number of queries times the number of vectors.
    """
    prepare_workers(vectors.sparkSession)
    rows = stored(vectors.where(usable(F.col(vector_col)) & F.col(id_col).isNotNull()).select(
        F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("vector"), is_query.alias("asks"))
        .dropDuplicates(["id"]), "vectors")
    count, asking, width = rows.agg(F.count("*"), F.count_if("asks"), F.max(F.size("vector"))).first()
    blocks = lambda n: max(1, -(-n * (width or 0) // BLOCK))
    block_of = lambda n: F.pmod(F.xxhash64("id"), F.lit(blocks(n)))
    each = lambda n: F.explode(F.sequence(F.lit(0), F.lit(blocks(n) - 1)).cast("array<bigint>"))
    where = ["query_block", "block"]
    queries = rows.where("asks").select(F.col("id").alias("query_id"), "vector", block_of(asking).alias(where[0]),
                                        each(count).alias(where[1]))
    members = rows.select("id", "vector", each(asking).alias(where[0]), block_of(count).alias(where[1]))
    found = queries.groupBy(*where).cogroup(members.groupBy(*where)).applyInArrow(
        _compare(k + 1), "query_id long, id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return (found.where("id != query_id").withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", F.col("id").alias(id_col), "score"))
