"""Generic table steps the jobs share: membership tests, lookups, the
entities not seen before, and ordered top rows.

All are equi-joins planned by Spark: the engine broadcasts a side whose
size it has measured (file statistics or, with adaptive execution, the
actual shuffle output) and otherwise runs a shuffle join whose skewed
partitions it splits.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def membership_filter(df: DataFrame, members: DataFrame, keys) -> DataFrame:
    """Rows of ``df`` whose ``keys`` appear in ``members`` (each row once)."""
    return df.join(members.select(*keys), list(keys), "left_semi")


def keyed_lookup(df: DataFrame, state: DataFrame, keys, columns) -> DataFrame:
    """Attach ``columns`` of ``state`` by key; null where the key is absent.
    ``state`` must hold at most one row per key."""
    return df.join(state.select(*keys, *columns), list(keys), "left")


def unseen_entities(batch: DataFrame, history: DataFrame | None, keys, first=()) -> DataFrame:
    """Distinct ``keys`` of ``batch`` not present in ``history``, with the
    smallest value of each column in ``first``."""
    fresh = batch.groupBy(*keys).agg(*map(F.min, first)).toDF(*keys, *first) if first else batch.select(*keys).distinct()
    return fresh if history is None else fresh.join(history.select(*keys), list(keys), "left_anti")


def top_rows(df: DataFrame, order: list[Column], n: int) -> DataFrame:
    """The first ``n`` rows under a total ``order`` (add a tiebreak column
    so the result is deterministic); planned as a per-partition top-n."""
    return df.orderBy(*order).limit(n)


def with_rank(df: DataFrame, order: list[Column], n: int, name: str = "rank") -> DataFrame:
    """``top_rows`` with a 1-based rank column."""
    from pyspark.sql import Window
    top = top_rows(df, order, n)
    return top.select(F.row_number().over(Window.orderBy(*order)).alias(name), *df.columns)
