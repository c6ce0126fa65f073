"""Helpers shared by operators."""

from __future__ import annotations

from pyspark.sql import DataFrame

from adpulse.session import checkpoint_root


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` once to the session's checkpoint folder and read it back.

    Used where several branches of one plan read the same intermediate
    result: without it, Spark would recompute (rescan, re-shuffle) the
    intermediate for every branch.  The copy also cuts lineage, so a lost
    executor recomputes from the copy rather than from the source.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
