"""Device profiles from cell writes: the latest non-null write of each
column wins, ordered by (write time, feed order).

A write touches only its non-null cells, so a null never erases a value,
and a late write with an older time loses to newer ones whenever it
arrives.  Each column is reduced with ``max_by`` under a map-side partial
aggregate, so a device with very many writes is pre-reduced per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adpulse.operators.relational import keyed_lookup

PROFILE_COLUMNS = ("device", "qid", "uid")


def profile_upsert(puts: DataFrame, key: str = "row_key",
                   columns=PROFILE_COLUMNS) -> DataFrame:
    """One current row per key; works the same on a union of old and new rows."""
    order = F.struct("time", "seq")
    return puts.groupBy(key).agg(*[
        F.max_by(c, F.when(F.col(c).isNotNull(), order)).alias(c) for c in columns])


def profile_state(puts: DataFrame, key: str = "row_key", columns=PROFILE_COLUMNS) -> DataFrame:
    """Per key and column: the winning value with its (time, seq).

    Merging two states is the same reduction over their union, which makes
    incremental (per-batch) upserts exact and replay-safe.
    """
    order = F.struct("time", "seq")
    return puts.groupBy(key).agg(*[
        F.max_by(F.struct(F.col(c).alias("v"), order.alias("o")),
                 F.when(F.col(c).isNotNull(), order)).alias(c) for c in columns])


def reduce_states(states: DataFrame, key: str = "row_key", columns=PROFILE_COLUMNS) -> DataFrame:
    """Combine any number of partial states; the later (time, seq) of each
    column wins, so the order in which partials arrive does not matter."""
    return states.groupBy(key).agg(*[
        F.max_by(c, F.col(f"{c}.o")).alias(c) for c in columns])


def merge_states(state: DataFrame, other: DataFrame, key: str = "row_key",
                 columns=PROFILE_COLUMNS) -> DataFrame:
    """Combine two profile states."""
    return reduce_states(state.unionByName(other), key, columns)


def state_to_profile(state: DataFrame, key: str = "row_key", columns=PROFILE_COLUMNS) -> DataFrame:
    return state.select(key, *[F.col(f"{c}.v").alias(c) for c in columns])


def lookup_profiles(events: DataFrame, profile: DataFrame, on: str = "ime",
                    key: str = "row_key", columns=("qid", "uid"), prefix: str = "profile_") -> DataFrame:
    """Attach profile columns to events; null where no profile matches.

    Left join on the device: the profile side has one row per device, so
    the engine broadcasts it when small and otherwise splits a hot device's
    event partition with its skew-join handling.
    """
    p = profile.select(F.col(key).alias(on), *[F.col(c).alias(prefix + c) for c in columns])
    return keyed_lookup(events, p, [on], [prefix + c for c in columns])
