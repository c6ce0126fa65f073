"""Streaming daily KPIs on keyed state.

Each device's contribution to the daily counts depends only on its own set
of active days.  The stream keeps that set per device in Spark's state
store (``applyInPandasWithState``; use the RocksDB provider for large
device counts).  When a micro-batch adds days to a device, the device emits
the change of its contribution per day (old set versus new set); devices
with no new day emit nothing.  ``foreachBatch`` sums the changes per day
and folds them into the daily table of the previous batch.

A batch therefore reads only the state of the devices it contains, never
the history of all devices.  State versions are tied to batch ids, so a
batch replayed after a failure recomputes the same changes from the
previous state version, and the daily table written for a batch id is
derived from the table of the batch before it.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from datetime import timedelta

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from adpulse.functions.time import epoch_millis_to_ts
from adpulse.operators import adlog, kpi
from adpulse.session import state_partitions, use_utc
from adpulse.streaming.adlog import reject_landing
from adpulse.streaming.sinks import BatchLog

DELTA_SCHEMA = "day date, active long, new_users long, retained_1d long, streak_7d long"
STATE_SCHEMA = "days array<date>"
STREAK = 7


def contributions(days) -> dict:
    """Per active day of one device: (active, new, retained, streak) flags."""
    present = set(days)
    first = min(present) if present else None
    out = {}
    for d in present:
        retained = (d - timedelta(days=1)) in present
        streak = all((d - timedelta(days=k)) in present for k in range(1, STREAK + 1))
        out[d] = (1, int(d == first), int(retained), int(streak))
    return out


def distinct_pairs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Drop repeated rows within each piece of a task, so a busy device doesn't send all its events to one group."""
    for rows in batches:
        yield rows.drop_duplicates()


def device_deltas(key, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Changes of one device's daily contributions caused by this batch."""
    old = list(state.get[0]) if state.exists else []
    days = set(old)
    for pdf in batches:
        days.update(pdf["day"].dropna().unique().tolist())
    if len(days) == len(old):
        return
    state.update((sorted(days),))
    before, after = contributions(old), contributions(days)
    rows = []
    for d in set(before) | set(after):
        b, a = before.get(d, (0, 0, 0, 0)), after.get(d, (0, 0, 0, 0))
        diff = tuple(x - y for x, y in zip(a, b))
        if any(diff):
            rows.append((d, *diff))
    if rows:
        yield pd.DataFrame(rows, columns=["day", "active", "new_users", "retained_1d", "streak_7d"])


class DailyState:
    """Daily counts, report and published rows after each batch."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.daily = BatchLog(spark, f"{root}/daily")
        self.report = BatchLog(spark, f"{root}/report")
        self.published = BatchLog(spark, f"{root}/published")

    def fold(self, deltas: DataFrame, batch_id: int) -> None:
        spark = self.spark
        prev = self.daily.latest(before=batch_id)
        if prev is None:
            prev = spark.createDataFrame([], DELTA_SCHEMA)
        add = deltas.groupBy("day").agg(*[F.sum(m).alias(m) for m in kpi.METRICS])
        j = prev.alias("p").join(add.alias("d"), "day", "full")
        daily = j.select("day", *[(F.coalesce(F.col(f"p.{m}"), F.lit(0))
                                   + F.coalesce(F.col(f"d.{m}"), F.lit(0))).cast("bigint").alias(m)
                                  for m in kpi.METRICS]).where(F.col("active") > 0)
        report = kpi.day_over_day(spark.read.parquet(self.daily.write(daily, batch_id)))
        report_path = self.report.write(report, batch_id)
        self.published.write(kpi.kpi_publish(spark.read.parquet(report_path)), batch_id)


def ad_kpi_stream(spark: SparkSession, records: DataFrame, state_root: str, checkpoint: str,
                  trigger: dict | None = None,
                  partitions: int | None = None) -> tuple[StreamingQuery, StreamingQuery]:
    """Start the KPI query and the quarantine writer over one record stream.

    Production runs use ``trigger={"processingTime": "5 seconds"}``;
    ``partitions`` sets the state partitions on first start.
    """
    use_utc(spark)
    t = trigger or {"processingTime": "5 seconds"}
    # Ship the per-device function by value, so Python workers need not be
    # able to import this package.
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    parsed = adlog.parse_columns(records)
    pairs = (parsed.where(F.col("reason").isNull())
             .select(F.to_date(epoch_millis_to_ts("time")).alias("day"),
                     adlog.device("ime").alias("ime"))
             .where(F.col("ime").isNotNull() & F.col("day").isNotNull()))
    deltas = pairs.mapInPandas(distinct_pairs, pairs.schema).groupBy("ime").applyInPandasWithState(
        device_deltas, DELTA_SCHEMA, STATE_SCHEMA, "append", GroupStateTimeout.NoTimeout)
    daily = DailyState(spark, state_root)
    with state_partitions(spark, partitions):
        q1 = (deltas.writeStream.foreachBatch(lambda df, bid: daily.fold(df, bid))
              .option("checkpointLocation", f"{checkpoint}/kpi").trigger(**t).start())
    q2 = reject_landing(records, f"{state_root}/quarantine", f"{checkpoint}/quarantine", t, partitions)
    return q1, q2


def current_report(spark: SparkSession, state_root: str) -> DataFrame | None:
    rep = DailyState(spark, state_root).report.latest()
    return None if rep is None else rep.orderBy("day")


def device_days(spark: SparkSession, checkpoint: str) -> DataFrame:
    """The device-activity state table: one row per (day, ime), read from
    the KPI query's state store (Spark's state data source)."""
    st = spark.read.format("statestore").load(f"{checkpoint}/kpi")
    return st.select(F.col("key.ime").alias("ime"),
                     F.explode("value.groupState.days").alias("day")).select("day", "ime")


def first_seen_state(spark: SparkSession, checkpoint: str) -> DataFrame:
    """The first-seen table from the same state: first and last active day
    and number of active days per device."""
    return kpi.first_seen(device_days(spark, checkpoint))
