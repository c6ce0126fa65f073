"""Consume a topic from a consumer group's saved positions and save new
positions only after each batch's output is written.

The ledger is a folder of Parquet rows ``(commit_id, group_id, topic,
partition, until_offset, saved_at)``; each non-empty batch appends one row
per partition it read (as its own ``batch_id`` folder, so a replayed batch
rewrites the same rows).  Starting positions are the latest saves (by
``saved_at``, then ``commit_id``) when the query starts; with a Kafka
source they also seed ``startingOffsets``.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from adpulse.operators.offsets import PARTITION_KEY, saved_positions
from adpulse.session import state_partitions
from adpulse.streaming.sinks import BatchLog
from adpulse.streaming.sources import topic_options

LEDGER_SCHEMA = ("commit_id long, group_id string, topic string, partition int, "
                 "until_offset long, saved_at timestamp")


def read_ledger(spark: SparkSession, ledger: str) -> DataFrame:
    """Initial ledger rows plus every save appended by consumers."""
    base = spark.read.schema(LEDGER_SCHEMA).parquet(f"{ledger}/initial")
    saves = BatchLog(spark, f"{ledger}/saves").read_all()
    if saves is None:
        return base
    return base.unionByName(saves.drop("batch_id"))


def starting_offsets_json(positions: DataFrame) -> str:
    """Kafka ``startingOffsets`` JSON from saved positions (one small row per
    partition, so collecting it is bounded by the topic's partition count)."""
    out: dict = {}
    for r in positions.collect():
        out.setdefault(r["topic"], {})[str(r["partition"])] = int(r["position"])
    return json.dumps(out)


def group_topic_options(starts: DataFrame, group_id: str, brokers: str, max_offsets: int | None = None) -> dict:
    """Topic source options by which a group reads on from its row of ``group_start_positions``.

    A position that the topic no longer holds would lose records or read
    nothing, so it is an error here, to be settled by the group's owner.
    """
    own = starts.where((F.col("group_id") == group_id) & F.col("start_offset").isNotNull())
    lost = own.where("out_of_range").count()
    if lost:
        raise ValueError(f"{group_id} has {lost} saved positions that the topic doesn't hold")
    positions = own.select(*PARTITION_KEY, F.col("start_offset").alias("position"))
    topics = sorted(r["topic"] for r in own.select("topic").distinct().collect())
    return topic_options(brokers, topics, starting_offsets_json(positions), max_offsets)


def offset_tracked_consume(spark: SparkSession, records: DataFrame, ledger: str, group_id: str,
                           output: str, checkpoint: str, trigger: dict | None = None,
                           partitions: int | None = None) -> StreamingQuery:
    """Start a consumer that writes each batch, then saves its positions.

    The positions of the first start are kept beside the checkpoint.  A restart
    uses them again, so a batch that is replayed after its positions were
    saved still holds all its records.
    """
    first = BatchLog(spark, f"{checkpoint.rstrip('/')}-start")
    if first.attempt(0) is None:
        first.write(saved_positions(read_ledger(spark, ledger), group_id), 0)
    start = spark.read.parquet(first.attempt(0))
    first_commit = (read_ledger(spark, ledger).agg(F.max("commit_id")).first()[0] or 0) + 1
    out_log = BatchLog(spark, output)
    saves = BatchLog(spark, f"{ledger}/saves")
    # One row per topic partition: bounded, so the broadcast is safe.
    recs = records.join(F.broadcast(start), list(PARTITION_KEY), "left").where(
        F.col("position").isNull() | (F.col("offset") >= F.col("position"))).drop("position")

    def batch(df: DataFrame, batch_id: int) -> None:
        written = spark.read.parquet(out_log.write(
            df.select(*PARTITION_KEY, "offset", "timestamp").dropDuplicates([*PARTITION_KEY, "offset"]), batch_id))
        ends = written.groupBy(*PARTITION_KEY).agg((F.max("offset") + 1).alias("until_offset"))
        if ends.limit(1).count() == 0:
            return
        rows = ends.select(
            (F.lit(first_commit + batch_id * 1_000_000)
             + F.dense_rank().over(_order()) - 1).cast("long").alias("commit_id"),
            F.lit(group_id).alias("group_id"), *PARTITION_KEY, "until_offset",
            F.current_timestamp().alias("saved_at"))
        saves.write(rows, batch_id)

    with state_partitions(spark, partitions):
        return (recs.writeStream.foreachBatch(batch).option("checkpointLocation", checkpoint)
                .trigger(**(trigger or {"availableNow": True})).start())


def _order():
    from pyspark.sql import Window
    return Window.orderBy(*PARTITION_KEY)


def consumer_progress(spark: SparkSession, ledger: str, output: str, group_id: str,
                      start_ledger: DataFrame) -> DataFrame:
    """Per partition read or saved: final position and records read once."""
    start = saved_positions(start_ledger, group_id)
    read = BatchLog(spark, output).read_all()
    if read is None:
        stats = spark.createDataFrame([], "topic string, partition int, records_read long, last long")
    else:
        stats = read.groupBy(*PARTITION_KEY).agg(
            F.count_distinct("offset").alias("records_read"), (F.max("offset") + 1).alias("last"))
    j = start.join(stats, list(PARTITION_KEY), "full")
    return j.select(F.lit(group_id).alias("group_id"), *PARTITION_KEY,
                    F.coalesce("last", "position").cast("long").alias("until_offset"),
                    F.coalesce("records_read", F.lit(0)).cast("long").alias("records_read"))
