"""Streaming state rebuilt from change feeds.

* ``stream_counter_totals`` -- counter totals from a change-log stream whose
  changes may arrive out of ``seq`` order: stored changes are summarized
  per (key, seq block), so a late change lands exactly where its ``seq``
  puts it while a batch re-reads only the blocks it touched; the totals
  table is an upsert log.
* ``device_profile_stream`` -- profile cells from a stream of writes.  The
  per-column "latest (time, seq) wins" reduction is associative and
  commutative, so each batch stores its partial state and the table is
  the same reduction over all partials; replay or late writes change
  nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from adpulse.operators import changelog, profiles
from adpulse.streaming.sinks import BatchLog, attempt_name

#: Changes are stored and summarized per block of this many seq values.
SEQ_BLOCK = 1 << 20
#: Stored changes; a batch without counter changes leaves no file to take the schema from.
CHANGE_SCHEMA = "seq long, key string, op string, amount long, batch_id int, attempt string, blk long"
#: Above this many touched blocks, the raw read is filtered by a join
#: instead of a literal partition list.
MAX_PRUNE_BLOCKS = 10_000


def stream_counter_totals(spark: SparkSession, changes: DataFrame, state_root: str,
                          checkpoint: str, trigger: dict | None = None,
                          block: int = SEQ_BLOCK, compact_every: int = 32) -> StreamingQuery:
    """Counter totals from a change stream that may arrive out of seq order.

    Each batch stores its changes partitioned by seq block, re-summarizes
    only the (key, block) pairs it touched from the stored rows of those
    blocks, and folds each touched key's block summaries into its total.
    In-order streams touch one or two recent blocks per batch, so the raw
    history read per batch stays small; a late change costs one block.
    """
    store = f"{state_root}/changes"
    blocks = BatchLog(spark, f"{state_root}/blocks")
    totals = BatchLog(spark, f"{state_root}/totals")

    def batch(df: DataFrame, batch_id: int) -> None:
        rows = (df.where(F.col("op").isin("incr", "reset", "delete"))
                .select("seq", "key", "op", "amount").dropDuplicates(["seq"])
                .withColumn("blk", F.expr(f"seq div {int(block)}")))
        out = f"{store}/batch_id={batch_id}/{attempt_name()}"
        rows.write.mode("errorifexists").partitionBy("blk").parquet(out)
        cur = spark.read.schema(CHANGE_SCHEMA).option("basePath", store).parquet(out)
        touched = cur.select("key", "blk").distinct()
        blks = [r["blk"] for r in cur.select("blk").distinct().limit(MAX_PRUNE_BLOCKS + 1).collect()]
        if not blks:
            totals.write(spark.createDataFrame([], "key string, total long, present boolean"), batch_id)
            return
        raw = spark.read.schema(CHANGE_SCHEMA).parquet(store).where(F.col("batch_id") <= batch_id)
        if len(blks) <= MAX_PRUNE_BLOCKS:
            raw = raw.where(F.col("blk").isin(blks))
        # Every committed attempt of a batch holds the same changes; one per seq.
        raw = (raw.join(touched, ["key", "blk"], "left_semi")
               .select("seq", "key", "op", "amount", "blk").dropDuplicates(["seq"]))
        blocks.write(changelog.counter_block_summaries(raw), batch_id)
        keys = touched.select("key").distinct()
        summaries = blocks.latest_per_key(["key", "blk"]).join(keys, "key", "left_semi")
        totals.write(changelog.fold_counter_blocks(summaries), batch_id)
        blocks.maybe_compact(["key", "blk"], batch_id, compact_every)
        totals.maybe_compact(["key"], batch_id, compact_every)

    return (changes.writeStream.foreachBatch(batch).option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"availableNow": True})).start())


def counter_table(spark: SparkSession, state_root: str) -> DataFrame | None:
    rows = BatchLog(spark, f"{state_root}/totals").latest_per_key(["key"])
    return None if rows is None else rows.where("present").select("key", F.col("total").cast("bigint"))


def device_profile_stream(spark: SparkSession, puts: DataFrame, state_root: str,
                          checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    partials = BatchLog(spark, f"{state_root}/partials")

    def batch(df: DataFrame, batch_id: int) -> None:
        partials.write(profiles.profile_state(df), batch_id)

    return (puts.writeStream.foreachBatch(batch).option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"availableNow": True})).start())


def profile_table(spark: SparkSession, state_root: str) -> DataFrame | None:
    rows = BatchLog(spark, f"{state_root}/partials").read_all()
    if rows is None:
        return None
    return profiles.state_to_profile(profiles.reduce_states(rows.drop("batch_id")))
