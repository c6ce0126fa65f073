"""Replay-safe outputs for ``foreachBatch``.

``BatchLog`` keeps one folder per batch id.  Every attempt at batch N
writes a new ``batch_id=N/attempt=<time>-<id>`` folder and nothing is
deleted; readers take, per batch id, the latest attempt that committed
(has a success marker).  Replaying a batch after a failure therefore leaves
the same result, and no earlier output is ever removed.  Readers either
union all batches (per-batch results), take the latest snapshot, or keep
the latest row per key (upserts).
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adpulse.session import state_partitions


def attempt_name() -> str:
    return f"attempt={time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


class BatchLog:
    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def write(self, df: DataFrame, batch_id: int, partition_by=()) -> str:
        """Write one attempt of batch ``batch_id``; returns its folder."""
        out = f"{self.path}/batch_id={int(batch_id)}/{attempt_name()}"
        df.write.mode("errorifexists").option("compression", "snappy").partitionBy(*partition_by).parquet(out)
        return out

    def _jfs(self):
        jvm = self.spark.sparkContext._jvm
        conf = self.spark.sparkContext._jsc.hadoopConfiguration()
        p = jvm.org.apache.hadoop.fs.Path(self.path)
        return p.getFileSystem(conf), p, jvm

    def attempt(self, batch_id: int) -> str | None:
        """Folder of the latest committed attempt of one batch."""
        fs, root, jvm = self._jfs()
        folder = jvm.org.apache.hadoop.fs.Path(root, f"batch_id={int(batch_id)}")
        if not fs.exists(folder):
            return None
        for name in sorted((a.getPath().getName() for a in fs.listStatus(folder)), reverse=True):
            path = jvm.org.apache.hadoop.fs.Path(folder, name)
            if fs.exists(jvm.org.apache.hadoop.fs.Path(path, "_SUCCESS")):
                return str(path.toString())
        return None

    def committed(self) -> dict[int, str]:
        """Batch id -> folder of its latest committed attempt."""
        fs, p, jvm = self._jfs()
        if not fs.exists(p):
            return {}
        out = {}
        for st in fs.listStatus(p):
            name = st.getPath().getName()
            if not (st.isDirectory() and name.startswith("batch_id=")):
                continue
            attempts = sorted(a.getPath().getName() for a in fs.listStatus(st.getPath())
                              if a.isDirectory() and a.getPath().getName().startswith("attempt="))
            for a in reversed(attempts):
                folder = jvm.org.apache.hadoop.fs.Path(st.getPath(), a)
                if fs.exists(jvm.org.apache.hadoop.fs.Path(folder, "_SUCCESS")):
                    out[int(name.split("=", 1)[1])] = str(folder.toString())
                    break
        return out

    def batch_ids(self) -> list[int]:
        return sorted(self.committed())

    def batch_path(self, batch_id: int) -> str:
        """Folder of the latest committed attempt of ``batch_id``."""
        return self.committed()[int(batch_id)]

    def read_all(self, before: int | None = None) -> DataFrame | None:
        """Rows of every committed batch (optionally before one), with their ``batch_id``."""
        chosen = {b: p for b, p in self.committed().items() if before is None or b < before}
        if not chosen:
            return None
        df = self.spark.read.option("basePath", self.path).parquet(*chosen.values())
        return df.drop("attempt")

    def latest(self, before: int | None = None) -> DataFrame | None:
        """The output of the latest committed batch (optionally before one).

        With ``before``, batches are looked up from there backwards, so the
        cost of a running stream doesn't grow with its history.
        """
        if before is not None:
            path = next(filter(None, map(self.attempt, range(before - 1, -1, -1))), None)
            return self.spark.read.parquet(path) if path else None
        chosen = self.committed()
        return self.spark.read.parquet(chosen[max(chosen)]) if chosen else None

    def _snapshot(self) -> tuple[int, str] | None:
        """(upto, folder) of the latest committed snapshot, if any."""
        fs, p, jvm = self._jfs()
        snap_root = jvm.org.apache.hadoop.fs.Path(p, "snapshots")
        if not fs.exists(snap_root):
            return None
        best = None
        for st in fs.listStatus(snap_root):
            name = st.getPath().getName()
            if not name.startswith("upto="):
                continue
            for a in sorted((x.getPath().getName() for x in fs.listStatus(st.getPath())), reverse=True):
                folder = jvm.org.apache.hadoop.fs.Path(st.getPath(), a)
                if fs.exists(jvm.org.apache.hadoop.fs.Path(folder, "_SUCCESS")):
                    upto = int(name.split("=", 1)[1])
                    if best is None or upto > best[0]:
                        best = (upto, str(folder.toString()))
                    break
        return best

    def latest_per_key(self, keys) -> DataFrame | None:
        """Upsert view: for each key, the row from the highest batch id.

        Starts from the latest snapshot (``compact``) and reads only the
        batches after it.
        """
        snap = self._snapshot()
        upto = snap[0] if snap else -1
        chosen = {b: p for b, p in self.committed().items() if b > upto}
        parts = []
        if snap:
            parts.append(self.spark.read.parquet(snap[1]).withColumn("batch_id", F.lit(upto)))
        if chosen:
            parts.append(self.spark.read.option("basePath", self.path).parquet(*chosen.values())
                         .drop("attempt"))
        if not parts:
            return None
        rows = parts[0]
        for extra in parts[1:]:
            rows = rows.unionByName(extra.withColumn("batch_id", F.col("batch_id").cast("int")),
                                    allowMissingColumns=True)
        keys = list(keys)
        vals = [c for c in rows.columns if c not in keys and c != "batch_id"]
        latest = rows.groupBy(*keys).agg(F.max_by(F.struct(*vals), "batch_id").alias("_v"))
        return latest.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in vals])

    def compact(self, keys, upto: int) -> None:
        """Write the upsert view as of batch ``upto`` as a snapshot; later
        reads start from it.  Earlier folders stay (nothing is deleted)."""
        view = self.latest_per_key(keys)
        if view is None:
            return
        committed = self.committed()
        if upto not in committed:
            return
        later = [b for b in committed if b > upto]
        if later:
            return
        view.write.mode("errorifexists").parquet(f"{self.path}/snapshots/upto={int(upto)}/{attempt_name()}")

    def maybe_compact(self, keys, batch_id: int, every: int) -> None:
        if every and batch_id % every == every - 1:
            self.compact(keys, batch_id)


def result_snapshot(stream: DataFrame, target: str, checkpoint: str, mode: str = "complete",
                    keys=None, trigger: dict | None = None, compact_every: int = 32,
                    partitions: int | None = None):
    """Write a streaming aggregate's result after every trigger.

    ``mode="complete"`` writes the whole result table each trigger (read it
    with ``BatchLog.latest``); ``"update"`` writes only changed rows (read
    with ``BatchLog.latest_per_key(keys)``), which suits large key spaces.
    """
    log = BatchLog(stream.sparkSession, target)

    def batch(df: DataFrame, batch_id: int) -> None:
        log.write(df, batch_id)
        if mode == "update" and keys:
            log.maybe_compact(keys, batch_id, compact_every)

    with state_partitions(stream.sparkSession, partitions):
        return (stream.writeStream.outputMode(mode)
                .foreachBatch(batch)
                .option("checkpointLocation", checkpoint)
                .trigger(**(trigger or {"availableNow": True})).start())
