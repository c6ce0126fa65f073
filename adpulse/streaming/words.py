"""Word counts over a landing folder of text files.

* ``running_word_count``  -- totals over all files so far; the complete
  result table is written after every trigger (restartable from its
  checkpoint, so totals continue across stops).
* ``per_file_word_count`` -- counts of each file on its own, optionally
  after removing blocklisted tokens read fresh from the blocklist table
  every batch.
* ``windowed_word_count`` -- counts per window of arrival time, tumbling or
  sliding; each trigger's counts are stored and added up when read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from adpulse.operators import words
from adpulse.session import use_utc
from adpulse.streaming.sinks import BatchLog, result_snapshot
from adpulse.streaming.sources import line_stream


def _tokens(lines: DataFrame, keep=("source", "arrived_at")) -> DataFrame:
    return words.tokenize(lines, keep=keep)


def _start(df_writer, checkpoint: str, trigger: dict) -> StreamingQuery:
    return df_writer.option("checkpointLocation", checkpoint).trigger(**trigger).start()


def running_word_count(spark: SparkSession, landing: str, target: str, checkpoint: str,
                       blocklist: DataFrame | None = None, root: str | None = None,
                       trigger: dict | None = None, files_per_trigger: int | None = None,
                       partitions: int | None = None) -> StreamingQuery:
    """Running totals per word; complete snapshot written per trigger.

    Totals do not depend on how files are grouped into triggers, so a
    trigger takes all files that wait (see ``line_stream``).  The number of
    full-table rewrites then doesn't grow with the number of files.
    """
    toks = _tokens(line_stream(spark, landing, files_per_trigger, root))
    if blocklist is not None:
        toks = words.blocklist_filter(toks, blocklist)
    counts = words.word_count(toks)
    return result_snapshot(counts, target, checkpoint, "complete", trigger=trigger,
                           partitions=partitions)


def running_totals(spark: SparkSession, target: str) -> DataFrame | None:
    """The latest complete snapshot written by ``running_word_count``."""
    return BatchLog(spark, target).latest()


def per_file_word_count(spark: SparkSession, landing: str, target: str, checkpoint: str,
                        blocklist_path: str | None = None, root: str | None = None,
                        trigger: dict | None = None, files_per_trigger: int | None = None) -> StreamingQuery:
    """Counts per (source, word) of each arriving file, no state kept.

    Files that arrive together are read by one trigger and counted apart.
    """
    lines = line_stream(spark, landing, files_per_trigger, root)
    log = BatchLog(spark, target)

    def batch(df: DataFrame, batch_id: int) -> None:
        toks = _tokens(df)
        if blocklist_path is not None:
            toks = words.blocklist_filter(toks, spark.read.parquet(blocklist_path))
        log.write(words.word_count(toks, ["source"]), batch_id)

    return _start(lines.writeStream.foreachBatch(batch), checkpoint, trigger or {"availableNow": True})


def per_file_counts(spark: SparkSession, target: str) -> DataFrame | None:
    rows = BatchLog(spark, target).read_all()
    return None if rows is None else rows.drop("batch_id")


def windowed_word_count(spark: SparkSession, landing: str, target: str, checkpoint: str,
                        size: str, slide: str | None = None, start: str | None = None,
                        root: str | None = None, trigger: dict | None = None,
                        files_per_trigger: int | None = None) -> StreamingQuery:
    """Counts per arrival-time window and word of each trigger's files.

    ``windowed_counts`` adds them up, so a file that lands late with an older
    time still counts in its window.
    """
    use_utc(spark)
    win = F.window("arrived_at", size, slide, start)
    log = BatchLog(spark, target)

    def batch(df: DataFrame, batch_id: int) -> None:
        counts = _tokens(df).groupBy(win.alias("w"), "word").agg(F.count(F.lit(1)).alias("n"))
        log.write(counts.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                                "word", "n"), batch_id)

    return _start(line_stream(spark, landing, files_per_trigger, root).writeStream.foreachBatch(batch),
                  checkpoint, trigger or {"availableNow": True})


def windowed_counts(spark: SparkSession, target: str) -> DataFrame | None:
    """Total count per (window, word) over all triggers."""
    rows = BatchLog(spark, target).read_all()
    return None if rows is None else rows.groupBy("window_start", "window_end", "word").agg(F.sum("n").alias("n"))
