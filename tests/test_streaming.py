import os
from datetime import datetime, timedelta, timezone

import pytest
from adpulse.streaming import words as sw
from adpulse.streaming.sinks import BatchLog
from tests.conftest import rows

T0 = datetime(2024, 1, 1, tzinfo=timezone.utc)


def _drop(folder, name, text, at):
    os.makedirs(folder, exist_ok=True)
    path = os.path.join(folder, name)
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(text + "\n")
    os.utime(path, (at.timestamp(), at.timestamp()))


def test_running_counts_survive_restart_and_ignore_reuploads(spark, scratch):
    land, out, ck = f"{scratch}/in", f"{scratch}/out", f"{scratch}/ck"
    block = spark.createDataFrame([(w,) for w in ", . ? ! # @ $ _".split()], "word string")
    _drop(land, "f1.txt", "a b a", T0)
    _drop(land, "f2.txt", "b c ,", T0 + timedelta(seconds=4))
    sw.running_word_count(spark, land, out, ck, blocklist=block).awaitTermination()
    assert rows(sw.running_totals(spark, out)) == [("a", 2), ("b", 2), ("c", 1)]
    _drop(land, "f3.txt", "a", T0 + timedelta(seconds=8))
    sw.running_word_count(spark, land, out, ck, blocklist=block).awaitTermination()
    assert rows(sw.running_totals(spark, out)) == [("a", 3), ("b", 2), ("c", 1)]
    _drop(land, "f1.txt", "a b a", T0 + timedelta(seconds=12))
    sw.running_word_count(spark, land, out, ck, blocklist=block).awaitTermination()
    assert rows(sw.running_totals(spark, out)) == [("a", 3), ("b", 2), ("c", 1)]


def _drop_many(land):
    for i in range(40):
        _drop(land, f"f{i:02d}.txt", "a , a", T0 + timedelta(seconds=4 * i))


def test_waiting_files_are_filtered_and_counted_apart_in_one_trigger(spark, scratch):
    _drop_many(f"{scratch}/in")
    spark.createDataFrame([(",",)], "word string").write.parquet(f"{scratch}/block")
    sw.per_file_word_count(spark, f"{scratch}/in", f"{scratch}/out", f"{scratch}/ck", f"{scratch}/block", f"{scratch}/in").awaitTermination()
    assert rows(sw.per_file_counts(spark, f"{scratch}/out")) == [(f"/f{i:02d}.txt", "a", 2) for i in range(40)]
    assert BatchLog(spark, f"{scratch}/out").batch_ids() == [0]


def test_waiting_files_are_counted_apart_in_one_trigger(spark, scratch):
    _drop_many(f"{scratch}/in")
    sw.per_file_word_count(spark, f"{scratch}/in", f"{scratch}/out", f"{scratch}/ck", root=f"{scratch}/in").awaitTermination()
    assert rows(sw.per_file_counts(spark, f"{scratch}/out")) == [
        (f"/f{i:02d}.txt", word, n) for i in range(40) for word, n in ((",", 1), ("a", 2))]
    assert BatchLog(spark, f"{scratch}/out").batch_ids() == [0]


def test_running_totals_of_waiting_files_are_written_once(spark, scratch):
    _drop_many(f"{scratch}/in")
    sw.running_word_count(spark, f"{scratch}/in", f"{scratch}/out", f"{scratch}/ck").awaitTermination()
    assert rows(sw.running_totals(spark, f"{scratch}/out")) == [(",", 40), ("a", 80)]
    assert BatchLog(spark, f"{scratch}/out").batch_ids() == [0]


def test_files_that_wait_for_a_restart_are_added_in_one_trigger(spark, scratch):
    _drop(f"{scratch}/in", "first.txt", "a", T0)
    for _ in range(2):
        sw.running_word_count(spark, f"{scratch}/in", f"{scratch}/out", f"{scratch}/ck").awaitTermination()
        _drop_many(f"{scratch}/in")
    assert rows(sw.running_totals(spark, f"{scratch}/out")) == [(",", 40), ("a", 81)]
    assert BatchLog(spark, f"{scratch}/out").batch_ids() == [0, 1]


def test_sliding_windows_of_waiting_files_need_one_trigger(spark, scratch):
    _drop_many(f"{scratch}/in")
    sw.windowed_word_count(spark, f"{scratch}/in", f"{scratch}/out", f"{scratch}/ck", "6 seconds", "4 seconds", "2 seconds").awaitTermination()
    assert sum(r["n"] for r in sw.windowed_counts(spark, f"{scratch}/out").collect()) == 40 * 3
    assert BatchLog(spark, f"{scratch}/out").batch_ids() == [0]


def test_tumbling_windows_of_waiting_files_need_one_trigger(spark, scratch):
    _drop_many(f"{scratch}/in")
    sw.windowed_word_count(spark, f"{scratch}/in", f"{scratch}/out", f"{scratch}/ck", "4 seconds").awaitTermination()
    assert sorted(r["n"] for r in sw.windowed_counts(spark, f"{scratch}/out").collect()) == [1] * 40 + [2] * 40
    assert BatchLog(spark, f"{scratch}/out").batch_ids() == [0]


def test_many_waiting_files_do_not_need_a_task_each(spark, scratch):
    most = 4 * spark.sparkContext.defaultParallelism
    for i in range(most + 40):
        _drop(f"{scratch}/in", f"f{i:04d}.txt", "a", datetime(2026, 3, 1, tzinfo=timezone.utc))
    query = sw.windowed_word_count(spark, f"{scratch}/in", f"{scratch}/out", f"{scratch}/ck", "4 seconds")
    query.awaitTermination()
    seen = spark.sparkContext.statusTracker()
    stages = [seen.getStageInfo(s) for job in seen.getJobIdsForGroup(query.runId) for s in seen.getJobInfo(job).stageIds]
    assert stages and max(s.numTasks for s in stages if s) <= most
    assert rows(sw.windowed_counts(spark, f"{scratch}/out"), "word", "n") == [("a", most + 40)]


def test_sliding_windows_align_ends_to_slide(spark, scratch):
    land, out, ck = f"{scratch}/in", f"{scratch}/out", f"{scratch}/ck"
    for s in range(12):
        _drop(land, f"f{s:02d}.txt", "w", T0 + timedelta(seconds=s))
    sw.windowed_word_count(spark, land, out, ck, "6 seconds", "4 seconds", "2 seconds",
                           files_per_trigger=3).awaitTermination()
    got = {(r["window_start"] - T0.replace(tzinfo=None)).total_seconds(): r["n"]
           for r in sw.windowed_counts(spark, out).collect()}
    assert got == {-2.0: 4, 2.0: 6, 6.0: 6, 10.0: 2}


def _ad_records(spark, events, first_offset):
    data = []
    for i, (ime, ts) in enumerate(events):
        ms = int(ts.timestamp() * 1000)
        line = f'{{"id":"zbb","ime":"{ime}","time":{ms}}}'
        data.append((None, line.encode(), "t", 0, first_offset + i, ts))
    return spark.createDataFrame(
        data, "key binary, value binary, topic string, partition int, offset long, timestamp timestamp")


def test_batch_log_snapshots_keep_the_upsert_view(spark, scratch):
    from adpulse.streaming.sinks import BatchLog

    log = BatchLog(spark, f"{scratch}/log")
    for bid, data in enumerate([[("a", 1), ("b", 1)], [("a", 2)], [("c", 3)], [("b", 4)]]):
        log.write(spark.createDataFrame(data, "k string, v long"), bid)
        log.maybe_compact(["k"], bid, 2)
    assert log._snapshot()[0] == 3
    assert rows(log.latest_per_key(["k"])) == [("a", 2), ("b", 4), ("c", 3)]
    log.write(spark.createDataFrame([("a", 9)], "k string, v long"), 4)
    assert rows(log.latest_per_key(["k"])) == [("a", 9), ("b", 4), ("c", 3)]


def test_a_file_with_an_older_time_counts_in_its_window(spark, scratch):
    land, out, ck = f"{scratch}/in", f"{scratch}/out", f"{scratch}/ck"
    for name, at in (("f1.txt", T0 + timedelta(days=4)), ("f2.txt", T0)):
        _drop(land, name, "w", at)
        sw.windowed_word_count(spark, land, out, ck, "4 seconds").awaitTermination()
    assert sorted(r["n"] for r in sw.windowed_counts(spark, out).collect()) == [1, 1]
