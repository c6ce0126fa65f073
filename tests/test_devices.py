"""Profiles as of an event and groups of linked devices, against plain Python."""

import random

from pyspark.sql import functions as F

from adpulse.operators import devices
from tests.conftest import rows


def test_profiles_at_time_match_a_search_through_all_writes(spark):
    rnd = random.Random(4)
    events = [(i, "hot" if i % 3 == 0 else f"d{rnd.randrange(9)}", rnd.randrange(200)) for i in range(300)]
    puts = [("hot" if i % 3 == 0 else f"d{rnd.randrange(9)}", rnd.choice([None, "", f"q{i}"]), rnd.choice([None, None, f"u{i}"]),
             rnd.randrange(200), i) for i in range(90)]

    def held(ime, time, cell):
        return max(((p[3], p[4], p[cell]) for p in puts if p[0] == ime and p[3] <= time and p[cell] is not None),
                   default=(0, 0, None))[2]

    expected = sorted((i, held(ime, time, 1), held(ime, time, 2)) for i, ime, time in events)
    ev = spark.createDataFrame(events, "id int, ime string, time long")
    writes = spark.createDataFrame(puts + puts[:20], "row_key string, qid string, uid string, time long, seq long")
    for span in (7, 1000):
        got = devices.profiles_at_time(ev, writes, span).select("id", "profile_qid", "profile_uid").collect()
        assert sorted(map(tuple, got), key=lambda r: r[0]) == expected


def _people(spark, uses):
    lines = [f'{{"id":"zbb","time":1700000000000,"ime":"{ime}"' + (f',"user_id":"{account}"}}' if account else "}")
             for ime, account in uses]
    records = spark.createDataFrame([(line,) for line in lines], "value string").select(
        F.col("value").cast("binary").alias("value"))
    return rows(devices.linked_devices(records))


def test_linked_devices(spark):
    assert _people(spark, [("a", "1"), ("b", "1"), ("b", "2"), ("c", "2"), ("d", None), ("2", None), ("a", "1")]) == [
        ("2", "2", 1, 0), ("a", "a", 3, 2), ("b", "a", 3, 2), ("c", "a", 3, 2), ("d", "d", 1, 0)]
    # One long chain in shuffled order, and one account on many devices.
    names = [f"c{i:03d}" for i in range(60)]
    random.Random(2).shuffle(names)
    chain = [(names[i + j], f"n{i}") for i in range(59) for j in (0, 1)]
    crowd = [(f"x{i:03d}", "shared") for i in range(50)]
    assert _people(spark, chain + crowd) == [(f"c{i:03d}", "c000", 60, 59) for i in range(60)] + [
        (f"x{i:03d}", "x000", 50, 1) for i in range(50)]
    assert _people(spark, [("a", None)]) == [("a", "a", 1, 0)]
