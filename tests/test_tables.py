import json
import random
import uuid
from datetime import datetime

import pytest

from adpulse.operators import profiles
from tests.conftest import rows

STMT = "seq long, ts timestamp, op string, word string, num int"
T = datetime(2026, 3, 1)


def _stmts(spark, items):
    return spark.createDataFrame([(i, T, op, w, n) for i, (op, w, n) in enumerate(items)], STMT)


FEED = [("insert", "spark", 10), ("update", "spark", 20), ("update", "ghost", 5), ("insert", "tmp", 1),
        ("delete", "tmp", None), ("update", "tmp", 9), ("insert", "back", 2), ("delete", "back", None),
        ("insert", "back", 3)]


def test_profile_upsert_latest_non_null(spark):
    puts = spark.createDataFrame(
        [("d1", "d1", "web", "u1", 100, 1), ("d1", "d1", "store", None, 200, 2),
         ("d1", None, "late", None, 50, 3), ("d2", None, None, None, 10, 4), ("d1", "d1", "store", None, 200, 2)],
        "row_key string, device string, qid string, uid string, time long, seq long")
    assert rows(profiles.profile_upsert(puts)) == [("d1", "d1", "store", "u1"), ("d2", None, None, None)]
    parts = [profiles.profile_state(puts.where(f"seq % 2 = {i}")) for i in (0, 1)]
    merged = profiles.state_to_profile(profiles.merge_states(*parts))
    assert rows(merged) == rows(profiles.profile_upsert(puts))
