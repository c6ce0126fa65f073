"""Random dirty ad-log lines: Spark's classification and fields against a
plain-Python reference built on the standard json module."""

import json
import random
import re
from datetime import datetime, timezone

from adpulse.operators import adlog

FIELDS = ["id", "ad_id", "user_id", "qid", "os", "app_version", "ime", "time"]


def _value(rnd, name):
    kind = rnd.randrange(10)
    if kind == 0:
        return None
    if name == "time":
        return rnd.choice([1772382668370, "1772382668370", 1772382668, "1772382668", 1.5, "soon",
                           "-177238266837", 17723826683701, " 1772382668370", "12a", True, 0])
    if name == "id":
        return rnd.choice(["zbb", "ZBB", " zbb", "qkl", "", 7, "zbb"])
    return rnd.choice(["A", "", " a ", 42, "Ｘ", "ä", {"x": 1}, [1, 2], "x" * 30, 3])


def _line(rnd):
    kind = rnd.randrange(12)
    if kind == 0:
        return rnd.choice(["", "null", "[1]", "#Fields: id time", '"text"', "123", "{", '{"id":"zbb",'])
    obj = {}
    for f in FIELDS + ["ip", "ext"]:
        if rnd.random() < 0.8:
            obj[f] = _value(rnd, f) if f in FIELDS else "x"
    line = json.dumps(obj, ensure_ascii=rnd.random() < 0.5)
    if kind == 1:
        line = line[: rnd.randrange(1, max(2, len(line)))]
    return line


def _text(v):
    if v is None:
        return None
    if isinstance(v, str):
        return v
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, (int, float)):
        return json.dumps(v)
    return json.dumps(v, separators=(",", ":"))


def _expected(line):
    try:
        obj = json.loads(line)
    except ValueError:
        obj = None
    if not isinstance(obj, dict):
        return "malformed", None
    t = obj.get("time")
    t_text = _text(t)
    if t_text is not None and not re.fullmatch(r"-?[0-9]+", t_text):
        return "malformed", None
    fields = {f: _text(obj.get(f)) for f in FIELDS[:-1]}
    time = int(t_text) if t_text is not None and abs(int(t_text)) < 2 ** 63 else None
    fields["time"] = time
    if fields["id"] != "zbb":
        return "other_product", fields
    if time is None or len(str(time)) != 13:
        return "bad_time", fields
    return None, fields


def test_random_lines_match_python_reference(spark):
    rnd = random.Random(11)
    lines = [_line(rnd) for _ in range(600)]
    data = [(None, ln.encode("utf-8"), "t", 0, i, datetime(2026, 3, 1, tzinfo=timezone.utc))
            for i, ln in enumerate(lines)]
    recs = spark.createDataFrame(
        data, "key binary, value binary, topic string, partition int, offset long, timestamp timestamp")
    got = {r["offset"]: r for r in adlog.parse_columns(recs).collect()}
    for i, ln in enumerate(lines):
        reason, fields = _expected(ln)
        r = got[i]
        assert r["reason"] == reason, ln
        if fields is not None:
            for f in ("id", "ime", "qid", "time"):
                if isinstance(fields[f], str) and fields[f].startswith(("{", "[")):
                    continue
                assert r[f] == fields[f], (ln, f)
