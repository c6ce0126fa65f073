from datetime import datetime, timezone

from pyspark.sql import functions as F

from adpulse.operators import adlog

# Made-up ad-log lines for the test: each exercises one cleaning rule.
LINES = [
    ('{"id":"zbb","ad_id":"7","user_id":"u1","qid":"web","os":"ios","app_version":"1.0","ime":"A","time":1706270400000}', None),
    ('{"id":"zbb","ime":"A","time":"1706270400000"}', None),
    ('{"id":"zbb","ime":42,"time":1706270400000,"x":1}', None),
    ('{"id":"zbb","ime":"A","time":1706270400}', "bad_time"),
    ('{"id":"zbb","ime":"A"}', "bad_time"),
    ('{"id":"ZBB","ime":"A","time":1706270400000}', "other_product"),
    ('{"ime":"A","time":1706270400000}', "other_product"),
    ('{"id":"zbb","ime":"A","time":"soon"}', "malformed"),
    ('{"id":"zbb",', "malformed"),
    ('[1]', "malformed"),
    ('null', "malformed"),
    ('', "malformed"),
    ('#Fields: id ad_id user_id qid os app_version ime time', "malformed"),
    ('{"id":"zbb","ime":"A","time":1.5e12}', "malformed"),
    ('{"id":" zbb","ime":"A","time":1706270400000}', "other_product"),
    ('{"id":"zbb","ime":"A","time":1706270400000},"x":{}', "malformed"),
    ('{"id":"zbb","ime":"A","time":1706270400000}],"x":[{}', "malformed"),
    ('{"id":"zbb","ext":{"a":{"b":1}, "c":2},"ime":"A","time":1706270400000}', None),
    ('{"id":"zbb","ime":"}, \\"A","time":1706270400000}', None),
    (None, "malformed"),
]


def _records(spark, lines):
    data = [(None, None if v is None else v.encode("utf-8"), "t", 0, i,
             datetime(2024, 1, 26, tzinfo=timezone.utc)) for i, (v, _) in enumerate(lines)]
    return spark.createDataFrame(
        data, "key binary, value binary, topic string, partition int, offset long, timestamp timestamp")


def test_reasons_follow_first_failing_rule(spark):
    recs = _records(spark, LINES)
    got = {r["offset"]: r["reason"] for r in adlog.parse_columns(recs).collect()}
    assert got == {i: reason for i, (_, reason) in enumerate(LINES)}


def test_clean_events_parse_fields_as_text(spark):
    recs = _records(spark, LINES)
    clean = {r["offset"]: r for r in adlog.clean_ad_events(recs).collect()}
    assert sorted(clean) == [0, 1, 2, 17, 18]
    assert clean[2]["ime"] == "42" and clean[2]["time"] == 1706270400000
    assert clean[1]["time"] == 1706270400000
    assert clean[0]["event_ts"] == datetime(2024, 1, 26, 12, 0)


def test_parse_keeps_objects_only_and_dedups_copies(spark):
    recs = _records(spark, LINES)
    doubled = recs.unionByName(recs)
    parsed = adlog.ad_log_parse(doubled)
    offsets = sorted(r["offset"] for r in parsed.collect())
    assert offsets == [0, 1, 2, 3, 4, 5, 6, 7, 13, 14, 17, 18]
    row7 = [r for r in parsed.collect() if r["offset"] == 7][0]
    assert row7["time"] is None


def test_rejects_and_clean_partition_all_records(spark):
    recs = _records(spark, LINES)
    rej = adlog.ad_log_rejects(recs.unionByName(recs))
    assert rej.count() + adlog.clean_ad_events(recs).count() == len(LINES)
    assert rej.where(F.col("offset") == len(LINES) - 1).first()["value"] is None


def test_only_whole_json_objects_are_clean(spark):
    # Made-up lines with faults around a valid event.
    event = '{"id":"zbb","ime":"d","time":1709251200000}'
    good = [event, event + "\r", event + "\n", "\t" + event]
    bad = [event + event, event + " garbage }", event.replace('"', "'"), event.replace('"d"', "NaN"),
           event.replace("1709251200000", '"1709251200000\\n"'), event + "," + event, "[" + event + "]"]
    df = spark.createDataFrame([("t", 0, i, bytearray(x.encode())) for i, x in enumerate(good + bad)],
                               "topic string, partition int, offset long, value binary")
    reasons = [r["reason"] for r in adlog.parse_columns(df).orderBy("offset").collect()]
    assert reasons == [None] * len(good) + ["malformed"] * len(bad)
