from pyspark.sql import functions as F

from adpulse.functions import time as tf

# (time, hour, day, previous day) for epochs of unknown unit.
CASES = [
    (1709251200, "2024030100", "2024-03-01", "20240229"),
    (1709251200000, "2024030100", "2024-03-01", "20240229"),
    (1704067199999, "2023123123", "2023-12-31", "20231230"),
    (999999999, "1970011213", "1970-01-12", "19700111"),
    (0, "1970010100", "1970-01-01", "19691231"),
]


def test_epoch_labels(spark):
    df = spark.createDataFrame([(c[0],) for c in CASES], "time long")
    ts = tf.epoch_to_ts("time")
    out = df.select("time", tf.hour_label(ts).alias("h"), tf.day_label(ts).alias("d"),
                    tf.previous_day_label(ts).alias("p")).collect()
    got = {r["time"]: (r["h"], r["d"], r["p"]) for r in out}
    assert got == {c[0]: c[1:] for c in CASES}


def test_hour_in_named_zone(spark):
    df = spark.createDataFrame([(1704067199999,)], "time long")
    assert df.select(tf.hour_label(tf.epoch_to_ts("time"), "Asia/Shanghai")).first()[0] == "2024010107"


def test_processing_day_uses_given_clock(spark):
    df = spark.range(1)
    assert df.select(tf.processing_day_label("2026-03-20 12:00:00")).first()[0] == "20260320"


def test_out_of_range_epoch_is_null(spark):
    df = spark.createDataFrame([(9223372036854775807,)], "time long")
    assert df.select(tf.epoch_to_ts("time")).first()[0] is None
    assert df.select(F.lit(1)).count() == 1
