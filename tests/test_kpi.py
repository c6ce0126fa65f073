import json
import random
from datetime import date, datetime, timedelta, timezone

from pyspark.sql import functions as F

from adpulse.operators import kpi
from tests.conftest import rows

# Devices and the January/February 2024 days they were active on.
ACTIVITY = {
    "A": ["01-26", "01-27", "01-27", "01-28", "01-29", "01-30", "01-31", "02-01", "02-02", "02-03", "02-05"],
    "B": ["01-26", "01-27", "02-02"],
    "C": ["01-27", "02-01", "02-03"],
    "D": ["02-05"],
}
# day: active, new_users, retained_1d, streak_7d, day_n (n=7), active_dod
EXPECTED = {
    "01-26": (2, 2, 0, 0, 0, None),
    "01-27": (3, 1, 2, 0, 0, 0.33),
    "01-28": (1, 0, 1, 0, 0, -2.0),
    "01-29": (1, 0, 1, 0, 0, 0.0),
    "01-30": (1, 0, 1, 0, 0, 0.0),
    "01-31": (1, 0, 1, 0, 0, 0.0),
    "02-01": (2, 0, 1, 0, 0, 0.5),
    "02-02": (2, 0, 1, 1, 2, 0.0),
    "02-03": (2, 0, 1, 1, 2, 0.0),
    "02-05": (2, 1, 0, 0, 1, None),
}


def _d(md):
    m, d = md.split("-")
    return date(2024, int(m), int(d))


def _records(spark, pairs, shuffle_seed=None):
    """Ad-log records for (device, day) pairs, one event at noon UTC each."""
    data = []
    for i, (dev, md) in enumerate(pairs):
        ms = int(datetime(2024, _d(md).month, _d(md).day, 12, tzinfo=timezone.utc).timestamp() * 1000)
        line = json.dumps({"id": "zbb", "ime": dev, "time": ms})
        data.append((None, line.encode(), "t", 0, i, datetime(2024, 3, 1, tzinfo=timezone.utc)))
    if shuffle_seed is not None:
        random.Random(shuffle_seed).shuffle(data)
    return spark.createDataFrame(
        data, "key binary, value binary, topic string, partition int, offset long, timestamp timestamp")


def _pairs():
    return [(dev, md) for dev, days in ACTIVITY.items() for md in days]


def test_report_matches_hand_computed_table(spark):
    rep = kpi.kpi_report(_records(spark, _pairs())).collect()
    got = {r["day"]: (r["active"], r["new_users"], r["retained_1d"], r["streak_7d"], r["active_dod"])
           for r in rep}
    exp = {_d(k): (v[0], v[1], v[2], v[3], v[5]) for k, v in EXPECTED.items()}
    assert got == exp


def test_day_n_retained(spark):
    act = kpi.activity(_records(spark, _pairs()))
    got = dict(rows(kpi.day_n_retained(act, n=7)))
    assert got == {_d(k): v[4] for k, v in EXPECTED.items()}


def test_repeats_and_order_change_nothing(spark):
    base = rows(kpi.kpi_report(_records(spark, _pairs())))
    noisy = _pairs() + _pairs()[:5]
    assert rows(kpi.kpi_report(_records(spark, noisy, shuffle_seed=7))) == base


def test_laws_on_random_activity(spark):
    rnd = random.Random(3)
    pairs = [(f"d{rnd.randrange(40)}", f"0{rnd.randrange(1, 3)}-{rnd.randrange(1, 29):02d}")
             for _ in range(600)]
    rep = kpi.kpi_report(_records(spark, pairs)).collect()
    for r in rep:
        assert r["streak_7d"] <= r["retained_1d"]
        assert r["new_users"] + r["retained_1d"] <= r["active"]
    assert sum(r["new_users"] for r in rep) == len({p[0] for p in pairs})


def test_ratio_rounds_half_away_from_zero(spark):
    daily = spark.createDataFrame([(date(2024, 1, 1), 17), (date(2024, 1, 2), 40), (date(2024, 1, 3), 23)],
                                  "day date, m long")
    cur = {r["day"]: r["m_dod"] for r in kpi.day_over_day(daily, ["m"]).collect()}
    prev = {r["day"]: r["m_dod"] for r in kpi.day_over_day(daily, ["m"], base="previous").collect()}
    assert cur[date(2024, 1, 2)] == 0.58
    assert cur[date(2024, 1, 3)] == -0.74
    assert prev[date(2024, 1, 2)] == 1.35
    assert cur[date(2024, 1, 1)] is None


def test_publish_rows(spark):
    rep = kpi.kpi_report(_records(spark, _pairs()))
    pub = {(r["key"], r["field"]): r["value"] for r in kpi.kpi_publish(rep).collect()}
    assert pub[("zbb_active", "20240127")] == "3"
    assert pub[("zbb_active", "20240127_percent")] == "0.33"
    assert pub[("zbb_active", "20240128_percent")] == "-2.00"
    assert pub[("zbb_active", "20240129_percent")] == "0.00"
    assert ("zbb_active", "20240126_percent") not in pub
    assert pub[("zbb_seven", "20240202")] == "1"


def test_approx_within_two_percent(spark):
    pairs = [(f"dev{i}", "01-26") for i in range(5000)] + [(f"dev{i}", "01-27") for i in range(300)]
    est = {r["day"]: r["active_estimate"] for r in kpi.approx_daily_active(_records(spark, pairs)).collect()}
    assert abs(est[date(2024, 1, 26)] - 5000) <= 100
    assert abs(est[date(2024, 1, 27)] - 300) <= 6


def test_first_seen_law(spark):
    act = kpi.activity(_records(spark, _pairs()))
    fs = kpi.first_seen(act)
    per_day = dict(rows(fs.groupBy("first_day").count()))
    new = {r["day"]: r["new_users"] for r in kpi.daily_counts(act).collect() if r["new_users"]}
    assert per_day == new
    assert fs.where(F.col("ime") == "A").first()["active_days"] == 10


def test_counts_at_close_match_a_rerun_for_each_day(spark):
    # Made-up events that arrive up to five days late, or before their own time.
    rnd, start = random.Random(4), datetime(2024, 1, 1, tzinfo=timezone.utc)
    events = []
    for device in "abcdef":
        for day in range(14):
            for _ in range(rnd.randrange(3)):
                at = start + timedelta(days=day, hours=rnd.randrange(24))
                events.append((device, at, at + timedelta(hours=rnd.choice([-5, 0, 0, 1, 20, 120]))))
    lines = [(None, f'{{"id":"zbb","ime":"{d}","time":{int(at.timestamp() * 1000)}}}'.encode(), "t", 0, i, seen)
             for i, (d, at, seen) in enumerate(events)]
    records = spark.createDataFrame(lines, "key binary, value binary, topic string, partition int, offset long, timestamp timestamp")

    def counts(day, known):
        on = {(d, (at - start).days) for d, at, seen in events if known is None or seen < known}
        today = {d for d, x in on if x == day}
        return [len(today), sum(not any((d, x) in on for x in range(day)) for d in today), sum((d, day - 1) in on for d in today),
                sum(all((d, day - i) in on for i in range(8)) for d in today)]

    got = {(r["day"] - start.date()).days: list(r)[1:] for r in kpi.counts_at_close(records).collect()}
    days = {(at - start).days for _, at, _ in events}
    assert got == {day: counts(day, None) + counts(day, start + timedelta(days=day + 1)) for day in days}
