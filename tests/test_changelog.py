import random
from datetime import datetime, timedelta, timezone

from pyspark.sql import Window
from pyspark.sql import functions as F

from adpulse.operators import changelog as cl
from adpulse.operators.ordering import lag_within, positions_within
from tests import brute_store as bs
from tests.conftest import rows

SCHEMA = ("seq long, ts timestamp, key string, op string, field string, member string, "
          "value string, amount long, score double, ttl_seconds long")
T0 = datetime(2026, 3, 1, tzinfo=timezone.utc)


def change(seq, key, op, value=None, field=None, member=None, amount=None, score=None, ttl=None, at=None):
    ts = T0 + timedelta(seconds=seq if at is None else at)
    return dict(seq=seq, ts=ts, key=key, op=op, field=field, member=member, value=value,
                amount=amount, score=score, ttl_seconds=ttl)


def frame(spark, changes):
    cols = [c.split()[0] for c in SCHEMA.split(", ")]
    return spark.createDataFrame([tuple(c[x] for x in cols) for c in changes], SCHEMA)


def test_fixture_cases(spark):
    log = [change(1, "s", "set", "x"), change(2, "s", "set", "y"),
           change(10, "c", "incr", amount=6), change(11, "c", "incr", amount=3),
           change(12, "c", "reset", amount=100), change(13, "c", "incr", amount=-10),
           *[change(20 + i, "l", "push_left", v) for i, v in enumerate(["10", "9", "2", "30"])],
           *[change(30 + i, "L", "add", member=m) for i, m in enumerate("pqqr")],
           *[change(40 + i, "R", "add", member=m) for i, m in enumerate("qrs")],
           change(45, "L", "remove", member="r"),
           change(50, "m", "field_set", "web", field="qid"), change(51, "m", "field_set", "u1", field="uid"),
           change(52, "m", "field_set", "store", field="qid"),
           change(60, "z", "score_set", member="p", score=3.0), change(61, "z", "score_set", member="q", score=1.5),
           change(62, "z", "score_set", member="r", score=4.0), change(63, "z", "score_set", member="s", score=3.0),
           change(64, "z", "score_add", member="q", score=5.0)]
    df = frame(spark, log)
    assert rows(cl.latest_value(df)) == [("s", "y")]
    assert rows(cl.first_value(df)) == [("s", "x")]
    assert rows(cl.previous_value(df), "seq", "previous") == [(1, None), (2, "x")]
    assert rows(cl.counter_totals(df)) == [("c", 90)]
    assert rows(cl.recent_items(df, 3)) == [("l", 0, "30", 4), ("l", 1, "2", 4), ("l", 2, "9", 4)]
    assert rows(cl.sorted_items(df)) == [("l", 0, "2"), ("l", 1, "9"), ("l", 2, "10"), ("l", 3, "30")]
    mem = cl.segment_members(df)
    assert rows(mem) == [("L", "p", 2), ("L", "q", 2), ("R", "q", 3), ("R", "r", 3), ("R", "s", 3)]
    assert rows(cl.segment_intersect(mem, ["L", "R"])) == [("q",)]
    assert rows(cl.segment_union(mem, ["L", "R"])) == [("p",), ("q",), ("r",), ("s",)]
    assert rows(cl.segment_except(mem, "L", "R")) == [("p",)]
    fm = cl.field_map(df).first()
    assert dict(fm["fields"]) == {"qid": "store", "uid": "u1"} and fm["n_fields"] == 2
    sc = cl.member_scores(df)
    assert rows(cl.member_rank(sc), "member", "rank") == [("p", 0), ("q", 3), ("r", 2), ("s", 1)]
    assert rows(cl.score_range(sc, 1.0, 4.0), "member", "n_in_range") == [("p", 3), ("r", 3), ("s", 3)]
    assert rows(cl.rank_range(sc, -3, -1), "member") == [("q",), ("r",), ("s",)]


def test_set_scores_stay_as_they_are(spark):
    given = {"fine": 1.2345678901234567e-5, "tiny": 1e-19, "huge": 1e21, "sum": 0.1}
    log = [change(i, "z", "score_set", member=m, score=s) for i, (m, s) in enumerate(given.items())]
    log += [change(10 + i, "z", "score_add", member="sum", score=0.1) for i in range(9)]
    log += [change(30, "z", "score_add", member="huge", score=1e21), change(31, "z", "score_add", member="new", score=1e-20)]
    got = {r["member"]: r["score"] for r in cl.member_scores(frame(spark, log)).collect()}
    assert got == given | {"sum": 1.0, "huge": 2e21, "new": 1e-20}


def test_lifetimes(spark):
    log = [change(1, "k", "set", "v", ttl=5, at=0)]
    df = frame(spark, log)
    at4 = (T0 + timedelta(seconds=4)).strftime("%Y-%m-%d %H:%M:%S")
    at5 = (T0 + timedelta(seconds=5)).strftime("%Y-%m-%d %H:%M:%S")
    assert rows(cl.live_keys(df, at4)) == [("k", "v", 1)]
    assert rows(cl.live_keys(df, at5)) == []


def _random_log(seed, n=400):
    rnd = random.Random(seed)
    out = []
    string_keys, ctr, lst, sets, maps, zs = ["s1", "s2", "s3"], ["c1", "c2"], ["l1", "l2"], ["g1", "g2"], ["m1"], ["z1", "z2"]
    vals = [None, "a", "b", " 42", "n/a", "1e3", "", "7", "-3.5", "Z"]
    for i in range(n):
        seq = i * 3 + rnd.randrange(3)
        at = i * 2
        fam = rnd.randrange(6)
        if fam == 0:
            k = rnd.choice(string_keys)
            op = rnd.choice(["set", "set", "set_if_absent", "expire", "persist", "delete"])
            out.append(change(seq, k, op, rnd.choice(vals), ttl=rnd.choice([None, 1, 3, 50]), at=at))
        elif fam == 1:
            k = rnd.choice(ctr)
            op = rnd.choice(["incr", "incr", "incr", "reset", "delete"])
            out.append(change(seq, k, op, amount=rnd.choice([None, -2, 1, 5, 10]), at=at))
        elif fam == 2:
            k = rnd.choice(lst)
            op = rnd.choice(["push_left", "push_right", "push_left", "delete"])
            out.append(change(seq, k, op, rnd.choice(vals), at=at))
        elif fam == 3:
            k = rnd.choice(sets)
            op = rnd.choice(["add", "add", "remove", "delete"])
            out.append(change(seq, k, op, member=rnd.choice("pqrsP"), at=at))
        elif fam == 4:
            k = rnd.choice(maps)
            op = rnd.choice(["field_set", "field_set", "field_delete", "delete"])
            out.append(change(seq, k, op, rnd.choice(vals), field=rnd.choice(["qid", "uid", "Qid"]), at=at))
        else:
            k = rnd.choice(zs)
            op = rnd.choice(["score_set", "score_add", "score_add", "score_remove", "delete"])
            out.append(change(seq, k, op, member=rnd.choice("pqrs"), score=rnd.choice([None, 0.5, 1.0, 2.0, 3.0]),
                              at=at))
    dups = [dict(c) for c in rnd.sample(out, 20)]
    rnd.shuffle(out)
    return out + dups


def _us(ts):
    return int(ts.timestamp() * 1_000_000)


def test_against_brute_force_replay(spark):
    for seed in (1, 2):
        log = _random_log(seed)
        for c in log:
            c["ts_us"] = _us(c["ts"])
        df = frame(spark, log)
        st = bs.replay(log, use_ttl=False)
        assert rows(cl.latest_value(df)) == sorted(((k, v[0]) for k, v in st.strings.items()),
                                                   key=lambda t: (t[0], t[1] is None, t[1]))
        assert dict(rows(cl.counter_totals(df))) == st.counters
        assert sorted(rows(cl.previous_value(df), "seq", "key", "value", "previous"),
                      key=lambda t: t[0]) == sorted(st.previous)
        exp_lists = {k: v for k, v in st.lists.items() if v}
        got_sorted = {}
        for k, p, v in rows(cl.sorted_items(df)):
            got_sorted.setdefault(k, []).append((p, v))
        assert {k: [v for _, v in sorted(x)] for k, x in got_sorted.items()} == \
            {k: bs.sorted_list(v) for k, v in exp_lists.items()}
        got_recent = {}
        for k, p, v, n in rows(cl.recent_items(df, 3)):
            got_recent.setdefault(k, []).append((p, v))
            assert n == len(exp_lists[k])
        assert {k: [v for _, v in sorted(x)] for k, x in got_recent.items()} == \
            {k: v[:3] for k, v in exp_lists.items()}
        exp_sets = {(k, m) for k, ms in st.sets.items() for m in ms}
        assert {(k, m) for k, m, _ in rows(cl.segment_members(df))} == exp_sets
        exp_maps = {k: v for k, v in st.maps.items() if v}
        assert {r["key"]: dict(r["fields"]) for r in cl.field_map(df).collect()} == exp_maps
        exp_scores = {(k, m): s for k, ms in st.scores.items() for m, s in ms.items()}
        assert {(k, m): s for k, m, s, _ in rows(cl.member_scores(df))} == exp_scores
        # Lifetimes: replay with expiry and compare at the end of the log.
        ttl_store = bs.replay(log, use_ttl=True)
        end = max(c["ts"] for c in log) + timedelta(seconds=1)
        end_us = _us(end)
        exp_live = sorted(((k, v[0], None if v[1] is None else bs.ceil_seconds(v[1] - end_us))
                           for k, v in ttl_store.strings.items() if v[1] is None or v[1] > end_us),
                          key=lambda t: (t[0], t[1] is None, t[1]))
        assert rows(cl.live_keys(df, end.strftime("%Y-%m-%d %H:%M:%S"))) == exp_live


def test_split_helpers_match_plain_windows(spark):
    rnd = random.Random(5)
    data = [("hot" if rnd.random() < 0.5 else f"k{rnd.randrange(5)}", i * 2 + rnd.randrange(2), rnd.random())
            for i in range(500)]
    df = spark.createDataFrame(data, "key string, seq long, v double")
    plain = df.withColumn("prev_v", F.lag("v").over(Window.partitionBy("key").orderBy("seq")))
    split = lag_within(df, "key", "seq", ["v"], block=16)
    assert rows(split) == rows(plain)
    pos_plain = df.withColumn("position", F.row_number().over(
        Window.partitionBy("key").orderBy("v", "seq")) - 1)
    pos_split = positions_within(df, ["key"], [F.col("v"), F.col("seq")])
    assert rows(pos_split) == rows(pos_plain)


def test_live_keys_on_given_tables_match_replay(spark, data_dir):
    import os

    for folder in ("sf0.001", "odd"):
        log = spark.read.parquet(os.path.join(data_dir, folder, "kv_changes.parquet"))
        changes_ = [r.asDict() for r in log.collect()]
        for c in changes_:
            c["ts_us"] = _us(c["ts"].replace(tzinfo=timezone.utc) if c["ts"].tzinfo is None else c["ts"])
        st = bs.replay(changes_, use_ttl=True)
        as_of = datetime(2026, 4, 1, tzinfo=timezone.utc)
        at = _us(as_of)
        exp = sorted(((k, v[0], None if v[1] is None else bs.ceil_seconds(v[1] - at))
                      for k, v in st.strings.items() if v[1] is None or v[1] > at),
                     key=lambda t: (t[0], t[1] is None, t[1]))
        assert rows(cl.live_keys(log, "2026-04-01 00:00:00")) == exp


def test_live_keys_in_blocks_match_replay(spark):
    """A third of all changes hit one key, some changes are dated before earlier ones, and blocks cut anywhere."""
    rnd = random.Random(11)
    ops = ["set_if_absent"] * 4 + ["expire"] * 4 + ["persist", "set", "delete"]
    log = [change(i, "hot" if i % 3 == 0 else f"k{rnd.randrange(60)}", rnd.choice(ops if i % 3 or i < 300 else ops[:9]),
                  f"v{i}", ttl=rnd.choice([None, 0, 5, 40, 300]), at=i + rnd.randrange(-9, 9)) for i in range(900)]
    df, at = frame(spark, log), T0 + timedelta(seconds=905)
    state = bs.replay([r.asDict() | {"ts_us": _us(r["ts"].replace(tzinfo=timezone.utc))} for r in df.collect()])
    exp = sorted((k, v, None if e is None else bs.ceil_seconds(e - _us(at)))
                 for k, (v, e) in state.strings.items() if e is None or e > _us(at))
    assert len(exp) > 10
    for block in (1, 7, 64, 10_000):
        assert sorted(map(tuple, cl.live_keys(df, at.strftime("%Y-%m-%d %H:%M:%S"), block).collect())) == exp, block


def test_counter_block_fold_equals_direct_totals(spark):
    for seed, block in ((3, 8), (4, 64), (5, 1000)):
        log = frame(spark, _random_log(seed))
        rows_ = (cl.changes(log).where(F.col("op").isin("incr", "reset", "delete"))
                 .select("seq", "key", "op", "amount").withColumn("blk", F.expr(f"seq div {block}")))
        folded = cl.fold_counter_blocks(cl.counter_block_summaries(rows_))
        got = rows(folded.where("present").select("key", "total"))
        assert got == rows(cl.counter_totals(log)), (seed, block)


def test_rank_range_bounds_agree_with_full_ranks(spark):
    log = frame(spark, _random_log(7, n=600))
    sc = cl.member_scores(log)
    ranked = cl.member_rank(sc).join(sc.select("key", "size").distinct(), "key").collect()
    for start, stop in ((-3, -1), (-2, -2), (0, 1), (1, 5), (0, -1), (-5, 2)):
        exp = []
        for r in ranked:
            lo = start if start >= 0 else r["size"] + start
            hi = stop if stop >= 0 else r["size"] + stop
            if max(lo, 0) <= r["rank"] <= hi:
                exp.append((r["key"], r["member"], r["score"], r["rank"]))
        assert rows(cl.rank_range(sc, start, stop)) == sorted(exp), (start, stop)
