import os
from collections import defaultdict

import pytest

from adpulse.llm.mixing import mix_sources, mixed_documents

SCHEMA = "doc_id long, text string, source string, size long"


def wanted(sizes, weights=(3, 1, 2), share=1.5, most=2):
    """Targets by repeatedly sharing out what full sources leave."""
    names = sorted((s for s in sizes if s is not None), key=lambda s: s.encode()) + [None] * (None in sizes)
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    budget, open_, out = share * sum(sizes.values()), set(names), {}
    while open_:
        level = (budget - sum(out.values())) / sum(weight[s] for s in open_)
        full = {s for s in open_ if weight[s] * level >= most * sizes[s]}
        if not full:
            return out | {s: weight[s] * level for s in open_}
        out |= {s: most * sizes[s] for s in full}
        open_ -= full
    return out


def check(df, slack):
    rows = [r.asDict() for r in mix_sources(df).collect()]
    source = {r["doc_id"]: r["source"] for r in df.select("doc_id", "source").collect()}
    sizes, taken = defaultdict(int), defaultdict(int)
    for r in rows:
        assert r["taken"] in (0, r["size"], 2 * r["size"])
        sizes[source[r["doc_id"]]] += r["size"]
        taken[source[r["doc_id"]]] += r["taken"]
    targets = wanted(sizes)
    for r in rows:
        assert r["source_size"] == sizes[source[r["doc_id"]]]
        assert r["target"] == pytest.approx(targets[source[r["doc_id"]]])
    for s, t in targets.items():
        assert abs(taken[s] - t) <= slack
    return rows


def test_sources_meet_their_targets(spark):
    rows = [(i, "w " * (i % 7), ["a", "b", None, "é", "Z", ""][min(i % 11, 5)], i) for i in range(3000)]
    df = spark.createDataFrame(rows, SCHEMA)
    first = check(df, 6)
    assert sorted(map(str, first)) == sorted(map(str, check(df.repartition(5), 6)))


def test_odd_rows(spark):
    rows = [(1, None, None, 0), (2, "", "a", 0), (3, "one\u00a0word two", "b", 0), (3, "one\u00a0word two", "b", 0),
            (None, "x y z", "b", 0)]
    got = sorted(map(tuple, mix_sources(spark.createDataFrame(rows, SCHEMA)).select("doc_id", "size").collect()), key=str)
    assert got == sorted([(1, 0), (2, 0), (3, 2), (3, 2), (None, 3)], key=str)
    assert mix_sources(spark.createDataFrame([], SCHEMA)).count() == 0


def test_sample_documents(spark, data_dir):
    check(spark.read.parquet(os.path.join(data_dir, "sf0.01", "documents.parquet")), 6000)


def test_documents_repeat_as_planned(spark):
    rows = [(i, "a b c", "s" if i % 3 else None, i) for i in range(200)]
    df = spark.createDataFrame(rows, SCHEMA)
    want = {r["doc_id"]: r["taken"] // 3 for r in mix_sources(df).collect() if r["taken"]}
    mixed = mixed_documents(df)
    assert mixed.columns == df.columns
    assert {r["doc_id"]: r["count"] for r in mixed.groupBy("doc_id").count().collect()} == want
