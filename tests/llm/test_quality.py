"""Quality scores against plain formulas, and on labels that weren't learned."""

import math
import re
from collections import Counter
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from adpulse.llm.jobs import quality_report
from adpulse.llm.quality import KINDS, NAMES, discriminants, quality_scores, statistics


def plain(text):
    odds = lambda part, whole: math.log((part + 0.5) / (whole - part + 0.5))
    data = (text or "").encode()
    words = [w for w in re.split(rb"[ \t\n\x0b\x0c\r]+", data) if w]
    lower, lengths, size = [w.lower() for w in words], [len(w) for w in words], sum(map(len, words))
    mean = sum(lengths) / max(len(words), 1)
    spread = math.sqrt(sum((n - mean) ** 2 for n in lengths) / max(len(words), 1))
    bare = sum(all(b < 128 and not chr(b).isalnum() for b in w) for w in words)
    return [*(odds(sum(bool(marks[b]) for b in data), size) for marks in KINDS.values()),
            math.log1p(len(words)), odds(bare, len(words)), odds(sum(n <= 3 for n in lengths), len(words)),
            odds(sum(n - 1 for n in (len(list(g)) for _, g in groupby(lower))), len(words)), odds(len(set(lower)), len(words)),
            odds(max(Counter(lower).values(), default=0), len(words)), math.log1p(mean), math.log1p(spread),
            odds(data.count(b"\n"), len(data))]


def test_statistics_match_plain_counts():
    texts = ["", None, "a", "A a  a B. b\n", " | x | 12-3 !!", "Ünï côde über", "\n\n", "THE the The", "word " * 300_000, "z\x0by"]
    got = np.concatenate(list(statistics(pa.array(texts))))
    assert got.shape == (len(texts), len(NAMES))
    assert np.allclose(got, [plain(t) for t in texts])


def test_densities_match_the_formula():
    rng = np.random.default_rng(1)
    rows = [rng.normal(0, 1, (50, 3)), rng.normal(1, 2, (90, 3)) @ rng.normal(0, 1, (3, 3))]
    one = [np.column_stack([np.ones(len(x)), x]) for x in rows]
    total = np.stack([x.T @ x for x in one])
    classes = discriminants(total[:, 0, 0], total[:, 0, 1:], total[:, 1:, 1:], 0.0, 0.0)
    at = rng.normal(0, 1, (20, 3))
    for x, g in zip(rows, classes):
        away, covariance = at - x.mean(axis=0), np.cov(x.T, bias=True)
        density = -0.5 * (away @ np.linalg.inv(covariance) * away).sum(axis=1) - 0.5 * np.log(np.linalg.det(covariance))
        assert np.ptp(g.density(at) - density) < 1e-9
    direct = [np.log(len(x) + 0.5) - 0.5 * np.log(np.linalg.det(np.cov(x.T, bias=True))) for x in rows]
    assert math.isclose(classes[1].peak - classes[0].peak, direct[1] - direct[0])


def test_odd_rows(spark):
    docs = spark.createDataFrame([(1, "good plain words.", "x"), (1, "good plain words.", "x"), (2, "## ## ##", "x"), (3, None, "x"),
                                  (None, "", "x"), (4, "more plain words here.", "x")], "doc_id long, text string, stats string")
    labels = spark.createDataFrame([(1, 1), (2, 0), (3, None), (None, 1), (9, 0), (4, 7)], "doc_id long, quality int")
    got = quality_scores(docs, labels).collect()
    assert sorted((r["doc_id"] is None, r["doc_id"]) for r in got if r["doc_id"]) == [(False, i) for i in (1, 1, 2, 3, 4)]
    assert len(got) == 6 and all(0 <= r["quality"] <= 1 for r in got)
    assert quality_scores(docs.limit(0), labels).count() == 0
    assert quality_scores(docs, labels.limit(0)).count() == 6


def test_held_out_labels(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    rows = quality_report(spark, folder).where("held_out").join(spark.read.parquet(f"{folder}/labels.parquet"), "doc_id")
    right = rows.groupBy("quality").agg(F.avg((F.col("predicted") == F.col("quality")).cast("int")).alias("share")).collect()
    assert len(right) == 2 and all(r["share"] > 0.9 for r in right)
