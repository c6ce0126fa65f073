import os
import random

import pytest

from adpulse.llm import near_duplicates as nd


def brute_force(rows, percent=80, width=5):
    """Smallest linked id of every document, comparing all pairs."""
    sets = {}
    for i, text in rows:
        words = [w.lower() for w in (text or "").encode().split()]
        grams = {tuple(words[k:k + width]) for k in range(max(1, len(words) - width + 1))} if words else set()
        sets[i] = grams
    parent = {i: i for i in sets}

    def find(i):
        while parent[i] != i:
            i = parent[i]
        return i

    ids = sorted(sets)
    for k, i in enumerate(ids):
        for j in ids[:k]:
            a, b = sets[i], sets[j]
            common = len(a & b)
            if a and b and 100 * common >= percent * (len(a) + len(b) - common):
                low, high = sorted((find(i), find(j)))
                parent[high] = low
    return {(i, len(sets[i]), find(i)) for i in ids}


def found(spark, rows):
    df = spark.createDataFrame(rows, "doc_id long, text string")
    return {tuple(r) for r in nd.near_duplicates(df).collect()}


def edited_families(seed, families, copies, lengths):
    """Made-up texts: families of word lists with a few words changed in each copy."""
    rng = random.Random(seed)
    vocab = [f"w{i}" for i in range(400)]
    passage = [rng.choice(vocab) for _ in range(12)]
    rows = []
    for _ in range(families):
        base = [rng.choice(vocab) for _ in range(rng.choice(lengths))]
        for _ in range(copies):
            words = list(base)
            for _ in range(rng.randrange(4)):
                at = rng.randrange(len(words))
                words[at:at + 1] = rng.choice([[], [rng.choice(vocab)], [words[at], "new"]]) or ["x"]
            rows.append(words + (passage if rng.random() < 0.3 else []))
    rng.shuffle(rows)
    return [(i * 3, " ".join(w)) for i, w in enumerate(rows)]


@pytest.mark.parametrize("list_cost", [nd.LIST_COST, 1000])
def test_equals_all_pairs_on_small_and_large_sets(spark, monkeypatch, list_cost):
    monkeypatch.setattr(nd, "LIST_COST", list_cost)  # the dearer lists are, the more sets are light
    rows = edited_families(1, 30, 8, [5, 9, 13, 14, 18, 22, 60, 90, 150])
    assert found(spark, rows) == brute_force(rows)


def test_odd_texts(spark):
    rows = [(1, None), (2, ""), (3, " \n\t"), (4, "One two"), (5, "one TWO"), (6, "two one"), (7, "é one"),
            (8, "É one"), (9, "a b c d e"), (10, "a b c d e"), (11, "A b\nc  d e"), (12, "word " * 50_000)]
    assert found(spark, rows) == brute_force(rows)


def test_null_and_repeated_ids_and_other_columns(spark):
    df = spark.createDataFrame(
        [(None, "a b c", 1, 1), (1, "a b c", 2, 2), (1, "a b c", 2, 2), (2, "a b c", 3, 3)],
        "doc_id long, text string, n long, component long")
    got = sorted(map(tuple, nd.near_duplicates(df).collect()), key=str)
    assert got == sorted([(None, 1, None), (1, 1, 1), (1, 1, 1), (2, 1, 1)], key=str)
    assert nd.near_duplicates(df.limit(0)).count() == 0


def test_boundary_follows_the_cost(monkeypatch):
    sizes = {n: 1000 for n in range(1, 13)}
    cheap = nd.light_boundary(sizes, 80)
    monkeypatch.setattr(nd, "LIST_COST", 1000)
    assert cheap < nd.light_boundary(sizes, 80) <= nd.MAX_LIGHT


def test_sample_documents(spark, data_dir):
    docs = spark.read.parquet(os.path.join(data_dir, "sf0.001", "documents.parquet"))
    rows = [tuple(r) for r in docs.select("doc_id", "text").collect()]
    assert {tuple(r) for r in nd.near_duplicates(docs).collect()} == brute_force(rows)
