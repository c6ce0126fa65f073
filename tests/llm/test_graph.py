import random

from adpulse.llm import graph


def labels(spark, edges):
    return {tuple(r) for r in graph.components(spark.createDataFrame(edges, "a long, b long")).collect()}


def test_components_of_paths_trees_and_loops(spark):
    order = random.Random(5).sample(range(100, 140), 40)
    path = list(zip(order, order[1:]))
    tree = [(i, i // 2) for i in range(2, 32)]
    assert labels(spark, path + tree + [(200, 200), (300, 301), (301, 300)]) == (
        {(i, 100) for i in order} | {(i, 1) for i in range(1, 32)} | {(300, 300), (301, 300)})
    assert labels(spark, []) == set()


def test_finished_components_need_no_further_pass(spark, monkeypatch):
    written = []
    monkeypatch.setattr(graph, "stored", lambda df, name, store=graph.stored: written.append(name) or store(df, name))
    assert labels(spark, [(9, 1), (1, 7), (8, 3)]) == {(1, 1), (7, 1), (9, 1), (3, 3), (8, 3)}
    assert written == ["edges"]
