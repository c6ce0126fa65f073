"""All stages one after another, over made-up documents with clashing column names."""

import random
from collections import Counter

from pyspark.sql import functions as F

import corpus_pipeline


def test_documents_become_packed_sequences(spark, scratch):
    rnd = random.Random(1)
    words = [f"w{i}" for i in range(500)]
    text = lambda n=80: " ".join(rnd.choices(words, k=n))
    rows, labels = [], []
    for i in range(240):
        toxic = i % 8 == 0
        body = f"{text(30)} you stupid idiot {text(30)} idiot" if toxic else text()
        rows.append((i, body, "en", f"s{i % 3}", len(body)))
        labels.append((i, 1, int(toxic)))
    kept = rows[1]
    rows += [(1000 + i, kept[1] + f" end{i}", *kept[2:]) for i in range(50)]
    rows += [(2000, None, None, None, None), (2001, "", "en", "s0", 0), (None, text(), "en", "s1", 9), (3, rows[3][1], *rows[3][2:])]
    names = "doc_id long, text string, lang string, source string, n_chars long"
    docs = spark.createDataFrame(rows, names)
    docs.write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")

    clashing = docs.select("*", *(F.lit(i).alias(c) for i, c in enumerate(("toxicity", "bits", "word", "hit", "plan", "copy"))))
    for name, stage in corpus_pipeline.STAGES[:-1]:
        before, clashing = clashing, corpus_pipeline.stored(stage(spark, clashing, scratch), "stage")
        assert clashing.columns == before.columns and clashing.where("toxicity != 0 OR copy != 5").isEmpty()
        ids = Counter(r["doc_id"] for r in clashing.select("doc_id").collect())
        if name == "toxicity":
            assert sum(i % 8 == 0 for i in ids if i is not None and i < 240) <= 3
            assert sum(i % 8 != 0 for i in ids if i is not None and i < 240) >= 205
        if name == "near duplicates":
            assert [i for i in ids if i == 1 or i is not None and 1000 <= i < 1050] == [1] and {None, 2000} <= ids.keys()
    packed = corpus_pipeline.run(spark, scratch)
    assert {r["doc_id"] for r in packed.select("doc_id").collect()} == set(ids)
    assert packed.groupBy("sequence_id").agg(F.sum("length").alias("n")).where("n > 2048").isEmpty()
