import os

from pyspark.sql import functions as F

from adpulse.operators.compaction import Compactor, compaction_plan

MIB = 1024 * 1024


def test_plan_rounds_down_and_skips_non_data(spark):
    sizes = [0, 127, 128, 255, 256, 1000]
    listing = [(f"hdfs://nn/dw/ad/2026/03/01/t/{i:02d}/part-0.parquet", s * MIB) for i, s in enumerate(sizes)]
    listing += [("hdfs://nn/dw/ad/2026/03/01/t/00/_SUCCESS", 0), ("hdfs://nn/dw/ad/2026/03/01/t/00/.x.crc", 9),
                ("hdfs://nn/dw/ad/2026/03/01/t/00/_temporary/p.parquet", 5),
                ("hdfs://nn/dw/ad/_spark_metadata/0", 1)]
    df = spark.createDataFrame(listing, "path string, length long")
    plan = {r["directory"][-2:]: (r["n_files"], r["target_files"]) for r in compaction_plan(df).collect()}
    assert [plan[f"{i:02d}"][1] for i in range(6)] == [1, 1, 1, 1, 2, 7]
    assert plan["00"][0] == 1


def _table(spark, root, n_files=12):
    df = spark.range(0, 3000).select(
        (F.col("id") % 3).cast("string").alias("k"), F.col("id"),
        F.when(F.col("id") % 7 == 0, None).otherwise(F.col("id") * 1.5).alias("v"),
        F.lit("2026-03-01").alias("day"), (F.col("id") % 2).cast("string").alias("hour"))
    df = df.unionByName(df.limit(10))  # repeated rows must survive as repeats
    df.repartition(n_files).write.partitionBy("day", "hour").parquet(root)
    return spark.read.parquet(root)


def _files(root):
    out = {}
    for d, _, fs in os.walk(root):
        n = [f for f in fs if f.endswith(".parquet") and not f.startswith((".", "_"))]
        if n:
            out[os.path.relpath(d, root)] = len(n)
    return out


def test_compaction_keeps_rows_and_reruns_safely(spark, scratch):
    root = f"{scratch}/t"
    before = _table(spark, root).collect()
    c = Compactor(spark, root, f"{scratch}/work")
    c.run()
    assert set(_files(root).values()) == {1}
    after = spark.read.parquet(root)
    assert sorted(map(tuple, after.collect())) == sorted(map(tuple, before))
    c.run()
    assert sorted(map(tuple, spark.read.parquet(root).collect())) == sorted(map(tuple, before))


def test_interrupted_run_is_rolled_back_or_finished(spark, scratch):
    root = f"{scratch}/t"
    before = sorted(map(tuple, _table(spark, root).collect()))
    c = Compactor(spark, root, f"{scratch}/work")
    c.run(stop_after="staged")
    assert sorted(map(tuple, spark.read.parquet(root).collect())) == before
    c.run()
    assert sorted(map(tuple, spark.read.parquet(root).collect())) == before
    root2 = f"{scratch}/t2"
    before2 = sorted(map(tuple, _table(spark, root2).collect()))
    c2 = Compactor(spark, root2, f"{scratch}/work2")
    c2.run(stop_after="verified")
    Compactor(spark, root2, f"{scratch}/work2").recover()
    assert set(_files(root2).values()) == {1}
    assert sorted(map(tuple, spark.read.parquet(root2).collect())) == before2


def test_predicate_leaves_other_folders_untouched(spark, scratch):
    root = f"{scratch}/t"
    _table(spark, root)
    files_before = _files(root)
    Compactor(spark, root, f"{scratch}/work").run(folder_filter=lambda v: v["hour"] == "0")
    files_after = _files(root)
    assert files_after["day=2026-03-01/hour=0"] == 1
    assert files_after["day=2026-03-01/hour=1"] == files_before["day=2026-03-01/hour=1"]


def test_large_folders_get_the_planned_number_of_files(spark, scratch):
    root = f"{scratch}/t"
    before = sorted(map(tuple, _table(spark, root, n_files=12).collect()))
    sizes = {}
    for d, _, fs in os.walk(root):
        n = [f for f in fs if f.endswith(".parquet")]
        if n:
            sizes[os.path.relpath(d, root)] = sum(os.path.getsize(os.path.join(d, f)) for f in n)
    target = min(sizes.values()) // 3
    Compactor(spark, root, f"{scratch}/work", target_bytes=target).run()
    expected = {folder: size // target for folder, size in sizes.items()}
    assert expected and all(t >= 3 for t in expected.values())
    files = _files(root)
    assert files == expected
    assert sorted(map(tuple, spark.read.parquet(root).collect())) == before


def test_escaped_folders_and_columns_of_some_files_are_kept(spark, scratch):
    root = f"{scratch}/t"
    df = spark.range(100).select("id", F.lit("2026-03-01").alias("day"),
                                 F.when(F.col("id") % 2 == 0, "a b:c+d").otherwise("1").alias("hour"))
    df.repartition(3).write.partitionBy("day", "hour").parquet(root)
    df.withColumn("more", F.col("id") + 1).repartition(3).write.mode("append").partitionBy("day", "hour").parquet(root)
    read = lambda: sorted(spark.read.option("mergeSchema", "true").parquet(root).select("id", "more", "hour").collect(), key=str)
    before = read()
    Compactor(spark, root, f"{scratch}/work").run()
    assert read() == before and len(before) == 200
    assert set(_files(root).values()) == {1}


def test_folders_are_compacted_in_bounded_groups(spark, scratch):
    root = f"{scratch}/t"
    df = spark.range(400).select("id", F.lit("2026-03-01").alias("day"), (F.col("id") % 8).cast("string").alias("hour"))
    df.repartition(4).write.partitionBy("day", "hour").parquet(root)
    c = Compactor(spark, root, f"{scratch}/work", group_files=9)
    groups = list(c.groups())
    assert len(groups) > 1 and sum(len(g) for g in groups) == 8
    c.run()
    assert set(_files(root).values()) == {1} and len(_files(root)) == 8
    assert sorted(r["id"] for r in spark.read.parquet(root).collect()) == list(range(400))
