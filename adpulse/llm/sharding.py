"""Placing documents in shards by a weighted hash tree.

A document descends from region to rack to shard.  At each node every child
draws a hash for the document, scaled by the child's weight, and the lowest
draw wins.  A change of weights below one node moves documents only there, and
a new region takes documents only into itself.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adpulse.llm.storage import stored

#: {region: {rack: {shard: weight}}}
Tree = dict[int, dict[int, dict[int, float]]]
#: Rows that are numbered together.
BLOCK_ROWS = 50_000


def even_tree(regions: int = 5, racks: int = 2, shards: int = 4) -> Tree:
    """A tree of shards numbered from 0, all of weight 1."""
    return {r: {k: {(r * racks + k) * shards + s: 1.0 for s in range(shards)} for k in range(racks)}
            for r in range(regions)}


def with_new_shard(tree: Tree, weight: float = 1.0) -> Tree:
    """The tree with one more shard, in a region of its own, so that no old shard gains documents."""
    shard = 1 + max(s for racks in tree.values() for shards in racks.values() for s in shards)
    return {**tree, max(tree) + 1: {0: {shard: weight}}}


def _lowest_draw(id_col: str, place: str, weights: dict[int, float]) -> Column:
    def cost(child: int) -> Column:
        draw = F.shiftrightunsigned(F.xxhash64(F.col(id_col), F.lit(f"{place}/{child}")), 11)
        return -F.log((draw + 0.5) / F.lit(float(1 << 53))) / F.lit(float(weights[child]))
    return F.array_min(F.array(*(F.struct(cost(c).alias("cost"), F.lit(c).alias("child")) for c in weights)))["child"]


def _by_value(column: Column, results: dict[int, Column]) -> Column:
    """The result for the value that the column has."""
    return reduce(lambda rest, v: F.when(column == v, results[v]).otherwise(rest), results, F.lit(None))


def with_place(rows: DataFrame, tree: Tree, id_col: str, name: str) -> DataFrame:
    """Add the shard of each row, from its id and the tree alone."""
    weight = lambda racks: sum(sum(shards.values()) for shards in racks.values())
    rows = rows.withColumn("_region", _lowest_draw(id_col, "", {r: weight(racks) for r, racks in tree.items()}))
    rows = rows.withColumn("_rack", _by_value(F.col("_region"), {
        r: _lowest_draw(id_col, f"{r}", {k: sum(shards.values()) for k, shards in racks.items()})
        for r, racks in tree.items()}))
    shard = _by_value(F.col("_region"), {r: _by_value(F.col("_rack"), {
        k: _lowest_draw(id_col, f"{r}/{k}", shards) for k, shards in racks.items()}) for r, racks in tree.items()})
    return rows.withColumn(name, shard).drop("_region", "_rack")


def assign_shards(docs: DataFrame, tree: Tree | None = None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Give every document a shard and a slot in it.

    Returns one row per input row: the id, ``size`` (UTF-8 bytes of the text
    and 16), ``text_crc32``, ``law`` (``key``: id and tree alone decide),
    ``shard``, ``slot`` (from 0 without gaps) and ``grown_shard`` (the shard
    if one more is added).  A null text counts as empty.  A null id is placed
    like any other, and rows with equal ids share a shard.  Other columns are
    ignored.
    """
    tree = tree or even_tree()
    text = F.encode(F.coalesce(F.col(text_col), F.lit("")), "UTF-8")
    rows = docs.select(F.col(id_col).alias("id"), (F.length(text) + 16).cast("long").alias("size"),
                       F.crc32(text).alias("text_crc32"))
    rows = with_place(with_place(rows, tree, "id", "shard"), with_new_shard(tree), "id", "grown_shard")
    rows = stored(rows, "placed")
    # Rows are numbered in blocks; a block starts after the rows of the shard's earlier blocks.
    shards = sum(len(s) for racks in tree.values() for s in racks.values())
    rows = rows.withColumn("block", F.pmod(F.xxhash64("id", "text_crc32"), F.lit(-(-rows.count() // (BLOCK_ROWS * shards)) or 1)))
    earlier = Window.partitionBy("shard").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    starts = rows.groupBy("shard", "block").agg(F.count("*").alias("n")).select(
        "shard", "block", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    nth = F.row_number().over(Window.partitionBy("shard", "block").orderBy("id", "text_crc32"))
    return (rows.withColumn("nth", nth).join(starts, ["shard", "block"])
            .select(F.col("id").alias(id_col), "size", "text_crc32", F.lit("key").alias("law"), "shard",
                    (F.col("before") + F.col("nth") - 1).alias("slot"), "grown_shard"))
