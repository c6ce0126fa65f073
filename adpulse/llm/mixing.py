"""Mixing sources of documents to target weights.

Every document draws a hash.  Per source and hash bucket the words are summed,
and a source takes the documents below the threshold at which the running sum
meets its target.  Only the bucket that holds the threshold is split further,
so nothing is sorted, and lowering a target only removes documents.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adpulse.llm.storage import stored, unused_name

#: Each pass splits a range of hashes into 2**BITS buckets; all passes use the 60 highest bits.
BITS, PASSES = 12, 5


def word_count(text: str) -> Column:
    """Number of runs of characters other than ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, most: float) -> DataFrame:
    """Words wanted of each source: (source, source_size, target).

    Sources in code point order, null last, take the weights in turn.  They
    split ``share`` times all words by weight.  A target stops at ``most``
    times its source, and what is over goes to the others by weight until no
    target is above.  ``sizes`` has source and size.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    order = Window.orderBy(F.col("source").isNull(), F.encode("source", "UTF-8"))
    totals = stored(totals.withColumn("weight", F.element_at(
        F.array(*map(F.lit, map(float, weights))), (F.row_number().over(order) - 1) % len(weights) + 1)), "sources")
    full = F.col("source_size") * F.lit(float(most))
    level, capped = 0.0, -1
    while True:  # raises the words for each unit of weight; ends when no further source is full
        at_most = full <= F.col("weight") * level
        row = totals.agg(F.sum("source_size"), F.sum(F.when(at_most, full)), F.sum(F.when(~at_most, F.col("weight"))),
                         F.count(F.when(at_most, 1))).first()
        if not row[2] or row[3] == capped:
            break
        level, capped = (share * row[0] - (row[1] or 0.0)) / row[2], row[3]
    return totals.select("source", "source_size", F.least(full, F.col("weight") * level).alias("target"))


def draw(id_col: str, seed: int) -> Column:
    return F.shiftrightunsigned(F.xxhash64(F.col(id_col), F.lit(seed)), 64 - BITS * PASSES)


def mix_plan(sizes: DataFrame, weights: Sequence[float], share: float, most: float) -> DataFrame:
    """Per source: target, whole ``copies`` of it, and the draw below which documents enter once more.

    ``sizes`` has source, size and draw for each document.
    """
    targets = source_targets(sizes, weights, share, most)
    plan = stored(targets.withColumn("copies", F.when(F.col("source_size") > 0, F.floor(
        F.col("target") / F.col("source_size"))).otherwise(0)).withColumn(
        "rest", F.col("target") - F.col("copies") * F.col("source_size")).withColumn(
        "threshold", F.lit(0).cast("long")), "plan")
    for n in range(PASSES):
        shift = BITS * (PASSES - 1 - n)
        inside = plan.select(F.col("source").alias("of"), "threshold", "rest")
        buckets = (sizes.join(inside, F.col("source").eqNullSafe(F.col("of")))
                   .where(F.shiftright("draw", shift + BITS) == F.shiftright("threshold", shift + BITS))
                   .groupBy("of", "rest", F.shiftright("draw", shift).alias("bucket")).agg(F.sum("size").alias("words")))
        below = Window.partitionBy("of").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
        found = (buckets.withColumn("below", F.coalesce(F.sum("words").over(below), F.lit(0)))
                 .where("below <= rest").groupBy("of")
                 .agg(F.max_by(F.struct("bucket", "below", "words"), "bucket").alias("at")))
        left, bucket = F.col("rest") - F.col("at.below"), F.col("at.bucket")
        if n == PASSES - 1:  # take the last draw too if that comes nearer
            bucket = bucket + F.when(F.col("at.words") < 2 * left, 1).otherwise(0)
        plan = stored(plan.join(found, F.col("source").eqNullSafe(F.col("of")), "left").select(
            "source", "source_size", "target", "copies", F.coalesce(left, "rest").alias("rest"),
            F.coalesce(F.shiftleft(bucket, shift), "threshold").alias("threshold")), "plan")
    return plan.drop("rest")


def _sizes(docs: DataFrame, id_col: str, text_col: str, source_col: str, seed: int) -> DataFrame:
    return stored(docs.select(F.col(id_col).alias("id"), F.col(source_col).alias("source"),
                              word_count(text_col).alias("size"), draw(id_col, seed).alias("draw")), "sizes")


def mix_sources(docs: DataFrame, weights: Sequence[float] = (3, 1, 2), share: float = 1.5, most: float = 2.0,
                id_col: str = "doc_id", text_col: str = "text", source_col: str = "source", seed: int = 0) -> DataFrame:
    """Choose how often each document enters the mix.

    Returns one row per input row: the id, ``size`` (words), ``source_size``,
    ``target`` (words wanted of its source) and ``taken`` (words that enter;
    a document repeats if its source's target exceeds the source).  The taken
    words of a source differ from its target by about half a document.

    Null and empty texts have no words and take none.  A null source is a
    source of its own.  Rows with equal ids draw the same hash and are taken
    together.  Other columns are ignored.
    """
    sizes = _sizes(docs, id_col, text_col, source_col, seed)
    plan = mix_plan(sizes, weights, share, most).withColumnRenamed("source", "of")
    taken = F.col("size") * (F.col("copies") + F.when(F.col("draw") < F.col("threshold"), 1).otherwise(0))
    return sizes.join(plan, F.col("source").eqNullSafe(F.col("of"))).select(
        F.col("id").alias(id_col), "size", "source_size", "target", taken.cast("long").alias("taken"))


def mixed_documents(docs: DataFrame, weights: Sequence[float] = (3, 1, 2), share: float = 1.5, most: float = 2.0,
                    id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
                    seed: int = 0) -> DataFrame:
    """The mix itself: the rows of ``docs``, each as often as ``mix_sources`` takes it.

    Only the plan, one row per source, is joined to the texts.
    """
    of, copy = unused_name(docs, "plan"), unused_name(docs, "copy")
    plan = mix_plan(_sizes(docs, id_col, text_col, source_col, seed), weights, share, most).select(
        F.struct("source", "copies", "threshold").alias(of))
    times = F.col(f"{of}.copies") + F.when(draw(id_col, seed) < F.col(f"{of}.threshold"), 1).otherwise(0)
    return (docs.join(plan, F.col(source_col).eqNullSafe(F.col(f"{of}.source")))
            .withColumn(copy, F.explode(F.array_repeat(F.lit(True), times.cast("int")))).select(*docs.columns))
