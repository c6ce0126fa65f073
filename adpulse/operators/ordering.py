"""Order-dependent steps that stay parallel when one key is very large.

A plain ``Window.partitionBy(key)`` sends every row of a key to one task.
When one key may hold a third of all rows, that task becomes the job.  The
two helpers here split such keys:

* ``lag_within`` -- previous row per key in ``seq`` order.  Rows are
  grouped by (key, seq block); a block holds at most ``block`` distinct
  ``seq`` values, so each window is bounded.  The first row of a block
  takes the last row of the key's nearest earlier non-empty block, found
  on a one-row-per-block summary.
* ``positions_within`` -- 0-based position of each row within its key
  under a total order.  A global range sort spreads a large key over many
  partitions; each row's position is its offset inside its partition plus
  the number of rows of the same key in earlier partitions (a small
  per-(partition, key) summary).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adpulse.operators.common import materialize

DEFAULT_BLOCK = 1 << 20


def lag_within(df: DataFrame, key: str, seq: str, cols, block: int = DEFAULT_BLOCK,
               prefix: str = "prev_") -> DataFrame:
    """Add ``<prefix><c>`` = value of ``c`` on the previous row of the key.

    ``seq`` must be unique within a key.  Null when there is no previous row.
    ``df`` is read twice (rows and block summary); pass a materialized
    frame when it is expensive to compute.
    """
    cols = list(cols)
    base = df.withColumn("_blk", F.expr(f"`{seq}` div {block}"))
    w = Window.partitionBy(key, "_blk").orderBy(seq)
    d = base.select("*", F.row_number().over(w).alias("_rn"),
                    *[F.lag(c).over(w).alias(f"_in_{c}") for c in cols])
    last = base.groupBy(key, "_blk").agg(F.max_by(F.struct(*cols), F.col(seq)).alias("_last"))
    wb = Window.partitionBy(key).orderBy("_blk")
    carry = last.select(key, "_blk", F.lag("_last").over(wb).alias("_carry"))
    d = d.join(carry, [key, "_blk"], "left")
    out = [F.when(F.col("_rn") == 1, F.col(f"_carry.{c}")).otherwise(F.col(f"_in_{c}"))
           .alias(f"{prefix}{c}") for c in cols]
    return d.select(*df.columns, *out)


def positions_within(df: DataFrame, keys, order: list[Column], name: str = "position") -> DataFrame:
    """Add ``name``: 0-based position within ``keys`` under ``order``.

    ``order`` must be a total order within a key (add a unique tiebreak).
    Costs one range shuffle of the rows plus a shuffle of a summary whose
    size is about the number of distinct keys.
    """
    keys = list(keys)
    key_cols = [F.col(k) for k in keys]
    # Materialized: both the summary and the join read the same ids.
    ranked = materialize(df.orderBy(*key_cols, *order)
                         .withColumn("_mid", F.monotonically_increasing_id()))
    ranked = ranked.select("*", F.shiftright("_mid", 33).alias("_part"),
                           F.col("_mid").bitwiseAND((1 << 33) - 1).alias("_idx"))
    summary = ranked.groupBy("_part", *keys).agg(F.min("_idx").alias("_first"),
                                                 F.count(F.lit(1)).alias("_cnt"))
    w = Window.partitionBy(*keys).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    summary = summary.select("_part", *keys, "_first",
                             F.coalesce(F.sum("_cnt").over(w), F.lit(0)).alias("_before"))
    j = ranked.join(summary, ["_part", *keys])
    pos = (F.col("_before") + F.col("_idx") - F.col("_first")).alias(name)
    return j.select(*df.columns, pos)
