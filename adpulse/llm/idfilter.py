"""Split a large table by a filter of fixed size over ids, without shuffling it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adpulse.llm.storage import stored, unused_name

#: The filter has this many bits, in at most BITS / 64 broadcast rows.
BITS = 1 << 23


def maybe_among(rows: DataFrame, ids: DataFrame, id_col: str) -> tuple[DataFrame, DataFrame]:
    """Rows whose id may be among ``ids`` (one column), and rows whose id certainly isn't.

    The first part holds every row with such an id and a few others, so a join
    that needs an exact answer only has to move that part.
    """
    slot = F.pmod(F.xxhash64(F.col(id_col)), F.lit(BITS))
    word, bits, hit = (unused_name(rows, name) for name in ("word", "bits", "hit"))
    words = stored(ids.select(F.pmod(F.xxhash64(F.col(ids.columns[0])), F.lit(BITS)).alias("slot"))
                   .groupBy(F.shiftright("slot", 6).alias(word))
                   .agg(F.expr("bit_or(shiftleft(1L, cast(slot & 63 AS INT)))").alias(bits)), "filter")
    marked = rows.join(F.broadcast(words), F.shiftright(slot, 6) == F.col(word), "left").withColumn(
        hit, F.coalesce(F.expr(f"shiftrightunsigned({bits}, cast(pmod(xxhash64(`{id_col}`), 64) AS INT)) & 1"), F.lit(0)))
    return tuple(marked.where(F.col(hit) == found).select(*rows.columns) for found in (1, 0))
