"""Current state of a key-value store rebuilt from its change log.

A change naming a null member or field changes nothing (members and field
names are text); a null amount or score counts as 0.

The log has ``seq, ts, key, op`` plus op-specific columns.  Rows sharing a
``seq`` are one change delivered twice.  Changes of a key apply in
ascending ``seq``; ``delete`` removes the key and all its content.

Most kinds reduce without replaying a key's history in order: a key's last
delete, last reset or last set is an ``anchor`` found by a grouped
aggregate, and only rows after the anchor matter.  The per-key anchor
table (one row per key) is joined back to the rows; the engine broadcasts
it when small and splits a hot key's partition with its skew-join handling
otherwise.  Steps that truly need order use ``operators.ordering``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adpulse.functions.text import glob_to_regex, numeric_value
from adpulse.operators.common import materialize
from adpulse.operators.ordering import DEFAULT_BLOCK, lag_within, positions_within

NO_SEQ = -(1 << 62)
#: Seq values whose changes of one key are replayed together.
LIFETIME_BLOCK = 1 << 16


def changes(log: DataFrame) -> DataFrame:
    """One row per change (duplicate deliveries removed)."""
    return log.dropDuplicates(["seq"])


def relevant(log: DataFrame, ops, cols) -> DataFrame:
    """Deduplicated changes of the given ops (plus deletes), projected to
    ``cols`` and materialized once, so the anchor aggregate and the rows it
    is joined back to read one copy instead of rescanning the log."""
    rows = log.where(F.col("op").isin(*ops, "delete")).select("seq", "key", "op", *cols)
    return materialize(changes(rows))


def _ops(df: DataFrame, *ops) -> DataFrame:
    return df.where(F.col("op").isin(*ops))


def seq_block() -> Column:
    """Number of the block of seq values that a change is in."""
    return F.expr(f"seq div {DEFAULT_BLOCK}")


def key_cutoffs(log: DataFrame) -> DataFrame:
    """Per key: ``cut`` = seq of its last delete (keys never deleted absent)."""
    return _ops(log, "delete").groupBy("key").agg(F.max("seq").alias("cut"))


def after_last_delete(log: DataFrame, cuts: DataFrame | None = None) -> DataFrame:
    """Rows of each key after its last delete."""
    cuts = key_cutoffs(log) if cuts is None else cuts
    j = log.join(cuts, "key", "left")
    return j.where(F.col("seq") > F.coalesce(F.col("cut"), F.lit(NO_SEQ))).drop("cut")


# --- strings ------------------------------------------------------------------

def _writes(log: DataFrame) -> DataFrame:
    """Per present string key: its first write since its last delete, its last
    ``set`` and its first ``set_if_absent`` there, as (seq, value).

    Each block of seq values is reduced apart, so a key with many changes is
    spread over tasks; then the blocks since the last delete are folded.
    """
    rows = relevant(log, ["set", "set_if_absent"], ["value"]).withColumn("blk", seq_block())
    cuts = _ops(rows, "delete").groupBy("key", "blk").agg(F.max("seq").alias("cut"))
    write, is_set = F.struct("seq", "value"), F.col("op") == "set"
    parts = (_ops(rows, "set", "set_if_absent").join(cuts, ["key", "blk"], "left")
             .where("cut IS NULL OR seq > cut").groupBy("key", "blk").agg(
                 F.min_by(write, "seq").alias("first"),
                 F.max_by(write, F.when(is_set, F.col("seq"))).alias("last_set"),
                 F.min_by(write, F.when(~is_set, F.col("seq"))).alias("first_absent")))
    since = cuts.groupBy("key").agg(F.max("blk").alias("since"))
    return (parts.join(since, "key", "left").where("since IS NULL OR blk >= since").groupBy("key").agg(
        F.min_by("first", "first.seq").alias("first"), F.max_by("last_set", "last_set.seq").alias("last_set"),
        F.min_by("first_absent", "first_absent.seq").alias("first_absent")))


def latest_value(log: DataFrame, pattern: str = "*") -> DataFrame:
    """Current value of every present string key matching a glob.

    After the last delete, the last ``set`` wins; with no ``set``, the first
    ``set_if_absent`` (later ones find the key present).
    """
    if pattern != "*":
        log = log.where(F.col("key").rlike(glob_to_regex(pattern)))
    return _writes(log).select("key", F.when(F.col("last_set").isNotNull(), F.col("last_set.value"))
                               .otherwise(F.col("first_absent.value")).alias("value"))


def first_value(log: DataFrame) -> DataFrame:
    """Per present string key, the value of its first write since its last delete."""
    return _writes(log).select("key", F.col("first.value").alias("first_value"))


def previous_value(log: DataFrame, block: int | None = None) -> DataFrame:
    """For every ``set``: the value the key held just before it.

    A ``set_if_absent`` applies exactly when the change before it (among
    set, set_if_absent and delete) is a delete or nothing.  Dropping the
    ones that do not apply, the value before a ``set`` is that of the
    previous remaining change, null when it is a delete or there is none.
    """
    kw = {} if block is None else {"block": block}
    rows = relevant(log, ["set", "set_if_absent"], ["value"])
    marked = lag_within(rows, "key", "seq", ["op"], **kw)
    applied = materialize(marked.where((F.col("op") != "set_if_absent")
                                       | F.col("prev_op").isNull() | (F.col("prev_op") == "delete"))
                          .select("seq", "key", "op", "value"))
    prev = lag_within(applied, "key", "seq", ["op", "value"], **kw)
    return prev.where(F.col("op") == "set").select(
        "seq", "key", "value",
        F.when(F.col("prev_op").isin("set", "set_if_absent"), F.col("prev_value")).alias("previous"))


def _expiry(ts_us: Column, ttl_seconds: Column) -> Column:
    """Expiry instant in microseconds; null (no expiry) for a null lifetime
    or one too long to represent."""
    return F.try_add(ts_us, F.try_multiply(ttl_seconds, F.lit(1_000_000)))


def _state(present, value=None, expiry=None, own=False) -> Column:
    """State of a key.  ``own`` marks a value that the key had before the block."""
    columns = {"present": present, "value": value, "expiry": expiry, "own": own}
    types = {"present": "boolean", "value": "string", "expiry": "bigint", "own": "boolean"}
    return F.struct(*[(c if isinstance(c, Column) else F.lit(c)).cast(types[n]).alias(n) for n, c in columns.items()])


def _live_step(acc: Column, x: Column) -> Column:
    """One change applied to a key's state.  A key whose expiry has come is absent."""
    present = acc["present"] & (acc["expiry"].isNull() | (acc["expiry"] > x["ts_us"]))
    written = (x["op"] == "set") | ((x["op"] == "set_if_absent") & ~present)
    return (F.when(written, _state(True, x["value"], x["expiry"]))
            .when(~present | (x["op"] == "delete"), _state(False))
            .when(x["op"].isin("expire", "persist"), _state(True, acc["value"], x["expiry"], acc["own"]))
            .otherwise(acc))


def live_keys(log: DataFrame, as_of: str, block: int = LIFETIME_BLOCK) -> DataFrame:
    """String keys alive at ``as_of`` with value and remaining seconds.

    Blocks of seq values are replayed apart, so no task holds all changes of a
    key.  What a block makes of a key depends on the state in which it finds it:
    absent, present for good, or present with an expiry.  That expiry can only
    come from the last earlier change that set a lifetime, so it is known before
    the replay.  Each block thus has three outcomes, and a key's state follows by
    choosing one of them block by block, from its last ``set`` or ``delete`` on.
    """
    rows = relevant(log, ["set", "set_if_absent", "expire", "persist"], ["ts", "value", "ttl_seconds"])
    op, at = F.col("op"), F.unix_micros("ts")
    rows = rows.select("key", F.expr(f"seq div {block}").alias("blk"), "seq", "op", "value", at.alias("ts_us"),
                       F.when(op.isin("set", "expire"), _expiry(at, F.col("ttl_seconds"))).alias("expiry"))
    in_order, whole = Window.partitionBy("key").orderBy("blk"), Window.partitionBy("key")
    found = (rows.groupBy("key", "blk").agg(
        F.max_by(F.struct("expiry"), F.when(op.isin("set", "expire", "persist"), F.col("seq"))).alias("lifetime"),
        F.max(F.when(op.isin("set", "delete"), F.col("blk"))).alias("anchor"))
        .select("key", "blk", F.max("anchor").over(whole).alias("since"), F.last("lifetime", ignorenulls=True).over(
            in_order.rowsBetween(Window.unboundedPreceding, -1)).alias("lifetime"))
        .where("since IS NULL OR blk >= since"))
    replayed = rows.groupBy("key", "blk").agg(F.sort_array(F.collect_list(
        F.struct("seq", "op", "value", "ts_us", "expiry"))).alias("changes")).join(found, ["key", "blk"])
    starts = {"absent": _state(False), "lasting": _state(True, own=True),
              "expiring": _state(True, expiry=F.col("lifetime.expiry"), own=True)}
    outcomes = replayed.select("key", "blk", *[F.aggregate("changes", start, _live_step).alias(name)
                                               for name, start in starts.items()])

    def next_block(acc: Column, x: Column) -> Column:
        out = F.when(~acc["present"], x["absent"]).when(acc["expiry"].isNull(), x["lasting"]).otherwise(x["expiring"])
        return _state(out["present"], F.when(out["own"], acc["value"]).otherwise(out["value"]), out["expiry"])

    final = outcomes.groupBy("key").agg(F.aggregate(
        F.sort_array(F.collect_list(F.struct("blk", *starts))), _state(False), next_block).alias("s"))
    left_us = F.col("s.expiry") - F.unix_micros(F.lit(as_of).cast("timestamp"))
    return final.where(F.col("s.present") & (left_us.isNull() | (left_us > 0))).select(
        "key", F.col("s.value").alias("value"),
        F.floor((left_us + F.lit(999_999)) / F.lit(1_000_000)).cast("bigint").alias("ttl_seconds"))


# --- counters ---------------------------------------------------------------

def counter_totals(log: DataFrame) -> DataFrame:
    """Current value of every counter key from increments and resets.

    The last delete or reset of a key gives its base (0 or the reset amount),
    and later increments add to it.  A null amount counts as 0.  Blocks of seq
    values are summed apart, so no task holds all changes of a key.
    """
    rows = relevant(log, ["incr", "reset"], ["amount"]).withColumn("blk", seq_block())
    return fold_counter_blocks(counter_block_summaries(rows)).where("present").select("key", "total")


def counter_block_summaries(rows: DataFrame, block_col: str = "blk") -> DataFrame:
    """Per (key, seq block) of counter changes: the block's last reset or
    delete (``cut``), and the increments after it.  Rows must be
    deduplicated by ``seq``.

    Summaries of disjoint seq blocks fold exactly into a key's total
    (``fold_counter_blocks``), so a late change only requires its own
    block to be summarized again.
    """
    is_cut = F.col("op").isin("reset", "delete")
    base = rows.groupBy("key", block_col).agg(
        F.max(F.when(is_cut, F.col("seq"))).alias("cut_seq"),
        F.max_by(F.struct("op", F.coalesce(F.col("amount"), F.lit(0)).alias("amount")),
                 F.when(is_cut, F.col("seq"))).alias("cut"))
    j = rows.join(base, ["key", block_col])
    after = j.where((F.col("op") == "incr")
                    & (F.col("cut_seq").isNull() | (F.col("seq") > F.col("cut_seq"))))
    sums = after.groupBy("key", block_col).agg(
        F.sum(F.coalesce(F.col("amount"), F.lit(0))).alias("after_sum"),
        F.count(F.lit(1)).alias("after_n"))
    return base.join(sums, ["key", block_col], "left").select(
        "key", block_col, "cut_seq", F.col("cut.op").alias("cut_op"),
        F.col("cut.amount").alias("cut_amount"),
        F.coalesce("after_sum", F.lit(0)).cast("bigint").alias("after_sum"),
        F.coalesce("after_n", F.lit(0)).cast("bigint").alias("after_n"))


def fold_counter_blocks(summaries: DataFrame, block_col: str = "blk") -> DataFrame:
    """Totals from block summaries: the last block with a cut gives the base
    (the reset amount, 0 after a delete) plus increments after its cut;
    every later block adds all its increments.  ``present`` is false for a
    key whose last cut is a delete with no increment after it."""
    last = summaries.groupBy("key").agg(
        F.max(F.when(F.col("cut_seq").isNotNull(), F.col(block_col))).alias("_last"))
    j = summaries.join(last, "key")
    j = j.where(F.col("_last").isNull() | (F.col(block_col) >= F.col("_last")))
    at_last = F.col(block_col) == F.col("_last")
    agg = j.groupBy("key").agg(
        F.sum("after_sum").alias("_incr"), F.sum("after_n").alias("_n"),
        F.max(F.when(at_last, F.col("cut_op"))).alias("_cut_op"),
        F.max(F.when(at_last, F.col("cut_amount"))).alias("_cut_amount"))
    is_reset = F.coalesce(F.col("_cut_op") == "reset", F.lit(False))
    return agg.select(
        "key",
        (F.when(is_reset, F.col("_cut_amount")).otherwise(F.lit(0)) + F.col("_incr")).cast("bigint")
        .alias("total"),
        (is_reset | (F.col("_n") > 0)).alias("present"))


def latest_of_each(rows: DataFrame, item: str, values=()) -> DataFrame:
    """The latest change (``last``) of every (key, item), if the key wasn't deleted later.

    Changes are reduced before the join, so a key with many changes isn't
    joined row by row.
    """
    latest = rows.where((F.col("op") != "delete") & F.col(item).isNotNull()).groupBy("key", item).agg(
        F.max_by(F.struct("op", *values), "seq").alias("last"), F.max("seq").alias("seq"))
    return after_last_delete(latest, key_cutoffs(rows))


# --- maps ----------------------------------------------------------------------

def field_map(log: DataFrame) -> DataFrame:
    """Current field-to-value map of every map key with its field count."""
    latest = latest_of_each(relevant(log, ["field_set", "field_delete"], ["field", "value"]), "field", ["value"])
    kept = latest.where(F.col("last.op") == "field_set")
    maps = kept.groupBy("key").agg(F.map_from_entries(F.array_sort(F.collect_list(
        F.struct("field", F.col("last.value").alias("value"))))).alias("fields"))
    return maps.select("key", "fields", F.size("fields").cast("int").alias("n_fields"))


# --- sets -------------------------------------------------------------------------

def segment_members(log: DataFrame) -> DataFrame:
    """Members of every set key, with the key's size."""
    latest = latest_of_each(relevant(log, ["add", "remove"], ["member"]), "member")
    members = materialize(latest.where(F.col("last.op") == "add").select("key", "member"))
    sizes = members.groupBy("key").agg(F.count(F.lit(1)).alias("size"))
    return members.join(sizes, "key")


def segment_intersect(members: DataFrame, keys) -> DataFrame:
    """Members belonging to every key in ``keys`` (none if any is empty)."""
    keys = sorted(set(keys))
    sel = members.where(F.col("key").isin(keys)).select("key", "member").distinct()
    return (sel.groupBy("member").agg(F.count(F.lit(1)).alias("_k"))
            .where(F.col("_k") == len(keys)).select("member"))


def segment_union(members: DataFrame, keys) -> DataFrame:
    """Members belonging to any key in ``keys``, each once."""
    return members.where(F.col("key").isin(list(keys))).select("member").distinct()


def segment_except(members: DataFrame, left: str, right: str) -> DataFrame:
    """Members of ``left`` that are not members of ``right``."""
    lm = members.where(F.col("key") == left).select("member").distinct()
    rm = members.where(F.col("key") == right).select("member")
    return lm.join(rm, "member", "left_anti")


# --- scored sets ------------------------------------------------------------------

#: Scores that this type holds exactly are added as decimals; sums of ten billion of them still fit.
EXACT_SCORE = "decimal(28,18)"


def _exact(score: str) -> Column:
    """The score as a decimal if that changes nothing, or null."""
    as_decimal = F.col(score).try_cast(EXACT_SCORE)
    return F.when(as_decimal.cast("double") == F.col(score), as_decimal)


def _inexact(score: str) -> Column:
    return F.when(_exact(score).isNull(), F.col(score))


def member_scores(log: DataFrame) -> DataFrame:
    """Current score of every present member of each scored key, with size.

    Anchor per (key, member) = the latest of the key's last delete, the
    member's last remove and its last set; score = the set's score (0 when
    the anchor is a delete or remove) plus adds after the anchor.  A set score
    stays as it is.  Scores are added as decimals of 18 places where these hold
    them exactly, so the order of addition doesn't matter; very large or very
    fine ones are added as doubles.
    """
    log = relevant(log, ["score_set", "score_add", "score_remove"], ["member", "score"])
    rows = _ops(log, "score_set", "score_add", "score_remove").where(F.col("member").isNotNull())
    cuts = key_cutoffs(_ops(log, "delete").join(rows.select("key").distinct(), "key", "left_semi"))
    is_set = F.col("op") == "score_set"
    summ = rows.groupBy("key", "member").agg(
        F.max(F.when(F.col("op") == "score_remove", F.col("seq"))).alias("rm"),
        F.max(F.when(is_set, F.col("seq"))).alias("s_seq"),
        F.max_by("score", F.when(is_set, F.col("seq"))).alias("s_score"))
    summ = materialize(summ.join(cuts, "key", "left").select(
        "key", "member", F.greatest("cut", "rm", "s_seq").alias("anchor"),
        (F.col("s_seq") == F.greatest("cut", "rm", "s_seq")).alias("from_set"), "s_score"))
    added = (_ops(rows, "score_add").join(summ.select("key", "member", "anchor"), ["key", "member"], "left")
             .where(F.col("seq") > F.coalesce(F.col("anchor"), F.lit(NO_SEQ)))
             .groupBy("key", "member").agg(F.sum(_exact("score")).alias("_exact"), F.sum(_inexact("score")).alias("_inexact"),
                                           F.count(F.lit(1)).alias("_n_added")))
    j = summ.join(added, ["key", "member"], "left")
    j = j.where(F.coalesce(F.col("from_set"), F.lit(False)) | (F.col("_n_added") > 0))
    j = j.withColumn("s_score", F.when(F.col("from_set"), F.col("s_score")))
    total = lambda base, more: F.coalesce(base, F.lit(0)) + F.coalesce(F.col(more), F.lit(0))
    scored = materialize(j.select("key", "member", (total(_exact("s_score"), "_exact").cast("double")
                                                    + total(_inexact("s_score"), "_inexact")).alias("score")))
    sizes = scored.groupBy("key").agg(F.count(F.lit(1)).alias("size"))
    return scored.join(sizes, "key")


def member_rank(scores: DataFrame) -> DataFrame:
    """0-based rank by ascending score within each key; ties by member."""
    ranked = positions_within(scores.select("key", "member", "score"), ["key"],
                              [F.col("score").asc(), F.col("member").asc()], name="rank")
    return ranked.select("key", "member", "score", F.col("rank").cast("bigint"))


def rank_range(scores: DataFrame, start: int, stop: int) -> DataFrame:
    """Members whose rank lies in [start, stop]; negative bounds count from the top.

    When both bounds count from the same end, only the first few members
    from that end are needed: ``row_number() <= n`` is planned with a
    per-task group limit before the shuffle, so no key is fully sorted.
    Mixed bounds fall back to full ranks.
    """
    sized = scores.select("key", "member", "score", "size")
    if start < 0 and stop < 0:
        w = Window.partitionBy("key").orderBy(F.col("score").desc(), F.col("member").desc())
        top = sized.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= -start)
        rank = (F.col("size") - F.col("_rn")).cast("bigint")
    elif start >= 0 and stop >= 0:
        w = Window.partitionBy("key").orderBy(F.col("score").asc(), F.col("member").asc())
        top = sized.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= stop + 1)
        rank = (F.col("_rn") - 1).cast("bigint")
    else:
        top = member_rank(scores).join(scores.select("key", "size").distinct(), "key")
        rank = F.col("rank")
    ranked = top.select("key", "member", "score", "size", rank.alias("rank"))
    s = F.lit(start) if start >= 0 else F.col("size") + start
    e = F.lit(stop) if stop >= 0 else F.col("size") + stop
    return (ranked.where((F.col("rank") >= F.greatest(s, F.lit(0))) & (F.col("rank") <= e))
            .select("key", "member", "score", "rank"))


def score_range(scores: DataFrame, low: float, high: float) -> DataFrame:
    """Members with ``low <= score <= high`` and the count of such per key."""
    band = scores.where(F.col("score").between(low, high)).select("key", "member", "score")
    counts = band.groupBy("key").agg(F.count(F.lit(1)).alias("n_in_range"))
    return band.join(counts, "key")


# --- lists ------------------------------------------------------------------------

def _list_items(log: DataFrame) -> DataFrame:
    """Items of each list key after its last delete, with ``head_order``:
    ascending head_order is head-to-tail order (left pushes newest first,
    then right pushes oldest first)."""
    rows = _ops(after_last_delete(relevant(log, ["push_left", "push_right"], ["value"])),
                "push_left", "push_right")
    is_right = (F.col("op") == "push_right").cast("int")
    ordv = F.when(F.col("op") == "push_left", -F.col("seq")).otherwise(F.col("seq"))
    return rows.select("key", "seq", "value", is_right.alias("_right"), ordv.alias("_ord"))


def recent_items(log: DataFrame, n: int) -> DataFrame:
    """The first ``n`` items from the head of each list, with list length.

    ``row_number() <= n`` is planned as a group limit applied before the
    shuffle too, so only n rows per key and task move.
    """
    items = materialize(_list_items(log))
    w = Window.partitionBy("key").orderBy("_right", "_ord")
    head = items.select("key", "value", F.row_number().over(w).alias("_rn")).where(F.col("_rn") <= n)
    lengths = items.groupBy("key").agg(F.count(F.lit(1)).alias("length"))
    return head.join(lengths, "key").select(
        "key", (F.col("_rn") - 1).cast("int").alias("position"), "value", "length")


def sorted_items(log: DataFrame) -> DataFrame:
    """All items of each list in ascending numeric order, non-numeric and
    null values after them by text (nulls last), ties by list position."""
    items = _list_items(log).withColumn("_num", numeric_value("value"))
    order = [F.col("_num").isNull().asc(), F.col("_num").asc(),
             F.when(F.col("_num").isNull(), F.col("value")).asc_nulls_last(),
             F.col("_right").asc(), F.col("_ord").asc()]
    pos = positions_within(items, ["key"], order)
    return pos.select("key", F.col("position").cast("int"), "value")
