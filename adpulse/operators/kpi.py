"""Daily device KPIs: active, new, next-day retained and seven-day streak.

Let A(d) be the devices with a clean event on calendar day d.

* ``active``      = |A(d)|
* ``new_users``   = members of A(d) in no earlier A
* ``retained_1d`` = |A(d) ∩ A(d-1)|, filed under the day of return
* ``streak_7d``   = |A(d) ∩ A(d-1) ∩ ... ∩ A(d-7)|
* ``<m>_dod``     = (m(d) - m(d-1)) / m(d), rounded half away from zero to
  two places; null if m(d) is 0 or day d-1 has no row.

Plan shape: clean events are reduced to distinct (day, device) pairs with a
map-side partial aggregate, so a device holding a large share of all events
collapses to at most one row per day before any shuffle.  One window per
device over its distinct days (bounded by the number of days, not events)
then yields all four counts in a single grouped pass; no self-join is
needed.  The day-over-day step sees one row per day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adpulse.functions.time import COMPACT_DAY_LABEL, day_of
from adpulse.operators.adlog import (PRODUCT, RECORD_KEY, clean_event_columns, device,
                                     distinct_records)

METRICS = ("active", "new_users", "retained_1d", "streak_7d")
#: Dashboard hash names for each metric, prefixed by the product tag.
PUBLISH_SUFFIX = {"active": "active", "new_users": "add",
                  "retained_1d": "second", "streak_7d": "seven"}


def activity(records: DataFrame, entity: str = "ime", zone: str | None = None,
             clock: str = "event", by: tuple[str, ...] = ()) -> DataFrame:
    """Distinct (day, <entity>) pairs of clean events, apart for each value of ``by``.

    ``clock="event"`` files an event under its event day; ``"arrival"``
    under the day its record was appended to the topic.  No record-level
    dedup is needed: copies map to the same pair.
    """
    ev = clean_event_columns(records)
    ts = F.col("event_ts") if clock == "event" else F.col("timestamp")
    return (ev.select(day_of(ts, zone).alias("day"), device(entity).alias(entity), *by)
            .where(F.col(entity).isNotNull() & F.col("day").isNotNull())
            .distinct())


def activity_table(records: DataFrame, entity: str = "ime") -> DataFrame:
    """(day, device, events): events counts distinct clean records."""
    ev = clean_event_columns(records)
    ev = ev.select(*RECORD_KEY, F.to_date("event_ts").alias("day"),
                   device(entity).alias(entity)).where(F.col(entity).isNotNull())
    return (distinct_records(ev).groupBy("day", entity)
            .agg(F.count(F.lit(1)).alias("events")))


def first_seen(act: DataFrame, entity: str = "ime") -> DataFrame:
    """Per device: first and last active day and number of active days."""
    return act.groupBy(entity).agg(F.min("day").alias("first_day"),
                                   F.max("day").alias("last_day"),
                                   F.count(F.lit(1)).alias("active_days"))


def daily_counts(act: DataFrame, entity: str = "ime", streak: int = 7,
                 day_n: int | None = None, by: tuple[str, ...] = ()) -> DataFrame:
    """Active, new, next-day retained and ``streak``-day streak per day (and ``by``).

    On distinct days per device, the previous active day equal to d-1 means
    retained; the ``streak``-th previous day equal to d-streak means every
    day in between was active too.  With ``day_n``, ``retained_day_n``
    counts devices also active exactly ``day_n`` days earlier (a range
    frame over the same window).  One shuffle by device, one by day.
    """
    w = Window.partitionBy(entity, *by).orderBy("day")
    cols = [F.lag("day", 1).over(w).alias("p1"), F.lag("day", streak).over(w).alias("pn")]
    if day_n is not None:
        wn = (Window.partitionBy(entity, *by).orderBy(F.unix_date("day"))
              .rangeBetween(-day_n, -day_n))
        cols.append(F.count(F.lit(1)).over(wn).alias("hn"))
    marked = act.select("day", *by, *cols)
    aggs = [F.count(F.lit(1)).alias("active"),
            F.count_if(F.col("p1").isNull()).alias("new_users"),
            F.count_if(F.col("p1") == F.date_sub("day", 1)).alias("retained_1d"),
            F.count_if(F.col("pn") == F.date_sub("day", streak)).alias("streak_7d")]
    if day_n is not None:
        aggs.append(F.count_if(F.col("hn") > 0).alias("retained_day_n"))
    return marked.groupBy("day", *by).agg(*aggs)


def counts_at_close(records: DataFrame, entity: str = "ime", streak: int = 7) -> DataFrame:
    """Final daily counts beside those that were known when each day closed.

    ``<metric>_at_close`` counts only events appended to the topic before the
    midnight (UTC) that ends the day, for earlier days too.  A device's active
    day is known from its first arrival on, so every day is judged from one
    arrival for each device and day, and the past isn't computed again for each
    closing time.
    """
    ev = clean_event_columns(records)
    known = (ev.select(F.to_date("event_ts").alias("day"), device(entity).alias(entity), "timestamp")
             .where(F.col(entity).isNotNull()).groupBy("day", entity).agg(F.min("timestamp").alias("known")))
    w = Window.partitionBy(entity).orderBy("day")
    close = F.date_add("day", 1).cast("timestamp")
    marked = known.select(
        "day", F.lag("day").over(w).alias("p1"), F.lag("day", streak).over(w).alias("pn"),
        (F.col("known") < close).alias("in_time"), F.coalesce(F.lag("known").over(w) < close, F.lit(False)).alias("in_time_1"),
        F.coalesce(F.max("known").over(w.rowsBetween(-streak, 0)) < close, F.lit(False)).alias("in_time_n"),
        F.coalesce(F.min("known").over(w.rowsBetween(Window.unboundedPreceding, -1)) < close, F.lit(False)).alias("seen"))
    day_before, all_before = F.col("p1") == F.date_sub("day", 1), F.col("pn") == F.date_sub("day", streak)
    return marked.groupBy("day").agg(
        F.count(F.lit(1)).alias("active"), F.count_if(F.col("p1").isNull()).alias("new_users"),
        F.count_if(day_before).alias("retained_1d"), F.count_if(all_before).alias("streak_7d"),
        F.count_if("in_time").alias("active_at_close"),
        F.count_if(F.col("in_time") & ~F.col("seen")).alias("new_users_at_close"),
        F.count_if(day_before & F.col("in_time") & F.col("in_time_1")).alias("retained_1d_at_close"),
        F.count_if(all_before & F.col("in_time_n")).alias("streak_7d_at_close"))


def reach_to_date(records: DataFrame, ad: str = "ad_id", entity: str = "ime") -> DataFrame:
    """Per day and advertisement: events, devices, and devices reached up to then.

    Clean events with the same bytes are one event that the client sent again.
    A device counts towards the reach from its first day with the advertisement
    on, so the running total adds one number a day.
    """
    ev = clean_event_columns(records).select(
        F.to_date("event_ts").alias("day"), ad, device(entity).alias("of"), F.sha2("value", 256).alias("event"))
    daily = ev.dropDuplicates(["event"]).groupBy("day", ad, "of").agg(F.count(F.lit(1)).alias("events"))
    first = F.min("day").over(Window.partitionBy(ad, "of"))
    per_day = daily.withColumn("first", first).groupBy("day", ad).agg(
        F.sum("events").alias("events"), F.count("of").alias("devices"),
        F.count_if(F.col("of").isNotNull() & (F.col("first") == F.col("day"))).alias("reached"))
    so_far = Window.partitionBy(ad).orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return per_day.select("day", ad, "events", "devices", F.sum("reached").over(so_far).alias("reach_to_date"))


def cohort_retention(act: DataFrame, entity: str = "ime") -> DataFrame:
    """Per first active day and ``n``: size of that cohort, and how many were active ``n`` days later.

    The window over a device holds one row per active day.
    """
    first = F.min("day").over(Window.partitionBy(entity))
    counts = (act.select(first.alias("first_day"), "day")
              .groupBy("first_day", F.date_diff("day", "first_day").alias("n"))
              .agg(F.count(F.lit(1)).alias("retained")))
    size = F.max(F.when(F.col("n") == 0, F.col("retained"))).over(Window.partitionBy("first_day"))
    return (counts.withColumn("cohort_size", size)
            .select("first_day", "n", "cohort_size", "retained", (F.col("retained") / F.col("cohort_size")).alias("rate")))


def day_n_retained(act: DataFrame, entity: str = "ime", n: int = 7) -> DataFrame:
    """|A(d) ∩ A(d-n)| per active day, whatever happened in between."""
    return daily_counts(act, entity, day_n=n).select("day", "retained_day_n")


def rounded_ratio(num_diff, divisor) -> F.Column:
    """``num_diff / divisor`` rounded half away from zero to two places.

    Integer arithmetic keeps ties exact (23/40 gives 0.58) for any count a
    long can hold; null when the divisor is 0 or null.
    """
    d = F.col(num_diff) if isinstance(num_diff, str) else num_diff
    v = F.col(divisor) if isinstance(divisor, str) else divisor
    num, den = F.abs(d) * 200 + v, v * 2
    q = F.floor(num / den)
    rem = num - q * den  # exact in longs; corrects the double estimate
    q = F.when(rem < 0, q - 1).when(rem >= den, q + 1).otherwise(q)
    return F.when(v > 0, (F.signum(d).cast("bigint") * q.cast("bigint")) / F.lit(100.0))


def day_over_day(daily: DataFrame, metrics=METRICS, base: str = "current",
                 suffix: str = "_dod", by: tuple[str, ...] = ()) -> DataFrame:
    """Add ``<m><suffix>`` for each metric.

    ``base="current"`` divides by today's value (the dashboard's
    definition); ``"previous"`` divides by yesterday's (the usual one).
    Yesterday must be the calendar day before: a gap gives null.  The input
    has one row per day (and ``by``), so the window over all days holds a few thousand
    rows at most.
    """
    w = Window.partitionBy(*by).orderBy("day")
    has_prev = F.lag("day").over(w) == F.date_sub("day", 1)
    out = []
    for m in metrics:
        prev = F.lag(m).over(w)
        divisor = F.col(m) if base == "current" else prev
        out.append(F.when(has_prev, rounded_ratio(F.col(m) - prev, divisor))
                   .cast("double").alias(f"{m}{suffix}"))
    return daily.select(*daily.columns, *out)


def kpi_report(records: DataFrame, entity: str = "ime", zone: str | None = None,
               by: tuple[str, ...] = ()) -> DataFrame:
    """The daily KPI report with day-over-day ratios, ordered by day.

    With ``by``, every value of those columns has a report of its own, and
    events with other values play no part in it.
    """
    daily = daily_counts(activity(records, entity, zone, by=by), entity, by=by)
    return day_over_day(daily, by=by).orderBy("day", *by)


def kpi_long(report: DataFrame) -> DataFrame:
    """One row per (day, metric): value, dod (÷ today), dod_previous (÷ yesterday)."""
    both = day_over_day(day_over_day(report.select("day", *METRICS), base="current", suffix="_c"),
                        base="previous", suffix="_p")
    rows = F.explode(F.array(*[
        F.struct(F.lit(m).alias("metric"), F.col(m).cast("bigint").alias("value"),
                 F.col(f"{m}_c").alias("dod"), F.col(f"{m}_p").alias("dod_previous"))
        for m in METRICS]))
    return both.select("day", rows.alias("r")).select("day", "r.*")


def kpi_publish(report: DataFrame, prefix: str = PRODUCT) -> DataFrame:
    """Report rows as (key, field, value) text for the dashboard store.

    Field ``yyyyMMdd`` holds the count, ``yyyyMMdd_percent`` the ratio with
    two decimals (omitted when null).  Values are absolute, so writing the
    same day twice leaves the store unchanged.
    """
    d = F.date_format("day", COMPACT_DAY_LABEL)
    cells = []
    for m in METRICS:
        key = F.lit(f"{prefix}_{PUBLISH_SUFFIX[m]}")
        cells.append(F.struct(key.alias("key"), d.alias("field"),
                              F.col(m).cast("string").alias("value")))
        cells.append(F.struct(key.alias("key"), F.concat(d, F.lit("_percent")).alias("field"),
                              F.when(F.col(f"{m}_dod").isNotNull(),
                                     F.format_string("%.2f", F.col(f"{m}_dod"))).alias("value")))
    return (report.select(F.explode(F.array(*cells)).alias("c")).select("c.*")
            .where(F.col("value").isNotNull()))


def daily_distinct(act: DataFrame, name: str = "active") -> DataFrame:
    """Distinct entities per day from an activity table."""
    return act.groupBy("day").agg(F.count(F.lit(1)).alias(name))


def hourly_active(records: DataFrame, entity: str = "ime") -> DataFrame:
    """Distinct devices per UTC hour, labelled yyyyMMddHH."""
    ev = clean_event_columns(records)
    pairs = (ev.select(F.date_format("event_ts", "yyyyMMddHH").alias("hour"),
                       device(entity).alias(entity))
             .where(F.col(entity).isNotNull()).distinct())
    return pairs.groupBy("hour").agg(F.count(F.lit(1)).alias("active"))


def approx_daily_active(records: DataFrame, entity: str = "ime", lg_k: int = 16) -> DataFrame:
    """Sketch-based estimate of distinct devices per day.

    Uses Spark's HyperLogLog sketch aggregate (``hll_sketch_agg``): each
    task builds a fixed-size binary sketch per day and only sketches are
    shuffled and merged, so no device list ever moves.  ``lg_k=16`` gives
    about 0.4% relative standard error, far inside a 2% bound; repeats
    cannot change a sketch.  Daily sketches (``daily_sketches``) can be
    stored and merged later with ``hll_union_agg`` for week or month counts.
    """
    sk = daily_sketches(records, entity, lg_k)
    return sk.select("day", F.hll_sketch_estimate("sketch").cast("double").alias("active_estimate"))


def daily_sketches(records: DataFrame, entity: str = "ime", lg_k: int = 16) -> DataFrame:
    """One mergeable distinct-count sketch of devices per day."""
    ev = clean_event_columns(records)
    return (ev.select(F.to_date("event_ts").alias("day"), device(entity).alias(entity))
            .where(F.col(entity).isNotNull())
            .groupBy("day").agg(F.hll_sketch_agg(entity, lg_k).alias("sketch")))


def lateness_histogram(records: DataFrame, late_hours: int = 30) -> DataFrame:
    """Per event day: clean events, those over ``late_hours`` late, those
    stamped after their arrival, and the largest delay in seconds."""
    ev = clean_event_columns(records)
    ev = distinct_records(ev, [*RECORD_KEY, "timestamp", "time", "event_ts"])
    delay_us = F.unix_micros("timestamp") - F.col("time") * 1000
    ev = ev.select(F.to_date("event_ts").alias("day"), delay_us.alias("delay_us"))
    return ev.groupBy("day").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(F.col("delay_us") > late_hours * 3600 * 1_000_000).alias("late_over_30h"),
        F.count_if(F.col("delay_us") < 0).alias("ahead"),
        (F.max("delay_us") / F.lit(1e6)).alias("max_delay_seconds"))
