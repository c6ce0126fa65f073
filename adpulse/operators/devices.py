"""Devices over time and across accounts: profiles as of an event, people behind devices, presence markers."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adpulse.operators import adlog, changelog
from adpulse.operators.common import materialize

#: Writes and events of one device are put in order within spans of this many milliseconds.
SPAN_MS = 600_000


def profiles_at_time(events: DataFrame, puts: DataFrame, span_ms: int = SPAN_MS) -> DataFrame:
    """Add to each event (ime, time, ...) the qid and uid that its device had at that time.

    ``puts`` holds cell writes to the profile table.  A write counts from its own
    time on, the last by (time, seq) wins, and a null cell changes nothing.

    Events and writes are ordered together, in one span of time after the other.
    What a device brings along from earlier spans comes from a summary with one row
    for each span, so no task orders all events of a busy device.
    """
    writes = puts.where("qid IS NOT NULL OR uid IS NOT NULL").select(
        F.col("row_key").alias("ime"), "time", "seq", F.struct("qid", "uid").alias("cells"))
    both = events.select("ime", "time", F.struct(*events.columns).alias("event")).unionByName(writes, allowMissingColumns=True)
    both = materialize(both.withColumn("span", F.expr(f"time div {span_ms}")))
    order = Window.partitionBy("ime", "span").orderBy("time", F.col("event").isNotNull(), "seq")
    spans = both.groupBy("ime", "span").agg(*[
        F.max_by(f"cells.{c}", F.when(F.col(f"cells.{c}").isNotNull(), F.struct("time", "seq"))).alias(c) for c in ("qid", "uid")])
    earlier = Window.partitionBy("ime").orderBy("span").rowsBetween(Window.unboundedPreceding, -1)
    brought = spans.select("ime", "span", *[F.last(c, ignorenulls=True).over(earlier).alias(c) for c in ("qid", "uid")])
    within = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    known = both.select("ime", "span", "event", *[
        F.last(f"cells.{c}", ignorenulls=True).over(within).alias(f"new_{c}") for c in ("qid", "uid")]).where("event IS NOT NULL")
    return known.join(brought, ["ime", "span"]).select("event.*", *[
        F.coalesce(f"new_{c}", c).alias(f"profile_{c}") for c in ("qid", "uid")])


def linked_devices(records: DataFrame) -> DataFrame:
    """Group devices joined by chains of shared accounts, so that people can be counted.

    A group is named by its smallest device.  Each account links its devices to
    the smallest of them, so an account with many devices adds one link for each.
    """
    use = materialize(adlog.clean_event_columns(records).select(
        adlog.device("ime").alias("ime"), adlog.device("user_id").alias("account")).where("ime IS NOT NULL").distinct())
    first = use.where("account IS NOT NULL").groupBy("account").agg(F.min("ime").alias("first"))
    groups = smallest_reachable(use.join(first, "account").select("ime", "first"))
    people = materialize(use.select("ime").distinct().join(groups, "ime", "left").select(
        "ime", F.coalesce("person", "ime").alias("person")))
    accounts = first.join(people, F.col("first") == F.col("ime")).groupBy("person").agg(F.count("*").alias("accounts"))
    sizes = people.groupBy("person").agg(F.count("*").alias("devices")).join(accounts, "person", "left")
    return people.join(sizes, "person").select("ime", "person", "devices", F.coalesce("accounts", F.lit(0)).alias("accounts"))


def smallest_reachable(links: DataFrame) -> DataFrame:
    """(ime, person): the smallest device that each linked device reaches.

    Every pass links the neighbours of a device to the smallest of them: first
    those behind it, then those before it.  The number of passes grows with the
    logarithm of the longest chain; only a count and a checksum reach the driver.
    """
    links, before = links.toDF("ime", "person").where("person < ime").distinct(), None
    while True:
        links = materialize(links)
        mark = links.agg(F.count("*"), F.expr("bit_xor(xxhash64(ime, person))")).first()
        if mark == before:
            return links
        before = mark
        around = links.union(links.select("person", "ime"))
        smallest = around.groupBy("ime").agg(F.least(F.min("person"), "ime").alias("smallest"))
        behind = around.where("person > ime").join(smallest, "ime").select(
            F.col("person").alias("ime"), F.col("smallest").alias("person")).distinct()
        smallest = behind.groupBy("ime").agg(F.min("person").alias("smallest"))
        links = behind.join(smallest, "ime").where("person > smallest").select("person", "smallest").union(
            smallest).distinct().toDF("ime", "person")


def presence_marker_audit(records: DataFrame, log: DataFrame) -> DataFrame:
    """Day and device pairs that only the keyed store's presence markers or only the ad log has.

    A marker is a present key ``flag:<yyyyMMdd>_<device>``.  The log files a device
    under the day on which its event arrived.
    """
    marker = r"(?s)^flag:([0-9]{8})_(.+)\z"
    keys = changelog.latest_value(log.where(F.col("key").rlike(marker)))
    stored = keys.select(*[F.regexp_extract("key", marker, i + 1).alias(c) for i, c in enumerate(("day", "device"))])
    logged = adlog.clean_event_columns(records).select(
        F.date_format("timestamp", "yyyyMMdd").alias("day"), adlog.device("ime").alias("device")).where("device IS NOT NULL")
    either = stored.withColumn("found_in", F.lit("store")).union(logged.withColumn("found_in", F.lit("log")))
    return either.groupBy("day", "device").agg(F.min("found_in").alias("found_in"), F.max("found_in").alias("other")).where(
        "found_in = other").drop("other")
