"""Jobs over the relational word table and the device profile table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adpulse.operators import adlog, changelog, profiles, tally
from adpulse.operators.relational import membership_filter
from adpulse.plans.adlog_sql import CLEAN_RECORDS_CTE
from adpulse.session import use_utc
from adpulse.sources.tables import read_table


def _t(spark: SparkSession, root: str, name: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, root, name)


def table_append(spark: SparkSession, root: str) -> DataFrame:
    """Word table plus the rows of every insert statement."""
    return tally.table_append(_t(spark, root, "tally_base"), _t(spark, root, "tally_changes"))


TABLE_APPEND_SQL = """
SELECT word, num FROM tally_base
UNION ALL SELECT word, num FROM (SELECT DISTINCT ON (seq) * FROM tally_changes) WHERE op = 'insert'
"""


def keyed_update(spark: SparkSession, root: str) -> DataFrame:
    """Word table with num set from each word's latest update."""
    return tally.keyed_update(_t(spark, root, "tally_base"), _t(spark, root, "tally_changes"))


KEYED_UPDATE_SQL = """
WITH u AS (SELECT word, num, row_number() OVER (PARTITION BY word ORDER BY seq DESC) AS rn
           FROM tally_changes WHERE op = 'update')
SELECT b.word, CASE WHEN u.word IS NOT NULL THEN u.num ELSE b.num END AS num
FROM tally_base b LEFT JOIN u ON u.word = b.word AND u.rn = 1
"""


def keyed_delete(spark: SparkSession, root: str) -> DataFrame:
    """Word table without the words that have a delete statement."""
    return tally.keyed_delete(_t(spark, root, "tally_base"), _t(spark, root, "tally_changes"))


KEYED_DELETE_SQL = """
SELECT word, num FROM tally_base
WHERE word NOT IN (SELECT word FROM tally_changes WHERE op = 'delete')
"""


def word_table_after_feed(spark: SparkSession, root: str) -> DataFrame:
    """Word table after applying the whole statement feed, computed from the
    table's Parquet snapshot without a database round trip."""
    return tally.apply_statements(_t(spark, root, "tally_base"), _t(spark, root, "tally_changes"))


WORD_TABLE_AFTER_FEED_SQL = """
WITH s AS (SELECT DISTINCT ON (seq) * FROM tally_changes),
upd AS (SELECT * FROM s WHERE op = 'update'),
del AS (SELECT word, max(seq) AS d FROM s WHERE op = 'delete' GROUP BY word)
SELECT b.word,
       CASE WHEN EXISTS (SELECT 1 FROM upd u WHERE u.word = b.word)
            THEN (SELECT u.num FROM upd u WHERE u.word = b.word ORDER BY u.seq DESC LIMIT 1)
            ELSE b.num END AS num
FROM tally_base b WHERE b.word NOT IN (SELECT word FROM del)
UNION ALL
SELECT i.word,
       CASE WHEN EXISTS (SELECT 1 FROM upd u WHERE u.word = i.word AND u.seq > i.seq)
            THEN (SELECT u.num FROM upd u WHERE u.word = i.word AND u.seq > i.seq ORDER BY u.seq DESC LIMIT 1)
            ELSE i.num END AS num
FROM s i LEFT JOIN del USING (word)
WHERE i.op = 'insert' AND (del.d IS NULL OR i.seq > del.d)
"""


def profile_upsert(spark: SparkSession, root: str) -> DataFrame:
    """One current profile row per device: latest non-null write per column."""
    return profiles.profile_upsert(_t(spark, root, "profile_puts"))


PROFILE_UPSERT_SQL = """
WITH p AS (SELECT DISTINCT ON (seq) * FROM profile_puts)
SELECT row_key,
       (list(device ORDER BY time DESC, seq DESC) FILTER (WHERE device IS NOT NULL))[1] AS device,
       (list(qid ORDER BY time DESC, seq DESC) FILTER (WHERE qid IS NOT NULL))[1] AS qid,
       (list(uid ORDER BY time DESC, seq DESC) FILTER (WHERE uid IS NOT NULL))[1] AS uid
FROM p GROUP BY row_key
"""


def profile_scan(spark: SparkSession, root: str) -> DataFrame:
    """Devices of the profile table with a known account id."""
    prof = profiles.profile_upsert(_t(spark, root, "profile_puts"))
    return prof.where(F.col("uid").isNotNull()).select("row_key", "uid")


PROFILE_SCAN_SQL = "SELECT row_key, uid FROM (" + PROFILE_UPSERT_SQL + ") WHERE uid IS NOT NULL"


def event_profile_lookup(spark: SparkSession, root: str) -> DataFrame:
    """Clean ad events with their device's current profile qid and uid."""
    ev = adlog.clean_ad_events(_t(spark, root, "ad_records"))
    ev = ev.select(*adlog.RECORD_KEY, adlog.device("ime").alias("ime")).where(F.col("ime").isNotNull())
    prof = profiles.profile_upsert(_t(spark, root, "profile_puts"))
    return profiles.lookup_profiles(ev, prof).select(
        *adlog.RECORD_KEY, "ime", "profile_qid", "profile_uid")


def blocked_device_events(spark: SparkSession, root: str) -> DataFrame:
    """Clean ad events whose device is in the blocked-devices segment."""
    ev = adlog.clean_ad_events(_t(spark, root, "ad_records"))
    ev = ev.select(*adlog.RECORD_KEY, adlog.device("ime").alias("ime")).where(F.col("ime").isNotNull())
    blocked = changelog.segment_members(
        _t(spark, root, "kv_changes").where(F.col("key") == "seg:blocked"))
    members = blocked.select(F.col("member").alias("ime"))
    return membership_filter(ev, members, ["ime"]).select(*adlog.RECORD_KEY, "ime")


EVENT_PROFILE_LOOKUP_SQL = CLEAN_RECORDS_CTE + """,
prof AS (""" + PROFILE_UPSERT_SQL + """)
SELECT topic, "partition", "offset", dev AS ime, prof.qid AS profile_qid, prof.uid AS profile_uid
FROM cls LEFT JOIN prof ON prof.row_key = cls.dev
WHERE reason IS NULL AND dev IS NOT NULL
"""

BLOCKED_DEVICE_EVENTS_SQL = CLEAN_RECORDS_CTE + """,
kc AS (SELECT DISTINCT ON (seq) * FROM kv_changes WHERE key = 'seg:blocked'),
cut AS (SELECT max(seq) AS cut FROM kc WHERE op = 'delete'),
w AS (SELECT member, op, row_number() OVER (PARTITION BY member ORDER BY seq DESC) AS rn
      FROM kc WHERE op IN ('add', 'remove') AND member IS NOT NULL AND seq > coalesce((SELECT cut FROM cut), -9223372036854775807)),
blocked AS (SELECT member FROM w WHERE rn = 1 AND op = 'add')
SELECT topic, "partition", "offset", dev AS ime FROM cls
WHERE reason IS NULL AND dev IN (SELECT member FROM blocked)
"""
