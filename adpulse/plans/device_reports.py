"""Jobs on devices: their profile at the time of an event, the people behind them, and their presence markers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adpulse.operators import adlog, devices
from adpulse.plans.adlog_sql import CLEAN_RECORDS_CTE
from adpulse.session import use_utc
from adpulse.sources.tables import read_table


def _t(spark: SparkSession, root: str, name: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, root, name)


def event_profile_at_time(spark: SparkSession, root: str) -> DataFrame:
    """Clean ad events with the channel and account that their device had when they happened."""
    events = adlog.clean_ad_events(_t(spark, root, "ad_records")).select(
        *adlog.RECORD_KEY, adlog.device("ime").alias("ime"), "time").where(F.col("ime").isNotNull())
    return devices.profiles_at_time(events, _t(spark, root, "profile_puts"))


EVENT_PROFILE_AT_TIME_SQL = CLEAN_RECORDS_CTE + """
SELECT cls.topic, cls."partition", cls."offset", dev AS ime, cls.time,
       arg_max(p.qid, (p.time, p.seq)) FILTER (WHERE p.qid IS NOT NULL) AS profile_qid,
       arg_max(p.uid, (p.time, p.seq)) FILTER (WHERE p.uid IS NOT NULL) AS profile_uid
FROM cls LEFT JOIN profile_puts p ON p.row_key = dev AND p.time <= cls.time
WHERE reason IS NULL AND dev IS NOT NULL GROUP BY ALL
"""


def linked_devices(spark: SparkSession, root: str) -> DataFrame:
    """Devices grouped by the people who use them, found through shared accounts."""
    return devices.linked_devices(_t(spark, root, "ad_records"))


# Labels spread from device to device for 30 steps, more than the given links need.
LINKED_DEVICES_SQL = CLEAN_RECORDS_CTE.replace("WITH rec", "WITH RECURSIVE rec", 1) + """,
uses AS (SELECT DISTINCT dev AS ime, nullif(user_id, '') AS account FROM cls WHERE reason IS NULL AND dev IS NOT NULL),
pairs AS (SELECT ime, min(ime) OVER (PARTITION BY account) AS first FROM uses WHERE account IS NOT NULL),
links AS (SELECT ime, first AS other FROM pairs UNION SELECT first, ime FROM pairs UNION SELECT ime, ime FROM uses),
spread AS (
  SELECT 0 AS step, ime, ime AS person FROM (SELECT DISTINCT ime FROM uses)
  UNION ALL
  SELECT step + 1, links.ime, min(person) FROM spread JOIN links ON links.other = spread.ime WHERE step < 30 GROUP BY step, links.ime
), people AS (SELECT ime, person FROM spread WHERE step = 30),
sizes AS (SELECT person, count(DISTINCT ime) AS devices, count(DISTINCT account) AS accounts
          FROM people JOIN uses USING (ime) GROUP BY person)
SELECT ime, person, devices, accounts FROM people JOIN sizes USING (person)
"""


def presence_marker_audit(spark: SparkSession, root: str) -> DataFrame:
    """Presence markers of the keyed store that the ad log doesn't bear out, and those it lacks."""
    return devices.presence_marker_audit(_t(spark, root, "ad_records"), _t(spark, root, "kv_changes"))


PRESENCE_MARKER_AUDIT_SQL = CLEAN_RECORDS_CTE + """,
c AS (SELECT DISTINCT ON (seq) * FROM kv_changes WHERE op IN ('set', 'set_if_absent', 'delete') ORDER BY seq),
kept AS (SELECT key FROM c GROUP BY key HAVING arg_max(op, seq) <> 'delete'),
stored AS (
  SELECT substr(key, 6, 8) AS day, substr(key, 15) AS device FROM kept
  WHERE starts_with(key, 'flag:') AND regexp_full_match(substr(key, 6, 8), '[0-9]{8}') AND substr(key, 14, 1) = '_' AND length(key) > 14
), logged AS (
  SELECT DISTINCT strftime(arrival, '%Y%m%d') AS day, dev AS device FROM cls WHERE reason IS NULL AND dev IS NOT NULL
)
SELECT *, 'store' AS found_in FROM (FROM stored EXCEPT FROM logged)
UNION ALL SELECT *, 'log' FROM (FROM logged EXCEPT FROM stored)
"""
