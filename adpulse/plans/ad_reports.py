"""Ad-log jobs over the ``ad_records`` topic table: parsing, cleaning,
rejects, time labels and the daily device KPIs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adpulse.functions import time as tf
from adpulse.operators import adlog, kpi
from adpulse.plans.adlog_sql import ACTIVITY_CTE, CLEAN_RECORDS_CTE, ratio_sql
from adpulse.session import use_utc
from adpulse.sources.tables import read_table

_KEY = list(adlog.RECORD_KEY)


def _records(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, root, "ad_records")


# --- parsing and cleaning ---------------------------------------------------

def ad_log_parse(spark: SparkSession, root: str) -> DataFrame:
    """Every record that is a JSON object, with its eight fields."""
    return adlog.ad_log_parse(_records(spark, root))


AD_LOG_PARSE_SQL = CLEAN_RECORDS_CTE + """
SELECT topic, "partition", "offset", id, ad_id, user_id, qid, os, app_version, ime, time
FROM cls WHERE is_object
"""


def ad_log_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Every record that is not a clean event, with its first failing reason."""
    return adlog.ad_log_rejects(_records(spark, root))


AD_LOG_REJECTS_SQL = CLEAN_RECORDS_CTE + """
SELECT topic, "partition", "offset", line AS value, reason FROM cls WHERE reason IS NOT NULL
"""


def clean_ad_events(spark: SparkSession, root: str) -> DataFrame:
    """Clean events of the product: JSON objects with a millisecond time."""
    return adlog.clean_ad_events(_records(spark, root))


CLEAN_AD_EVENTS_SQL = CLEAN_RECORDS_CTE + """
SELECT topic, "partition", "offset", id, ad_id, user_id, qid, os, app_version, ime, time,
       timezone('UTC', event_ts) AS event_ts
FROM cls WHERE reason IS NULL
"""


def reject_summary(spark: SparkSession, root: str) -> DataFrame:
    """Rejected records per arrival day and reason, for data-quality watch."""
    return adlog.reject_summary(_records(spark, root))


REJECT_SUMMARY_SQL = CLEAN_RECORDS_CTE + """
SELECT CAST(arrival AS DATE) AS day, reason, CAST(count(*) AS BIGINT) AS n
FROM cls WHERE reason IS NOT NULL GROUP BY ALL
"""


# --- time labels on parsed records -------------------------------------------

def _timed(spark: SparkSession, root: str) -> DataFrame:
    p = adlog.ad_log_parse(_records(spark, root)).where(F.col("time").isNotNull())
    return p.select(*_KEY, "time", tf.epoch_to_ts("time").alias("event_ts"))


def epoch_normalize(spark: SparkSession, root: str) -> DataFrame:
    """Epoch values of unknown unit as instants (10 characters = seconds)."""
    return _timed(spark, root)


_TIMED_CTE = CLEAN_RECORDS_CTE + """,
timed AS (
  SELECT topic, "partition", "offset", time,
         make_timestamp(CASE WHEN length(CAST(time AS VARCHAR)) = 10 THEN time * 1000000
                             ELSE time * 1000 END) AS its
  FROM cls WHERE is_object AND time IS NOT NULL
)
"""

EPOCH_NORMALIZE_SQL = _TIMED_CTE + """
SELECT topic, "partition", "offset", time, timezone('UTC', its) AS event_ts FROM timed
"""


def hour_bucket(spark: SparkSession, root: str, zone: str = "Asia/Shanghai") -> DataFrame:
    """Hour labels yyyyMMddHH of each record's instant, in UTC and in ``zone``."""
    t = _timed(spark, root)
    return t.select(*_KEY, tf.hour_label("event_ts").alias("hour_utc"),
                    tf.hour_label("event_ts", zone).alias("hour_zone"))


HOUR_BUCKET_SQL = _TIMED_CTE + """
SELECT topic, "partition", "offset", strftime(its, '%Y%m%d%H') AS hour_utc,
       strftime(timezone('Asia/Shanghai', timezone('UTC', its)), '%Y%m%d%H') AS hour_zone
FROM timed
"""


def day_bucket(spark: SparkSession, root: str) -> DataFrame:
    """Calendar day yyyy-MM-dd of each record's instant, in UTC."""
    t = _timed(spark, root)
    return t.select(*_KEY, tf.day_label("event_ts").alias("day"))


DAY_BUCKET_SQL = _TIMED_CTE + """
SELECT topic, "partition", "offset", strftime(its, '%Y-%m-%d') AS day FROM timed
"""


def previous_day(spark: SparkSession, root: str) -> DataFrame:
    """The calendar day before each record's own UTC day, yyyyMMdd."""
    t = _timed(spark, root)
    return t.select(*_KEY, tf.previous_day_label("event_ts").alias("previous_day"))


PREVIOUS_DAY_SQL = _TIMED_CTE + """
SELECT topic, "partition", "offset",
       strftime(CAST(its AS DATE) - INTERVAL 1 DAY, '%Y%m%d') AS previous_day FROM timed
"""


def processing_day(spark: SparkSession, root: str,
                   as_of: str = "2026-03-20 12:00:00") -> DataFrame:
    """Each clean event with the run's processing day and its event day."""
    ev = adlog.clean_ad_events(_records(spark, root))
    return ev.select(*_KEY, tf.processing_day_label(as_of).alias("processing_day"),
                     F.date_format("event_ts", tf.COMPACT_DAY_LABEL).alias("event_day"))


PROCESSING_DAY_SQL = CLEAN_RECORDS_CTE + """
SELECT topic, "partition", "offset", '20260320' AS processing_day,
       strftime(event_ts, '%Y%m%d') AS event_day
FROM cls WHERE reason IS NULL
"""


# --- device activity and KPIs ------------------------------------------------

def activity_table(spark: SparkSession, root: str) -> DataFrame:
    """Each device once per UTC day with a clean event, with the event count."""
    return kpi.activity_table(_records(spark, root))


ACTIVITY_TABLE_SQL = CLEAN_RECORDS_CTE + """
SELECT CAST(event_ts AS DATE) AS day, dev AS ime, CAST(count(*) AS BIGINT) AS events
FROM cls WHERE reason IS NULL AND dev IS NOT NULL GROUP BY ALL
"""


def first_seen_devices(spark: SparkSession, root: str) -> DataFrame:
    """Per device: first and last active day and number of active days."""
    return kpi.first_seen(kpi.activity(_records(spark, root)))


FIRST_SEEN_DEVICES_SQL = ACTIVITY_CTE + """
SELECT ime, min(day) AS first_day, max(day) AS last_day, CAST(count(*) AS BIGINT) AS active_days
FROM act GROUP BY ime
"""


def daily_active(spark: SparkSession, root: str) -> DataFrame:
    """Distinct devices with a clean event on each UTC day."""
    return kpi.daily_distinct(kpi.activity(_records(spark, root)))


DAILY_ACTIVE_SQL = ACTIVITY_CTE + "SELECT day, active FROM daily"


def daily_active_accounts(spark: SparkSession, root: str) -> DataFrame:
    """Distinct accounts (user_id) with a clean event on each UTC day."""
    return kpi.daily_distinct(kpi.activity(_records(spark, root), entity="user_id"))


DAILY_ACTIVE_ACCOUNTS_SQL = CLEAN_RECORDS_CTE + """
SELECT CAST(event_ts AS DATE) AS day, CAST(count(DISTINCT user_id) AS BIGINT) AS active
FROM cls WHERE reason IS NULL AND user_id IS NOT NULL AND length(user_id) > 0 GROUP BY ALL
"""


def daily_active_local_zone(spark: SparkSession, root: str,
                            zone: str = "Asia/Shanghai") -> DataFrame:
    """Distinct devices per calendar day cut at midnight in ``zone``."""
    return kpi.daily_distinct(kpi.activity(_records(spark, root), zone=zone))


DAILY_ACTIVE_LOCAL_ZONE_SQL = CLEAN_RECORDS_CTE + """
SELECT CAST(timezone('Asia/Shanghai', timezone('UTC', event_ts)) AS DATE) AS day,
       CAST(count(DISTINCT dev) AS BIGINT) AS active
FROM cls WHERE reason IS NULL AND dev IS NOT NULL GROUP BY ALL
"""


def arrival_day_active(spark: SparkSession, root: str) -> DataFrame:
    """Distinct devices filed under the UTC day their records arrived."""
    return kpi.daily_distinct(kpi.activity(_records(spark, root), clock="arrival"))


ARRIVAL_DAY_ACTIVE_SQL = CLEAN_RECORDS_CTE + """
SELECT CAST(arrival AS DATE) AS day, CAST(count(DISTINCT dev) AS BIGINT) AS active
FROM cls WHERE reason IS NULL AND dev IS NOT NULL GROUP BY ALL
"""


def hourly_active(spark: SparkSession, root: str) -> DataFrame:
    """Distinct devices per UTC hour (yyyyMMddHH)."""
    return kpi.hourly_active(_records(spark, root))


HOURLY_ACTIVE_SQL = CLEAN_RECORDS_CTE + """
SELECT strftime(event_ts, '%Y%m%d%H') AS hour, CAST(count(DISTINCT dev) AS BIGINT) AS active
FROM cls WHERE reason IS NULL AND dev IS NOT NULL GROUP BY ALL
"""


def approx_daily_active(spark: SparkSession, root: str) -> DataFrame:
    """Sketch-based estimate of daily active devices (about 0.4% standard error)."""
    return kpi.approx_daily_active(_records(spark, root))


def lateness_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Per event day: events, events over 30 h late, events ahead of arrival."""
    return kpi.lateness_histogram(_records(spark, root))


LATENESS_HISTOGRAM_SQL = CLEAN_RECORDS_CTE + """,
d AS (
  SELECT CAST(event_ts AS DATE) AS day,
         (epoch_us(arrival) - time * 1000) AS delay_us
  FROM cls WHERE reason IS NULL
)
SELECT day, CAST(count(*) AS BIGINT) AS events,
       CAST(count(*) FILTER (WHERE delay_us > CAST(30 AS BIGINT) * 3600 * 1000000) AS BIGINT) AS late_over_30h,
       CAST(count(*) FILTER (WHERE delay_us < 0) AS BIGINT) AS ahead,
       max(delay_us) / 1e6 AS max_delay_seconds
FROM d GROUP BY day
"""


def daily_new(spark: SparkSession, root: str) -> DataFrame:
    """Devices seen for the first time ever on each UTC day."""
    return kpi.daily_counts(kpi.activity(_records(spark, root))).select("day", "new_users")


DAILY_NEW_SQL = ACTIVITY_CTE + "SELECT day, new_users FROM daily"


def next_day_retained(spark: SparkSession, root: str) -> DataFrame:
    """Devices active on a day and the day before, filed under the later day."""
    return kpi.daily_counts(kpi.activity(_records(spark, root))).select("day", "retained_1d")


NEXT_DAY_RETAINED_SQL = ACTIVITY_CTE + "SELECT day, retained_1d FROM daily"


def seven_day_streak(spark: SparkSession, root: str) -> DataFrame:
    """Devices active on a day and on each of the seven days before it."""
    return kpi.daily_counts(kpi.activity(_records(spark, root))).select("day", "streak_7d")


SEVEN_DAY_STREAK_SQL = ACTIVITY_CTE + "SELECT day, streak_7d FROM daily"


def day_n_retained(spark: SparkSession, root: str, n: int = 7) -> DataFrame:
    """Devices active on a day and exactly ``n`` days earlier."""
    return kpi.day_n_retained(kpi.activity(_records(spark, root)), n=n)


DAY_N_RETAINED_SQL = ACTIVITY_CTE + """
SELECT a.day, CAST(count(b.ime) AS BIGINT) AS retained_day_n
FROM act a LEFT JOIN act b ON a.ime = b.ime AND b.day = a.day - 7
GROUP BY a.day
"""


def ad_kpi_report(spark: SparkSession, root: str) -> DataFrame:
    """Daily active, new, retained and streak devices with day-over-day ratios."""
    return kpi.kpi_report(_records(spark, root))


_REPORT_CTE = ACTIVITY_CTE + f""",
rep AS (
  SELECT c.day, c.active, c.new_users, c.retained_1d, c.streak_7d,
         {ratio_sql('c.active', 'p.active', 'c.active')} AS active_dod,
         {ratio_sql('c.new_users', 'p.new_users', 'c.new_users')} AS new_users_dod,
         {ratio_sql('c.retained_1d', 'p.retained_1d', 'c.retained_1d')} AS retained_1d_dod,
         {ratio_sql('c.streak_7d', 'p.streak_7d', 'c.streak_7d')} AS streak_7d_dod,
         p.day IS NOT NULL AS has_prev,
         p.active AS p_active, p.new_users AS p_new_users,
         p.retained_1d AS p_retained_1d, p.streak_7d AS p_streak_7d
  FROM daily c LEFT JOIN daily p ON p.day = c.day - 1
)
"""

AD_KPI_REPORT_SQL = _REPORT_CTE + """
SELECT day, active, new_users, retained_1d, streak_7d,
       CAST(active_dod AS DOUBLE) AS active_dod, CAST(new_users_dod AS DOUBLE) AS new_users_dod,
       CAST(retained_1d_dod AS DOUBLE) AS retained_1d_dod,
       CAST(streak_7d_dod AS DOUBLE) AS streak_7d_dod
FROM rep ORDER BY day
"""


def day_over_day(spark: SparkSession, root: str) -> DataFrame:
    """Each KPI per day with its change against today's and yesterday's value."""
    report = kpi.daily_counts(kpi.activity(_records(spark, root)))
    return kpi.kpi_long(report)


DAY_OVER_DAY_SQL = _REPORT_CTE + "\n".join([""] + [
    ("UNION ALL " if i else "") +
    f"SELECT day, '{m}' AS metric, {m} AS value, CAST({m}_dod AS DOUBLE) AS dod, "
    f"CAST({ratio_sql(m, 'p_' + m, 'p_' + m)} AS DOUBLE) AS dod_previous FROM rep"
    for i, m in enumerate(kpi.METRICS)])


def ad_kpi_publish(spark: SparkSession, root: str) -> DataFrame:
    """The KPI report as (key, field, value) text rows for the dashboard store."""
    return kpi.kpi_publish(kpi.kpi_report(_records(spark, root)))


AD_KPI_PUBLISH_SQL = _REPORT_CTE + "\n".join([""] + [
    ("UNION ALL " if i else "") +
    f"SELECT 'zbb_{kpi.PUBLISH_SUFFIX[m]}' AS key, strftime(day, '%Y%m%d') AS field, "
    f"CAST({m} AS VARCHAR) AS value FROM rep "
    f"UNION ALL SELECT 'zbb_{kpi.PUBLISH_SUFFIX[m]}', strftime(day, '%Y%m%d') || '_percent', "
    f"printf('%.2f', {m}_dod) FROM rep WHERE {m}_dod IS NOT NULL"
    for i, m in enumerate(kpi.METRICS)])


def account_kpi_report(spark: SparkSession, root: str) -> DataFrame:
    """The daily KPI report with accounts (user_id) instead of devices."""
    return kpi.kpi_report(_records(spark, root), entity="user_id")


ACCOUNT_KPI_REPORT_SQL = AD_KPI_REPORT_SQL.replace(
    "SELECT DISTINCT CAST(event_ts AS DATE) AS day, dev AS ime FROM cls\n  WHERE reason IS NULL AND dev IS NOT NULL",
    "SELECT DISTINCT CAST(event_ts AS DATE) AS day, user_id AS ime FROM cls\n"
    "  WHERE reason IS NULL AND user_id IS NOT NULL AND length(user_id) > 0")


def ad_kpi_by_channel(spark: SparkSession, root: str) -> DataFrame:
    """The daily KPI report of each acquisition channel, for channel dashboards."""
    return kpi.kpi_report(_records(spark, root), by=("qid",))


AD_KPI_BY_CHANNEL_SQL = CLEAN_RECORDS_CTE + """,
act AS (
  SELECT DISTINCT CAST(event_ts AS DATE) AS day, qid, dev FROM cls WHERE reason IS NULL AND dev IS NOT NULL
), seen AS (
  SELECT day, qid, min(day) OVER (PARTITION BY qid, dev) AS first_day,
         count(*) OVER (PARTITION BY qid, dev ORDER BY day RANGE BETWEEN INTERVAL 1 DAY PRECEDING AND CURRENT ROW) AS in_2,
         count(*) OVER (PARTITION BY qid, dev ORDER BY day RANGE BETWEEN INTERVAL 7 DAY PRECEDING AND CURRENT ROW) AS in_8
  FROM act
), daily AS (
  SELECT day, qid, count(*) AS active, count(*) FILTER (WHERE day = first_day) AS new_users,
         count(*) FILTER (WHERE in_2 = 2) AS retained_1d, count(*) FILTER (WHERE in_8 = 8) AS streak_7d
  FROM seen GROUP BY day, qid
)
SELECT c.day, c.qid, c.active, c.new_users, c.retained_1d, c.streak_7d,
""" + ",\n".join(f"       CAST({ratio_sql('c.' + m, 'p.' + m, 'c.' + m)} AS DOUBLE) AS {m}_dod" for m in kpi.METRICS) + """
FROM daily c LEFT JOIN daily p ON p.day = c.day - 1 AND p.qid IS NOT DISTINCT FROM c.qid
"""


def new_device_retention(spark: SparkSession, root: str) -> DataFrame:
    """Share of each day's new devices that were active again n days later."""
    return kpi.cohort_retention(kpi.activity(_records(spark, root)))


NEW_DEVICE_RETENTION_SQL = ACTIVITY_CTE + """,
firsts AS (SELECT ime, min(day) AS first_day FROM act GROUP BY ime),
sizes AS (SELECT first_day, count(*) AS cohort_size FROM firsts GROUP BY first_day)
SELECT first_day, CAST(day - first_day AS INTEGER) AS n, cohort_size, count(*) AS retained,
       count(*) / cohort_size AS rate
FROM act JOIN firsts USING (ime) JOIN sizes USING (first_day) GROUP BY first_day, day, cohort_size
"""


def kpi_restatement(spark: SparkSession, root: str) -> DataFrame:
    """Each day's KPIs as they stood when it closed, beside their final values, to show what late events changed."""
    return kpi.counts_at_close(_records(spark, root))


KPI_RESTATEMENT_SQL = CLEAN_RECORDS_CTE + """,
a AS (SELECT CAST(event_ts AS DATE) AS day, dev, min(arrival) AS known FROM cls
      WHERE reason IS NULL AND dev IS NOT NULL GROUP BY ALL),
views AS (SELECT DISTINCT day, ends FROM (SELECT day, day + 1 AS ends FROM a UNION ALL SELECT day, DATE '9999-01-01' FROM a)),
m AS (
  SELECT v.day, v.ends, a.dev,
         bool_or(a.day = v.day) AS today, bool_or(a.day < v.day) AS earlier, bool_or(a.day = v.day - 1) AS yesterday,
         count(*) FILTER (WHERE a.day BETWEEN v.day - 7 AND v.day) = 8 AS all_week
  FROM views v JOIN a ON a.day <= v.day AND a.known < v.ends GROUP BY ALL
), c AS (
  SELECT day, ends = DATE '9999-01-01' AS final, count(*) AS active, count(*) FILTER (WHERE NOT earlier) AS new_users,
         count(*) FILTER (WHERE yesterday) AS retained_1d, count(*) FILTER (WHERE all_week) AS streak_7d
  FROM m WHERE today GROUP BY ALL
)
SELECT f.day, f.active, f.new_users, f.retained_1d, f.streak_7d, coalesce(p.active, 0) AS active_at_close,
       coalesce(p.new_users, 0) AS new_users_at_close, coalesce(p.retained_1d, 0) AS retained_1d_at_close,
       coalesce(p.streak_7d, 0) AS streak_7d_at_close
FROM c f LEFT JOIN c p ON p.day = f.day AND NOT p.final WHERE f.final
"""


def ad_reach(spark: SparkSession, root: str) -> DataFrame:
    """Events, devices and reach to date of every advertisement and day."""
    return kpi.reach_to_date(_records(spark, root))


AD_REACH_SQL = CLEAN_RECORDS_CTE + """,
e AS (SELECT DISTINCT CAST(event_ts AS DATE) AS day, ad_id, dev, value FROM cls WHERE reason IS NULL),
d AS (SELECT day, ad_id, count(*) AS events, count(DISTINCT dev) AS devices FROM e GROUP BY ALL)
SELECT d.day, d.ad_id, d.events, d.devices, count(DISTINCT e.dev) AS reach_to_date
FROM d JOIN e ON e.ad_id IS NOT DISTINCT FROM d.ad_id AND e.day <= d.day GROUP BY ALL
"""
