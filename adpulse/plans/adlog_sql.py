"""DuckDB statements of the ad-log cleaning rules, shared by the reference
SQL of the ad-log jobs.  ``CLEAN_RECORDS_CTE`` defines ``cls``: one row per
distinct record with its parsed fields, ``reason`` (null when clean),
``arrival`` (UTC timestamp of the record) and ``event_ts`` (UTC)."""

CLEAN_RECORDS_CTE = r"""
WITH rec AS (
  SELECT topic, "partition", "offset",
         any_value(timezone('UTC', "timestamp")) AS arrival,
         any_value(value) AS value
  FROM ad_records GROUP BY topic, "partition", "offset"
), txt AS (
  SELECT *, decode(value) AS line FROM rec
), par AS (
  SELECT *, CASE WHEN json_valid(line) THEN line::JSON END AS j FROM txt
), obj AS (
  SELECT *, coalesce(json_type(j) = 'OBJECT' AND starts_with(trim(line), '{')
                     AND ends_with(trim(line), '}'), false) AS is_object FROM par
), fld AS (
  SELECT topic, "partition", "offset", arrival, value, line, is_object,
         CASE WHEN is_object THEN json_extract_string(j, '$.id') END AS id,
         CASE WHEN is_object THEN json_extract_string(j, '$.ad_id') END AS ad_id,
         CASE WHEN is_object THEN json_extract_string(j, '$.user_id') END AS user_id,
         CASE WHEN is_object THEN json_extract_string(j, '$.qid') END AS qid,
         CASE WHEN is_object THEN json_extract_string(j, '$.os') END AS os,
         CASE WHEN is_object THEN json_extract_string(j, '$.app_version') END AS app_version,
         CASE WHEN is_object THEN json_extract_string(j, '$.ime') END AS ime,
         CASE WHEN is_object THEN json_extract_string(j, '$.time') END AS time_text
  FROM obj
), typ AS (
  SELECT *, regexp_full_match(time_text, '-?[0-9]+') AS time_ok,
         CASE WHEN regexp_full_match(time_text, '-?[0-9]+') THEN TRY_CAST(time_text AS BIGINT) END AS time
  FROM fld
), cls AS (
  SELECT *,
         CASE WHEN value IS NULL OR NOT is_object OR (time_text IS NOT NULL AND NOT time_ok) THEN 'malformed'
              WHEN id IS NULL OR id <> 'zbb' THEN 'other_product'
              WHEN time IS NULL OR length(CAST(time AS VARCHAR)) <> 13 THEN 'bad_time' END AS reason,
         make_timestamp(CASE WHEN length(CAST(time AS VARCHAR)) = 13 THEN time * 1000 END) AS event_ts,
         CASE WHEN ime IS NOT NULL AND length(ime) > 0 THEN ime END AS dev
  FROM typ
)
"""

#: Distinct (day, ime) pairs of clean events: ``act``.
ACTIVITY_CTE = CLEAN_RECORDS_CTE + r""",
act AS (
  SELECT DISTINCT CAST(event_ts AS DATE) AS day, dev AS ime FROM cls
  WHERE reason IS NULL AND dev IS NOT NULL
), lagged AS (
  SELECT day, lag(day) OVER o AS p1, lag(day, 7) OVER o AS p7
  FROM act WINDOW o AS (PARTITION BY ime ORDER BY day)
), daily AS (
  SELECT day, CAST(count(*) AS BIGINT) AS active,
         CAST(count(*) FILTER (WHERE p1 IS NULL) AS BIGINT) AS new_users,
         CAST(count(*) FILTER (WHERE p1 = day - 1) AS BIGINT) AS retained_1d,
         CAST(count(*) FILTER (WHERE p7 = day - 7) AS BIGINT) AS streak_7d
  FROM lagged GROUP BY day
)
"""


def ratio_sql(cur: str, prev: str, divisor: str) -> str:
    """Half-away-from-zero two-place ratio in integer arithmetic."""
    return (f"CASE WHEN {divisor} > 0 THEN sign({cur} - {prev}) * "
            f"((200 * abs({cur} - {prev}) + {divisor}) // (2 * {divisor})) / 100.0 END")
