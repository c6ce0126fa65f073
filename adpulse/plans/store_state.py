"""Jobs that rebuild the keyed store's current state from ``kv_changes``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adpulse.functions.text import code_point_slice
from adpulse.operators import changelog as cl
from adpulse.session import use_utc
from adpulse.sources.tables import read_table

#: Audience segments the set-algebra jobs combine by default.
SEGMENT_KEYS = ("seg:20260310:view", "seg:20260310:click", "seg:20260310:install")


def _log(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, root, "kv_changes")


_CHANGES = "WITH c AS (SELECT DISTINCT ON (seq) * FROM kv_changes ORDER BY seq)"
_CUTS = _CHANGES + """,
cut AS (SELECT key, max(seq) AS cut FROM c WHERE op = 'delete' GROUP BY key),
pc AS (SELECT c.* FROM c LEFT JOIN cut USING (key) WHERE c.seq > coalesce(cut.cut, -9223372036854775807))
"""


def latest_value(spark: SparkSession, root: str, pattern: str = "*") -> DataFrame:
    """Current value of every string key matching a glob pattern."""
    return cl.latest_value(_log(spark, root), pattern)


LATEST_VALUE_SQL = _CUTS + """,
w AS (SELECT key, op, value, row_number() OVER (PARTITION BY key, op = 'set'
        ORDER BY CASE WHEN op = 'set' THEN -seq ELSE seq END) AS rn
      FROM pc WHERE op IN ('set', 'set_if_absent')),
pick AS (SELECT key, value, row_number() OVER (PARTITION BY key ORDER BY op = 'set' DESC) AS r
         FROM w WHERE rn = 1)
SELECT key, value FROM pick WHERE r = 1
"""


def first_value(spark: SparkSession, root: str) -> DataFrame:
    """Per string key, the first value written since its last delete."""
    return cl.first_value(_log(spark, root))


FIRST_VALUE_SQL = _CUTS + """,
w AS (SELECT key, value, row_number() OVER (PARTITION BY key ORDER BY seq) AS rn
      FROM pc WHERE op IN ('set', 'set_if_absent'))
SELECT key, value AS first_value FROM w WHERE rn = 1
"""


def live_keys(spark: SparkSession, root: str, as_of: str = "2026-04-01 00:00:00") -> DataFrame:
    """String keys alive at ``as_of`` with value and seconds left."""
    return cl.live_keys(_log(spark, root), as_of)


def counter_totals(spark: SparkSession, root: str) -> DataFrame:
    """Current total of every counter key."""
    return cl.counter_totals(_log(spark, root))


COUNTER_TOTALS_SQL = _CHANGES + """,
k AS (SELECT DISTINCT key FROM c WHERE op IN ('incr', 'reset')),
r AS (SELECT c.*, sum(CASE WHEN op IN ('reset', 'delete') THEN 1 ELSE 0 END)
                  OVER (PARTITION BY key ORDER BY seq) AS g
      FROM c WHERE op IN ('incr', 'reset', 'delete') AND key IN (SELECT key FROM k)),
lastg AS (SELECT key, max(g) AS g FROM r GROUP BY key),
seg AS (SELECT r.* FROM r JOIN lastg USING (key, g))
SELECT key, CAST(sum(CASE WHEN op = 'incr' THEN coalesce(amount, 0)
                          WHEN op = 'reset' THEN coalesce(amount, 0) ELSE 0 END) AS BIGINT) AS total
FROM seg GROUP BY key HAVING count(*) FILTER (WHERE op IN ('incr', 'reset')) > 0
"""


def field_map(spark: SparkSession, root: str) -> DataFrame:
    """Current field map of every map key, with its size."""
    return cl.field_map(_log(spark, root))


FIELD_MAP_SQL = _CUTS + """,
w AS (SELECT key, field, op, value, row_number() OVER (PARTITION BY key, field ORDER BY seq DESC) AS rn
      FROM pc WHERE op IN ('field_set', 'field_delete') AND field IS NOT NULL),
f AS (SELECT key, field, value FROM w WHERE rn = 1 AND op = 'field_set')
SELECT key, map_from_entries(list(struct_pack(k := field, v := value) ORDER BY field)) AS fields,
       CAST(count(*) AS INTEGER) AS n_fields
FROM f GROUP BY key
"""


def previous_value(spark: SparkSession, root: str) -> DataFrame:
    """For every set of a string key, the value it replaced."""
    return cl.previous_value(_log(spark, root))


PREVIOUS_VALUE_SQL = _CHANGES + """,
v AS (SELECT seq, key, op, value FROM c WHERE op IN ('set', 'set_if_absent', 'delete')),
st AS (
  SELECT s.seq, s.key, s.value,
         (SELECT max(seq) FROM v p WHERE p.key = s.key AND p.seq < s.seq AND p.op IN ('set', 'delete')) AS anchor
  FROM v s WHERE s.op = 'set'
)
SELECT st.seq, st.key, st.value,
       CASE WHEN a.op = 'set' THEN a.value
            ELSE (SELECT x.value FROM v x WHERE x.key = st.key AND x.op = 'set_if_absent'
                    AND x.seq > coalesce(st.anchor, -1) AND x.seq < st.seq ORDER BY x.seq LIMIT 1) END AS previous
FROM st LEFT JOIN v a ON a.seq = st.anchor
"""


def value_slice(spark: SparkSession, root: str, start: int = 0, end: int = 7) -> DataFrame:
    """Characters ``start``..``end`` (inclusive) of each string key's value."""
    cur = cl.latest_value(_log(spark, root))
    return cur.select("key", code_point_slice("value", start, end).alias("slice"))


VALUE_SLICE_SQL = LATEST_VALUE_SQL.replace(
    "SELECT key, value FROM pick WHERE r = 1",
    "SELECT key, substring(value, 1, 8) AS slice FROM pick WHERE r = 1")


def segment_members(spark: SparkSession, root: str) -> DataFrame:
    """Members of every audience segment key, with segment sizes."""
    return cl.segment_members(_log(spark, root))


_MEMBERS = _CUTS + """,
w AS (SELECT key, member, op, row_number() OVER (PARTITION BY key, member ORDER BY seq DESC) AS rn
      FROM pc WHERE op IN ('add', 'remove') AND member IS NOT NULL),
m AS (SELECT key, member FROM w WHERE rn = 1 AND op = 'add')
"""

SEGMENT_MEMBERS_SQL = _MEMBERS + """
SELECT key, member, count(*) OVER (PARTITION BY key) AS size FROM m
"""


def _segments(spark: SparkSession, root: str, keys) -> DataFrame:
    """Members of only the named set keys: the key filter reaches the scan."""
    return cl.segment_members(_log(spark, root).where(F.col("key").isin(list(keys))))


def segment_intersect(spark: SparkSession, root: str, keys=SEGMENT_KEYS) -> DataFrame:
    """Devices in every one of ``keys``."""
    return cl.segment_intersect(_segments(spark, root, keys), keys)


SEGMENT_INTERSECT_SQL = _MEMBERS + """
SELECT member FROM m WHERE key = 'seg:20260310:view'
INTERSECT SELECT member FROM m WHERE key = 'seg:20260310:click'
INTERSECT SELECT member FROM m WHERE key = 'seg:20260310:install'
"""


def segment_union(spark: SparkSession, root: str, keys=SEGMENT_KEYS) -> DataFrame:
    """Devices in at least one of ``keys``."""
    return cl.segment_union(_segments(spark, root, keys), keys)


SEGMENT_UNION_SQL = _MEMBERS + """
SELECT member FROM m WHERE key = 'seg:20260310:view'
UNION SELECT member FROM m WHERE key = 'seg:20260310:click'
UNION SELECT member FROM m WHERE key = 'seg:20260310:install'
"""


def segment_except(spark: SparkSession, root: str, left: str = "seg:20260310:view",
                   right: str = "seg:20260310:click") -> DataFrame:
    """Devices in ``left`` but not in ``right``."""
    return cl.segment_except(_segments(spark, root, [left, right]), left, right)


SEGMENT_EXCEPT_SQL = _MEMBERS + """
SELECT member FROM m WHERE key = 'seg:20260310:view'
EXCEPT SELECT member FROM m WHERE key = 'seg:20260310:click'
"""


def member_scores(spark: SparkSession, root: str) -> DataFrame:
    """Current score of every member of each scored key, with key size."""
    return cl.member_scores(_log(spark, root))


_SCORES = _CUTS + """,
r AS (SELECT pc.*, sum(CASE WHEN op IN ('score_set', 'score_remove') THEN 1 ELSE 0 END)
                   OVER (PARTITION BY key, member ORDER BY seq) AS g
      FROM pc WHERE op IN ('score_set', 'score_add', 'score_remove') AND member IS NOT NULL),
lastg AS (SELECT key, member, max(g) AS g FROM r GROUP BY key, member),
seg AS (SELECT r.* FROM r JOIN lastg USING (key, member, g)),
s AS (SELECT key, member, CAST(sum(CASE WHEN op IN ('score_set', 'score_add') THEN score ELSE 0 END) AS DOUBLE) AS score
      FROM seg GROUP BY key, member
      HAVING count(*) FILTER (WHERE op IN ('score_set', 'score_add')) > 0)
"""

MEMBER_SCORES_SQL = _SCORES + """
SELECT key, member, score, count(*) OVER (PARTITION BY key) AS size FROM s
"""


def member_rank(spark: SparkSession, root: str) -> DataFrame:
    """0-based rank of every member by ascending score within its key."""
    return cl.member_rank(cl.member_scores(_log(spark, root)))


MEMBER_RANK_SQL = _SCORES + """
SELECT key, member, score, row_number() OVER (PARTITION BY key ORDER BY score, member) - 1 AS rank FROM s
"""


def rank_range(spark: SparkSession, root: str, start: int = -3, stop: int = -1) -> DataFrame:
    """Members whose rank lies in [start, stop], negative bounds from the top."""
    return cl.rank_range(cl.member_scores(_log(spark, root)), start, stop)


RANK_RANGE_SQL = _SCORES + """,
rk AS (SELECT key, member, score, row_number() OVER (PARTITION BY key ORDER BY score, member) - 1 AS rank,
              count(*) OVER (PARTITION BY key) AS size FROM s)
SELECT key, member, score, rank FROM rk WHERE rank >= greatest(size - 3, 0) AND rank <= size - 1
"""


def score_range(spark: SparkSession, root: str, low: float = 1.0, high: float = 4.0) -> DataFrame:
    """Members scored within [low, high], with the count per key."""
    return cl.score_range(cl.member_scores(_log(spark, root)), low, high)


SCORE_RANGE_SQL = _SCORES + """
SELECT key, member, score, count(*) OVER (PARTITION BY key) AS n_in_range
FROM s WHERE score BETWEEN 1.0 AND 4.0
"""


def recent_items(spark: SparkSession, root: str, n: int = 3) -> DataFrame:
    """First ``n`` items from the head of each list, with list length."""
    return cl.recent_items(_log(spark, root), n)


_LIST = _CUTS + """,
it AS (SELECT key, seq, value,
              row_number() OVER (PARTITION BY key ORDER BY op = 'push_right',
                                 CASE WHEN op = 'push_left' THEN -seq ELSE seq END) - 1 AS lpos,
              count(*) OVER (PARTITION BY key) AS length
       FROM pc WHERE op IN ('push_left', 'push_right'))
"""

RECENT_ITEMS_SQL = _LIST + """
SELECT key, CAST(lpos AS INTEGER) AS position, value, length FROM it WHERE lpos < 3
"""


def sorted_items(spark: SparkSession, root: str) -> DataFrame:
    """Items of each list in ascending numeric order (list unchanged)."""
    return cl.sorted_items(_log(spark, root))


SORTED_ITEMS_SQL = _LIST + r""",
nv AS (SELECT *, CASE WHEN regexp_full_match(trim(value), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
                      THEN TRY_CAST(trim(value) AS DOUBLE) END AS num FROM it)
SELECT key, CAST(row_number() OVER (PARTITION BY key ORDER BY num NULLS LAST,
                 CASE WHEN num IS NULL THEN value END NULLS LAST, lpos) - 1 AS INTEGER) AS position, value
FROM nv
"""
