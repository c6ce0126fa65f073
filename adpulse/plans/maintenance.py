"""Warehouse maintenance jobs: compaction planning from a file listing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adpulse.operators.compaction import compaction_plan as plan_from_listing
from adpulse.session import use_utc
from adpulse.sources.tables import read_table


def compaction_plan(spark: SparkSession, root: str, table_root: str = "/dw/ad/") -> DataFrame:
    """Per warehouse folder: data files, bytes and files a compaction should write."""
    use_utc(spark)
    return plan_from_listing(read_table(spark, root, "file_listing"), table_root)


COMPACTION_PLAN_SQL = """
WITH f AS (SELECT path, length, regexp_extract(path, '^.*?/dw/ad/(.*)$', 1) AS rest FROM file_listing),
d AS (
  SELECT regexp_extract(path, '^(.*)/[^/]*$', 1) AS directory, length FROM f
  WHERE length(rest) > 0
    AND NOT list_bool_or(list_transform(string_split(rest, '/'), lambda x: starts_with(x, '_') OR starts_with(x, '.')))
)
SELECT directory, CAST(count(*) AS BIGINT) AS n_files, CAST(sum(length) AS BIGINT) AS bytes,
       CAST(greatest(1, floor(sum(length) / 134217728)) AS BIGINT) AS target_files
FROM d GROUP BY directory
"""
