"""Batch word counts over ``word_lines`` (lines of arriving text files)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adpulse.operators import words
from adpulse.session import use_utc
from adpulse.sources.tables import read_table


def _lines(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, root, "word_lines")


_TOKENS_CTE = """
WITH t AS (
  SELECT line_id, source, arrived_at,
         CASE WHEN length(value) > 0 AND length(rtrim(value, ' ')) = 0 THEN []
              ELSE string_split(rtrim(value, ' '), ' ') END AS toks
  FROM word_lines
), tok AS (
  SELECT line_id, source, arrived_at, CAST(p AS INTEGER) AS position, toks[p + 1] AS word
  FROM (SELECT *, unnest(range(len(toks))) AS p FROM t)
), first_up AS (
  SELECT source, min(arrived_at) AS arrived_at FROM word_lines GROUP BY source
), ftok AS (
  SELECT tok.* FROM tok JOIN first_up USING (source, arrived_at)
)
"""


def tokenize(spark: SparkSession, root: str) -> DataFrame:
    """Every line split into words at single spaces."""
    return words.tokenize(_lines(spark, root))


TOKENIZE_SQL = _TOKENS_CTE + "SELECT line_id, position, word FROM tok"


def word_count(spark: SparkSession, root: str) -> DataFrame:
    """Occurrences of every word over all files (each file counted once)."""
    toks = words.tokenize(words.first_uploads(_lines(spark, root)))
    return words.word_count(toks)


WORD_COUNT_SQL = _TOKENS_CTE + "SELECT word, CAST(count(*) AS BIGINT) AS n FROM ftok GROUP BY word"


def blocklist_filter(spark: SparkSession, root: str) -> DataFrame:
    """Tokens of every line with blocklisted punctuation tokens removed."""
    toks = words.tokenize(_lines(spark, root))
    return words.blocklist_filter(toks, read_table(spark, root, "blocklist")).select(
        "line_id", "position", "word")


BLOCKLIST_FILTER_SQL = _TOKENS_CTE + """
SELECT line_id, position, word FROM tok WHERE word NOT IN (SELECT word FROM blocklist)
"""


def filtered_word_count(spark: SparkSession, root: str) -> DataFrame:
    """Word totals over all files after removing blocklisted tokens."""
    toks = words.tokenize(words.first_uploads(_lines(spark, root)))
    kept = words.blocklist_filter(toks, read_table(spark, root, "blocklist"))
    return words.word_count(kept)


FILTERED_WORD_COUNT_SQL = _TOKENS_CTE + """
SELECT word, CAST(count(*) AS BIGINT) AS n FROM ftok
WHERE word NOT IN (SELECT word FROM blocklist) GROUP BY word
"""


def top_words(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    """The ``k`` most frequent words after removing blocklisted tokens."""
    return words.top_words(filtered_word_count(spark, root), k)


TOP_WORDS_SQL = FILTERED_WORD_COUNT_SQL.replace(
    "SELECT word, CAST(count(*) AS BIGINT) AS n FROM ftok",
    ", wc AS (SELECT word, CAST(count(*) AS BIGINT) AS n FROM ftok").replace(
    "GROUP BY word\n", "GROUP BY word)\n") + """
SELECT CAST(row_number() OVER (ORDER BY n DESC, word) AS INTEGER) AS rank, word, n
FROM wc ORDER BY n DESC, word LIMIT 20
"""
