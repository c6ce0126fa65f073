"""Ad-log records: decode, parse, classify and clean.

A record of the ad-log topic has ``key, value, topic, partition, offset,
timestamp``; ``value`` holds one JSON line.  Parsing reads every field as
text so that a quoted epoch ("1772382668370") and a JSON number parse the
same way, then classifies each record:

* ``malformed``     -- null value, not a JSON object, or a ``time`` that is
  present but neither a JSON integer nor a digit string;
* ``other_product`` -- ``id`` missing, null or not exactly the product tag;
* ``bad_time``      -- ``time`` missing, null or not 13 characters long.

Records passing all three are clean events.  The same record may be
delivered twice (same topic, partition and offset); copies are identical,
so operators that count records deduplicate on that triple, and operators
that only need distinct (day, device) pairs skip the shuffle entirely.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adpulse.functions.time import epoch_millis_to_ts

#: The eight fields of an ad event, in log order.
AD_FIELDS = ("id", "ad_id", "user_id", "qid", "os", "app_version", "ime", "time")
#: Text fields; ``time`` is the epoch integer.
TEXT_FIELDS = AD_FIELDS[:-1]
#: The product whose events the KPIs count.
PRODUCT = "zbb"
RECORD_KEY = ("topic", "partition", "offset")
REJECT_REASONS = ("malformed", "other_product", "bad_time")

_CORRUPT = "_corrupt_record"
#: A line is parsed as a member with another one after it, so that text after
#: its object makes the whole invalid, unless that text adds members.  All
#: fields are read as text.
AD_JSON_SCHEMA = T.StructType([
    T.StructField("line", T.StructType([T.StructField(f, T.StringType()) for f in AD_FIELDS])),
    T.StructField("end", T.BooleanType()), T.StructField(_CORRUPT, T.StringType())])
JSON_SPACE = " \t\r\n"
#: What a line holds if a member follows an object in it, or follows the line's own object.
_MEMBER_AFTER_OBJECT = r'\}[ \t\r\n]*,[ \t\r\n]*"'
_INTEGER_TEXT = r"^-?[0-9]+\z"


def _parsed(line: Column) -> Column:
    return F.from_json(F.concat(F.lit('{"line":'), line, F.lit(',"end":true}')), AD_JSON_SCHEMA, {
        "mode": "PERMISSIVE", "columnNameOfCorruptRecord": _CORRUPT,
        "allowSingleQuotes": "false", "allowNonNumericNumbers": "false"})


def parse_columns(records: DataFrame) -> DataFrame:
    """Add the parsed fields, ``is_object``, ``time_text`` and ``reason``.

    ``reason`` is null for a clean event.  Works on batch and streaming
    frames; it is a single narrow projection (no shuffle).
    """
    line = F.col("value").cast("string")
    j = _parsed(line)
    trimmed = F.trim(line, F.lit(JSON_SPACE))
    df = records.withColumn("_j", j)
    is_object = (F.col("_j").isNotNull() & F.col(f"_j.{_CORRUPT}").isNull() & F.col("_j.end").isNotNull()
                 & trimmed.startswith("{") & trimmed.endswith("}")
                 & (~line.rlike(_MEMBER_AFTER_OBJECT) | F.coalesce(
                     F.json_array_length(F.concat(F.lit("["), line, F.lit("]"))) == 1, F.lit(False))))
    time_text = F.col("_j.line.time")
    df = df.select(
        "*",
        is_object.alias("is_object"),
        *[F.when(is_object, F.col(f"_j.line.{f}")).alias(f) for f in TEXT_FIELDS],
        F.when(is_object, time_text).alias("time_text"),
    )
    time_ok = F.col("time_text").rlike(_INTEGER_TEXT)
    df = df.withColumn("time", F.when(time_ok, F.col("time_text").try_cast("bigint")))
    malformed = (F.col("value").isNull() | ~F.col("is_object")
                 | (F.col("time_text").isNotNull() & ~time_ok))
    other = F.col("id").isNull() | (F.col("id") != F.lit(PRODUCT))
    bad_time = F.col("time").isNull() | (F.length(F.col("time").cast("string")) != 13)
    reason = (F.when(malformed, F.lit("malformed"))
              .when(other, F.lit("other_product"))
              .when(bad_time, F.lit("bad_time")))
    return df.withColumn("reason", reason).drop("_j")


def distinct_records(df: DataFrame, cols=None) -> DataFrame:
    """One row per (topic, partition, offset).

    Call it after projecting to the needed columns so the shuffle moves only
    those; redelivered copies are identical, so any copy may be kept.
    """
    if cols is not None:
        df = df.select(*cols)
    return df.dropDuplicates(list(RECORD_KEY))


def ad_log_parse(records: DataFrame) -> DataFrame:
    """Records that are JSON objects, with their eight fields."""
    p = parse_columns(records).where("is_object")
    return distinct_records(p, [*RECORD_KEY, *TEXT_FIELDS, "time"])


def ad_log_rejects(records: DataFrame) -> DataFrame:
    """Records that are not clean events, with the first failing reason."""
    p = parse_columns(records).where(F.col("reason").isNotNull())
    p = p.select(*RECORD_KEY, F.col("value").cast("string").alias("value"), "reason")
    return distinct_records(p)


def clean_event_columns(records: DataFrame) -> DataFrame:
    """Clean events (no dedup) with ``event_ts``; for callers that dedup
    after projecting, or whose result is unaffected by copies."""
    return (parse_columns(records).where(F.col("reason").isNull())
            .withColumn("event_ts", epoch_millis_to_ts("time")))


def clean_ad_events(records: DataFrame) -> DataFrame:
    """One row per clean event, with its fields and ``event_ts``."""
    return distinct_records(clean_event_columns(records),
                            [*RECORD_KEY, *TEXT_FIELDS, "time", "event_ts"])


def device(col: str = "ime") -> Column:
    """The identity column, null when missing or empty (case and spaces kept)."""
    c = F.col(col)
    return F.when(c.isNotNull() & (F.length(c) > 0), c)


def reject_summary(records: DataFrame) -> DataFrame:
    """Rejected records per arrival day (UTC) and reason."""
    p = parse_columns(records).where(F.col("reason").isNotNull())
    p = distinct_records(p, [*RECORD_KEY, "timestamp", "reason"])
    return (p.groupBy(F.to_date("timestamp").alias("day"), "reason")
            .agg(F.count(F.lit(1)).alias("n")))
