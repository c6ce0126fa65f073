"""Epoch and calendar helpers.

Ad logs carry event time as an epoch number whose unit is not fixed: ten
characters mean seconds, anything else milliseconds.  The labels below
render instants in UTC (the session zone the jobs pin) or in a named zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DAY_LABEL = "yyyy-MM-dd"
COMPACT_DAY_LABEL = "yyyyMMdd"
HOUR_LABEL = "yyyyMMddHH"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_millis_to_ts(millis) -> Column:
    """Epoch milliseconds to a timestamp; null when out of range."""
    return F.timestamp_micros(F.try_multiply(_col(millis), F.lit(1000)))


def epoch_to_ts(epoch) -> Column:
    """Epoch of unknown unit to a timestamp: 10 characters are seconds."""
    e = _col(epoch)
    millis = F.when(F.length(e.cast("string")) == 10, F.try_multiply(e, F.lit(1000))).otherwise(e)
    return epoch_millis_to_ts(millis)


def in_zone(ts, zone: str | None) -> Column:
    """Wall-clock time of ``ts`` in ``zone`` (UTC session assumed)."""
    t = _col(ts)
    return t if zone in (None, "UTC") else F.from_utc_timestamp(t, zone)


def hour_label(ts, zone: str | None = None) -> Column:
    return F.date_format(in_zone(ts, zone), HOUR_LABEL)


def day_label(ts, zone: str | None = None) -> Column:
    return F.date_format(in_zone(ts, zone), DAY_LABEL)


def day_of(ts, zone: str | None = None) -> Column:
    """Calendar date of ``ts`` in ``zone``."""
    return F.to_date(in_zone(ts, zone))


def previous_day_label(ts, zone: str | None = None) -> Column:
    """The calendar day before the instant's own day, as yyyyMMdd."""
    return F.date_format(F.date_sub(day_of(ts, zone), 1), COMPACT_DAY_LABEL)


def processing_day_label(as_of=None, zone: str | None = None) -> Column:
    """Day of the run's clock as yyyyMMdd; ``as_of`` replaces the clock."""
    clock = F.current_timestamp() if as_of is None else F.lit(as_of).cast("timestamp")
    return F.date_format(in_zone(clock, zone), COMPACT_DAY_LABEL)
