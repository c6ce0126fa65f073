"""Store keys built from parts, and their inverse."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def composite_key(*parts) -> Column:
    """Join key parts with underscores, as written (no escaping)."""
    return F.concat_ws("_", *[F.col(p) if isinstance(p, str) else p for p in parts])


def key_suffix_int(key, prefix) -> Column:
    """Integer after ``prefix`` in ``key``; 0 when it is not an integer."""
    k = F.col(key) if isinstance(key, str) else key
    p = F.col(prefix) if isinstance(prefix, str) else prefix
    rest = F.when(F.startswith(k, p), F.substring(k, F.length(p) + 1, 1 << 30))
    return F.coalesce(rest.try_cast("int"), F.lit(0))
