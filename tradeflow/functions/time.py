"""Epoch-millisecond clocks and epoch-aligned buckets."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTE_MS = 60_000
HOUR_MS = 3_600_000
DAY_MS = 86_400_000


def epoch_ms(ts: Column | str) -> Column:
    """A timestamp as epoch milliseconds, truncated (sub-ms digits dropped)."""
    return F.unix_millis(F.col(ts) if isinstance(ts, str) else ts)


def floor_to(ms: Column | str, width_ms: int) -> Column:
    """Epoch-aligned bucket start: ``ms`` floored to a multiple of ``width_ms``.

    Integer arithmetic only (``pmod`` keeps negative times on the lower edge).
    """
    col = F.col(ms) if isinstance(ms, str) else ms
    width = F.lit(width_ms).cast("bigint")
    return col - F.pmod(col, width)


def ms_to_timestamp(ms: Column | str) -> Column:
    return F.timestamp_millis(F.col(ms) if isinstance(ms, str) else ms)


def utc_day(ts: Column | str) -> Column:
    """UTC calendar date of a timestamp, from epoch arithmetic (independent of the
    session time zone)."""
    col = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_micros(col) / F.lit(86_400_000_000)).cast("int"))


def utc_day_of_ms(ms: Column | str) -> Column:
    """UTC calendar date of an epoch-ms value."""
    col = F.col(ms) if isinstance(ms, str) else ms
    return F.date_from_unix_date(F.floor(col / F.lit(DAY_MS)).cast("int"))


def utc_hour(ts: Column | str) -> Column:
    """Start of the UTC hour of a timestamp (independent of the session time zone)."""
    col = F.col(ts) if isinstance(ts, str) else ts
    return F.timestamp_micros(F.floor(F.unix_micros(col) / F.lit(3_600_000_000)) * F.lit(3_600_000_000))
