"""Time parsing, formatting and bucketing with an explicit zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def parse_time(text: Column, pattern: str) -> Column:
    """Text to TIMESTAMP with a datetime pattern; NULL when it does not parse."""
    return F.try_to_timestamp(text, F.lit(pattern))


def epoch_time(value: Column, unit: str = "s") -> Column:
    return {"s": F.timestamp_seconds, "ms": F.timestamp_millis, "us": F.timestamp_micros}[unit](value)


def format_time(ts: Column, pattern: str, tz: str = "UTC") -> Column:
    """Format a timestamp as wall time of ``tz``."""
    return F.date_format(F.from_utc_timestamp(ts, tz) if tz != "UTC" else ts, pattern)


def floor_time(ts: Column, seconds: int) -> Column:
    """Epoch-aligned floor to a multiple of ``seconds``."""
    micros = F.unix_micros(ts)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(seconds * 1_000_000)))


def week_start(ts: Column) -> Column:
    return F.date_trunc("week", ts)


def previous_week_start(ts: Column) -> Column:
    return F.date_trunc("week", ts - F.expr("INTERVAL 7 DAYS"))
