"""Time bucketing that does not depend on the session time zone.

Buckets are computed on epoch seconds, so an hour or a day is the same UTC span
whatever ``spark.sql.session.timeZone`` says.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def floor_seconds(ts: Column, seconds: int) -> Column:
    """Truncate a timestamp to a multiple of ``seconds`` since the epoch (UTC)."""
    return F.timestamp_seconds(F.floor(F.unix_micros(ts) / F.lit(seconds * 1_000_000)) * seconds)


def to_second(ts: Column) -> Column:
    return floor_seconds(ts, 1)


def to_minute(ts: Column) -> Column:
    return floor_seconds(ts, 60)


def to_hour(ts: Column) -> Column:
    return floor_seconds(ts, 3600)


def utc_date(ts: Column) -> Column:
    """Calendar date of a timestamp in UTC, for date-partitioned tables."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def epoch_seconds(ts: Column) -> Column:
    """Whole epoch seconds, rounded down."""
    return F.floor(F.unix_micros(ts) / F.lit(1_000_000)).cast("bigint")


def epoch_millis(ts: Column) -> Column:
    """Whole epoch milliseconds, rounded down."""
    return F.floor(F.unix_micros(ts) / F.lit(1_000)).cast("bigint")
