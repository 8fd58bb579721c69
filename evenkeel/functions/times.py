"""Arithmetic on timestamps without time zone (TIMESTAMP_NTZ).

`date_format`, `date_trunc` and `timestamp_diff` first convert these timestamps to the session time zone,
which shifts values that fall in a daylight-saving gap. These helpers avoid that conversion.
"""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql.functions import hour, lit, timestamp_add, unix_micros


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime, as stored in the audit trail."""
    return datetime.now(UTC).replace(tzinfo=None)


def timestamp_literal(value: datetime) -> Column:
    """Return a TIMESTAMP_NTZ literal."""
    return lit(value.isoformat()).cast("timestamp_ntz")


def to_utc_ntz(timestamp: Column) -> Column:
    """Convert a timestamp with time zone to a TIMESTAMP_NTZ in UTC."""
    return timestamp_add(
        "MICROSECOND", unix_micros(timestamp), timestamp_literal(datetime(1970, 1, 1))
    )


def truncate_to_hour(timestamp: Column) -> Column:
    return timestamp_add(
        "HOUR", hour(timestamp), timestamp.cast("date").cast("timestamp_ntz")
    )


def seconds_between(start: Column, end: Column) -> Column:
    return (end - start).cast("decimal(20,6)").cast("double")
