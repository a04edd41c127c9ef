"""Helpers for office time, the fixed UTC+9 offset used to select, name and store mail.

Instants use `timestamp` and wall-clock times use `timestamp_ntz`. Nothing here depends on the
session time zone. That rules out `date_format` and `date_trunc`, which convert a wall-clock value
through that zone and shift it if it falls in a daylight-saving gap.
"""

from __future__ import annotations

from datetime import date, datetime, time, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

OFFSET_MINUTES = 9 * 60
OFFICE_ZONE = timezone(timedelta(minutes=OFFSET_MINUTES))
MICROS_PER_SECOND = 1_000_000
MICROS_PER_DAY = 86_400 * MICROS_PER_SECOND

_DATE = r"(?!0000)\d{4}-\d\d-\d\d"


def in_office_zone(dt: datetime) -> datetime:
    """Convert a datetime to UTC+9. A naive datetime is assumed to be in office time already."""
    return dt.astimezone(OFFICE_ZONE) if dt.tzinfo else dt.replace(tzinfo=OFFICE_ZONE)


def instant_literal(dt: datetime) -> Column:
    """Convert a datetime to a `timestamp` literal."""
    return F.lit(in_office_zone(dt).isoformat()).cast("timestamp")


def wall_clock_literal(dt: datetime) -> Column:
    """Convert a datetime to a `timestamp_ntz` literal in office time."""
    return F.lit(in_office_zone(dt).replace(tzinfo=None).isoformat()).cast(
        "timestamp_ntz"
    )


def start_of_day(day: date) -> Column:
    """Return the start of an office day as a literal that supports Parquet predicate pushdown."""
    return instant_literal(datetime.combine(day, time.min))


def to_office_micros(instant: Column | str) -> Column:
    """Convert an instant to microseconds since 1970-01-01 00:00 office time."""
    return F.unix_micros(instant) + OFFSET_MINUTES * 60 * MICROS_PER_SECOND


def from_office_micros(micros: Column) -> Column:
    """Convert a `to_office_micros` value to office time."""
    return F.timestamp_add(
        "MICROSECOND", micros, F.lit("1970-01-01").cast("timestamp_ntz")
    )


def to_office_time(instant: Column | str) -> Column:
    """Convert an instant to office time."""
    return from_office_micros(to_office_micros(instant))


def to_office_date(instant: Column | str) -> Column:
    """Convert an instant to a date in the office time zone."""
    return to_office_time(instant).cast("date")


def floor_to(value: Column, step: int) -> Column:
    """Round a value down to a multiple of `step` using exact arithmetic."""
    return value - F.pmod(value, F.lit(step))


def format_time(local_time: Column) -> Column:
    """Format a wall-clock time as yyyy-MM-dd HH:mm:ss."""
    return F.substring_index(local_time.cast("string"), ".", 1)


def truncate_to_seconds(local_time: Column) -> Column:
    """Truncate a wall-clock time to whole seconds."""
    return format_time(local_time).cast("timestamp_ntz")


def message_time(sent_at: str = "sent_at", internal_ts: str = "internal_ts") -> Column:
    """Return the time a message is stored under: its sent time, falling back to its arrival time."""
    return F.coalesce(F.col(sent_at), truncate_to_seconds(to_office_time(internal_ts)))


def parse_time(text: Column) -> Column:
    """Parse a timestamp in strict yyyy-MM-dd HH:mm:ss format, returning null if invalid."""
    return F.when(text.rlike(rf"\A{_DATE} \d\d:\d\d:\d\d\z"), text).try_cast(
        "timestamp_ntz"
    )


def parse_date(text: Column) -> Column:
    """Parse a date in strict yyyy-MM-dd format, returning null if invalid."""
    return F.when(text.rlike(rf"\A{_DATE}\z"), text).try_cast("date")
