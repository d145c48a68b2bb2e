"""Timestamp arithmetic.

Spark's built-in date parts and interval arithmetic depend on the session time zone. These helpers
use epoch microseconds instead, so results are the same in every session.
"""

from __future__ import annotations

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

SECOND = timedelta(seconds=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
WEEK = timedelta(weeks=1)
EPOCH = datetime(1970, 1, 1, tzinfo=UTC)


def utc(year: int, month: int, day: int, hour: int = 0, minute: int = 0) -> datetime:
    """Create a timezone-aware UTC datetime."""
    return datetime(year, month, day, hour, minute, tzinfo=UTC)


def to_micros(value: timedelta | datetime) -> int:
    """Convert a duration to microseconds, or a datetime to epoch microseconds."""
    duration = value - EPOCH if isinstance(value, datetime) else value
    return duration // timedelta(microseconds=1)


def to_sql_timestamp(instant: datetime) -> str:
    """Format a datetime as a SQL constant that is independent of the session time zone."""
    return f"timestamp_micros({to_micros(instant)})"


def floor_divide(dividend: Column, divisor: Column | int) -> Column:
    """Divide integers, rounding toward negative infinity, without casting to double."""
    divisor = F.lit(divisor)
    return F.call_function("div", dividend - F.pmod(dividend, divisor), divisor)


def shift_timestamp(
    instant: Column, step: timedelta, n_steps: Column | int = 1
) -> Column:
    """Shift a timestamp forward by ``n_steps`` steps."""
    return F.timestamp_micros(
        F.unix_micros(instant) + F.lit(n_steps).cast("long") * to_micros(step)
    )


def steps_between(start: Column, end: Column, step: timedelta) -> Column:
    """Return the number of whole steps between two timestamps."""
    return floor_divide(F.unix_micros(end) - F.unix_micros(start), to_micros(step))


def step_number(instant: Column, step: timedelta) -> Column:
    """Return the index of the step containing the timestamp, counted from the epoch."""
    return floor_divide(F.unix_micros(instant), to_micros(step))


def floor_to_step(instant: Column, step: timedelta) -> Column:
    """Truncate a timestamp to the start of its UTC hour, day or other step."""
    return F.timestamp_micros(step_number(instant, step) * to_micros(step))


def is_step_aligned(
    instant: Column, step: timedelta, anchor: datetime = EPOCH
) -> Column:
    """Return whether the timestamp is a whole number of steps from ``anchor``."""
    return (F.unix_micros(instant) - to_micros(anchor)) % to_micros(step) == 0


def from_epoch_nanos(nanos: Column) -> Column:
    """Convert epoch nanoseconds to a timestamp at Spark's microsecond precision."""
    return F.timestamp_micros(floor_divide(nanos, 1000))


def utc_date(instant: Column) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(step_number(instant, DAY).cast("int"))


def utc_hour(instant: Column) -> Column:
    """Return the UTC hour of day of a timestamp."""
    return F.pmod(step_number(instant, HOUR), 24).cast("int")


def to_local_time(instant: Column, tz: str = "UTC") -> Column:
    """Convert a timestamp to local time in ``tz``, as a ``TIMESTAMP_NTZ``."""
    epoch = F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    utc_time = epoch + F.expr("INTERVAL '0.000001' SECOND") * F.unix_micros(instant)
    return (
        utc_time
        if tz == "UTC"
        else F.convert_timezone(F.lit("UTC"), F.lit(tz), utc_time)
    )
