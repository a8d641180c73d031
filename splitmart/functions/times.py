"""Arithmetic on ``TIMESTAMP_NTZ`` values that is independent of the session time zone."""

from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from splitmart.schemas import TIMESTAMP_TYPE

DAY = timedelta(days=1)
EPOCH = date(1970, 1, 1)


def timestamp_literal(value: date) -> Column:
    """Convert a date or datetime to a ``TIMESTAMP_NTZ`` literal."""
    return F.expr(f"TIMESTAMP_NTZ '{value.isoformat()}'")


def interval_literal(duration: timedelta) -> Column:
    """Convert a timedelta to an exact interval literal."""
    return F.expr(f"INTERVAL '{duration.total_seconds():.6f}' SECOND")


def event_date(ts: Column) -> Column:
    """Return the calendar date of a timestamp."""
    return ts.cast("date")


def hour_start(ts: Column) -> Column:
    """Truncate a timestamp to the hour."""
    return event_date(ts).cast(TIMESTAMP_TYPE) + F.make_dt_interval(hours=F.hour(ts))


def week_start(day: Column) -> Column:
    """Return the Monday of the week containing ``day``."""
    return F.date_sub(day, F.weekday(day))


def add_days(ts: Column, days: int | Column) -> Column:
    """Add exact 24-hour days to a timestamp."""
    return ts + (
        F.make_dt_interval(days)
        if isinstance(days, Column)
        else interval_literal(days * DAY)
    )


def is_in_day_range(elapsed: Column, start_day: int, end_day: int) -> Column:
    """Check whether an interval is in ``[start_day, end_day)``, measured in 24-hour days."""
    return (elapsed >= interval_literal(start_day * DAY)) & (
        elapsed < interval_literal(end_day * DAY)
    )


def duration_seconds(start: Column, end: Column) -> Column:
    """Return the signed duration from ``start`` to ``end`` in fractional seconds."""
    return (end - start).cast("decimal(18,6)").cast("double")


def periods_between(start: Column, end: Column, period: timedelta) -> Column:
    """Count the whole periods from ``start`` to ``end``, truncating toward zero."""
    return F.call_function("div", end - start, interval_literal(period))


def interval_since_epoch(ts: Column) -> Column:
    """Convert a timestamp to an interval since the epoch, which sorts the same and is negatable."""
    return ts - timestamp_literal(EPOCH)


def clamp_to_session(ts: Column, session_end: Column) -> Column:
    """Cap a timestamp at ``session_end``, leaving it unchanged if ``session_end`` is null."""
    return F.when(ts > session_end, session_end).otherwise(ts)
