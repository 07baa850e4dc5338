"""Time parsing and elapsed-time arithmetic on zone-less timestamps."""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Feed times are text 'yyyy-MM-ddTHH:mm:ss' at second precision, without a zone.
FEED_TIME_PATTERN = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}$"
DAY_PATTERN = r"^\d{4}-\d{2}-\d{2}$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_feed_time(c) -> Column:
    """Feed time text as TIMESTAMP_NTZ; NULL when the text is not a valid time."""
    c = _col(c)
    return F.when(c.rlike(FEED_TIME_PATTERN), c.try_cast("timestamp_ntz"))


def parse_day(c) -> Column:
    """'yyyy-MM-dd' text as a DATE; NULL when it is not a valid day."""
    c = _col(c)
    return F.when(c.rlike(DAY_PATTERN), c.try_cast("date"))


def whole_units(unit: str, start, end) -> Column:
    """Signed whole elapsed units from ``start`` to ``end``, truncated toward zero, as a double."""
    return F.timestamp_diff(unit, _col(start), _col(end)).cast("double")


def fractional_seconds(start, end) -> Column:
    """Signed elapsed seconds from ``start`` to ``end`` with microsecond precision."""
    return F.timestamp_diff("MICROSECOND", _col(start), _col(end)).cast("double") / 1_000_000.0


def validate_day(day) -> dt.date:
    """A load day given as a ``date`` or 'yyyy-MM-dd' text; anything else is an error."""
    if isinstance(day, dt.datetime):
        return day.date()
    if isinstance(day, dt.date):
        return day
    try:
        if not re.match(DAY_PATTERN, str(day)):
            raise ValueError("not in the form yyyy-MM-dd")
        return dt.date.fromisoformat(str(day))
    except ValueError as exc:
        raise ValueError(f"invalid day {day!r}: expected yyyy-MM-dd") from exc


def validate_range(start, end) -> list[dt.date]:
    """All days from ``start`` to ``end`` inclusive; fails when the range is reversed."""
    s, e = validate_day(start), validate_day(end)
    if s > e:
        raise ValueError(f"start day {s} is after end day {e}")
    return [s + dt.timedelta(days=i) for i in range((e - s).days + 1)]


def as_timestamp(value) -> dt.datetime:
    """An as-of time given as ``datetime`` or ISO text."""
    if isinstance(value, dt.datetime):
        return value
    if isinstance(value, dt.date):
        return dt.datetime(value.year, value.month, value.day)
    return dt.datetime.fromisoformat(str(value))
