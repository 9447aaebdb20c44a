"""Column functions for the date texts that the jobs read and write."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def underscore_date(text) -> Column:
    """Read 'yyyy_MM_dd' text as a date; NULL when it does not read."""
    return F.try_to_date(_col(text), "yyyy_MM_dd")


def event_day(iso_text) -> Column:
    """Calendar day of an ISO-8601 event time: its first ten characters, no time-zone shift."""
    return F.try_to_date(F.substring(_col(iso_text), 1, 10), "yyyy-MM-dd")


def event_instant(iso_text) -> Column:
    """An ISO-8601 event time ('...Z', with or without fractions) as a comparable UTC time, in any session time zone."""
    return F.regexp_replace(_col(iso_text), "Z$", "").try_cast("timestamp_ntz")


def midnight(day) -> Column:
    """00:00 of a date as a timestamp without time zone."""
    return F.to_timestamp_ntz(F.date_format(_col(day), "yyyy-MM-dd"))


def shift_days(day, days: int) -> Column:
    """A date moved by whole days (negative moves back)."""
    return F.date_add(_col(day), days)


def midnight_utc_text(day) -> Column:
    """A date written 'yyyy-MM-ddT00:00:00Z'; NULL in, NULL out."""
    return F.date_format(_col(day), "yyyy-MM-dd'T'00:00:00'Z'")


def date_parts(day) -> dict[str, Column]:
    """Zero-padded year, month and day of a date, and month and day of the day before."""
    day = _col(day)
    prev = F.date_sub(day, 1)
    return {
        "year": F.date_format(day, "yyyy"),
        "month": F.date_format(day, "MM"),
        "day": F.date_format(day, "dd"),
        "month2": F.date_format(prev, "MM"),
        "day2": F.date_format(prev, "dd"),
    }
