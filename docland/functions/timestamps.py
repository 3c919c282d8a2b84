"""Instant, cursor and mark conversions.

All functions are independent of the session time zone: instants are
compared as UTC, and texts without an offset are read as UTC.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted textual cursor forms.
ISO_INSTANT = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})$"
PLAIN_UTC = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,9})?$"
EPOCH_MILLIS = r"^\d+$"

EXPORTED_CURSOR = r"^(\d{4}-\d{2}-\d{2}(T\d{2}:\d{2}:\d{2}(\.\d{3}Z|[+-]\d{2}:\d{2})| \d{2}:\d{2}:\d{2})|\d+)$"
"""The exact forms that contact exports write: milliseconds with Z, an offset, plain UTC or epoch milliseconds."""

OBJECT_ID = r"^[0-9a-fA-F]{24}$"


def floor_to_second(ts: Column) -> Column:
    """Drop the sub-second part of an instant."""
    return F.timestamp_seconds(F.unix_seconds(ts))


def epoch_millis_floored(ts: Column) -> Column:
    """Whole seconds since 1970-01-01 UTC times 1000 (milliseconds dropped)."""
    return F.unix_seconds(ts) * F.lit(1000)


def epoch_millis(ts: Column) -> Column:
    """Milliseconds since 1970-01-01 UTC, unfloored."""
    return F.unix_millis(ts)


MAX_EPOCH_MILLIS = (2**63 - 1) // 1000
"""The greatest epoch milliseconds that a timestamp, counted in microseconds, can hold."""


def millis_to_instant(millis: Column) -> Column:
    """Epoch milliseconds as an instant; NULL when out of range instead of an overflow error."""
    return F.when(millis.between(-MAX_EPOCH_MILLIS, MAX_EPOCH_MILLIS), F.timestamp_millis(millis))


def text_to_instant(text: Column) -> Column:
    """Read cursor text as an instant; NULL for NULL or unreadable text.

    Forms: ISO-8601 with ``Z`` or an ``+hh:mm`` offset, ``YYYY-MM-DD HH:MM:SS``
    read as UTC, and all-digit text read as epoch milliseconds. Blanks around
    the text are not accepted.
    """
    return (
        F.when(text.rlike(ISO_INSTANT), text.try_cast("timestamp"))
        .when(text.rlike(PLAIN_UTC), F.concat(text, F.lit("Z")).try_cast("timestamp"))
        .when(text.rlike(EPOCH_MILLIS), millis_to_instant(text.try_cast("bigint")))
    )


def text_is_readable(text: Column) -> Column:
    """True when the text is NULL or reads as an instant."""
    return text.isNull() | text_to_instant(text).isNotNull()


def object_id_instant(object_id: Column) -> Column:
    """Creation instant encoded in the first eight hex digits of an object id."""
    seconds = F.conv(F.substring(object_id, 1, 8), 16, 10).cast("bigint")
    return F.when(object_id.rlike(OBJECT_ID), F.timestamp_seconds(seconds))


def seconds_between(later: Column, earlier: Column) -> Column:
    """Whole seconds from ``earlier`` to ``later``, floored."""
    return F.floor((F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(1_000_000)).cast("bigint")


def utc_date(ts: Column) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / F.lit(86400)).cast("int"))


def utc_month(ts: Column) -> Column:
    """First day of the UTC calendar month of an instant."""
    return F.trunc(utc_date(ts), "month")


def utc_month_start_after(ts: Column) -> Column:
    """First instant of the UTC month after the month of ``ts``."""
    first_of_next = F.add_months(utc_month(ts), 1)
    return F.timestamp_seconds(F.unix_date(first_of_next).cast("bigint") * F.lit(86400))
