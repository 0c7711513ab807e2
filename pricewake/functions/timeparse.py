"""Parsing of time texts and epoch numbers into UTC timestamps."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ISO-8601 date and time of day with 'T' or a space between, optional
# fractional seconds, and a zone of Z or +hh:mm / -hh:mm.
ISO_ZONED = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})\z"

# Cursor and batch texts: UTC wall-clock time to the second.
CURSOR_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\z"
STAMP_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}-[0-9]{2}-[0-9]{2}\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_iso_zoned(c) -> Column:
    """UTC instant of a zoned ISO text; null for anything else.

    Impossible dates (2025-02-30), hour 24, missing zones and free text give
    null. The zone is honoured whatever the session zone is.
    """
    t = _col(c)
    return F.when(t.rlike(ISO_ZONED), t.try_cast("timestamp"))


def timestamp_from_pattern(c, pattern: str) -> Column:
    """Text parsed with a datetime pattern (read in the session zone, UTC); null when it does not match."""
    return F.try_to_timestamp(_col(c), F.lit(pattern))


def timestamp_from_millis(c) -> Column:
    """Epoch milliseconds to a timestamp, keeping the fraction."""
    return F.timestamp_millis(_col(c))


def parse_cursor_text(c) -> Column:
    """``yyyy-MM-ddTHH:mm:ss`` read as UTC; null for other text."""
    t = _col(c)
    return F.when(t.rlike(CURSOR_TEXT), F.try_to_timestamp(F.concat(t, F.lit("Z"))))


def parse_batch_stamp(c) -> Column:
    """Batch stamp ``yyyy-MM-ddTHH-mm-ss`` (colons written as dashes) as UTC."""
    t = _col(c)
    as_cursor = F.regexp_replace(t, r"T([0-9]{2})-([0-9]{2})-([0-9]{2})$", "T$1:$2:$3")
    return F.when(t.rlike(STAMP_TEXT), parse_cursor_text(as_cursor))


def format_batch_stamp(c) -> Column:
    """UTC time to the batch stamp text used in landing paths."""
    return F.regexp_replace(F.date_format(_col(c), "yyyy-MM-dd'T'HH:mm:ss"), ":", "-")


def seconds_between(start, end) -> Column:
    """``end - start`` in seconds with microsecond fractions."""
    return (F.unix_micros(_col(end)) - F.unix_micros(_col(start))) / F.lit(1_000_000.0)
