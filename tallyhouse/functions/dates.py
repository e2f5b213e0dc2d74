"""Expressions that parse dates and timestamps in multiple layouts.

A layout is a regular expression with the named groups ``year``, ``month``, ``day`` and, for
timestamps, ``time``. Text is converted to ISO format using the first matching layout, then cast.
Trying Spark's date formats in turn would throw and catch an exception for each mismatch and convert
through the session time zone; this approach avoids both.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    lit,
    make_dt_interval,
    regexp_replace,
    substring_index,
    trunc,
    when,
)

from tallyhouse.functions.text import matches

_YEAR = r"(?<year>(?!0000)\d{4})"
_MONTH = r"(?<month>1[0-2]|0?[1-9])"
_DAY = r"(?<day>3[01]|[12]\d|0?[1-9])"
_TIME = r"(?:2[0-3]|[01]?\d):[0-5]?\d:[0-5]?\d"

ISO_DATE = f"{_YEAR}-{_MONTH}-{_DAY}"
MONTH_DAY_YEAR = f"{_MONTH}/{_DAY}/{_YEAR}"
DAY_MONTH_YEAR = f"{_DAY}/{_MONTH}/{_YEAR}"
YEAR_DAY_MONTH = f"{_YEAR}/{_DAY}/{_MONTH}"

ISO_TIMESTAMP = rf"{ISO_DATE}[ T](?<time>{_TIME}(?:\.\d{{1,6}})?)"
MONTH_DAY_YEAR_TIME = f"{MONTH_DAY_YEAR} (?<time>{_TIME})"
DAY_MONTH_YEAR_TIME = f"{DAY_MONTH_YEAR} (?<time>{_TIME})"


def parse_date(
    text: Column, layouts: Sequence[str], time_separators: str = " "
) -> Column:
    """Parse a date with the first matching layout; null if none matches or the date is invalid.

    Anything after one of the ``time_separators`` is ignored.
    """
    for separator in time_separators:
        text = substring_index(text, separator, 1)
    return _to_iso_format(text, layouts, "${year}-${month}-${day}").try_cast("date")


def parse_timestamp(text: Column, layouts: Sequence[str]) -> Column:
    """Parse a local timestamp with the first matching layout; null if unmatched or invalid."""
    return _to_iso_format(text, layouts, "${year}-${month}-${day} ${time}").try_cast(
        "timestamp_ntz"
    )


def _to_iso_format(text: Column, layouts: Sequence[str], template: str) -> Column:
    def reformat(layout: str) -> Column:
        is_iso = layout in (ISO_DATE, ISO_TIMESTAMP)
        return text if is_iso else regexp_replace(text, rf"\A{layout}\z", template)

    return coalesce(
        *(when(matches(text, layout), reformat(layout)) for layout in layouts)
    )


def timestamp_ntz_literal(timestamp: datetime) -> Column:
    """Return the wall-clock time as a literal that is unaffected by time zone settings."""
    return lit(timestamp.replace(tzinfo=None).isoformat()).cast("timestamp_ntz")


def add_minutes(timestamp: Column, minutes: int) -> Column:
    """Add the given number of minutes to a timestamp."""
    return timestamp + make_dt_interval(mins=lit(minutes))


def whole_minutes(start: Column, end: Column) -> Column:
    """Return the minutes elapsed from start to end, truncated toward zero."""
    return (end - start).cast("interval minute").cast("bigint")


def month_start(column: Column) -> Column:
    """Truncate a date or timestamp to the first day of its month."""
    return trunc(column.cast("date"), "month")
