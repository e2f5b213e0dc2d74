"""Expressions that parse numbers and booleans from strings. Invalid input returns null.

Spark's casts are too lenient for validation: they accept '1d' as a number and
'yes' as a boolean. Each cast is therefore guarded by a pattern check.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import lower, substring_index, when

from tallyhouse.functions.text import matches

_UNSIGNED_PATTERN = r"\d+(?:\.\d+)?"
_LENIENT_PATTERN = r"\s*[+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)?\s*"


def parse_boolean(text: Column) -> Column:
    """Parse 'true', 'false', '1' or '0' as a boolean, ignoring case."""
    lowered = lower(text)
    return when(lowered.isin("true", "1"), True).when(lowered.isin("false", "0"), False)


def parse_integer(text: Column) -> Column:
    """Parse a digits-only string as an integer."""
    return when(matches(text, r"\d+"), text.try_cast("int"))


def parse_count(text: Column) -> Column:
    """Parse an unsigned integer, allowing an all-zero fractional part as in '3.0'."""
    return when(
        matches(text, r"\d+(?:\.0+)?"), substring_index(text, ".", 1).try_cast("int")
    )


def parse_decimal(
    text: Column, precision: int, scale: int, signed: bool = False
) -> Column:
    """Parse digits with an optional fractional part, rounding half away from zero to ``scale``."""
    pattern = f"-?{_UNSIGNED_PATTERN}" if signed else _UNSIGNED_PATTERN
    return when(matches(text, pattern), text.try_cast(f"decimal({precision},{scale})"))


def parse_double(text: Column) -> Column:
    """Parse a finite double, allowing padding, a sign, a leading/trailing point and an exponent."""
    number = when(matches(text, _LENIENT_PATTERN), text.try_cast("double"))
    return when(F.abs(number) < float("inf"), number)
