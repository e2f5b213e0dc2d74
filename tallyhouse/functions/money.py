"""Exact decimal arithmetic for amounts and ratios. Everything rounds half away from zero."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import count, try_divide, zeroifnull

# Spark reduces the scale to 6 when dividing two maximum-precision decimal sums, so rounding the
# quotient would cause double rounding. Operands of this type give a scale of 16.
_OPERAND_TYPE = "decimal(22,4)"


def round_money(amount: Column) -> Column:
    """Round the amount to cents."""
    return amount.cast("decimal(18,2)")


def round_money_or_zero(amount: Column) -> Column:
    """Round the amount to cents, treating null as zero."""
    return round_money(zeroifnull(amount))


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Return the decimal quotient before final rounding; null if the denominator is zero."""
    return try_divide(numerator.cast(_OPERAND_TYPE), denominator.cast(_OPERAND_TYPE))


def ratio(numerator: Column, denominator: Column, scale: int = 2) -> Column:
    """Return the quotient rounded to ``scale`` decimal places; null if the denominator is zero."""
    return safe_divide(numerator, denominator).cast(f"decimal(18,{scale})")


def percent(part: Column, total: Column) -> Column:
    """Return the part as a percentage of the total, to two decimals; null if the total is zero."""
    return ratio(part * 100, total)


def mean(values: Column, scale: int = 2) -> Column:
    """Return an aggregate expression for the mean of the non-null values, rounded once."""
    return ratio(F.sum(values), count(values), scale)
