"""Expressions that bucket numeric values into labelled bands."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql.functions import when

from tallyhouse.functions.text import UNKNOWN

# Inclusive lower and upper bounds of each age band below the open-ended one.
MINOR_BAND = (10, 17)
ADULT_BANDS = ((18, 24), (25, 34), (35, 44), (45, 54))
SENIOR_AGE = 55

# Inclusive upper bounds of the low and medium discount bands.
LOW_DISCOUNT = Decimal("0.2")
MEDIUM_DISCOUNT = Decimal("0.5")


def age_band_closed(age: Column) -> Column:
    """Bucket ages using inclusive bounds. Ages outside all bands, like 9 or 17.5, are unknown."""
    band = when(age >= SENIOR_AGE, f"{SENIOR_AGE}+")
    for min_age, max_age in (MINOR_BAND, *ADULT_BANDS):
        band = band.when(age.between(min_age, max_age), f"{min_age}-{max_age}")
    return band.otherwise(UNKNOWN)


def age_band_contiguous(age: Column) -> Column:
    """Bucket ages without gaps: 17.5 is under 18 and 24.5 is in 25-34. Only null is unknown."""
    min_adult_age = ADULT_BANDS[0][0]
    band = when(age.isNull(), UNKNOWN).when(
        age < min_adult_age, f"Under {min_adult_age}"
    )
    for min_age, max_age in ADULT_BANDS:
        band = band.when(age <= max_age, f"{min_age}-{max_age}")
    return band.otherwise(f"{SENIOR_AGE}+")


def discount_band(discount: Column) -> Column:
    """Bucket a fractional discount. Null and negative values fall into the high band."""
    return (
        when(discount == 0, "No Discount")
        .when(discount.between(0, LOW_DISCOUNT), "Low Discount")
        .when(discount.between(LOW_DISCOUNT, MEDIUM_DISCOUNT), "Medium Discount")
        .otherwise("High Discount")
    )
