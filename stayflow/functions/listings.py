"""Derived columns for listings."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import try_divide, when

from stayflow.functions.common import ColumnOrName, as_column, tag


def _exact_quotient(
    dividend: ColumnOrName, divisor: ColumnOrName, scale: int
) -> Column:
    quotient = try_divide(as_column(dividend).cast("decimal(12,2)"), divisor)
    return F.round(quotient, scale).cast(f"decimal(12,{scale})")


def price_tag(price: ColumnOrName) -> Column:
    """Return the price band after rounding to the nearest integer, so 99.50 maps to ``medium``."""
    return tag(F.round(price, 0))


def price_per_person(price: ColumnOrName, accommodates: ColumnOrName) -> Column:
    """Return the nightly price per guest at full occupancy, rounded to cents, or null if capacity is 0."""
    return _exact_quotient(price, accommodates, 2)


def capacity_category(accommodates: ColumnOrName) -> Column:
    """Categorize a listing by guest capacity. Null maps to ``LARGE_GROUP``."""
    capacity = as_column(accommodates)
    # Bucket by number of guests.
    return (
        when(capacity == 1, "SOLO")
        .when(capacity == 2, "COUPLE")
        .when(capacity <= 4, "SMALL_GROUP")
        .otherwise("LARGE_GROUP")
    )


def bedroom_bathroom_ratio(bedrooms: ColumnOrName, bathrooms: ColumnOrName) -> Column:
    """Return bedrooms per bathroom, rounded to one decimal place, or null if there are no bathrooms."""
    return _exact_quotient(bedrooms, bathrooms, 1)
