"""Derived columns for bookings."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    conv,
    lit,
    lpad,
    md5,
    substring,
    when,
)

from stayflow.functions.common import ColumnOrName, as_column, multiply

# Booking statuses used in business rules; matched exactly, without normalization.
CONFIRMED = "confirmed"
CANCELLED = "cancelled"

# Stay categories, shortest first.
DURATION_CATEGORIES = ("SHORT_STAY", "MEDIUM_STAY", "LONG_STAY")

# Number of hash buckets used to assign synthetic guest IDs to bookings without a guest.
HASHED_GUESTS = 500


def guest_id(booking_id: ColumnOrName, n_guests: int = HASHED_GUESTS) -> Column:
    """Derive a deterministic synthetic guest ID, e.g. ``GUEST_0042``. Uses MD5 so any SQL engine can reproduce it."""
    if n_guests < 1:
        raise ValueError(f"n_guests must be positive, not {n_guests}")
    digest = conv(
        substring(md5(as_column(booking_id).cast("string")), 1, 15), 16, 10
    ).cast("long")
    width = max(4, len(str(n_guests - 1)))
    return concat(lit("GUEST_"), lpad((digest % n_guests).cast("string"), width, "0"))


def total_amount(nights: ColumnOrName, amount: ColumnOrName) -> Column:
    """Return the total price of the stay, excluding fees."""
    return multiply(nights, amount, 2).cast("decimal(23,2)")


def total_fees(service_fee: ColumnOrName, cleaning_fee: ColumnOrName) -> Column:
    """Return the sum of the service and cleaning fees, or null if either is null."""
    return as_column(service_fee) + as_column(cleaning_fee)


def duration_category(nights: ColumnOrName) -> Column:
    """Categorize a stay as short (up to 2 nights), medium (up to 7) or long. Null is treated as long."""
    nights = as_column(nights)
    short, medium, long = DURATION_CATEGORIES
    return when(nights <= 2, short).when(nights <= 7, medium).otherwise(long)


def has_status(status: str) -> Column:
    """Return a predicate for an exact match on ``booking_status``."""
    return col("booking_status") == status


def revenue(condition: Column | None = None) -> Column:
    """Sum ``total_amount`` over the bookings that match ``condition``, defaulting to 0 if there are none."""
    amount = (
        col("total_amount")
        if condition is None
        else when(condition, col("total_amount"))
    )
    return coalesce(F.sum(amount), lit(0)).cast("decimal(38,2)")
