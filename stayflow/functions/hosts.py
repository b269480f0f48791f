"""Derived columns for hosts."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import current_date, lit, replace, when, year

from stayflow.functions.common import ColumnOrName, as_column


def normalize_host_name(name: ColumnOrName) -> Column:
    """Replace each space in the name with an underscore."""
    return replace(name, lit(" "), lit("_"))


def years_as_host(host_since: ColumnOrName, as_of: date | None = None) -> Column:
    """Count year boundaries between ``host_since`` and ``as_of`` (default: today), so 31 December to 1 January is 1."""
    return year(current_date() if as_of is None else lit(as_of)) - year(host_since)


def response_rate_quality(rate: ColumnOrName) -> Column:
    """Map a response rate percentage to a quality grade. Null maps to ``POOR``."""
    rate = as_column(rate)
    # Grades are checked from best to worst; lower bounds are exclusive.
    return (
        when(rate > 95, "VERY_GOOD")
        .when(rate > 80, "GOOD")
        .when(rate > 60, "FAIR")
        .otherwise("POOR")
    )


def host_tier(is_superhost: ColumnOrName, rate: ColumnOrName) -> Column:
    """Derive the host tier from the superhost flag and response rate. A null flag or rate fails its condition."""
    rate = as_column(rate)
    # Superhosts and regular hosts each have two tiers; the higher one requires a rate above the threshold.
    superhost_tier = when(rate > 90, "ELITE").otherwise("SUPERHOST")
    regular_tier = when(rate > 80, "PROFESSIONAL").otherwise("STANDARD")
    return when(as_column(is_superhost), superhost_tier).otherwise(regular_tier)
