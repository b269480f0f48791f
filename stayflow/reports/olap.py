"""The six OLAP revenue reports. Only slice and dice filter by status; the others include all bookings."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, grouping_id, when

from stayflow.functions.bookings import CONFIRMED, DURATION_CATEGORIES, has_status
from stayflow.functions.common import safe_divide
from stayflow.operators.ranking import sort_report

CUBE_KEYS = ("city", "property_type", "host_tier")


def grouping_level() -> Column:
    """Return a bitmask of the rolled-up keys, which distinguishes subtotal nulls from nulls in the data."""
    return grouping_id().cast("int").alias("grouping_level")


def _cast_to_money(total: Column) -> Column:
    return total.cast("decimal(38,2)")


def _total_aggregates() -> list[Column]:
    return [
        count("*").alias("total_bookings"),
        _cast_to_money(F.sum("total_amount")).alias("total_revenue"),
    ]


def _subtotal_aggregates() -> list[Column]:
    """Sum pre-aggregated totals into subtotals, to avoid replicating each booking for every grouping set."""
    return [
        F.sum("total_bookings").alias("total_bookings"),
        F.sum("total_revenue").alias("total_revenue"),
    ]


def olap_rollup(wide: DataFrame) -> DataFrame:
    """Roll up revenue, booking count and booking-weighted average nightly price by city, by country and overall."""
    city_totals_df = wide.groupBy("country", "city").agg(
        *_total_aggregates(),
        F.sum("price_per_night").alias("price_sum"),
        count("price_per_night").alias("prices")
    )
    rollup_df = city_totals_df.rollup("country", "city").agg(
        grouping_level(),
        *reversed(_subtotal_aggregates()),
        safe_divide(F.sum("price_sum"), F.sum("prices")).alias("avg_price")
    )
    return sort_report(rollup_df, ["country", "city", "grouping_level"])


def olap_drill_down(wide: DataFrame) -> DataFrame:
    """Aggregate bookings, revenue and average booking value by property type and room type."""
    avg_booking_value = safe_divide(F.sum("total_amount"), count("total_amount")).alias(
        "avg_booking_value"
    )
    room_totals_df = wide.groupBy("property_type", "room_type").agg(
        *_total_aggregates(), avg_booking_value
    )
    return sort_report(room_totals_df, ["property_type", "-total_revenue"])


def olap_slice(wide: DataFrame, status: str = CONFIRMED) -> DataFrame:
    """Aggregate bookings and revenue for the given status by city and property type."""
    totals_df = (
        wide.where(has_status(status))
        .groupBy("city", "property_type")
        .agg(*_total_aggregates())
    )
    return sort_report(totals_df, ["-total_revenue"])


def olap_dice(
    wide: DataFrame,
    status: str = CONFIRMED,
    duration: str = "LONG_STAY",
    superhost: bool = True,
) -> DataFrame:
    """Filter by status, duration and superhost flag, then total bookings and revenue by city, host tier and capacity."""
    duration_category = col("booking_duration_category")
    is_superhost = col("is_superhost")
    segment_filter = (
        has_status(status)
        & (duration_category == duration)
        & (is_superhost == superhost)
    )
    totals_df = (
        wide.where(segment_filter)
        .groupBy("city", "host_tier", "capacity_category")
        .agg(*_total_aggregates())
    )
    return sort_report(totals_df, ["-total_revenue"])


def olap_cube(wide: DataFrame) -> DataFrame:
    """Aggregate bookings and revenue by city, property type and host tier, with all subtotals."""
    totals_df = wide.groupBy(*CUBE_KEYS).agg(*_total_aggregates())
    return sort_report(
        totals_df.cube(*CUBE_KEYS).agg(grouping_level(), *_subtotal_aggregates()),
        [*CUBE_KEYS, "grouping_level"],
    )


def olap_pivot(wide: DataFrame) -> DataFrame:
    """Return revenue by property type, pivoted on duration category. Cells with no amounts are null."""
    duration_category = col("booking_duration_category")
    pivot_columns = [
        _cast_to_money(
            F.sum(when(duration_category == category, col("total_amount")))
        ).alias(category.lower())
        for category in DURATION_CATEGORIES
    ]
    return sort_report(
        wide.groupBy("property_type").agg(*pivot_columns), ["property_type"]
    )
