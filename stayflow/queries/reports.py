"""Reporting jobs over the wide table built from all staging rows."""

from pyspark.sql import DataFrame, SparkSession

from stayflow.functions.bookings import CONFIRMED
from stayflow.queries.inputs import wide_table
from stayflow.reports import olap, people, revenue, sketches


def olap_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up revenue, booking count and average price to city, country and grand total levels."""
    return olap.olap_rollup(wide_table(spark, data_dir, hosts=False))


def olap_drill_down(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate bookings and revenue by property type and room type."""
    return olap.olap_drill_down(wide_table(spark, data_dir, hosts=False))


def olap_slice(
    spark: SparkSession, data_dir: str, status: str = CONFIRMED
) -> DataFrame:
    """Aggregate revenue by city and property type for the given booking status."""
    return olap.olap_slice(wide_table(spark, data_dir, hosts=False), status)


def olap_dice(
    spark: SparkSession,
    data_dir: str,
    status: str = CONFIRMED,
    duration: str = "LONG_STAY",
    superhost: bool = True,
) -> DataFrame:
    """Aggregate a segment's revenue by city, host tier and capacity (default: confirmed long stays with superhosts)."""
    return olap.olap_dice(wide_table(spark, data_dir), status, duration, superhost)


def olap_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate bookings and revenue by city, property type and host tier, including all subtotals."""
    return olap.olap_cube(wide_table(spark, data_dir))


def olap_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot revenue per property type into short, medium and long stay columns."""
    return olap.olap_pivot(wide_table(spark, data_dir, hosts=False))


def monthly_city_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each city's monthly confirmed revenue, share and rank within its country, and month-over-month change."""
    return revenue.monthly_city_revenue(wide_table(spark, data_dir, hosts=False))


def cancellations_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cancellation rate and cancelled revenue by host tier, duration category and price band."""
    return revenue.cancellations_by_segment(wide_table(spark, data_dir))


def host_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute booking and guest counts, revenue and rank for each host ID."""
    return people.host_scorecard(wide_table(spark, data_dir))


def guest_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each guest's booking count, spend, booking date range, and most booked city and property type."""
    return people.guest_profiles(wide_table(spark, data_dir, hosts=False))


def approx_guest_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct guest count for every cell and subtotal of the cube."""
    return sketches.guest_cube(wide_table(spark, data_dir))


def approx_rolling_guests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct guest count per country and day over a rolling 28-day window."""
    return sketches.rolling_guests(wide_table(spark, data_dir, hosts=False))


def approx_booking_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of confirmed booking values by property type and duration category."""
    return sketches.booking_value_quantiles(wide_table(spark, data_dir, hosts=False))


def approx_heavy_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters: listings, hosts, guests and cities that account for a large share of all bookings."""
    return sketches.heavy_keys(wide_table(spark, data_dir, hosts=False))
