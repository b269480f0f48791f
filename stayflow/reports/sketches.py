"""Approximate reports built on mergeable sketches, whose size does not grow with the number of bookings."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    lit,
    percentile_approx,
    struct,
    unix_date,
    when,
    xxhash64,
)

from stayflow.functions.bookings import CONFIRMED, has_status
from stayflow.operators.joins import lookup
from stayflow.reports.olap import CUBE_KEYS, grouping_level
from stayflow.scratch import materialize

# 2**14 HyperLogLog registers: a standard error of 0.8%, in at most 16 KB.
_HLL_LG_CONFIG_K = 14

QUANTILES = {"p25": 0.25, "p50": 0.5, "p90": 0.9, "p99": 0.99}

HEAVY_KEY_DIMENSIONS = ("listing_id", "host_id", "guest_id", "city")


def _booking_and_guest_aggregates() -> list[Column]:
    # Hash the IDs first because the sketch ignores empty strings.
    return [
        count("*").alias("bookings"),
        hll_sketch_agg(xxhash64("guest_id"), _HLL_LG_CONFIG_K).alias("guests"),
    ]


def guest_cube(wide: DataFrame) -> DataFrame:
    """Build a cube of booking counts and approximate distinct guests, merging HLL sketches for the subtotals."""
    sketches_df = wide.groupBy(*CUBE_KEYS).agg(*_booking_and_guest_aggregates())
    return sketches_df.cube(*CUBE_KEYS).agg(
        grouping_level(),
        F.sum("bookings").alias("total_bookings"),
        hll_sketch_estimate(hll_union_agg("guests")).alias("approx_guests"),
    )


def rolling_guests(wide: DataFrame, days: int = 28) -> DataFrame:
    """Count bookings and approximate distinct guests over a trailing ``days`` window, per country and booking date."""
    daily_df = (
        wide.where(isnotnull("booking_date"))
        .groupBy("country", "booking_date")
        .agg(*_booking_and_guest_aggregates())
    )
    trailing_window = (
        Window.partitionBy("country")
        .orderBy(unix_date("booking_date"))
        .rangeBetween(1 - days, 0)
    )
    return daily_df.select(
        "country",
        "booking_date",
        F.sum("bookings").over(trailing_window).alias(f"bookings_{days}d"),
        hll_sketch_estimate(hll_union_agg("guests").over(trailing_window)).alias(
            f"approx_guests_{days}d"
        ),
    )


def booking_value_quantiles(wide: DataFrame, rank_error: float = 0.0005) -> DataFrame:
    """Estimate quantiles of confirmed booking values by property type and duration, to within ``rank_error``.

    The sketch uses doubles, which lose precision on large amounts, so a second pass maps each estimate back to its
    original decimal amount.
    """
    segment = struct("property_type", "booking_duration_category").alias("segment")
    amounts_df = materialize(
        wide.where(has_status(CONFIRMED) & isnotnull("total_amount")).select(
            segment, "total_amount"
        )
    )
    amount_as_double = col("total_amount").cast("double")
    approx_quantiles = percentile_approx(
        amount_as_double, list(QUANTILES.values()), int(1 / rank_error)
    )
    estimates_df = materialize(
        amounts_df.groupBy("segment").agg(
            count("*").alias("n_bookings"), approx_quantiles.alias("estimates")
        )
    )
    quantile_columns = [
        F.min(
            when(amount_as_double == col("estimates")[index], col("total_amount"))
        ).alias(name)
        for index, name in enumerate(QUANTILES)
    ]
    joined_df = lookup(
        amounts_df, estimates_df, ["segment"], "inner", frequency="n_bookings"
    )
    return (
        joined_df.groupBy("segment", "n_bookings")
        .agg(*quantile_columns)
        .select("segment.*", "n_bookings", *QUANTILES)
    )


def heavy_keys(wide: DataFrame, min_share: float = 0.004) -> DataFrame:
    """Find heavy hitters: listings, hosts, guests and cities with at least ``min_share`` of all bookings.

    The first pass finds candidates using ``2 / min_share`` counters per dimension, with no false negatives. The second
    pass counts only those candidates. Neither pass shuffles the full set of keys.
    """
    keys_df = materialize(
        wide.select(*(col(name).cast("string") for name in HEAVY_KEY_DIMENSIONS))
    )
    total_bookings = keys_df.count()
    frequent_items_df = keys_df.freqItems(
        list(HEAVY_KEY_DIMENSIONS), min_share / 2
    ).toDF(*HEAVY_KEY_DIMENSIONS)
    unpivoted_df = frequent_items_df.unpivot([], None, "dimension", "keys")
    candidates_df = unpivoted_df.select("dimension", explode("keys").alias("key_value"))
    return (
        keys_df.unpivot([], None, "dimension", "key_value")
        .join(broadcast(candidates_df), ["dimension", "key_value"], "left_semi")
        .groupBy("dimension", "key_value")
        .agg(
            count("*").alias("approx_bookings"),
            lit(total_bookings).cast("long").alias("all_bookings"),
        )
        .where(col("approx_bookings") >= min_share * total_bookings)
    )
