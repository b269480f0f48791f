"""Summary reports with one row per host or guest.

Both reports pre-aggregate by key pairs such as (host, guest), using grouping sets in a single shuffle. This spreads
skewed host and guest keys across many tasks and turns distinct counts into plain counts.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnotnull, struct, when

from stayflow.functions.bookings import CONFIRMED, has_status, revenue
from stayflow.operators.ranking import rank_by_count
from stayflow.operators.sizing import in_small_tasks
from stayflow.scratch import materialize


def _sum_over_listings(measure: str) -> Column:
    """Sum a measure over the listing grouping set only, so that each booking is counted once."""
    return F.sum(when(isnotnull("listing_id"), col(measure)))


def host_scorecard(wide: DataFrame) -> DataFrame:
    """Summarize each host's bookings, listings, guests, repeat guests and confirmed revenue, ranked by booking count."""
    listing_keys = ["host_id", "host_name", "host_tier", "listing_id"]
    guest_keys = ["host_id", "guest_id"]
    pair_totals_df = (
        wide.where(isnotnull("host_id"))
        .groupingSets([listing_keys, guest_keys], *listing_keys, "guest_id")
        .agg(
            count("*").alias("bookings"),
            revenue(has_status(CONFIRMED)).alias("revenue"),
        )
    )
    hosts_df = pair_totals_df.groupBy("host_id").agg(
        F.max("host_name").alias("host_name"),
        F.max("host_tier").alias("host_tier"),
        _sum_over_listings("bookings").alias("total_bookings"),
        count("listing_id").alias("total_listings"),
        count("guest_id").alias("total_guests"),
        count_if(isnotnull("guest_id") & (col("bookings") > 1)).alias("repeat_guests"),
        _sum_over_listings("revenue").alias("confirmed_revenue"),
    )
    return rank_by_count(materialize(hosts_df), "total_bookings").select(
        *hosts_df.columns, "rank"
    )


@in_small_tasks
def guest_profiles(wide: DataFrame) -> DataFrame:
    """Summarize each guest's volume, confirmed spend, first and last booking dates, and top city and property type."""
    dimensions = ["listing_id", "host_id", "city", "property_type"]
    pair_totals_df = wide.groupingSets(
        [["guest_id", dimension] for dimension in dimensions], "guest_id", *dimensions
    ).agg(
        count("*").alias("bookings"),
        revenue(has_status(CONFIRMED)).alias("spend"),
        F.min("booking_date").alias("first_date"),
        F.max("booking_date").alias("last_date"),
    )

    def get_most_booked(dimension: str) -> Column:
        return F.min(when(isnotnull(dimension), struct(-col("bookings"), dimension)))[
            dimension
        ]

    return pair_totals_df.groupBy("guest_id").agg(
        _sum_over_listings("bookings").alias("total_bookings"),
        count("listing_id").alias("n_listings"),
        count("host_id").alias("n_hosts"),
        _sum_over_listings("spend").alias("confirmed_spend"),
        F.min("first_date").alias("first_booking_date"),
        F.max("last_date").alias("last_booking_date"),
        get_most_booked("city").alias("top_city"),
        get_most_booked("property_type").alias("top_property_type"),
    )
