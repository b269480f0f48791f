"""Revenue reports: monthly trends, cancellation breakdowns and per-run restatements."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    count,
    count_if,
    desc,
    isnotnull,
    lag,
    lit,
    rank,
    trunc,
    when,
)

from stayflow.functions.bookings import CANCELLED, CONFIRMED, has_status, revenue
from stayflow.functions.common import safe_divide
from stayflow.sources.tables import Table


def _confirmed_revenue_by_month(wide: DataFrame, *group_keys: str) -> DataFrame:
    return (
        wide.where(has_status(CONFIRMED))
        .groupBy(*group_keys, trunc("booking_date", "month").alias("month_start"))
        .agg(count("*").alias("total_bookings"), revenue().alias("total_revenue"))
    )


def monthly_city_revenue(wide: DataFrame) -> DataFrame:
    """Return monthly confirmed revenue per city, with its country share, country rank and month-over-month change."""
    monthly_df = _confirmed_revenue_by_month(
        wide.where(isnotnull("booking_date")), "country", "city"
    )
    country_window = Window.partitionBy("country", "month_start")
    city_window = Window.partitionBy("country", "city").orderBy("month_start")
    is_consecutive_month = lag("month_start").over(city_window) == add_months(
        "month_start", -1
    )
    return monthly_df.withColumns(
        {
            "country_share": safe_divide(
                "total_revenue", F.sum("total_revenue").over(country_window)
            ),
            "country_rank": rank().over(country_window.orderBy(desc("total_revenue"))),
            "revenue_change": when(
                is_consecutive_month,
                col("total_revenue") - lag("total_revenue").over(city_window),
            ),
        }
    )


def cancellations_by_segment(wide: DataFrame) -> DataFrame:
    """Return cancellation rates and confirmed, cancelled and other revenue by host tier, duration and price band."""
    is_confirmed = has_status(CONFIRMED)
    is_cancelled = has_status(CANCELLED)
    return wide.groupBy(
        "host_tier", "booking_duration_category", "price_per_night_tag"
    ).agg(
        count("*").alias("total_bookings"),
        count_if(is_cancelled).alias("cancelled_bookings"),
        safe_divide(count_if(is_cancelled), count("*")).alias("cancellation_rate"),
        revenue(is_confirmed).alias("confirmed_revenue"),
        revenue(is_cancelled).alias("cancelled_revenue"),
        revenue(~is_confirmed & ~is_cancelled).alias("other_revenue"),
    )


class RevenueSummary:
    """A summary table of confirmed revenue by country and month, with a per-run change log."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.totals = Table(spark, f"{folder}/country_month_revenue")
        self.restatements = Table(spark, f"{folder}/revenue_restatements")

    def restate(self, wide: DataFrame, run_no: int) -> None:
        """Refresh the summary and log each group's totals and deltas. Idempotent for a given ``run_no``."""
        current_df = self.totals.replace(
            _confirmed_revenue_by_month(wide, "country"), version=run_no
        )
        entries_df = current_df.selectExpr(
            "*", "total_bookings AS bookings_change", "total_revenue AS revenue_change"
        )
        if self.totals.exists(before=run_no):
            reversals_df = self.totals.read(before=run_no).selectExpr(
                "country", "month_start", "0", "0", "-total_bookings", "-total_revenue"
            )
            entries_df = entries_df.union(reversals_df)
        grouped = entries_df.groupBy(
            lit(run_no).alias("run_no"), "country", "month_start"
        )
        self.restatements.append(
            grouped.agg(*(F.sum(name).alias(name) for name in entries_df.columns[2:])),
            version=run_no,
        )
