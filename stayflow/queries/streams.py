"""Jobs that replay the input tables through a streaming job, in order of arrival, and return its final table."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from stayflow.operators.history import cast_valid_to_as_string
from stayflow.queries import inputs
from stayflow.recommend.requests import RequestHandler
from stayflow.sources.staging import Staging
from stayflow.streaming.activity import DailyActivity, TrendingListings
from stayflow.streaming.answers import RequestResponseStream
from stayflow.streaming.entities import (
    HostHistoryStream,
    SilverStream,
    WideTableStream,
    interleave,
)
from stayflow.streaming.replay import split_into_batches, replay
from stayflow.streaming.totals import CoBookingCounts, ConfirmedRevenue

# Cutoff dates for splitting the request log into micro-batches.
_REQUEST_CUTS = (date(2025, 1, 3), date(2025, 1, 5))


def _split_sources_by_run(
    spark: SparkSession, data_dir: str, *names: str
) -> dict[str, list[DataFrame]]:
    sources = Staging(spark, data_dir).sources(*names)
    return {
        name: split_into_batches(df, "load_date", inputs.RUN_DATES[:-1])
        for name, df in sources.items()
    }


def stream_silver_bookings(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert booking versions into silver as they arrive, without dropping late data."""
    return replay(
        SilverStream(spark, inputs.output_folder(spark, output)),
        _split_sources_by_run(spark, data_dir, "bookings"),
    )


def stream_wide_table(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Update the wide table as bookings, listings and hosts arrive."""
    job = WideTableStream(spark, inputs.output_folder(spark, output), inputs.RUN_DATE)
    return replay(job, _split_sources_by_run(spark, data_dir), interleave)


def stream_host_history(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Insert each incoming host version into the host's history in event-time order."""
    job = HostHistoryStream(spark, inputs.output_folder(spark, output))
    return cast_valid_to_as_string(
        replay(job, _split_sources_by_run(spark, data_dir, "hosts"))
    )


def stream_daily_activity(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Count deduplicated booking events by day and status."""
    return replay(
        DailyActivity(spark, inputs.output_folder(spark, output)),
        _split_sources_by_run(spark, data_dir, "bookings"),
    )


def stream_trending_listings(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Track the five most active listings in each four-week window."""
    return replay(
        TrendingListings(spark, inputs.output_folder(spark, output)),
        _split_sources_by_run(spark, data_dir, "bookings"),
    )


def stream_confirmed_revenue(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain confirmed revenue by city and property type, net of later cancellations and amendments."""
    job = ConfirmedRevenue(
        spark, inputs.output_folder(spark, output), inputs.listings(spark, data_dir)
    )
    return replay(job, _split_sources_by_run(spark, data_dir, "bookings"))


def stream_co_booking_counts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain the shared guest count for each listing pair as bookings are inserted and updated."""
    return replay(
        CoBookingCounts(spark, inputs.output_folder(spark, output)),
        _split_sources_by_run(spark, data_dir, "bookings"),
    )


def stream_request_answers(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the response to each incoming request, and return every request's outcome."""
    handler = RequestHandler(inputs.build_traversal_graph(spark, data_dir, hosts=True))
    request_batches = split_into_batches(
        Staging(spark, data_dir).requests(), "requested_at", _REQUEST_CUTS
    )
    return replay(
        RequestResponseStream(spark, inputs.output_folder(spark, output), handler),
        {"requests": request_batches},
    )
