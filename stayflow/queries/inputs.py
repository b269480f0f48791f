"""Defaults for the built-in jobs, and helpers that build their inputs from a folder of staging tables."""

from collections.abc import Iterator, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from stayflow.graph.lookups import ListingId, get_most_booked_listing_id
from stayflow.graph.model import Graph
from stayflow.plans import gold, silver
from stayflow.plans.warehouse import Warehouse
from stayflow.recommend.co_booking import build_guest_links
from stayflow.scratch import materialize, scratch_path
from stayflow.sources.staging import Staging

# Dates of the replayed runs. Single-run jobs use the last one.
RUN_DATES = (date(2023, 12, 31), date(2024, 6, 30), date(2025, 1, 1))
PREVIOUS_RUN_DATE, RUN_DATE = RUN_DATES[-2:]

# Models are trained on data before this date and applied to data on or after it.
SPLIT_DATE = date(2024, 7, 1)


def output_folder(spark: SparkSession, output: str | None) -> str:
    """Return the job's output folder, defaulting to a scratch path."""
    return output or scratch_path(spark, "output")


def warehouse(spark: SparkSession, output: str | None) -> Warehouse:
    return Warehouse(spark, output_folder(spark, output))


def iter_runs(
    spark: SparkSession, data_dir: str, run_dates: Sequence[date] = RUN_DATES
) -> Iterator[tuple[date, Staging]]:
    """Yield each run date with the staging data as of that date. The last run includes all rows."""
    staging = Staging(spark, data_dir)
    for run_date in run_dates[:-1]:
        yield run_date, staging.as_of(run_date)
    yield run_dates[-1], staging


def _build_silver(staging: Staging, *names: str, hosts: bool) -> dict[str, DataFrame]:
    return silver.build_silver_layer(
        staging.sources(*names, *(["hosts"] if hosts else [])), RUN_DATE
    )


def wide_table(
    spark: SparkSession,
    data_dir: str,
    loaded_by: date | None = None,
    hosts: bool = True,
) -> DataFrame:
    """Build the wide table directly from staging, including the host columns if ``hosts`` is true."""
    return gold.wide_table(
        _build_silver(
            Staging(spark, data_dir, loaded_by), "bookings", "listings", hosts=hosts
        )
    )


def listings(spark: SparkSession, data_dir: str) -> DataFrame:
    return silver.silver_listings(Staging(spark, data_dir).scan_source("listings"))


def stays(
    spark: SparkSession, data_dir: str, loaded_by: date | None = None
) -> DataFrame:
    return silver.stays(Staging(spark, data_dir, loaded_by).scan_source("bookings"))


def links(
    spark: SparkSession, data_dir: str, loaded_by: date | None = None
) -> DataFrame:
    return build_guest_links(stays(spark, data_dir, loaded_by))


def load_previous_and_current_links(
    spark: SparkSession, data_dir: str, loaded_by: date
) -> list[DataFrame]:
    """Return the ``links`` as of ``loaded_by`` and the current ``links``, using a single pass over staging."""
    bookings = Staging(spark, data_dir).scan_source("bookings")
    flag_columns = ("before", "now")
    flagged_stays = silver.get_previous_and_current_stays(
        bookings, col("load_date") <= loaded_by
    )
    flagged_links = materialize(
        flagged_stays.groupBy("guest_id", "listing_id").agg(
            *(F.max(flag).alias(flag) for flag in flag_columns)
        )
    )
    return [flagged_links.where(col(flag)).drop(*flag_columns) for flag in flag_columns]


def _graph(booking_edges: DataFrame, data_dir: str, hosts: bool) -> Graph:
    silver_tables = _build_silver(
        Staging(booking_edges.sparkSession, data_dir), "listings", hosts=hosts
    )
    return Graph.from_edges(
        booking_edges,
        materialize(
            gold.build_booked_inventory({"bookings": booking_edges, **silver_tables})
        ),
    )


def build_traversal_graph(
    spark: SparkSession,
    data_dir: str,
    hosts: bool = False,
    booked_before: date | None = None,
) -> Graph:
    """Build the graph with materialized, id-only booking edges. Host properties are included if ``hosts`` is true."""
    bookings = stays(spark, data_dir)
    if booked_before is not None:
        bookings = bookings.where(bookings.booking_date < booked_before)
    return _graph(
        materialize(bookings.select("guest_id", "listing_id")), data_dir, hosts
    )


def build_inventory_graph(
    spark: SparkSession, data_dir: str, hosts: bool = False
) -> Graph:
    """Build the graph without materializing booking edges, for jobs that read only listings and hosts."""
    return _graph(stays(spark, data_dir), data_dir, hosts)


def target(inventory: DataFrame, listing_id: int | None) -> ListingId:
    """Return ``listing_id``, defaulting to the id of the most booked listing."""
    return get_most_booked_listing_id(inventory) if listing_id is None else listing_id
