"""Full-refresh jobs that each build one layer from all staging rows."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from stayflow.operators.history import cast_valid_to_as_string
from stayflow.plans import gold, silver, timelines
from stayflow.queries import inputs
from stayflow.sources.staging import Staging
from stayflow.sources.tables import Table


def silver_bookings(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the latest valid version of each booking, with its guest ID, totals and duration category."""
    bookings_df = silver.silver_bookings(
        Staging(spark, data_dir).scan_source("bookings")
    )
    return inputs.warehouse(spark, output).silver["bookings"].replace(bookings_df)


def silver_listings(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the latest valid version of each listing, with its price band, capacity category and ratios."""
    return (
        inputs.warehouse(spark, output)
        .silver["listings"]
        .replace(inputs.listings(spark, data_dir))
    )


def silver_hosts(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    run_date: date = inputs.RUN_DATE,
) -> DataFrame:
    """Write the latest valid version of each host, with their tenure in years, response rate quality and tier."""
    hosts_df = silver.silver_hosts(
        Staging(spark, data_dir).scan_source("hosts"), run_date
    )
    return inputs.warehouse(spark, output).silver["hosts"].replace(hosts_df)


def gold_wide_table(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the wide table of all bookings joined to their current listing and host."""
    return inputs.warehouse(spark, output).wide.replace(
        inputs.wide_table(spark, data_dir)
    )


def valid_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all staged booking versions with a non-null booking ID, listing ID and status."""
    return silver.BOOKINGS.valid(Staging(spark, data_dir).scan_source("bookings"))


def valid_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all staged listing versions with non-null listing and host IDs and a positive price."""
    return silver.LISTINGS.valid(Staging(spark, data_dir).scan_source("listings"))


def valid_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all staged host versions with a non-null host ID and name."""
    return silver.HOSTS.valid(Staging(spark, data_dir).scan_source("hosts"))


def project_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the wide table columns tracked by the booking dimension."""
    return gold.DIM_BOOKINGS.project(
        silver.silver_bookings(Staging(spark, data_dir).scan_source("bookings"))
    )


def project_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the wide table columns tracked by the listing dimension."""
    return gold.DIM_LISTINGS.project(inputs.wide_table(spark, data_dir, hosts=False))


def project_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the wide table columns tracked by the host dimension."""
    return gold.DIM_HOSTS.project(inputs.wide_table(spark, data_dir))


def bookings_by_nights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return staged multi-night bookings with flag 1 and single-night bookings with flag 0."""
    bookings_df = Staging(spark, data_dir).scan_source("bookings")
    multi_night_df, single_night_df = (
        silver.filter_by_nights(bookings_df, flag).select(lit(flag).alias("flag"), "*")
        for flag in (1, 0)
    )
    return multi_night_df.union(single_night_df)


def normalized_listing_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize each listing's city, country, property type and room type labels."""
    return silver.normalize_labels(inputs.listings(spark, data_dir))


def listing_full_history(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the full version history of each listing, regardless of load date."""
    table = Table(
        spark, f"{inputs.output_folder(spark, output)}/gold/listing_full_history"
    )
    return cast_valid_to_as_string(
        table.replace(
            timelines.build_listing_history(
                Staging(spark, data_dir).scan_source("listings")
            )
        )
    )


def listing_price_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each nightly price change with the old and new price bands."""
    return timelines.get_price_changes(Staging(spark, data_dir).scan_source("listings"))


def listing_handovers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return listing ownership changes with both hosts' point-in-time attributes and the new host's booking totals."""
    sources = Staging(spark, data_dir).sources()
    return timelines.handovers(
        silver.silver_bookings(sources["bookings"]),
        sources["listings"],
        sources["hosts"],
    )


def host_tier_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count host tier transitions per month."""
    return timelines.count_tier_transitions(
        Staging(spark, data_dir).scan_source("hosts")
    )


def bookings_as_of_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each booking to the listing price, host and host tier as of its booking date."""
    sources = Staging(spark, data_dir).sources()
    return timelines.bookings_as_of(
        silver.silver_bookings(sources["bookings"]),
        sources["listings"],
        sources["hosts"],
    )
