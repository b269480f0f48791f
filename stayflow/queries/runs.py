"""Jobs that replay the incremental runs in ``inputs.RUN_DATES``, each starting from the previous run's tables."""

from collections.abc import Iterator
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from stayflow.operators.history import cast_valid_to_as_string
from stayflow.plans import gold
from stayflow.plans.accounting import drift
from stayflow.plans.warehouse import Warehouse
from stayflow.queries import inputs
from stayflow.reports.revenue import RevenueSummary
from stayflow.sources.staging import Staging


def _build_bronze(
    spark: SparkSession, data_dir: str, output: str | None, source: str
) -> DataFrame:
    warehouse = inputs.warehouse(spark, output)
    for _, staging in inputs.iter_runs(spark, data_dir):
        warehouse.append_bronze(source, staging.scan_source(source))
    return warehouse.scan_model(f"bronze_{source}")


def _iter_ingestion_runs(
    warehouse: Warehouse, data_dir: str, *sources: str
) -> Iterator[int]:
    """Ingest ``sources`` into silver one run at a time, yielding the run number after each run."""
    for run_no, (run_date, staging) in enumerate(
        inputs.iter_runs(warehouse.spark, data_dir), start=1
    ):
        warehouse.ingest(staging.sources(*sources), run_date)
        yield run_no


def _ingest_all_runs(
    spark: SparkSession, data_dir: str, output: str | None, source: str
) -> Warehouse:
    warehouse = inputs.warehouse(spark, output)
    for run_date, staging in inputs.iter_runs(spark, data_dir):
        warehouse.ingest(staging.sources(source), run_date)
    return warehouse


def bronze_bookings_append(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Append rows newer than the high-water mark to bronze bookings on each run."""
    return _build_bronze(spark, data_dir, output, "bookings")


def bronze_listings_append(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Append rows newer than the high-water mark to bronze listings on each run."""
    return _build_bronze(spark, data_dir, output, "listings")


def bronze_hosts_append(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Append rows newer than the high-water mark to bronze hosts on each run."""
    return _build_bronze(spark, data_dir, output, "hosts")


def silver_bookings_upsert(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert each run's new bronze rows into silver bookings."""
    return _ingest_all_runs(spark, data_dir, output, "bookings").scan_model(
        "silver_bookings"
    )


def silver_listings_upsert(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert each run's new bronze rows into silver listings."""
    return _ingest_all_runs(spark, data_dir, output, "listings").scan_model(
        "silver_listings"
    )


def silver_hosts_upsert(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert each run's new bronze rows into silver hosts. ``years_as_host`` is as of the row's last update."""
    return _ingest_all_runs(spark, data_dir, output, "hosts").scan_model("silver_hosts")


def silver_late_backfill(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Backfill silver bookings with the late-arriving rows that the runs skipped, and return the changed bookings."""
    warehouse = _ingest_all_runs(spark, data_dir, output, "bookings")
    changes = warehouse.backfill_silver(
        "bookings", Staging(spark, data_dir).scan_source("bookings")
    )
    previous_cols = (
        "old.created_at AS previous_created_at",
        "old.booking_status AS previous_status",
    )
    return changes.selectExpr("booking_id", "new.*", "change_type", *previous_cols)


def dim_bookings_history(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Snapshot bookings after each run to track cancellations and amendments."""
    warehouse = inputs.warehouse(spark, output)
    for _ in _iter_ingestion_runs(warehouse, data_dir, "bookings"):
        warehouse.snapshot_bookings()
    return cast_valid_to_as_string(warehouse.scan_model("dim_bookings"))


def dim_listings_history(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Snapshot booked listings after each run to track price, size and host changes."""
    warehouse = inputs.warehouse(spark, output)
    for _ in _iter_ingestion_runs(warehouse, data_dir, "bookings", "listings"):
        warehouse.snapshot_inventory(gold.DIM_LISTINGS)
    return cast_valid_to_as_string(warehouse.scan_model("dim_listings"))


def dim_hosts_history(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Snapshot the hosts of booked listings after each run to track tier and profile changes."""
    warehouse = inputs.warehouse(spark, output)
    for _ in _iter_ingestion_runs(warehouse, data_dir):
        warehouse.snapshot_inventory(gold.DIM_HOSTS)
    return cast_valid_to_as_string(warehouse.scan_model("dim_hosts"))


def gold_fact(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the fact table for the last run, using the listing and host history from all runs."""
    warehouse = inputs.warehouse(spark, output)
    for _ in _iter_ingestion_runs(warehouse, data_dir):
        warehouse.snapshot_inventory()
    warehouse.replace_wide_table()
    return cast_valid_to_as_string(warehouse.replace_fact())


def warehouse_refresh(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Refresh all sixteen tables on each run, and report their row counts and high-water marks after each run."""
    warehouse = inputs.warehouse(spark, output)
    reports = []
    for run_no, (run_date, staging) in enumerate(
        inputs.iter_runs(spark, data_dir), start=1
    ):
        warehouse.refresh(staging.sources(), run_date)
        reports.append(warehouse.status().select(lit(run_no).alias("run_no"), "*"))
    return reduce(DataFrame.union, reports)


def warehouse_rebuild(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Rebuild the incrementally loaded warehouse from all staging rows, and report each table's drift."""
    warehouse = inputs.warehouse(spark, output)
    for run_date, staging in inputs.iter_runs(spark, data_dir):
        warehouse.refresh(staging.sources(), run_date, with_graph=False)
    before = warehouse.contents()
    warehouse.rebuild(
        Staging(spark, data_dir).sources(), inputs.RUN_DATE, with_graph=False
    )
    return drift(before, warehouse.contents())


def revenue_restatement(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Update confirmed revenue by country and month after each run, and log what the run changed."""
    warehouse = inputs.warehouse(spark, output)
    summary = RevenueSummary(spark, f"{warehouse.root}/gold")
    sources = "bookings", "listings"
    for run_no in _iter_ingestion_runs(warehouse, data_dir, *sources):
        summary.restate(gold.wide_table(warehouse.read_silver(*sources)), run_no)
    return summary.restatements.read()
