"""Jobs that ingest raw lines from landed CSV files."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from stayflow.graph.lookups import get_most_booked_listing_id, recommend_brief
from stayflow.operators.history import cast_valid_to_as_string
from stayflow.operators.stacking import union_tables
from stayflow.plans import gold, silver
from stayflow.plans.loading import FileLoader
from stayflow.plans.warehouse import Warehouse
from stayflow.queries import inputs
from stayflow.session import run_in_parallel
from stayflow.sources.schemas import SOURCES
from stayflow.sources.staging import Staging


def _load_source(
    spark: SparkSession, data_dir: str, output: str | None, source: str
) -> FileLoader:
    loader = FileLoader(spark, inputs.output_folder(spark, output), source)
    loader.load(Staging(spark, data_dir).lines(source))
    return loader


def _load_all_sources(warehouse: Warehouse, data_dir: str) -> dict[str, DataFrame]:
    staging = Staging(warehouse.spark, data_dir)
    return warehouse.load_files({source: staging.lines(source) for source in SOURCES})


def load_bookings_csv(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stage the valid lines of the booking files as typed rows, and quarantine the rest."""
    return _load_source(spark, data_dir, output, "bookings").records()


def load_listings_csv(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stage the valid lines of the listing files as typed rows, and quarantine the rest."""
    return _load_source(spark, data_dir, output, "listings").records()


def load_hosts_csv(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stage the valid lines of the host files as typed rows, and quarantine the rest."""
    return _load_source(spark, data_dir, output, "hosts").records()


def csv_rejected_lines(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return the quarantined lines of all three sources, with the error details needed to fix them upstream."""
    loaders = run_in_parallel(
        spark,
        *(partial(_load_source, spark, data_dir, output, source) for source in SOURCES)
    )
    return union_tables(
        {loader.source: loader.quarantine.read() for loader in loaders}, "source"
    ).drop("file_path")


def files_to_fact(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    run_date: date = inputs.RUN_DATE,
) -> DataFrame:
    """Build the warehouse through the gold layer from CSV files, and return its fact table."""
    warehouse = inputs.warehouse(spark, output)
    warehouse.refresh(
        _load_all_sources(warehouse, data_dir), run_date, with_graph=False
    )
    return cast_valid_to_as_string(warehouse.fact.read())


def files_to_recommendations(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    run_date: date = inputs.RUN_DATE,
) -> DataFrame:
    """Write the wide table and graph from CSV files, and return recommendations for the most booked listing."""
    warehouse = inputs.warehouse(spark, output)
    warehouse.wide.replace(
        gold.wide_table(
            silver.build_silver_layer(_load_all_sources(warehouse, data_dir), run_date)
        )
    )
    graph = warehouse.replace_graph()
    return recommend_brief(graph, get_most_booked_listing_id(graph.listings))
