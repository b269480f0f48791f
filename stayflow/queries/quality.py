"""Data quality jobs that detect staging rows the warehouse would drop, deduplicate or fail to join."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from stayflow.operators import incremental
from stayflow.operators.stacking import union_tables
from stayflow.plans import quality
from stayflow.plans.silver import ENTITIES, build_silver_layer
from stayflow.queries import inputs
from stayflow.session import run_in_parallel
from stayflow.sources.staging import Staging
from stayflow.sources.tables import Table


def silver_rejects(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Quarantine staging rows that fail silver validation and return each row's key and failed columns."""
    output_dir = inputs.output_folder(spark, output)
    staging = Staging(spark, data_dir)

    def quarantine_invalid_rows(name: str) -> DataFrame:
        entity = ENTITIES[name]
        table = Table(spark, f"{output_dir}/quarantine/{name}_rows")
        quarantined_df = table.replace(
            quality.get_rejected_rows(entity, staging.scan_source(name))
        )
        return quarantined_df.selectExpr(
            f"string({entity.key}) AS record_key",
            "failed_columns",
            "created_at",
            "load_date",
        )

    rejected_dfs = run_in_parallel(
        spark, *(partial(quarantine_invalid_rows, name) for name in ENTITIES)
    )
    return union_tables(dict(zip(ENTITIES, rejected_dfs)), "source")


def staging_key_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null keys, duplicate rows, multi-version keys and conflicts per source before deduplication."""
    sources = Staging(spark, data_dir).sources()
    return union_tables(
        {name: quality.check_keys(ENTITIES[name], df) for name, df in sources.items()},
        "source",
    )


def late_rows_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the incoming rows loaded and dropped by the bronze high-water mark filter, per source and run."""
    sources = Staging(spark, data_dir).sources()
    return union_tables(
        {
            name: quality.summarize_late_arrivals(df, inputs.RUN_DATES)
            for name, df in sources.items()
        },
        "source",
    )


def unmatched_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return listings and hosts that are referenced but missing, or that exist but have no bookings."""
    sources = Staging(spark, data_dir).sources("listings", "hosts")
    return quality.unmatched_references(
        {"bookings": inputs.stays(spark, data_dir), **build_silver_layer(sources)},
        sources,
    )


def high_water_mark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each source's latest timestamp, which is bronze's post-load high-water mark and a freshness metric."""
    sources = Staging(spark, data_dir).sources()
    return union_tables(
        {name: incremental.high_water_mark(df) for name, df in sources.items()},
        "source",
    )
