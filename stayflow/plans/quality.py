"""Data quality checks for records that the layers silently drop, deduplicate or fail to join."""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    expr,
    isnotnull,
    lit,
    when,
)

from stayflow.operators.incremental import high_watermark
from stayflow.plans.silver import Entity
from stayflow.scratch import materialize


def _sum_or_zero(value: Column | str) -> Column:
    return coalesce(F.sum(value), lit(0))


def get_rejected_rows(entity: Entity, df: DataFrame) -> DataFrame:
    """Return the full rows that fail silver validation, with every failing column listed in ``failed_columns``."""
    failures = [
        when(expr(f"({rule}) IS NOT TRUE"), name) for name, rule in entity.rules.items()
    ]
    return df.withColumn("failed_columns", concat_ws(",", *failures)).where(
        "failed_columns != ''"
    )


def check_keys(entity: Entity, df: DataFrame) -> DataFrame:
    """Return one row counting a source's null keys, duplicate rows, multi-version keys and conflicting versions."""
    row_counts = df.groupBy(*entity.fields).agg(count("*").alias("rows"))
    versions = row_counts.groupBy(entity.key, "created_at").agg(
        F.sum("rows").alias("rows"), count("*").alias("variants")
    )
    key_stats = versions.groupBy(entity.key).agg(
        F.sum("rows").alias("rows"),
        F.sum("variants").alias("variants"),
        count("*").alias("versions"),
        count_if(col("variants") > 1).alias("conflicts"),
    )
    has_key = isnotnull(entity.key)
    return key_stats.agg(
        _sum_or_zero("rows").alias("n_rows"),
        _sum_or_zero(when(~has_key, col("rows"))).alias("n_null_keys"),
        count(entity.key).alias("n_keys"),
        _sum_or_zero(when(has_key, col("rows") - col("variants"))).alias(
            "n_repeated_rows"
        ),
        count_if(has_key & (col("versions") > 1)).alias("n_versioned_keys"),
        _sum_or_zero(when(has_key, col("conflicts"))).alias("n_conflicts"),
        coalesce(F.max(when(has_key, col("rows"))), lit(0)).alias("max_rows_per_key"),
    )


def summarize_late_arrivals(source: DataFrame, run_dates: Sequence[date]) -> DataFrame:
    """For each run after the first, return its starting bronze watermark and count arrivals before, at and after it.

    A run's arrivals are the rows loaded since the previous run; the last run includes all remaining rows. Dropped rows
    would never have advanced the watermark, so watermarks can be derived from the source alone.
    """
    run_no = sum(
        ((col("load_date") > run_date).cast("int") for run_date in run_dates[:-1]),
        lit(1),
    )
    arrivals = source.select(
        run_no.alias("run_no"), "created_at", lit(True).alias("arrived")
    )
    runs = source.sparkSession.range(1, len(run_dates) + 1, 1, 1).selectExpr(
        "int(id) AS run_no", "false AS arrived"
    )
    arrivals = arrivals.unionByName(runs, allowMissingColumns=True)

    event_time = col("created_at")
    watermark = col("high_water_mark")
    # The first run loads all rows. If none has a timestamp, later runs skip rows at or before the default watermark.
    run_watermark = when(
        col("run_no") == 1, high_watermark(F.max(event_time))
    ).otherwise(F.max(event_time))
    earlier_runs = Window.orderBy("run_no").rowsBetween(Window.unboundedPreceding, -1)
    watermarks = arrivals.groupBy("run_no").agg(run_watermark.alias("reached"))
    starting_watermarks = watermarks.select(
        "run_no", F.max("reached").over(earlier_runs).alias("high_water_mark")
    )
    return (
        arrivals.where("run_no > 1")
        .join(broadcast(starting_watermarks), "run_no")
        .groupBy("run_no", "high_water_mark")
        .agg(
            count_if("arrived").alias("n_arrived"),
            count_if(event_time > watermark).alias("n_loaded"),
            count_if(event_time == watermark).alias("n_at_mark"),
            count_if(event_time < watermark).alias("n_before_mark"),
            count_if(col("arrived") & event_time.isNull()).alias("n_no_time"),
            F.min(when(event_time <= watermark, event_time)).alias("oldest_dropped"),
        )
    )


def unmatched_references(
    silver: Mapping[str, DataFrame], sources: Mapping[str, DataFrame]
) -> DataFrame:
    """Return the listings and hosts that are referenced but missing from silver, or are in silver but never booked.

    ``n_references`` counts the bookings that reference a listing, or the listings that reference a host.
    ``in_staging`` distinguishes records that were ingested and rejected from those that never arrived.
    """
    booking_counts = (
        silver["bookings"].groupBy("listing_id").agg(count("*").alias("n_references"))
    )
    listings = materialize(
        silver["listings"]
        .select("listing_id", "host_id", lit(True).alias("known"))
        .join(booking_counts.withColumn("booked", lit(True)), "listing_id", "full")
    )
    by_host = listings.where("known").groupBy("host_id")
    hosts = (
        silver["hosts"]
        .select("host_id", lit(True).alias("known"))
        .join(
            by_host.agg(
                count("*").alias("n_references"), F.max("booked").alias("booked")
            ),
            "host_id",
            "full",
        )
    )

    def find_unmatched(entities: DataFrame, entity_name: str) -> DataFrame:
        key = f"{entity_name}_id"
        staged_keys = (
            sources[f"{entity_name}s"]
            .select(key, lit(True).alias("delivered"))
            .distinct()
        )
        return (
            entities.where("known IS NULL OR booked IS NULL")
            .join(staged_keys, key, "left")
            .select(
                when(col("known"), f"unbooked_{entity_name}")
                .otherwise(f"missing_{entity_name}")
                .alias("kind"),
                col(key).alias("entity_id"),
                coalesce("n_references", lit(0)).alias("n_references"),
                isnotnull("delivered").alias("in_staging"),
            )
        )

    return find_unmatched(listings, "listing").unionByName(
        find_unmatched(hosts, "host")
    )
