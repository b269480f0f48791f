"""Test shuffle, write and per-task data volumes when no table is small enough to broadcast. All rows are synthetic."""

import uuid
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from stayflow.graph import communities
from stayflow.graph.model import Graph, compare_graphs
from stayflow.operators import sizing
from stayflow.operators.joins import get_max_input_bytes, left_join_chain
from stayflow.plans import gold
from stayflow.plans.silver import BOOKINGS
from stayflow.plans.warehouse import Warehouse
from stayflow.recommend.co_booking import recommend_with_fallback
from stayflow.reports.people import guest_profiles
from stayflow.scratch import materialize
from stayflow.session import temporary_setting
from stayflow.sources.tables import KeyedTable
from stayflow.streaming.activity import TrendingListings
from stayflow.streaming.base import read_parquet_stream
from stayflow.streaming.entities import WideTableStream, interleave
from stayflow.streaming.totals import CoBookingCounts, ConfirmedRevenue
from tests.comparison import assert_same_rows, rows_of
from tests.samples import make_df

pytestmark = pytest.mark.usefixtures("nothing_fits_broadcast")


@contextmanager
def measured(spark) -> Iterator[Counter]:
    """Collect stage metrics for the Spark jobs run inside the block.

    The yielded counter is populated only after the block exits, with ``rows`` and ``bytes`` (shuffle writes),
    ``written`` (output rows) and ``most_tasks`` (the highest number of completed tasks in any stage).
    """
    sc = spark.sparkContext
    tag = uuid.uuid4().hex
    metrics = Counter()
    sc.addJobTag(tag)
    try:
        yield metrics
    finally:
        sc.removeJobTag(tag)
    jvm_sc = sc._jsc.sc()
    jvm_sc.listenerBus().waitUntilEmpty()
    jobs = map(
        sc.statusTracker().getJobInfo, jvm_sc.statusTracker().getJobIdsForTag(tag)
    )
    stages = [
        jvm_sc.statusStore().lastStageAttempt(stage)
        for stage in {stage for job in jobs for stage in job.stageIds}
    ]
    for stage in stages:
        metrics.update(
            rows=stage.shuffleWriteRecords(),
            bytes=stage.shuffleWriteBytes(),
            written=stage.outputRecords(),
        )
    metrics["most_tasks"] = max(stage.numCompleteTasks() for stage in stages)


def bookings(spark, start: int, end: int, day: int) -> DataFrame:
    """Generate one booking version per ID in ``[start, end)``, created on the given day of January 2024."""
    return spark.range(start, end, 1, 2).selectExpr(
        "md5(string(id)) AS booking_id",
        "id % 97 AS listing_id",
        "'guest ' || id % 1000 AS guest_id",
        "DATE '2024-01-01' AS booking_date",
        f"{day} AS nights_booked",
        *(
            f"CAST(id AS decimal(12, 2)) AS {name}"
            for name in ("booking_amount", "service_fee", "cleaning_fee")
        ),
        "'confirmed' AS booking_status",
        f"TIMESTAMP '2024-01-{day:02d}' AS created_at",
    )


def test_temporary_setting_restores_config_when_contexts_exit_out_of_order(spark):
    conf_key = "spark.sql.shuffle.partitions"
    original = spark.conf.get(conf_key)
    contexts = [temporary_setting(spark, conf_key, value) for value in ("3", "5")]
    for context in contexts:
        context.__enter__()
    for context, expected in zip(contexts, ("5", original)):
        context.__exit__(None, None, None)
        assert spark.conf.get(conf_key) == expected


def test_bucketed_table_read_avoids_shuffle_regardless_of_shuffle_partitions(
    spark, setting, tmp_path
):
    expected = {}
    merges = (
        {"a": 1, None: 2, "z": 0},
        {"b": 3, None: 4},
        {"a": 0},
        {"a": 5, "b": 0},
        {},
        {None: 0, "c": 6},
    )
    for n_partitions, changes in enumerate(merges, start=2):
        setting("spark.sql.shuffle.partitions", str(n_partitions))
        table = KeyedTable(
            spark, f"{tmp_path}/a host's 100%", ["key"], max_parts=3, bucket_by=["key"]
        )
        table.merge(
            make_df(spark, changes.items(), "key string, value int"),
            delete_where=col("value") == 0,
        )
        expected = {key: value for key, value in (expected | changes).items() if value}
        with measured(spark) as metrics:
            assert sorted(rows_of(table.read()), key=str) == sorted(
                expected.items(), key=str
            )
        assert metrics["rows"] == 0
        assert len(
            table.read().union(table.read()).groupBy("key").count().collect()
        ) == len(expected)
    assert not [
        entry
        for entry in spark.catalog.listTables()
        if entry.name.startswith("stayflow_")
    ]


def test_key_audit_does_not_shuffle_bucketed_table_keys(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))
    key_exprs = [
        f"nullif(id DIV 2, 0) AS {key}"
        for key in ("booking_id", "listing_id", "host_id")
    ]
    df = spark.range(0, 2000, 1, 1).selectExpr(
        *key_exprs, "id AS scd_id", "TIMESTAMP '9999-12-31' AS valid_to"
    )
    for table in (*warehouse.silver.values(), *warehouse.history.values()):
        table.replace(df)
    for table in (*warehouse.bronze.values(), warehouse.wide, warehouse.fact):
        table.replace(df.limit(0))
    with measured(spark) as metrics:
        audit = set(rows_of(warehouse.key_audit()))
    assert {
        ("dim_hosts", 2000, 999, 2000),
        ("silver_bookings", 2000, 999, None),
        ("fact", 0, 0, None),
    } <= audit
    assert metrics["rows"] < 200


def test_wide_table_batch_does_not_shuffle_stored_versions(spark, tmp_path):
    job = WideTableStream(spark, str(tmp_path))
    for batch_id in range(3):
        batch = interleave(
            {
                "bookings": bookings(
                    spark, batch_id * 1500, batch_id * 1500 + 2000, batch_id + 1
                )
            }
        )
        with measured(spark) as metrics:
            job._advance(BOOKINGS, batch, batch_id)
        assert metrics["rows"] == 2000
    assert dict(
        job.latest["bookings"].read().groupBy("nights_booked").count().collect()
    ) == {1: 1500, 2: 1500, 3: 2000}


def test_fact_table_shuffles_bookings_once_for_both_dimension_joins(spark):
    def make_table(join_step, n_rows: int, **key_exprs: str) -> DataFrame:
        columns = dict.fromkeys((*join_step.columns, "updated_at"), "id") | key_exprs
        return spark.range(0, n_rows, 1, 2).selectExpr(
            *(f"{expr} AS {name}" for name, expr in columns.items())
        )

    wide_step, listings_step, hosts_step = gold.FACT_JOINS
    tables = {
        "wide": make_table(
            wide_step, 20_000, listing_id="id % 20", host_id="nullif(id % 8, 0)"
        ),
        "listings": make_table(listings_step, 15, listing_id="id"),
        "hosts": make_table(hosts_step, 6, host_id="id"),
    }
    with measured(spark) as metrics:
        fact_rows = rows_of(gold.build_fact_table(*tables.values()))
    assert_same_rows(fact_rows, rows_of(left_join_chain(tables, gold.FACT_JOINS)))
    assert metrics["rows"] < 22_000


def test_booking_snapshots_do_not_shuffle(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))
    for day in (1, 2, 3):
        warehouse.ingest(
            {"bookings": bookings(spark, day * 1500, day * 1500 + 2000, day)}
        )
        with measured(spark) as metrics:
            warehouse.snapshot_bookings()
        assert metrics["rows"] == 0
    valid_to_counts = (
        warehouse.scan_model("dim_bookings").groupBy(F.day("valid_to")).count()
    )
    assert dict(valid_to_counts.collect()) == {2: 500, 3: 500, 31: 5000}
    assert (
        warehouse.silver["bookings"]
        .every_written_row()
        .select("booking_id")
        .distinct()
        .count()
        == 5000
    )


def test_recommend_with_fallback_scales_task_count_with_input_size(spark, monkeypatch):
    bookings_df = materialize(bookings(spark, 0, 3000, 1))
    listings = spark.range(100).selectExpr(
        "id AS listing_id", "'Norway' AS country", "'Oslo' AS city"
    )
    monkeypatch.setattr(
        sizing, "PARTITION_BYTES", get_max_input_bytes(bookings_df) // 30
    )
    with measured(spark) as metrics:
        assert recommend_with_fallback(bookings_df, listings).count() == 500
    assert metrics["most_tasks"] >= 30
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"


def test_modularity_shuffles_each_edge_once_per_endpoint(spark):
    all_pairs = spark.range(6400).selectExpr(
        "id DIV 80 AS item", "id % 80 AS partner", "1L AS weight"
    )
    edges = materialize(all_pairs.where("item % 2 = partner % 2"))
    members = materialize(
        communities._init_singleton_communities(edges).withColumn(
            "community", col("item") % 2
        )
    )
    with measured(spark) as metrics:
        assert communities._compute_modularity(edges, members, 3200) == 0.5
    assert metrics["rows"] < 4500


def test_backfill_shuffles_only_source_and_changed_rows(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))
    on_time_df = bookings(spark, 0, 3000, 2)
    warehouse.ingest({"bookings": on_time_df})
    with measured(spark) as metrics:
        changes = warehouse.backfill_silver(
            "bookings", on_time_df.union(bookings(spark, 2950, 3050, 1))
        )
    assert rows_of(changes.groupBy("change_type").count()) == [("insert", 50)]
    assert metrics["rows"] <= 3100 + 50


def test_revenue_batch_does_not_shuffle_stored_bookings(spark, tmp_path):
    listings = spark.range(100).selectExpr(
        "id AS listing_id", "'Oslo' AS city", "'House' AS property_type"
    )
    job = ConfirmedRevenue(spark, str(tmp_path), listings)
    job.store(bookings(spark, 0, 10_000, 1), 0)
    with measured(spark) as metrics:
        job.store(bookings(spark, 9900, 10_100, 2), 1)
    assert rows_of(job.result()) == [
        ("Oslo", "House", 10_100, sum(range(9900)) + 2 * sum(range(9900, 10_100)))
    ]
    assert metrics["rows"] < 2000


def test_co_booking_batch_does_not_shuffle_stored_pairs(spark, tmp_path):
    def make_guest_bookings(guest_id: str, n_listings: int) -> DataFrame:
        key_exprs = (
            f"'{guest_id}' || id AS booking_id",
            "id AS listing_id",
            f"'{guest_id}' AS guest_id",
        )
        return spark.range(0, n_listings, 1, 1).selectExpr(
            *key_exprs, "TIMESTAMP '2024-01-01' AS created_at"
        )

    job = CoBookingCounts(spark, str(tmp_path))
    job.store(make_guest_bookings("agency", 200), 0)
    with measured(spark) as metrics:
        job.store(make_guest_bookings("family", 3), 1)
    assert dict(job.result().groupBy("shared_guests").count().collect()) == {
        1: 19_897,
        2: 3,
    }
    assert metrics["rows"] < 1000


def test_compare_graphs_does_not_shuffle_booking_ids(spark):
    inventory = spark.range(97).selectExpr(
        "id AS listing_id", "0 AS host_id", "1 AS total_bookings"
    )
    old, new = (
        Graph.from_edges(bookings(spark, start, start + 20_000, 1), inventory)
        for start in (0, 100)
    )
    with measured(spark) as metrics:
        assert ("BOOKED", 20_000, 20_000, 0, 100, 100) in rows_of(
            compare_graphs(old, new)
        )
    assert metrics["bytes"] < 40 * 40_000


def test_guest_profiles_scales_task_count_with_input_size(spark, setting, monkeypatch):
    listing_exprs = "0 AS host_id", "'Oslo' AS city", "'House' AS property_type"
    wide = materialize(
        bookings(spark, 0, 3000, 1).selectExpr(
            "*", "booking_amount AS total_amount", *listing_exprs
        )
    )
    setting("spark.sql.adaptive.coalescePartitions.minPartitionSize", "1")
    for name in ("PARTITION_BYTES", "TASK_BYTES"):
        monkeypatch.setattr(sizing, name, get_max_input_bytes(wide) // 30)
    with measured(spark) as metrics:
        assert rows_of(
            guest_profiles(wide).groupBy("total_bookings", "top_city").count()
        ) == [(3, "Oslo", 1000)]
    assert metrics["most_tasks"] >= 30


def test_trending_listings_deduplicates_bookings_without_per_window_state(
    spark, tmp_path
):
    job = TrendingListings(spark, f"{tmp_path}/job", top_n=1)
    for day in (1, 8):
        batch = bookings(spark, 0, 970, day)
        batch.write.parquet(f"{tmp_path}/landing/{day}")
        query = job.start(
            read_parquet_stream(spark, f"{tmp_path}/landing", batch.schema)
        )
        query.awaitTermination()
        assert not query.lastProgress.stateOperators
    assert rows_of(job.result().drop("period_start")) == [(1, 0, 10)] * 5
    assert job.counted.read().count() == 970


def test_incremental_ingest_does_not_shuffle_or_rewrite_existing_silver_bookings(
    spark, tmp_path
):
    warehouse = Warehouse(spark, str(tmp_path))
    with measured(spark) as metrics:
        for day in (1, 2, 3):
            warehouse.ingest(
                {"bookings": bookings(spark, day * 1500, day * 1500 + 2000, day)}
            )
            assert (
                len(rows_of(warehouse.read_silver("bookings")["bookings"]))
                == 500 + day * 1500
            )
    assert metrics["rows"] < 6100
    assert len(warehouse.silver["bookings"].writes()) == 3
