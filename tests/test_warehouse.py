"""Integration tests for the warehouse refresh job across multiple runs, using real writes."""

import shutil
from datetime import date

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, year

from stayflow.graph.model import DuplicateVertexError, Graph
from stayflow.plans import gold, silver
from stayflow.plans.warehouse import Warehouse
from stayflow.reports.revenue import RevenueSummary
from stayflow.scratch import materialize
from tests.comparison import assert_same_rows, sort_rows, rows_of
from tests.samples import make_boundary_sources, records, utc

RUN_DATE = date(2025, 1, 1)

# Covers an update; timestamps at the high-water mark, before it and null; a duplicate key; an invalid update;
# and a previously invalid host that becomes valid.
LATER_HOSTS = """
    2,Bo Ek,2020-06-15,true,91,2024-01-05
    8,Fa Li,2021-01-01,false,61,2024-01-02
    9,Gu Ra,2021-01-01,false,61,2023-12-01
    11,Io Pe,2022-01-01,false,70,
    10,Ha Yo,2022-01-01,false,60,2024-01-04
    10,Ha Yo,2022-01-01,false,61,2024-01-06
    3,,2020-01-01,false,10,2024-01-09
    6,Jo Su,2019-01-01,false,60,2024-01-04"""


class InjectedFailure(Exception):
    pass


def stop(*arguments, **options):
    raise InjectedFailure


@pytest.fixture(scope="module")
def deliveries(spark):
    first_load = make_boundary_sources(spark)
    return first_load, {
        **first_load,
        "hosts": first_load["hosts"].union(records(spark, "hosts", LATER_HOSTS)),
    }


@pytest.fixture(scope="module")
def wide_tables(deliveries):
    return [
        materialize(gold.wide_table(silver.build_silver_layer(sources, RUN_DATE)))
        for sources in deliveries
    ]


@pytest.fixture(scope="module")
def warehouse(spark, deliveries, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("warehouse"))
    for sources in deliveries:
        Warehouse(spark, root).refresh(sources, RUN_DATE)
    return Warehouse(spark, root)


def contents(warehouse: Warehouse) -> dict[str, list]:
    return {
        name: sort_rows(rows_of(warehouse.scan_model(name)))
        for name in warehouse.tables()
    }


def test_late_and_invalid_rows_after_two_runs(warehouse):
    status = {name: tuple(metrics) for name, *metrics in rows_of(warehouse.status())}
    assert len(status) == 16
    assert status["bronze_hosts"] == (12, utc("2024-01-09"))
    assert status["silver_hosts"] == (8, utc("2024-01-06"))
    assert status["fact"] == status["obt"] == status["booked_edges"] == (10, None)
    response_rates = dict(
        rows_of(warehouse.scan_model("silver_hosts").select("host_id", "response_rate"))
    )
    assert response_rates == {1: 96, 2: 91, 3: 95, 4: 81, 5: None, 6: 60, 7: 80, 10: 61}


def test_scd2_closes_superseded_versions_and_fact_uses_latest(warehouse):
    history_df = warehouse.scan_model("dim_hosts")
    closed_df = history_df.where(year("valid_to") < 9999).select(
        "host_id", "host_tier", "valid_from", "valid_to"
    )
    assert history_df.count() == 7
    assert_same_rows(
        rows_of(closed_df),
        [
            (2, "SUPERHOST", utc("2024-01-01"), utc("2024-01-05")),
            (6, None, None, utc("2024-01-04")),
        ],
    )
    fact_df = (
        warehouse.scan_model("fact")
        .where("booking_id IN ('B5', 'B9')")
        .select("host_name", "host_tier")
    )
    assert_same_rows(rows_of(fact_df), [("Bo_Ek", "ELITE"), ("Jo_Su", "STANDARD")])


@pytest.mark.parametrize(
    "dimension", gold.DIMENSIONS, ids=lambda dimension: dimension.name
)
def test_dataframe_snapshots_match_stored_history(warehouse, wide_tables, dimension):
    first_df, second_df = wide_tables
    history_df = dimension.snapshot(second_df, dimension.snapshot(first_df))
    assert_same_rows(rows_of(history_df), rows_of(warehouse.scan_model(dimension.name)))


def test_stale_and_deleted_source_rows_leave_history_unchanged(warehouse, wide_tables):
    history_df = warehouse.scan_model("dim_hosts")
    assert_same_rows(
        rows_of(
            gold.DIM_HOSTS.snapshot(wide_tables[0].where("host_id != 1"), history_df)
        ),
        rows_of(history_df),
    )


def test_refresh_is_idempotent(warehouse, deliveries):
    before = contents(warehouse)
    warehouse.refresh(deliveries[-1], date(2030, 1, 1))
    assert contents(warehouse) == before


def test_refresh_after_repeated_failures_matches_uninterrupted_run(
    spark, warehouse, deliveries, tmp_path
):
    first_load, second_load = deliveries
    Warehouse(spark, str(tmp_path)).refresh(first_load, RUN_DATE)
    for table_name, write_method in (("silver_hosts", "merge"), ("fact", "replace")):
        failing_warehouse = Warehouse(spark, str(tmp_path))
        setattr(failing_warehouse.tables()[table_name], write_method, stop)
        with pytest.raises(InjectedFailure):
            failing_warehouse.refresh(second_load, RUN_DATE, with_graph=False)
    restarted_warehouse = Warehouse(spark, str(tmp_path))
    restarted_warehouse.refresh(second_load, RUN_DATE)
    assert contents(restarted_warehouse) == contents(warehouse)
    assert ("dim_hosts", 7, 5, 5) in rows_of(restarted_warehouse.key_audit())


def test_backfill_matches_full_rebuild_and_is_idempotent(spark, deliveries, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))
    hosts_df = deliveries[-1]["hosts"]
    for sources in deliveries:
        warehouse.ingest({"hosts": sources["hosts"]}, RUN_DATE)
    assert sorted(
        rows_of(
            warehouse.backfill_silver("hosts", hosts_df, RUN_DATE).select("host_id")
        )
    ) == [(8,), (9,), (11,)]
    assert_same_rows(
        rows_of(warehouse.scan_model("silver_hosts")),
        rows_of(silver.silver_hosts(hosts_df, RUN_DATE)),
    )
    assert warehouse.backfill_silver("hosts", hosts_df, RUN_DATE).isEmpty()


def test_booking_history_catches_up_on_missed_runs_and_backfills(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))
    csv_lines = [
        f"{booking_id},10,G,,,,,,confirmed,2024-01-0{day}"
        for booking_id, day in ("A2", "A3", "B4", "A5", "C1")
    ]
    for n_rows in (1, 2, 2, 3, 5):
        source_df = records(spark, "bookings", "\n".join(csv_lines[:n_rows]))
        warehouse.ingest({"bookings": source_df})
        if n_rows in (1, 5):
            warehouse.snapshot_bookings()
    warehouse.backfill_silver("bookings", source_df)
    for _ in range(2):
        warehouse.snapshot_bookings()
        history_df = warehouse.scan_model("dim_bookings").select(
            "booking_id", F.day("valid_from"), F.day("valid_to")
        )
        assert sorted(rows_of(history_df)) == [
            ("A", 2, 5),
            ("A", 5, 31),
            ("B", 4, 31),
            ("C", 1, 31),
        ]
    assert warehouse.scan_model("bronze_bookings").count() == 4


def test_large_histories_compare_only_changed_keys(
    spark, warehouse, tmp_path, nothing_fits_broadcast, monkeypatch
):
    clone = Warehouse(spark, shutil.copytree(warehouse.root, f"{tmp_path}/warehouse"))
    dimensions = gold.DIM_LISTINGS, gold.DIM_HOSTS
    initial_histories = {
        dimension: clone.history[dimension].read() for dimension in dimensions
    }
    # A booking for an unknown listing, a listing reassigned to another host, and a host-only update.
    csv_by_source = {
        "bookings": "B99,77,G1,2024-06-01,1,100.00,10.00,5.00,confirmed,2024-06-01",
        "listings": "12,10,House,Entire home,Austin,USA,4,5,4,210.00,2024-06-01",
        "hosts": "3,Cy Oh,2020-01-01,true,99,2024-06-01",
    }
    clone.ingest(
        {name: records(spark, name, text) for name, text in csv_by_source.items()},
        RUN_DATE,
    )

    compared_keys = {}
    original_changes = gold.Dimension.changes

    def spy_on_changes(dimension, source_df, history_df):
        compared_keys[dimension.name] = {
            key
            for df in (source_df, history_df)
            for (key,) in df.select(dimension.key).collect()
        }
        return original_changes(dimension, source_df, history_df)

    monkeypatch.setattr(gold.Dimension, "changes", spy_on_changes)
    for listing_ids, host_ids in (({12, 77}, {3, 10}), (set(), set())):
        clone.snapshot_inventory()
        assert (compared_keys["dim_listings"], compared_keys["dim_hosts"] - {None}) == (
            listing_ids,
            host_ids,
        )
    wide_df = materialize(gold.wide_table(clone.read_silver()))
    for dimension, history_df in initial_histories.items():
        assert_same_rows(
            rows_of(clone.scan_model(dimension.name)),
            rows_of(dimension.snapshot(wide_df, history_df)),
        )


def test_superseded_paths_exclude_active_files(warehouse):
    active_files = [
        file
        for name in warehouse.tables()
        for file in warehouse.scan_model(name).inputFiles()
    ]
    superseded_paths = warehouse.superseded_paths()
    assert superseded_paths
    assert not any(path in file for path in superseded_paths for file in active_files)


def test_append_to_empty_bronze_table_skips_null_timestamps(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))
    hosts_df = records(spark, "hosts", "1,A,,,,\n2,B,,,,1900-01-01\n3,C,,,,1900-01-02")
    for source_df in (hosts_df.limit(0), hosts_df):
        warehouse.append_bronze("hosts", source_df)
    assert rows_of(warehouse.scan_model("bronze_hosts").select("host_id")) == [(3,)]


def test_graph_replace_is_atomic_on_validation_or_write_failure(
    spark, wide_tables, tmp_path
):
    wide_df, store = wide_tables[0], Warehouse(spark, str(tmp_path)).graph
    store.replace(Graph.from_wide_table(wide_df))
    with pytest.raises(DuplicateVertexError, match="Listing"):
        store.replace(
            Graph.from_wide_table(wide_df.withColumn("city", col("booking_id")))
        )

    subgraph = Graph.from_wide_table(wide_df.where("booking_id = 'B1'"))
    store.tables["booked_edges"].replace = stop
    with pytest.raises(InjectedFailure):
        store.replace(subgraph)
    store = Warehouse(spark, str(tmp_path)).graph
    assert [df.count() for df in store.read()] == [3, 7, 5, 10, 6]
    reader = Warehouse(spark, str(tmp_path))
    assert [reader.scan_model(name).count() for name in store.tables] == [
        3,
        7,
        5,
        10,
        6,
    ]
    assert dict(rows_of(reader.status().drop("high_water_mark"))) == dict(
        zip(store.tables, [3, 7, 5, 10, 6])
    )
    store.replace(subgraph)
    assert [df.count() for df in store.read()] == [1] * 5


def test_revenue_restatement_is_idempotent(spark, wide_tables, tmp_path):
    summary = RevenueSummary(spark, str(tmp_path))
    wide_df = wide_tables[0]
    for run_no, df in (
        (1, wide_df),
        (2, wide_df.where("country = 'USA'")),
        (2, wide_df.where("country = 'USA'")),
    ):
        summary.restate(df, run_no)
    changes_df = (
        summary.restatements.read()
        .where("run_no = 2")
        .select("country", "total_bookings", "bookings_change")
    )
    assert_same_rows(
        rows_of(changes_df), [(None, 0, -1), ("France", 0, -4), ("USA", 3, 0)]
    )
