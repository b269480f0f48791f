"""Test physical plan properties that only affect performance at scale."""

import re

import pytest

from stayflow.graph import lookups
from stayflow.graph.model import ELEMENTS, Graph, GraphStore
from stayflow.operators.incremental import filter_after_watermark
from stayflow.operators.joins import JoinStep, left_join_chain
from stayflow.queries import inputs, recommendations
from stayflow.reports.olap import olap_rollup
from stayflow.sources.tables import KeyedTable, Table


def get_physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def collect_executed_nodes(df) -> list:
    """Execute the query and return its physical plan nodes. Requires adaptive query execution to be disabled."""
    df.collect()
    nodes = [df._jdf.queryExecution().executedPlan()]
    for node in nodes:
        nodes += [
            node.children().apply(index) for index in range(node.children().size())
        ]
    return nodes


def sum_plan_metric(df, node_name: str, metric: str) -> int:
    nodes = [
        node
        for node in collect_executed_nodes(df)
        if node.nodeName().startswith(node_name)
    ]
    return sum(node.metrics().apply(metric).value() for node in nodes)


@pytest.fixture
def sorted_store(spark, setting, nothing_fits_broadcast, tmp_path) -> GraphStore:
    """Build a graph store with 40,000 bookings, 10,000 guests, 4,001 listings and 2,000 hosts."""
    setting("spark.sql.adaptive.enabled", "false")
    id_exprs = ["string(id) AS booking_id", "'g' || id % 10000 AS guest_id"]
    id_exprs += ["id % 4001 AS listing_id", "listing_id % 2000 AS host_id"]
    property_exprs = (
        f"'x' AS {column}"
        for element in ELEMENTS
        for column in element.properties.values()
    )
    store = GraphStore(spark, str(tmp_path))
    store.replace(
        Graph.from_wide_table(
            spark.range(40_000).selectExpr(*id_exprs, *property_exprs)
        )
    )
    store.index_other_ends()
    return store


@pytest.fixture(autouse=True)
def whole_plan_text(setting):
    setting("spark.sql.maxMetadataStringLength", "2000")


def test_rollup_does_not_scan_unused_hosts_table(spark, messy_dir):
    plan = get_physical_plan(olap_rollup(inputs.wide_table(spark, messy_dir)))
    assert "raw_listings" in plan and "raw_hosts" not in plan


def test_stays_use_column_pruning_and_predicate_pushdown(spark, messy_dir):
    plan = get_physical_plan(inputs.stays(spark, messy_dir))
    assert "booking_amount" not in plan
    assert re.search(r"PushedFilters: \[[^\]]*IsNotNull\(booking_status\)", plan)


def test_join_chain_shuffles_bookings_once_without_broadcast(
    spark, setting, nothing_fits_broadcast
):
    setting("spark.sql.adaptive.enabled", "false")
    tables = {
        "bookings": spark.range(100_000).selectExpr("id", "id % 100 AS listing_id"),
        "listings": spark.range(100).selectExpr(
            "id AS listing_id", "id % 10 AS host_id"
        ),
        "hosts": spark.range(10).selectExpr("id AS host_id", "'x' AS name"),
    }
    steps = [
        JoinStep("listings", ["host_id"], to="bookings", on=["listing_id"]),
        JoinStep("hosts", ["name"], to="listings", on=["host_id"]),
    ]
    wide_df = left_join_chain(tables, [JoinStep("bookings"), *steps])
    assert (
        100_000
        < sum_plan_metric(wide_df, "Exchange", "shuffleRecordsWritten")
        < 110_000
    )


def test_id_lookups_use_data_skipping_and_minimal_shuffle(sorted_store):
    cases = (
        ("Guest", "g77", 4, 50_000),
        ("Listing", 77, 11, 48_000),
        ("Host", "77", 2, 6000),
    )
    for label, vertex_id, n_edges, n_stored in cases:
        result_df = lookups.vertex_with_edges(sorted_store, label, vertex_id)
        assert result_df.count() == n_edges
        assert sum_plan_metric(result_df, "Scan", "numOutputRows") < n_stored / 4
    for label, vertex_id in (("Host", "g77"), ("Guest", 77), ("Listing", None)):
        assert lookups.vertex_with_edges(sorted_store, label, vertex_id).isEmpty()

    graph = sorted_store.read()
    assert (
        sum_plan_metric(
            lookups.listing_details(graph, 77), "Exchange", "shuffleRecordsWritten"
        )
        < 10
    )
    assert (
        sum_plan_metric(
            lookups.shared_guests(graph.booked, 77), "Exchange", "shuffleRecordsWritten"
        )
        < 41_000
    )


@pytest.mark.parametrize(
    "job", [recommendations.top_listings_for_cities, recommendations.similar_listings]
)
def test_rankings_apply_limit_before_shuffle_and_avoid_nested_loop_joins(
    spark, messy_dir, job
):
    plan = get_physical_plan(job(spark, messy_dir))
    assert re.search(r"WindowGroupLimit .* Partial", plan)
    assert not re.search("Cartesian|NestedLoop|Python", plan)


def test_watermark_filter_skips_old_files(spark, setting, tmp_path):
    setting("spark.sql.adaptive.enabled", "false")
    source_df = Table(spark, str(tmp_path)).replace(
        spark.range(0, 4000, 1, 4).selectExpr("timestamp_seconds(id) AS created_at")
    )
    incremental_df = filter_after_watermark(
        source_df, spark.sql("SELECT timestamp_seconds(3500) AS created_at")
    )
    assert len(incremental_df.collect()) == 499
    scan = incremental_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.metrics().apply("numOutputRows").value() == 1000


def test_read_after_small_merge_avoids_shuffle(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["id"])
    for batch_df in (spark.range(10_000), spark.range(3)):
        table.merge(batch_df)
    assert "hashpartitioning" not in get_physical_plan(table.read())
