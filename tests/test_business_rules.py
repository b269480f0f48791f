"""Test the warehouse layers, reports and lookups on a small dataset against hand-calculated values."""

from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql.functions import length, lit

from stayflow.functions.bookings import guest_id
from stayflow.functions.common import contains_ci, multiply, tag, normalize_label
from stayflow.graph import lookups
from stayflow.graph.model import Graph
from stayflow.plans import gold, silver
from stayflow.recommend.co_booking import recommend_all
from stayflow.reports import olap
from stayflow.scratch import materialize
from tests.comparison import rows_of
from tests.samples import make_boundary_sources, make_df, records

RUN_DATE = date(2025, 1, 1)


@pytest.fixture(scope="module")
def sources(spark):
    return make_boundary_sources(spark)


@pytest.fixture(scope="module")
def wide(sources):
    return materialize(gold.wide_table(silver.build_silver_layer(sources, RUN_DATE)))


@pytest.fixture(scope="module")
def graph(wide):
    return Graph.from_wide_table(wide)


def lines(df, *columns) -> list[str]:
    """Format rows as space-separated strings, preserving row order and rendering nulls as ``-``."""
    return [
        " ".join("-" if value is None else str(value) for value in row)
        for row in rows_of(df.select(*columns or "*"))
    ]


def test_silver_hosts(sources):
    hosts = silver.silver_hosts(sources["hosts"], RUN_DATE).orderBy("host_id")
    assert lines(
        hosts,
        "host_id",
        "host_name",
        "years_as_host",
        "response_rate_quality",
        "host_tier",
    ) == [
        "1 Ana_de_Lis 2 VERY_GOOD ELITE",
        "2 Bo_Ek 5 GOOD SUPERHOST",
        "3 Cy_Oh 5 GOOD PROFESSIONAL",
        "4 Cy_Oh 5 GOOD PROFESSIONAL",
        "5 Di_Wu 7 POOR STANDARD",
        "7 Ed_Ng 10 FAIR STANDARD",
    ]


def test_silver_listings(sources):
    listings = silver.silver_listings(sources["listings"]).orderBy("listing_id")
    assert lines(listings, "listing_id", *listings.columns[-5:-1]) == [
        "10 low 99.49 SOLO 1.0",
        "11 medium 49.75 COUPLE -",
        "12 high 49.88 SMALL_GROUP 1.3",
        "13 medium - SMALL_GROUP 0.7",
        "14 high - LARGE_GROUP -",
        "15 low 1.01 COUPLE 1.0",
        "17 high 60.00 LARGE_GROUP 1.5",
    ]


def test_bookings_without_guests_get_synthetic_guest_ids(sources):
    anonymous_df = sources["bookings"].withColumn("guest_id", lit(None).cast("string"))
    bookings = silver.silver_bookings(anonymous_df, n_guests=3).orderBy("booking_date")
    assert lines(
        bookings,
        "booking_id",
        "guest_id",
        "total_amount",
        "total_fees",
        "booking_duration_category",
    ) == [
        "B1 GUEST_0001 100.00 15.00 SHORT_STAY",
        "B2 GUEST_0001 200.00 - SHORT_STAY",
        "B3 GUEST_0002 150.75 15.00 MEDIUM_STAY",
        "B4 GUEST_0001 400.00 15.00 LONG_STAY",
        "B5 GUEST_0002 1400.00 15.00 MEDIUM_STAY",
        "B6 GUEST_0000 - 15.00 LONG_STAY",
        "B7 GUEST_0000 1500.00 15.00 LONG_STAY",
        "B8 GUEST_0002 400.00 15.00 SHORT_STAY",
        "B9 GUEST_0000 2.01 15.00 SHORT_STAY",
        "B10 GUEST_0001 40.00 15.00 MEDIUM_STAY",
    ]


def test_synthetic_guest_ids_are_not_truncated(spark):
    id_lengths = spark.range(50).select(length(guest_id("id", 1_000_000))).distinct()
    assert rows_of(id_lengths) == [(len("GUEST_999999"),)]
    with pytest.raises(ValueError):
        guest_id("id", 0)


def test_deduplication_keeps_latest_valid_version_and_breaks_ties_by_value(spark):
    versions = """
        1,Undated,,true,99,
        1,A b,,false,10,2024-01-01
        1,A b,,true,5,2024-01-01
        1,A b,,,50,2024-01-01
        1,,,true,99,2024-06-01"""
    hosts = silver.silver_hosts(records(spark, "hosts", versions))
    assert lines(hosts, "host_name", "is_superhost", "response_rate") == ["A_b True 5"]


def test_shared_expressions(spark):
    expressions = {
        Decimal("0.13"): multiply(lit(Decimal("0.25")), lit(Decimal("0.5")), 2),
        Decimal("-0.13"): multiply(lit(Decimal("-0.25")), lit(Decimal("0.5")), 2),
        "high": tag(lit(None).cast("int")),
        "\tSTRASSE  É": normalize_label(lit("  \tstraße  é ")),
        True: contains_ci(lit("São Vel"), lit("SÃO")),
        False: contains_ci(lit("Port"), lit("P_r%")),
    }
    assert tuple(spark.range(1).select(*expressions.values()).first()) == tuple(
        expressions
    )


def test_wide_table_retains_unmatched_bookings(wide):
    assert (wide.count(), len(wide.columns)) == (10, 35)
    unmatched_df = wide.where("host_name IS NULL").orderBy("booking_date")
    assert lines(
        unmatched_df, "booking_id", "host_id", "capacity_category", "host_tier"
    ) == ["B9 6 COUPLE -", "B10 - - -"]


def test_rollup_sorts_subtotals_after_detail_rows(wide):
    assert lines(
        olap.olap_rollup(wide),
        "country",
        "city",
        "grouping_level",
        "total_revenue",
        "total_bookings",
    ) == [
        "France Lyon 0 2.01 1",
        "France Paris 0 850.75 4",
        "France - 1 852.76 5",
        "USA Austin 0 1500.00 1",
        "USA New Parisville 0 1400.00 2",
        "USA - 0 400.00 1",
        "USA - 1 3300.00 4",
        "- - 0 40.00 1",
        "- - 1 40.00 1",
        "- - 3 4192.76 10",
    ]


def test_drill_down_average_ignores_null_amounts(wide):
    assert lines(olap.olap_drill_down(wide))[2:4] == [
        "House Private room 1 1500.00 1500.0",
        "House Entire home 2 1400.00 1400.0",
    ]


def test_slice_matches_status_exactly(wide):
    assert lines(olap.olap_slice(wide), "total_revenue") == [
        "1500.00",
        "1400.00",
        "650.75",
        "40.00",
        "2.01",
    ]
    assert lines(olap.olap_slice(wide, "Confirmed")) == ["- Loft 1 400.00"]


def test_dice_sorts_null_revenue_first(wide):
    assert lines(olap.olap_dice(wide)) == [
        "New Parisville SUPERHOST SMALL_GROUP 1 -",
        "Paris ELITE COUPLE 1 400.00",
    ]
    assert lines(olap.olap_dice(wide, superhost=False)) == [
        "Austin PROFESSIONAL SMALL_GROUP 1 1500.00"
    ]


def test_each_cube_grouping_level_sums_to_grand_total(wide):
    cube = olap.olap_cube(wide)
    assert cube.count() == 38
    level_totals = cube.groupBy("grouping_level").sum("total_bookings", "total_revenue")
    assert lines(level_totals.drop("grouping_level")) == ["10 4192.76"] * 8


def test_pivot_leaves_empty_cells_null(wide):
    assert lines(olap.olap_pivot(wide)) == [
        "Condo 300.00 150.75 400.00",
        "House - 1400.00 1500.00",
        "Loft 402.01 - -",
        "- - 40.00 -",
    ]


def test_graph_size(graph):
    assert lines(lookups.graph_stats(graph)) == ["3 7 5 10"]
    assert graph.hosted_by.count() == 6


def test_recommendations_count_distinct_guests(spark, graph):
    expected = ["1 11 Paris Condo Entire home medium COUPLE 1", "2 16 - - - - - 1"]
    assert lines(lookups.recommend(graph, "10")) == expected
    recommendations = recommend_all(
        graph, targets=make_df(spark, [(10,), (10,), (None,)], "listing_id long")
    )
    assert lines(recommendations.orderBy("rank")) == [f"10 {line}" for line in expected]


@pytest.mark.parametrize("listing_id", [404, "ten", None, 17])
def test_lookups_return_no_rows_for_unknown_or_unbooked_listing(graph, listing_id):
    assert lookups.recommend(graph, listing_id).isEmpty()
    assert lookups.listing_details(graph, listing_id).isEmpty()


def test_listing_details(spark, graph):
    expected = ["15 Lyon France Loft Entire home 2.01 low COUPLE - - - -"]
    assert lines(lookups.listing_details(graph, 15)) == expected
    assert (
        lines(
            lookups.listing_details_all(
                graph, make_df(spark, [(15,), (15,), (16,)], "listing_id long")
            )
        )
        == expected
    )


def test_city_search_matches_substrings(graph):
    matches = lookups.top_listings_in_city(graph, "PARIS")
    assert lines(matches, "rank", "listing_id", "total_bookings") == [
        "1 10 2",
        "2 11 2",
        "3 12 2",
    ]


def test_top_hosts_groups_by_profile_unless_by_host_id_is_set(graph):
    columns = "host_name", "total_bookings", "total_listings"
    assert lines(lookups.top_hosts(graph), *columns) == [
        "Ana_de_Lis 4 2",
        "Bo_Ek 2 1",
        "Cy_Oh 2 2",
        "- 1 1",
    ]
    assert lines(lookups.top_hosts(graph, by_host_id=True), "host_id") == [
        "1",
        "2",
        "3",
        "4",
        "6",
    ]


def test_top_hosts_accepts_zero_limit_and_rejects_negative_limit(graph):
    assert lookups.top_hosts(graph, 0).isEmpty()
    with pytest.raises(ValueError):
        lookups.top_hosts(graph, -1)
