"""Check that each catalog job runs with only its required tables and matches its reference SQL, if it has any."""

import importlib.util
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import pytest

from stayflow.queries.catalog import discover_jobs
from tests.comparison import assert_matches_sql

JOBS_BY_INPUTS = {
    "bookings_csv": "load_bookings_csv",
    "hosts_csv": "load_hosts_csv",
    "listings_csv": "load_listings_csv",
    "raw_bookings": """
        silver_bookings valid_bookings project_bookings bookings_by_nights bronze_bookings_append
        silver_bookings_upsert silver_late_backfill dim_bookings_history graph_components graph_dense_core
        listing_pagerank recommend_by_random_walk listing_communities recommend_for_guests recommend_refresh_changes
        recommend_holdout_eval similar_listings frequent_listing_sets approx_similar_guests guest_taste_model
        stream_silver_bookings stream_daily_activity stream_trending_listings stream_co_booking_counts""",
    "raw_hosts": "silver_hosts valid_hosts host_tier_moves bronze_hosts_append silver_hosts_upsert stream_host_history",
    "raw_listings": """
        silver_listings valid_listings normalized_listing_labels listing_full_history listing_price_changes
        bronze_listings_append silver_listings_upsert nightly_price_model listing_segments""",
    "raw_bookings raw_listings": """
        project_listings dim_listings_history revenue_restatement olap_rollup olap_drill_down olap_slice olap_pivot
        monthly_city_revenue guest_profiles approx_rolling_guests approx_booking_value_quantiles approx_heavy_keys
        graph_edges graph_stats recommend_listing recommend_brief top_listings_in_city graph_hop_distances
        recommend_all recommend_documents recommend_with_fallback city_affinity listing_embeddings
        recommend_by_embedding embedding_neighbours stream_confirmed_revenue""",
    "api_requests raw_bookings raw_listings": "recommend_for_requests city_search_for_requests top_listings_for_cities",
    "bookings_csv hosts_csv listings_csv": "csv_rejected_lines files_to_fact files_to_recommendations",
    "raw_bookings raw_hosts raw_listings": """
        gold_wide_table project_hosts listing_handovers bookings_as_of_versions dim_hosts_history gold_fact
        warehouse_refresh warehouse_rebuild silver_rejects staging_key_check late_rows_report unmatched_references
        high_water_mark olap_dice olap_cube cancellations_by_segment host_scorecard approx_guest_cube graph_extract
        check_unique_keys graph_vertices graph_lookup_by_id graph_reload listing_details top_hosts top_hosts_by_id
        listing_details_all cancellation_risk_model stream_wide_table""",
    "api_requests raw_bookings raw_hosts raw_listings": "listing_details_for_requests stream_request_answers",
}
INPUTS = {
    name: tables.split()
    for tables, names in JOBS_BY_INPUTS.items()
    for name in names.split()
}


def _get_job_sql(job) -> str | None:
    if importlib.util.find_spec(f"{job.__module__}_sql") is None:
        return None
    return getattr(
        importlib.import_module(f"{job.__module__}_sql"), job.__name__.upper(), None
    )


JOBS_WITH_SQL = {
    name: (job, _get_job_sql(job))
    for name, job in discover_jobs().items()
    if _get_job_sql(job)
}


@pytest.fixture(scope="module")
def outcomes(request, spark, messy_dir, tmp_path_factory) -> dict[str, Future]:
    """Return a completed future for each selected job's check. Jobs mostly wait on small inputs, so run concurrently."""
    selected_jobs = [
        item.callspec.params["name"]
        for item in request.session.items
        if item.function is test_on_messy_tables
    ]

    def run_and_check_job(name: str) -> None:
        for table in INPUTS[name]:
            (input_dirs[name] / f"{table}.parquet").symlink_to(
                Path(messy_dir, f"{table}.parquet")
            )
        result_df = discover_jobs()[name](spark, str(input_dirs[name]))
        if name in JOBS_WITH_SQL:
            assert_matches_sql(result_df, JOBS_WITH_SQL[name][1], messy_dir)
        else:
            result_df.collect()

    input_dirs = {name: tmp_path_factory.mktemp(name) for name in selected_jobs}
    with ThreadPoolExecutor(4) as pool:
        return {name: pool.submit(run_and_check_job, name) for name in selected_jobs}


@pytest.mark.parametrize("name", discover_jobs())
def test_on_messy_tables(outcomes, name):
    outcomes[name].result()


@pytest.mark.parametrize(
    "name",
    [
        "csv_rejected_lines",
        "gold_wide_table",
        "olap_rollup",
        "recommend_all",
        "frequent_listing_sets",
    ],
)
def test_on_marketplace_tables(spark, small_dir, name):
    job, sql = JOBS_WITH_SQL[name]
    assert_matches_sql(job(spark, small_dir), sql, small_dir)


@pytest.mark.parametrize(
    "name",
    [
        "gold_wide_table",
        "bookings_as_of_versions",
        "recommend_for_requests",
        "host_scorecard",
    ],
)
def test_without_broadcast_joins(spark, messy_dir, nothing_fits_broadcast, name):
    job, sql = JOBS_WITH_SQL[name]
    assert_matches_sql(job(spark, messy_dir), sql, messy_dir)
