"""Streaming results match batch results despite out-of-order input and a failed, replayed micro-batch."""

import json
import random
from collections import Counter, defaultdict
from datetime import timedelta
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException

from stayflow.graph.model import Graph
from stayflow.operators.history import cast_valid_to_as_string
from stayflow.plans.gold import wide_table
from stayflow.plans.silver import build_silver_layer
from stayflow.queries import (
    files_sql,
    inputs,
    layers_sql,
    recommendations_sql,
    reports_sql,
    streams_sql,
)
from stayflow.recommend.requests import RequestHandler
from stayflow.scratch import materialize
from stayflow.sources.schemas import REQUEST_SCHEMA, SOURCES, staging_schema
from stayflow.streaming.activity import DailyActivity, TrendingListings
from stayflow.streaming.answers import RequestResponseStream
from stayflow.streaming.base import read_parquet_stream
from stayflow.streaming.entities import (
    HostHistoryStream,
    SilverStream,
    WideTableStream,
    interleave,
)
from stayflow.streaming.ingest import CsvIngest, read_line_stream
from stayflow.streaming.totals import CoBookingCounts, ConfirmedRevenue
from tests.comparison import assert_matches_sql, assert_same_rows, rows_of, sql_rows
from tests.samples import (
    make_boundary_sources,
    make_df,
    build_messy_csv_lines,
    generate_dirty_records,
    build_messy_requests,
    utc,
)


def _raise_injected_failure(*arguments, **options):
    raise RuntimeError("stopped by the test")


def _inject_failure(job, before_output: bool):
    """Patch a job to fail either before its final write, or after it but before Spark commits the micro-batch."""
    if before_output:
        job.output.append = _raise_injected_failure
    else:
        original_store = job.store
        job.store = lambda batch_df, batch_id: _raise_injected_failure(
            original_store(batch_df, batch_id)
        )
    return job


@pytest.fixture
def replay(spark, tmp_path):
    """Return a runner that streams shuffled dirty data in three loads, injecting a failure during the second."""

    def run(job_factory, sources=("bookings",), before_output: bool = False):
        def read_input_stream():
            streams = {
                name: read_parquet_stream(
                    spark, f"{tmp_path}/{name}", staging_schema(name)
                )
                for name in sources
            }
            return interleave(streams) if len(sources) > 1 else streams[sources[0]]

        create_job = partial(job_factory, spark, f"{tmp_path}/job")
        for load_index in range(3):
            for name in sources:
                rows = generate_dirty_records(name)
                random.Random(0).shuffle(rows)
                incoming_df = make_df(spark, rows[load_index::3], staging_schema(name))
                incoming_df.coalesce(2).write.parquet(f"{tmp_path}/{name}/{load_index}")
            if load_index == 1:
                with pytest.raises(
                    StreamingQueryException, match="stopped by the test"
                ):
                    _inject_failure(create_job(), before_output).catch_up(
                        read_input_stream()
                    )
            else:
                create_job().catch_up(read_input_stream())
        return create_job().result()

    return run


def dated_bookings() -> list[tuple]:
    rows = [
        (row[0], row[1], row[8], row[9]) for row in generate_dirty_records("bookings")
    ]
    return [row for row in rows if None not in row]


def test_silver_bookings(replay, messy_dir):
    assert_matches_sql(replay(SilverStream), layers_sql.SILVER_BOOKINGS, messy_dir)


def test_wide_table(replay, messy_dir):
    result_df = replay(
        partial(WideTableStream, as_of=inputs.RUN_DATE), SOURCES, before_output=True
    )
    assert_matches_sql(result_df, layers_sql.GOLD_WIDE_TABLE, messy_dir)


def test_host_history(replay, messy_dir):
    history_df = cast_valid_to_as_string(replay(HostHistoryStream, ["hosts"]))
    assert_matches_sql(history_df, streams_sql.STREAM_HOST_HISTORY, messy_dir)


def test_confirmed_revenue(spark, replay, messy_dir):
    result_df = replay(
        partial(ConfirmedRevenue, listings=inputs.listings(spark, messy_dir))
    )
    assert_matches_sql(result_df, reports_sql.OLAP_SLICE, messy_dir)


def test_co_booking_counts(replay, messy_dir):
    assert_matches_sql(
        replay(CoBookingCounts, before_output=True),
        streams_sql.STREAM_CO_BOOKING_COUNTS,
        messy_dir,
    )


def test_daily_activity(replay):
    event_times = defaultdict(list)
    for _, status, time in {
        (booking_id, status, time) for booking_id, _, status, time in dated_bookings()
    }:
        event_times[time.date(), status].append(time)
    expected = [
        (*group_key, len(times), min(times), max(times))
        for group_key, times in event_times.items()
    ]
    assert_same_rows(rows_of(replay(DailyActivity)), expected)


def test_trending_listings(replay):
    bookings_by_window = defaultdict(set)
    for booking_id, listing_id, _, time in dated_bookings():
        for week in range(4):
            bookings_by_window[
                time.date() - timedelta(days=time.weekday(), weeks=week)
            ].add((listing_id, booking_id))
    expected = []
    for window_start, pairs in bookings_by_window.items():
        counts = sorted(
            Counter(listing_id for listing_id, _ in pairs).items(),
            key=lambda entry: (-entry[1], entry[0]),
        )
        expected += [
            (window_start, rank, *entry)
            for rank, entry in enumerate(counts[:5], start=1)
        ]
    assert_same_rows(rows_of(replay(TrendingListings)), expected)


def test_csv_files_are_ingested_exactly_once(spark, messy_dir, tmp_path):
    lines_by_file = defaultdict(list)
    for name, _, text in build_messy_csv_lines("bookings"):
        lines_by_file[name].append(f"{text}\n")
    (tmp_path / "landing").mkdir()
    for new_files in (list(lines_by_file)[2:], list(lines_by_file)[:2], []):
        for name in new_files:
            (tmp_path / "landing" / name).write_text(
                "".join(lines_by_file[name]), encoding="utf-8"
            )
        lines_df = read_line_stream(spark, f"{tmp_path}/landing", max_files_per_batch=1)
        if len(new_files) == 2:
            with pytest.raises(StreamingQueryException, match="stopped by the test"):
                _inject_failure(
                    CsvIngest(spark, f"{tmp_path}/job"), before_output=True
                ).catch_up(lines_df)
        job = CsvIngest(spark, f"{tmp_path}/job")
        job.catch_up(lines_df)
    assert len(job.output.writes()) == 3
    assert_matches_sql(job.result(), files_sql.LOAD_BOOKINGS_CSV, messy_dir)
    rejected_sql = f"SELECT * EXCLUDE (source) FROM ({files_sql.CSV_REJECTED_LINES}) WHERE source = 'bookings'"
    assert_matches_sql(job.quarantine.read().drop("file_path"), rejected_sql, messy_dir)


def test_requests_get_complete_responses_exactly_once(spark, messy_dir, tmp_path):
    handler = RequestHandler(inputs.build_traversal_graph(spark, messy_dir, hosts=True))
    requests = build_messy_requests()
    for load_index, rows in enumerate([requests[60:], requests[:100]]):
        make_df(spark, rows, REQUEST_SCHEMA).coalesce(1).write.parquet(
            f"{tmp_path}/landing/{load_index}"
        )
        stream_df = read_parquet_stream(spark, f"{tmp_path}/landing", REQUEST_SCHEMA)
        if load_index == 1:
            with pytest.raises(StreamingQueryException, match="stopped by the test"):
                _inject_failure(
                    RequestResponseStream(spark, f"{tmp_path}/job", handler),
                    before_output=False,
                ).catch_up(stream_df)
        job = RequestResponseStream(spark, f"{tmp_path}/job", handler)
        job.catch_up(stream_df)

    reference_sql_by_route = {
        "recommend": recommendations_sql.RECOMMEND_FOR_REQUESTS,
        "city": recommendations_sql.CITY_SEARCH_FOR_REQUESTS,
    }
    responses = rows_of(job.output.read().where("rank IS NOT NULL"))
    for route, sql in reference_sql_by_route.items():
        actual = [
            (request_id, rank, *json.loads(result).values())
            for request_id, request_route, _, rank, result in responses
            if request_route == route
        ]
        assert_same_rows(actual, sql_rows(sql, messy_dir))

    outcomes = rows_of(job.result())
    assert sorted(row[0] for row in outcomes) == sorted({row[0] for row in requests})
    for request_id, route, outcome, n_results in outcomes:
        has_negative_top_n = (requests[request_id][-1] or 0) < 0 and route in (
            "recommend",
            "city",
            "hosts",
        )
        if has_negative_top_n or route in ("Recommend", "city "):
            assert (outcome, n_results) == ("invalid", 0)
        else:
            assert outcome == ("ok" if n_results or route == "hosts" else "not_found")


def test_requests_with_large_top_n_return_all_results(spark, tmp_path):
    wide_df = materialize(
        wide_table(build_silver_layer(make_boundary_sources(spark), inputs.RUN_DATE))
    )
    handler = RequestHandler(Graph.from_wide_table(wide_df))
    limits = (1000, 10**6, 10**9, 2**31 - 1)
    cases = [
        (route, top_n)
        for route in ("recommend", "city", "hosts", "listing", "stats")
        for top_n in limits
    ]
    requests = [
        (case_id, utc("2025-01-01"), route, 11, "paris", top_n)
        for case_id, (route, top_n) in enumerate(cases)
    ]
    make_df(spark, requests, REQUEST_SCHEMA).write.parquet(f"{tmp_path}/landing")
    job = RequestResponseStream(spark, f"{tmp_path}/job", handler)
    job.catch_up(read_parquet_stream(spark, f"{tmp_path}/landing", REQUEST_SCHEMA))

    expected = {
        "recommend": {
            "listing_id": ["10", "12", "14", "16"],
            "shared_guests": [1, 1, 1, 1],
        },
        "city": {"listing_id": ["10", "11", "12"], "total_bookings": [2, 2, 2]},
        "hosts": {
            "host_name": ["Ana_de_Lis", "Bo_Ek", "Cy_Oh", None],
            "total_bookings": [4, 2, 2, 1],
        },
        "listing": {
            "price_per_night": [99.5],
            "price_tag": ["medium"],
            "host_tier": ["ELITE"],
        },
        "stats": {"guests": [3], "listings": [7], "hosts": [5], "bookings": [10]},
    }
    responses = sorted(rows_of(job.output.read()))
    for case_id, (route, _) in enumerate(cases):
        results = [
            json.loads(result)
            for request_id, *_, result in responses
            if request_id == case_id
        ]
        assert {
            field: [result[field] for result in results] for field in expected[route]
        } == expected[route]


def test_job_fails_when_table_is_ahead_of_checkpoint(spark, tmp_path):
    make_df(
        spark, generate_dirty_records("bookings"), staging_schema("bookings")
    ).write.parquet(f"{tmp_path}/landing")
    job = DailyActivity(spark, f"{tmp_path}/job")
    job.output.replace(spark.range(1), version=5)
    with pytest.raises(StreamingQueryException, match="at batch 0"):
        job.catch_up(
            read_parquet_stream(
                spark, f"{tmp_path}/landing", staging_schema("bookings")
            )
        )
