"""Check that the approximate reports stay within their error bounds."""

from decimal import Decimal

import pytest

from stayflow.queries import reports, reports_sql
from stayflow.reports import sketches
from tests.comparison import sort_rows, rows_of, sql_rows


@pytest.fixture(params=["messy_dir", "medium_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.mark.parametrize(
    "job, sql",
    [
        (reports.approx_guest_cube, reports_sql.EXACT_GUEST_CUBE),
        (reports.approx_rolling_guests, reports_sql.EXACT_ROLLING_GUESTS),
    ],
    ids=["cube", "rolling"],
)
def test_distinct_guest_counts_are_within_error_bound(spark, data_dir, job, sql):
    estimated = sort_rows(rows_of(job(spark, data_dir)))
    exact = sort_rows(sql_rows(sql, data_dir))
    assert [row[:-1] for row in estimated] == [row[:-1] for row in exact]
    for (*_, estimated_count), (*_, exact_count) in zip(estimated, exact):
        assert abs(estimated_count - exact_count) <= max(0.03 * exact_count, 1)


def test_quantiles_are_input_values_within_rank_error_bound(spark, data_dir):
    estimated = sort_rows(
        rows_of(reports.approx_booking_value_quantiles(spark, data_dir))
    )
    exact = sort_rows(sql_rows(reports_sql.SORTED_BOOKING_VALUES, data_dir))
    assert [row[:3] for row in estimated] == [
        (property_type, duration_category, len(amounts))
        for property_type, duration_category, amounts in exact
    ]
    for row, (*_, amounts) in zip(estimated, exact):
        for quantile, value in zip(sketches.QUANTILES.values(), row[3:]):
            ranks = [
                rank for rank, amount in enumerate(amounts, start=1) if amount == value
            ]
            assert (
                min(abs(rank - quantile * len(amounts)) for rank in ranks)
                <= 0.001 * len(amounts) + 1
            )


def test_quantiles_preserve_decimals_beyond_double_precision(spark):
    amount = Decimal("999989999999000.01")
    columns = "property_type, booking_duration_category, booking_status, total_amount"
    wide_df = spark.sql(
        f"VALUES (string(NULL), 'LONG_STAY', 'confirmed', {amount}) AS wide({columns})"
    )
    assert rows_of(sketches.booking_value_quantiles(wide_df)) == [
        (None, "LONG_STAY", 1, *[amount] * 4)
    ]


def test_finds_heavy_hitter_when_cardinality_exceeds_sketch_capacity(spark):
    wide_df = spark.range(0, 100_000, 1, 7).selectExpr(
        "if(pmod(id, 240) = 0, -1, id) AS listing_id",
        "id AS host_id",
        "string(id) AS guest_id",
        "string(NULL) AS city",
    )
    assert rows_of(sketches.heavy_keys(wide_df)) == [("listing_id", "-1", 417, 100_000)]
