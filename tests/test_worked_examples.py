"""Tests for reports, audits and recommendations against hand-computed results on a small synthetic dataset."""

from datetime import date
from functools import reduce

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from stayflow.queries.catalog import discover_jobs
from tests.comparison import assert_same_rows, rows_of
from tests.samples import records, utc

FIRST_LOAD = date(2023, 6, 1)
SECOND_LOAD = date(2024, 4, 1)
THIRD_LOAD = date(2024, 10, 1)

DELIVERIES = {
    "hosts": {
        FIRST_LOAD: """
            1,Ana,2020-01-01,false,70,2023-01-01
            2,Bo,2020-01-01,false,85,2023-02-01""",
        SECOND_LOAD: """
            1,Ana,2020-01-01,true,95,2024-03-05
            3,,2020-01-01,false,50,2023-02-01""",
        THIRD_LOAD: "4,Cy,2020-01-01,false,50,",
    },
    "listings": {
        FIRST_LOAD: """
            10,1,Flat,Room,Aby,X,2,1,1,80.00,2023-01-01
            11,2,Hut,Room,Aby,X,2,1,1,50.00,2023-01-01
            12,2,Hut,Room,Bex,X,2,1,1,50.00,2023-01-01
            13,3,Hut,Room,Aby,X,2,1,1,50.00,2023-01-01""",
        SECOND_LOAD: """
            10,1,Flat,Room,Aby,X,2,1,1,0.00,2024-02-01
            10,1,Flat,Room,Aby,X,2,1,1,120.00,2024-03-01
            11,1,Hut,Room,Aby,X,2,1,1,50.00,2024-02-02 12:00:00""",
    },
    "bookings": {
        SECOND_LOAD: """
            B1,10,G1,2024-01-05,1,100.00,,,confirmed,2024-01-05
            B1,10,G1,2024-01-05,1,100.00,,,confirmed,2024-01-05
            B2,11,G1,2024-02-02,2,50.00,,,confirmed,2024-02-02
            B3,10,G1,2024-02-10,3,100.00,,,confirmed,2024-02-10
            B4,10,G2,2024-02-11,1,200.00,,,confirmed,2024-02-11
            B5,12,G3,2024-02-12,1,100.00,,,confirmed,2024-02-12""",
        THIRD_LOAD: """
            B3,10,G1,2024-02-10,3,100.00,,,cancelled,2024-02-11
            B6,11,G2,2024-08-01,0,50.00,,,pending,2024-08-01
            B7,12,G2,2024-08-02,1,40.00,,,pending,2024-08-02
            B7,12,G2,2024-08-02,1,30.00,,,pending,2024-08-02
            B8,99,G4,,1,10.00,,,confirmed,2024-08-03""",
    },
}

# Expected values for the leading columns of each job's output.
EXPECTED = {
    "monthly_city_revenue": [
        ("X", "Aby", date(2024, 1, 1), 1, 100, 1.0, 1, None),
        ("X", "Aby", date(2024, 2, 1), 2, 300, 0.75, 1, 200),
        ("X", "Bex", date(2024, 2, 1), 1, 100, 0.25, 2, None),
    ],
    "cancellations_by_segment": [
        ("ELITE", "SHORT_STAY", "medium", 2, 0, 0.0, 300, 0, 0),
        ("ELITE", "MEDIUM_STAY", "medium", 1, 1, 1.0, 0, 300, 0),
        ("ELITE", "SHORT_STAY", "low", 2, 0, 0.0, 100, 0, 0),
        ("PROFESSIONAL", "SHORT_STAY", "low", 2, 0, 0.0, 100, 0, 40),
        (None, "SHORT_STAY", None, 1, 0, 0.0, 10, 0, 0),
    ],
    "host_scorecard": [
        (1, "Ana", "ELITE", 5, 2, 2, 2, 400, 1),
        (2, "Bo", "PROFESSIONAL", 2, 1, 2, 0, 100, 2),
    ],
    "guest_profiles": [
        ("G1", 3, 2, 1, 200, date(2024, 1, 5), date(2024, 2, 10), "Aby", "Flat"),
        ("G2", 3, 3, 2, 200, date(2024, 2, 11), date(2024, 8, 2), "Aby", "Hut"),
        ("G3", 1, 1, 1, 100, date(2024, 2, 12), date(2024, 2, 12), "Bex", "Hut"),
        ("G4", 1, 1, 0, 10, None, None, None, None),
    ],
    "staging_key_check": [
        ("bookings", 11, 0, 8, 1, 1, 1, 2),
        ("listings", 7, 0, 4, 0, 2, 0, 3),
        ("hosts", 5, 0, 4, 0, 1, 0, 2),
    ],
    "late_rows_report": [
        ("bookings", 2, utc("1900-01-01"), 6, 6, 0, 0, 0, None),
        ("bookings", 3, utc("2024-02-12"), 5, 4, 0, 1, 0, utc("2024-02-11")),
        ("listings", 2, utc("2023-01-01"), 3, 3, 0, 0, 0, None),
        ("listings", 3, utc("2024-03-01"), 0, 0, 0, 0, 0, None),
        ("hosts", 2, utc("2023-02-01"), 2, 1, 1, 0, 0, utc("2023-02-01")),
        ("hosts", 3, utc("2024-03-05"), 1, 0, 0, 0, 1, None),
    ],
    "unmatched_references": [
        ("missing_listing", 99, 1, False),
        ("missing_host", 3, 1, True),
        ("unbooked_listing", 13, 0, True),
        ("unbooked_host", 4, 0, True),
    ],
    "silver_rejects": [
        ("listings", "10", "price_per_night", utc("2024-02-01"), SECOND_LOAD),
        ("hosts", "3", "host_name", utc("2023-02-01"), SECOND_LOAD),
    ],
    "bookings_by_nights": [
        *((1, booking_id) for booking_id in ("B2", "B3", "B3")),
        *((0, booking_id) for booking_id in ("B1", "B1", "B4", "B5", "B7", "B7", "B8")),
    ],
    "host_tier_moves": [(date(2024, 3, 1), "STANDARD", "ELITE", 1, 1)],
    "listing_price_changes": [(10, utc("2024-03-01"), 80, 120, 1.5, "low", "medium")],
    "listing_handovers": [
        (
            11,
            utc("2024-02-02 12:00"),
            None,
            2,
            "Bo",
            "PROFESSIONAL",
            1,
            "Ana",
            "STANDARD",
            2,
            100,
        )
    ],
    "top_hosts_by_id": [
        (1, "1", "Ana", "ELITE", True, 5, 5, 2),
        (2, "2", "Bo", "PROFESSIONAL", False, 5, 2, 1),
    ],
    "recommend_for_guests": [
        ("G1", 1, 12, 2, 2),
        ("G3", 1, 10, 1, 1),
        ("G3", 2, 11, 1, 1),
    ],
    "recommend_with_fallback": [
        (10, 1, 11, "co_booking", 2),
        (10, 2, 12, "co_booking", 1),
        (11, 1, 10, "co_booking", 2),
        (11, 2, 12, "co_booking", 1),
        (12, 1, 10, "co_booking", 1),
        (12, 2, 11, "co_booking", 1),
        (13, 1, 10, "city", 3),
        (13, 2, 11, "city", 2),
    ],
    "recommend_holdout_eval": [(k, 1, 1, 1.0, 1 / k, 0.5) for k in range(1, 6)],
    "city_affinity": [("X", "Aby", "X", "Bex", 2, 2, 1, 0.75)],
}


@pytest.fixture(scope="module")
def market_dir(spark, tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("market")
    for source, loads in DELIVERIES.items():
        load_dfs = [
            records(spark, source, text).withColumn("load_date", lit(day))
            for day, text in loads.items()
        ]
        reduce(DataFrame.union, load_dfs).coalesce(1).write.parquet(
            f"{data_dir}/raw_{source}.parquet"
        )
    return str(data_dir)


@pytest.mark.parametrize("name", EXPECTED)
def test_job_output_matches_expected_rows(spark, market_dir, name):
    n_columns = len(EXPECTED[name][0])
    assert_same_rows(
        [row[:n_columns] for row in rows_of(discover_jobs()[name](spark, market_dir))],
        EXPECTED[name],
    )
