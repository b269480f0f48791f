"""Test listing handovers with synthetic hosts whose profiles change before, on and after the handover date."""

import pytest

from stayflow.plans.silver import silver_bookings
from stayflow.plans.timelines import handovers
from tests.comparison import assert_same_rows, rows_of
from tests.samples import records

HOSTS = """
    1,Undated,2020-01-01,false,70,
    1,Midnight,2020-01-01,false,70,2024-03-05 00:00:00
    1,Noon,2020-01-01,false,70,2024-03-05 12:00:00
    1,Evening,2020-01-01,false,70,2024-03-05 20:00:00
    1,Autumn,2020-01-01,false,70,2024-10-01 00:00:00
    2,Newcomer,2020-01-01,false,70,2024-03-05 10:00:00"""

# Maps each handover timestamp to the expected (old_host_name, new_host_name) as of that time.
EXPECTED = {
    "2024-03-04 23:59:59": ("Undated", None),
    "2024-03-05 00:00:00": ("Midnight", None),
    "2024-03-05 11:59:59": ("Midnight", "Newcomer"),
    "2024-03-05 12:00:00": ("Noon", "Newcomer"),
    "2024-03-06 00:00:00": ("Evening", "Newcomer"),
    "2024-07-01 08:00:00": ("Evening", "Newcomer"),
}


@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"])
def test_resolves_both_hosts_as_of_handover_time(spark, setting, broadcast_limit):
    setting("spark.sql.autoBroadcastJoinThreshold", broadcast_limit)
    listings_csv = "\n".join(
        f"{listing_id},{host_id},Flat,Room,Aby,X,2,1,1,80.00,{timestamp}"
        for listing_id, changed_at in enumerate(EXPECTED, start=1)
        for host_id, timestamp in ((1, "2023-01-01"), (2, changed_at))
    )
    bookings_df = silver_bookings(
        records(
            spark,
            "bookings",
            "b1,1,g1,2024-08-01,2,80.00,1.00,1.00,confirmed,2024-08-01",
        )
    )
    result_df = handovers(
        bookings_df,
        records(spark, "listings", listings_csv),
        records(spark, "hosts", HOSTS),
    )
    expected = [
        (listing_id, *names)
        for listing_id, names in enumerate(EXPECTED.values(), start=1)
    ]
    assert_same_rows(
        rows_of(result_df.select("listing_id", "old_host_name", "new_host_name")),
        expected,
    )
