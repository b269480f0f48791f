"""Test the ML models for accuracy on holdout data and behaviour on edge cases."""

import math
from collections import defaultdict
from datetime import date

import numpy as np
import pytest
from stayflow.learning.tastes import CollaborativeFilteringModel
from stayflow.queries import inputs
from stayflow.queries.inputs_sql import CURRENT_CTES
from stayflow.scratch import materialize
from tests.comparison import rows_of, sql_rows
from tests.samples import make_links_df

BEFORE_SPLIT_FILTER = f"booking_date < DATE '{inputs.SPLIT_DATE}'"


@pytest.fixture(scope="module")
def past_and_future(medium_dir):
    """Return each guest's listings booked before the split date, and the links first seen on or after it."""
    train_links, holdout_links = (
        set(
            sql_rows(
                f"{CURRENT_CTES} SELECT guest_id, listing_id FROM bookings WHERE {predicate}",
                medium_dir,
            )
        )
        for predicate in (BEFORE_SPLIT_FILTER, f"NOT {BEFORE_SPLIT_FILTER}")
    )
    listings_by_guest = defaultdict(set)
    for guest, listing in train_links:
        listings_by_guest[guest].add(listing)
    return dict(listings_by_guest), holdout_links - train_links


def area_under_curve(positives, negatives) -> float:
    return float(np.mean(np.sign(np.subtract.outer(positives, negatives)) + 1) / 2)


def test_collaborative_filtering_returns_top_n_unless_candidates_are_exhausted(
    spark, tmp_path
):
    links = {("agency", listing) for listing in range(1500)} | {
        ("loner", 2000),
        ("pair", 0),
        ("pair", 2001),
    }
    links_df = materialize(make_links_df(spark, links))
    model = CollaborativeFilteringModel(spark, str(tmp_path))
    model.fit(links_df)
    recommendations = sorted(
        rows_of(
            CollaborativeFilteringModel(spark, str(tmp_path))
            .recommend(links_df, top_n=3)
            .drop("score")
        )
    )
    assert [listing for _, _, listing in recommendations] == [
        2000,
        2001,
        0,
        1,
        2,
        1,
        2,
        3,
    ]
