"""Test shuffle behaviour of co-booking rankings and the snapshots that a refresh compares, using synthetic data."""

from stayflow.operators.overlap import OverlapThresholds, Overlaps
from stayflow.queries import inputs
from stayflow.recommend.co_booking import top_co_booked
from stayflow.scratch import materialize
from tests.comparison import assert_same_rows, rows_of
from tests.samples import make_links_df, generate_random_edges
from tests.test_data_volume import measured
from tests.test_operators import expected_top_cooccurrences


def test_ranking_avoids_shuffling_one_row_per_pair(spark):
    links_df = materialize(
        spark.range(4000)
        .selectExpr("id DIV 40 AS guest", "pmod(xxhash64(id), 1000)")
        .distinct()
    )
    with measured(spark) as metrics:
        ranked = rows_of(top_co_booked(Overlaps(links_df), 5))
    assert_same_rows(ranked, expected_top_cooccurrences(set(rows_of(links_df)), 5))
    assert metrics["rows"] < 25_000


def test_hot_listing_cooccurrences_are_counted_across_tasks(
    spark, nothing_fits_broadcast
):
    links = generate_random_edges(seed=1, agencies=4)
    overlaps = Overlaps(
        materialize(make_links_df(spark, links)),
        OverlapThresholds(6, 2, 0, 0, busy_item=4),
    )
    assert_same_rows(
        rows_of(top_co_booked(overlaps, 2)), expected_top_cooccurrences(links, 2)
    )
    assert (
        max(dict(overlaps.nearest(2).groupBy("item").count().collect()).values()) > 10
    )


def test_single_pass_loads_previous_and_current_links(spark, messy_dir):
    previous, current = map(
        rows_of,
        inputs.load_previous_and_current_links(
            spark, messy_dir, inputs.PREVIOUS_RUN_DATE
        ),
    )
    assert_same_rows(
        previous, rows_of(inputs.links(spark, messy_dir, inputs.PREVIOUS_RUN_DATE))
    )
    assert_same_rows(current, rows_of(inputs.links(spark, messy_dir)))
    assert set(previous) - set(current) and set(current) - set(previous)
