"""Compare the generic operators with plain Python, using low thresholds to exercise every skew-handling path."""

import random
from collections import Counter
from datetime import timedelta
from itertools import permutations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import desc, spark_partition_id

from stayflow.graph.structure import relabel_edges
from stayflow.operators.history import as_of_join, build_version_history
from stayflow.operators.joins import (
    JoinStep,
    JoinCondition,
    join_null_safe,
    left_join_chain,
    lookup,
    tiled_join,
)
from stayflow.operators.overlap import OverlapThresholds, Overlaps
from stayflow.operators.ranking import (
    latest_per_key,
    number_rows,
    top_k,
    top_k_per_group,
)
from stayflow.operators.search import substring_matches
from stayflow.recommend.co_booking import similar_listings, top_co_booked
from stayflow.scratch import materialize
from tests.comparison import assert_same_rows, sort_rows, rows_of
from tests.samples import make_df, make_links_df, generate_random_edges, utc

few_examples = settings(max_examples=8, deadline=None, derandomize=True, database=None)


def count_cooccurrences(links) -> Counter:
    baskets = {
        guest: [listing for link_guest, listing in links if link_guest == guest]
        for guest, _ in links
    }
    return Counter(
        pair for basket in baskets.values() for pair in permutations(basket, 2)
    )


def expected_top_cooccurrences(links, top_n: int) -> list[tuple]:
    pair_counts, rows = count_cooccurrences(links), []
    for target in {listing for _, listing in links}:
        ranked = sorted(
            (-count, other)
            for (listing, other), count in pair_counts.items()
            if listing == target
        )[:top_n]
        rows += [
            (target, rank, other, -neg_count)
            for rank, (neg_count, other) in enumerate(ranked, start=1)
        ]
    return rows


def max_partition_fraction(df) -> float:
    sizes = [size for _, size in rows_of(df.groupBy(spark_partition_id()).count())]
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_lookup_matches_plain_join(spark, nothing_fits_broadcast, how):
    df = spark.range(2000).selectExpr(
        "CASE WHEN id < 700 THEN 1 WHEN id > 900 THEN id END AS key", "id"
    )
    lookup_df = make_df(
        spark,
        [(1, "a"), (1, "b"), (None, "null"), (1999, "c"), (5000, "unused")],
        "key long, value string",
    )
    assert_same_rows(
        rows_of(lookup(df, lookup_df, ["key"], how)),
        rows_of(df.join(lookup_df, "key", how)),
    )


@pytest.mark.parametrize("hot_key", ["1", "NULL"])
def test_lookup_distributes_hot_key_across_partitions(
    spark, setting, nothing_fits_broadcast, hot_key
):
    setting("spark.sql.adaptive.enabled", "false")
    df = spark.range(30_000).selectExpr(f"if(id < 20000, {hot_key}, id) AS key", "id")
    assert (
        max_partition_fraction(lookup(df, spark.range(30_000).toDF("key"), ["key"]))
        < 0.3
    )


def test_tiled_join_matches_plain_join_and_distributes_hot_key(spark):
    left_df = spark.range(120).selectExpr("if(id < 100, 0, id) AS key", "id AS a")
    right_df = spark.range(10, 130).selectExpr(
        "CASE WHEN id < 110 THEN 0 WHEN id < 125 THEN id END AS key", "id AS b"
    )
    joined_df = tiled_join(left_df, right_df, ["key"], tile_rows=8)
    assert_same_rows(rows_of(joined_df), rows_of(left_df.join(right_df, "key")))
    assert max_partition_fraction(joined_df) < 0.3


def test_tiled_join_distributes_unmatched_hot_key(spark, setting):
    setting("spark.sql.adaptive.enabled", "false")
    joined_df = tiled_join(
        spark.range(100).selectExpr("id * 0 AS key", "id"),
        spark.range(1, 3).toDF("key"),
        ["key"],
        8,
    )
    assert joined_df.isEmpty()
    assert "_row" in joined_df._jdf.queryExecution().executedPlan().toString()


def test_relabel_edges_avoids_skew_when_all_vertices_share_a_label(
    spark, setting, nothing_fits_broadcast
):
    setting("spark.sql.adaptive.enabled", "false")
    star_edges_df = materialize(
        spark.range(1, 5000).selectExpr("id AS item", "0L AS partner")
    )
    assert (
        max_partition_fraction(
            relabel_edges(
                star_edges_df,
                materialize(spark.range(5000).selectExpr("id", "0L AS label")),
            )
        )
        < 0.3
    )


def test_join_chain_requires_reference_to_earlier_table(spark):
    with pytest.raises(ValueError, match="earlier table"):
        left_join_chain(
            {"a": spark.range(1), "b": spark.range(1)},
            [JoinStep("a"), JoinStep("b", to="c", on=["id"])],
        )


def test_join_chain_supports_conditions_on_any_earlier_step(
    spark, nothing_fits_broadcast
):
    tables = {
        "trips": make_df(
            spark,
            [(1, 10, 20, 5), (2, 10, 99, 9), (3, None, 20, 5)],
            "id int, a int, b int, `at.day` int",
        ),
        "towns": spark.sql(
            "VALUES (10, 0, 7, 'old'), (10, 7, 99, 'new'), (20, 0, 99, 'far') AS towns(id, lo, hi, n)"
        ),
    }

    def make_town_step(join_key: str, *extra_conditions: JoinCondition) -> JoinStep:
        range_conditions = JoinCondition("lo", "<=", "trips", "at.day"), JoinCondition(
            "hi", ">", "trips", "at.day"
        )
        conditions = JoinCondition("id", "=", "trips", join_key), *range_conditions
        return JoinStep(
            "towns",
            ["n"],
            alias=join_key,
            where=(*conditions, *extra_conditions),
            renamed={"n": f"{join_key} name"},
        )

    joined_df = left_join_chain(
        tables,
        [
            JoinStep("trips", ["id"]),
            make_town_step("a"),
            make_town_step("b", JoinCondition("n", "!=", "a", "n")),
        ],
    )
    assert joined_df.columns == ["id", "a name", "b name"]
    assert_same_rows(
        rows_of(joined_df), [(1, "old", "far"), (2, "new", None), (3, None, None)]
    )


def test_operators_accept_special_characters_in_column_names(
    spark, nothing_fits_broadcast
):
    key_col, value_col = "unit price", "a.`b`"
    df = spark.range(4).selectExpr("id % 2", "id").toDF(key_col, value_col)
    latest_df = latest_per_key(df, [key_col], [value_col])
    assert sorted(rows_of(latest_df)) == [(0, 2), (1, 3)]
    assert rows_of(top_k(df, value_col, 1, [key_col])) == [(1, 1, 3)]
    right_df = materialize(latest_df.toDF(key_col, "most"))
    joined_dfs = (
        lookup(df, right_df, [key_col]),
        tiled_join(df, right_df, [key_col], 1),
        join_null_safe(df, right_df, [key_col], "full"),
    )
    for joined_df in joined_dfs:
        assert sorted(rows_of(joined_df)) == [
            (0, 0, 2),
            (0, 2, 2),
            (1, 1, 3),
            (1, 3, 3),
        ]


@pytest.mark.parametrize("top_n", [1000, 10**9, 2**31 - 1])
def test_large_top_k_is_complete_and_distributed_across_partitions(
    spark, setting, top_n
):
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    df = spark.range(3000).selectExpr("IF(id < 5, 'small', NULL) AS g", "id")
    assert (
        rows_of(top_k(df.drop("g"), "id", top_n))
        == [(rank, 3000 - rank) for rank in range(1, 3001)][:top_n]
    )
    ranked_df = top_k_per_group(df, ["g"], ["id"], top_n)
    expected = [("small", n, n + 1) for n in range(5)] + [
        (None, n, n - 4) for n in range(5, 3000)
    ][:top_n]
    assert_same_rows(rows_of(ranked_df), expected)
    assert max_partition_fraction(ranked_df) < 0.5


@few_examples
@given(
    st.lists(
        st.tuples(
            *[st.none() | st.integers(0, 2)] * 2,
            st.none() | st.text("aZ😀ｚ", max_size=2),
        ),
        min_size=8,
    )
)
def test_latest_per_key_keeps_last_row_in_sort_order(spark, rows):
    expected = {row[0]: row for row in sort_rows(rows)}
    latest_df = latest_per_key(
        make_df(spark, rows, "key int, time int, text string"), ["key"], ["time"]
    )
    assert_same_rows(rows_of(latest_df), list(expected.values()))


@few_examples
@given(
    *[
        st.lists(st.none() | st.text("aAbΣ%😀 ", max_size=size), min_size=6)
        for size in (8, 4)
    ]
)
def test_substring_matches_agree_with_python(spark, texts, terms):
    matches_df = substring_matches(
        make_df(spark, zip(texts), "text string"),
        make_df(spark, zip(terms), "term string"),
    )
    expected = {
        (text, term)
        for text in texts
        for term in terms
        if None not in (text, term) and term.lower() in text.lower()
    }
    assert_same_rows(rows_of(matches_df), list(expected))


def test_rows_are_numbered_across_partitions(spark, setting):
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    numbered_df = number_rows(spark.range(500).repartition(5), [desc("id")], "place")
    assert_same_rows(
        rows_of(numbered_df), [(value, 500 - value) for value in range(500)]
    )


def test_version_history_and_as_of_join_across_day_boundaries(spark):
    start = utc("1969-12-30")
    timestamps = [
        None,
        *(
            start + timedelta(minutes=minute)
            for minute in sorted(random.Random(0).sample(range(6000), 150))
        ),
    ]
    versions_df = make_df(
        spark,
        [(1, ts, version) for version, ts in enumerate(timestamps, start=1)],
        "key int, at timestamp, n int",
    )

    history_df = build_version_history(
        versions_df, "key", "at", remember=["n"]
    ).selectExpr("n", "version_no", "valid_to", "previous.n AS before")
    end_times = [*timestamps[1:], utc("9999-12-31")]
    assert_same_rows(
        rows_of(history_df),
        [
            (version, version, end, version - 1 or None)
            for version, end in enumerate(end_times, start=1)
        ],
    )

    days = [start.date() + timedelta(days=offset) for offset in range(-1, 7)]
    effective_versions = [
        (1, day, sum(ts is None or ts.date() <= day for ts in timestamps))
        for day in days
    ]
    expected = [
        *effective_versions,
        (1, None, None),
        (2, days[0], None),
        (None, days[0], None),
    ]
    left_df = make_df(spark, [row[:2] for row in expected], "key int, day date")
    assert_same_rows(
        rows_of(as_of_join(left_df, versions_df, "key", "day", "at").drop("at")),
        expected,
    )


@pytest.mark.parametrize(
    "small_basket, signature, mask_bits",
    [(512, 6, 0), (6, 6, 0), (6, 2, 0), (2, 3, 0), (3, 1, 256)],
)
def test_overlaps_are_exact_for_every_strategy(
    spark, small_basket, signature, mask_bits
):
    links = generate_random_edges(seed=signature, agencies=4)
    duplicated_links_df = materialize(
        make_links_df(spark, [*links, *sorted(links)[::5]])
    )
    overlaps = Overlaps(
        duplicated_links_df,
        OverlapThresholds(small_basket, signature, 0, mask_bits),
        may_repeat=True,
    )

    assert_same_rows(
        rows_of(top_co_booked(overlaps, 3)), expected_top_cooccurrences(links, 3)
    )
    targets = [0, 5, 17, 39, 404]
    target_rankings_df = top_co_booked(
        overlaps, 4, make_df(spark, zip(targets), "listing_id long")
    )
    assert_same_rows(
        rows_of(target_rankings_df),
        [row for row in expected_top_cooccurrences(links, 4) if row[0] in targets],
    )
    for min_count in (1, 3):
        expected = [
            (listing, other, count)
            for (listing, other), count in count_cooccurrences(links).items()
            if listing < other and count >= min_count
        ]
        assert_same_rows(rows_of(overlaps.at_least(min_count)), expected)


def test_overlaps_scale_linearly_when_one_guest_books_every_listing(spark):
    n_listings = 50_000
    agency_links_df = spark.range(n_listings).selectExpr(
        "'agency' AS guest_id", "id AS listing_id"
    )
    overlaps = Overlaps(
        materialize(
            agency_links_df.union(make_links_df(spark, [("g", 40_000), ("g", 49_999)]))
        )
    )
    assert overlaps.nearest(2).count() < 7 * n_listings
    ranked_df = top_co_booked(overlaps, 2).where("target_listing_id = 49999")
    assert sorted(rows_of(ranked_df)) == [(49_999, 1, 40_000, 2), (49_999, 2, 0, 1)]
    assert rows_of(overlaps.at_least(2)) == [(40_000, 49_999, 2)]


def test_overlaps_avoid_enumerating_all_pairs_when_few_guests_make_all_bookings(spark):
    n_listings, n_guests = 2500, 130
    rng = np.random.default_rng(0)
    booking_matrix = rng.random((n_listings, n_guests)) < np.minimum(
        0.02 + 0.03 * rng.pareto(1.5, (n_listings, 1)), 1
    )
    links_df = materialize(
        make_links_df(
            spark,
            [
                (f"G{guest}", listing)
                for listing, guest in np.argwhere(booking_matrix).tolist()
            ],
        )
    )
    pair_counts = (booking_matrix.astype(float) @ booking_matrix.T).astype(int)
    np.fill_diagonal(pair_counts, 0)
    jaccard = pair_counts / np.maximum(
        booking_matrix.sum(axis=1)[:, None] + booking_matrix.sum(axis=1) - pair_counts,
        1,
    )

    def expected_top_five(scores: np.ndarray) -> list[tuple]:
        ranked = np.lexsort((-pair_counts, -scores))[:, :5].tolist()
        rows = [
            (target, rank, other)
            for target, neighbours in enumerate(ranked)
            for rank, other in enumerate(neighbours, start=1)
        ]
        return [
            (*row, int(pair_counts[row[0], row[2]]))
            for row in rows
            if pair_counts[row[0], row[2]]
        ]

    overlaps = Overlaps(links_df)
    assert_same_rows(rows_of(top_co_booked(overlaps)), expected_top_five(pair_counts))
    assert_same_rows(
        rows_of(similar_listings(links_df).drop("jaccard")), expected_top_five(jaccard)
    )
    assert (
        overlaps.nearest(5).count()
        < 40 * n_listings
        < np.count_nonzero(pair_counts) / 10
    )
