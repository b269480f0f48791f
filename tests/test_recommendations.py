"""Compare recommendations and pattern mining with brute force, on links skewed by agencies and a hot listing."""

import json
import random
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations

import pytest

from stayflow.queries import recommendations, recommendations_sql
from stayflow.recommend import co_booking, patterns
from stayflow.recommend.publishing import RecommendationTable
from stayflow.scratch import materialize
from tests.comparison import assert_same_rows, rows_of, sql_rows
from tests.samples import make_links_df, generate_random_edges


def group_by_key(pairs) -> dict:
    groups = defaultdict(set)
    for key, value in pairs:
        groups[key].add(value)
    return groups


def test_similar_listings_with_large_agency_baskets(spark):
    rng = random.Random(0)
    links = generate_random_edges(seed=0, guests=300, listings=1000, agencies=0)
    links |= {
        (agency, listing)
        for agency in ("north", "south")
        for listing in rng.sample(range(1000), 800)
    }
    guests_by_listing = group_by_key((listing, guest) for guest, listing in links)
    expected = []
    for listing, guests in guests_by_listing.items():
        candidates = [
            (
                -len(guests & other_guests) / len(guests | other_guests),
                -len(guests & other_guests),
                other,
            )
            for other, other_guests in guests_by_listing.items()
        ]
        ranked = sorted(
            entry for entry in candidates if entry[1] and entry[2] != listing
        )[:5]
        expected += [
            (listing, rank, other, -neg_count, -neg_jaccard)
            for rank, (neg_jaccard, neg_count, other) in enumerate(ranked, start=1)
        ]
    assert_same_rows(
        rows_of(co_booking.similar_listings(materialize(make_links_df(spark, links)))),
        expected,
    )


def test_association_rules_match_brute_force(spark):
    links = generate_random_edges(seed=2, guests=50, listings=14, agencies=5)
    baskets = group_by_key(links).values()
    support = Counter(
        itemset
        for basket in baskets
        for size in (1, 2, 3)
        for itemset in combinations(sorted(basket), size)
    )
    expected = []
    for itemset, count in support.items():
        for consequent in itemset if len(itemset) > 1 and count >= 3 else ():
            antecedent = tuple(item for item in itemset if item != consequent)
            confidence = count / support[antecedent]
            expected.append(
                (
                    ",".join(map(str, antecedent)),
                    consequent,
                    count,
                    confidence,
                    confidence * len(baskets) / support[(consequent,)],
                )
            )
    assert any("," in row[0] for row in expected)
    assert_same_rows(
        rows_of(
            patterns.mine_association_rules(
                materialize(make_links_df(spark, links)), min_support=3
            )
        ),
        expected,
    )


@pytest.mark.parametrize("threshold", [Fraction(1, 3), Fraction(1, 2), Fraction(1)])
def test_similar_guests_returns_all_pairs_meeting_threshold(spark, threshold):
    links = generate_random_edges(seed=3, guests=150, listings=12)
    baskets = sorted(
        (guest, listings)
        for guest, listings in group_by_key(links).items()
        if len(listings) >= 3
    )
    expected = [
        (guest_a, guest_b, len(a & b), len(a & b) / len(a | b))
        for (guest_a, a), (guest_b, b) in combinations(baskets, 2)
        if Fraction(len(a & b), len(a | b)) >= threshold
    ]
    assert expected
    assert_same_rows(
        rows_of(
            patterns.similar_guests(
                materialize(make_links_df(spark, links)), float(threshold)
            )
        ),
        expected,
    )


def test_json_documents_match_recommendations(spark, messy_dir):
    fields = (
        "listing_id",
        "city",
        "property_type",
        "room_type",
        "price_tag",
        "capacity",
        "shared_guests",
    )
    expected = defaultdict(list)
    for target, _, *values in sql_rows(
        f"{recommendations_sql.RECOMMEND_ALL} ORDER BY rank", messy_dir
    ):
        expected[target].append(dict(zip(fields, values)))

    documents = rows_of(recommendations.recommend_documents(spark, messy_dir))
    assert sorted(row[0] for row in documents) == sorted(expected)
    for target, count, ids, document in documents:
        assert json.loads(document) == {
            "listing_id": target,
            "count": count,
            "recommendations": expected[target],
        }
        assert (count, ids) == (
            len(expected[target]),
            ",".join(entry["listing_id"] for entry in expected[target]),
        )


def test_refresh_applies_changes_and_is_idempotent(spark, tmp_path):
    table = RecommendationTable(spark, str(tmp_path))
    for n_listings in (40, 30):
        links_df = make_links_df(
            spark, generate_random_edges(seed=4, listings=n_listings)
        )
        ranked_df = materialize(
            co_booking.top_co_booked(co_booking.build_guest_overlaps(links_df))
        )
        change_types = {
            change_type
            for (change_type,) in rows_of(
                table.refresh(ranked_df).select("change_type")
            )
        }
        assert change_types == (
            {"insert"} if n_listings == 40 else {"insert", "update", "delete"}
        )
        assert_same_rows(rows_of(table.read()), rows_of(ranked_df))
    assert table.refresh(ranked_df).isEmpty()
