"""Booking pattern mining: city affinity, association rules and guest similarity."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    count_distinct,
    expr,
    greatest,
    least,
    sort_array,
)

from stayflow.functions.common import safe_divide
from stayflow.operators.joins import lookup, tiled_join
from stayflow.operators.overlap import Overlaps, symmetrize_pairs
from stayflow.recommend.co_booking import with_popularity
from stayflow.scratch import materialize


def _total_guest_count(links: DataFrame) -> Column:
    return links.agg(count_distinct("guest_id")).scalar()


def city_affinity(wide: DataFrame) -> DataFrame:
    """Return each city pair with shared guests and its lift, the ratio of observed to expected shared guests."""
    visits = materialize(wide.select("guest_id", "country", "city").dropna().distinct())
    visits_with_popularity = with_popularity(visits, "country", "city")
    city_links = visits_with_popularity.selectExpr(
        "guest_id", "struct(item.country, item.city, item.guests) AS place"
    )
    return (
        Overlaps(city_links)
        .at_least(1)
        .selectExpr(
            "item.country AS country_a",
            "item.city AS city_a",
            "partner.country AS country_b",
            "partner.city AS city_b",
            "item.guests AS guests_a",
            "partner.guests AS guests_b",
            "shared AS shared_guests",
        )
        .withColumn(
            "lift",
            safe_divide("shared_guests", "guests_a")
            * safe_divide(_total_guest_count(visits), "guests_b"),
        )
    )


def _frequent_triples(
    baskets: DataFrame, pairs: DataFrame, min_support: int
) -> DataFrame:
    """Return frequent itemsets ``(a, b, c)`` with their ``support`` and the support of each constituent pair.

    Candidates are the triangles in the graph of frequent pairs. Support is counted over the guests of each candidate's
    rarest item, so popular listings and large baskets do not cause a join explosion.
    """
    wedges = tiled_join(
        pairs.toDF("a", "b", "ab"), pairs.toDF("a", "c", "ac"), ["a"]
    ).where("b < c")
    triangles = materialize(
        lookup(wedges, pairs.toDF("b", "c", "bc"), ["b", "c"], "inner")
    )
    candidate_ids = triangles.selectExpr(
        *(f"{name}.listing_id AS {name}_id" for name in "abc")
    )
    booked = baskets.select("guest_id", "item.listing_id")

    guests_a = tiled_join(
        candidate_ids.select("a_id", "b_id").distinct(),
        booked.toDF("guest_id", "a_id"),
        ["a_id"],
    )
    guests_ab = materialize(
        guests_a.join(
            booked.toDF("guest_id", "b_id"), ["guest_id", "b_id"], "left_semi"
        )
    )
    guests_abc = tiled_join(guests_ab, candidate_ids, ["a_id", "b_id"])
    guests_abc = guests_abc.join(
        booked.toDF("guest_id", "c_id"), ["guest_id", "c_id"], "left_semi"
    )
    counts = (
        guests_abc.groupBy(*candidate_ids.columns)
        .agg(count("*").alias("support"))
        .where(col("support") >= min_support)
    )
    return triangles.join(
        counts, [expr(f"{name}.listing_id = {name}_id") for name in "abc"]
    )


def mine_association_rules(links: DataFrame, min_support: int = 5) -> DataFrame:
    """Mine association rules with one or two antecedent listings, supported by at least ``min_support`` guests."""
    baskets = with_popularity(links, "listing_id")
    pairs = materialize(Overlaps(baskets).at_least(min_support))
    pair_rules = symmetrize_pairs(pairs).selectExpr(
        "array(item.listing_id) AS given",
        "item.guests AS given_support",
        "partner AS outcome",
        "shared AS support",
    )
    rule_structs = ", ".join(
        f"struct(array({x}.listing_id, {y}.listing_id) AS given, {x}{y} AS given_support, {z} AS outcome)"
        for x, y, z in ("abc", "acb", "bca")
    )
    triple_rules = _frequent_triples(baskets, pairs, min_support).selectExpr(
        f"inline(array({rule_structs}))", "support"
    )
    confidence = safe_divide("support", "given_support")
    return pair_rules.unionByName(triple_rules).select(
        concat_ws(",", sort_array("given").cast("array<string>")).alias(
            "if_listing_ids"
        ),
        col("outcome.listing_id").alias("then_listing_id"),
        "support",
        confidence.alias("confidence"),
        (confidence / safe_divide("outcome.guests", _total_guest_count(links))).alias(
            "lift"
        ),
    )


def _with_prefix_positions(baskets: DataFrame) -> DataFrame:
    """Return each link with its guest's basket ``size`` and ``rarer``, a lower bound on its position in the basket.

    Items are ordered by popularity, then by hash bucket. Positions come from a histogram over both, so no task sorts
    an entire basket. Items in the same bucket share the earliest position, which can only lengthen a prefix.
    """
    bucketed = baskets.selectExpr(
        "guest_id", "item.*", "pmod(xxhash64(item.listing_id), 256) AS bucket"
    )
    guest_window = Window.partitionBy("guest_id")
    histogram = bucketed.groupBy("guest_id", "guests", "bucket").count()
    positions = histogram.withColumns(
        {
            "size": F.sum("count").over(guest_window),
            "rarer": F.sum("count").over(guest_window.orderBy("guests", "bucket"))
            - col("count"),
        }
    )
    return bucketed.join(positions, ["guest_id", "guests", "bucket"]).select(
        "listing_id", "guest_id", "size", "rarer"
    )


def similar_guests(
    links: DataFrame, min_jaccard: float = 0.5, min_listings: int = 3
) -> DataFrame:
    """Return all guest pairs with at least ``min_listings`` listings each and Jaccard similarity >= ``min_jaccard``.

    Prefix filtering (Xiao et al., 2008) has no false negatives: two qualifying sets must share one of their rarest
    listings. A listing booked by every guest sorts last in every set, so it generates no candidates.
    """
    if not 0 < min_jaccard <= 1:
        raise ValueError(
            f"min_jaccard must be above 0 and at most 1, not {min_jaccard}"
        )
    # Filter with a slightly lower threshold so that floating-point error cannot drop a pair on the boundary.
    relaxed_threshold = min_jaccard - 1e-9
    overlap_ratio = relaxed_threshold / (1 + relaxed_threshold)
    positions = materialize(
        _with_prefix_positions(with_popularity(links, "listing_id")).where(
            col("size") >= min_listings
        )
    )

    def select_prefixes(side: str, min_fraction: float) -> DataFrame:
        """Return the links whose suffix (``rest``, including the link) is at least ``min_fraction`` of the set."""
        prefix_links = positions.where(
            col("size") - col("rarer") >= min_fraction * col("size")
        )
        return prefix_links.selectExpr(
            "listing_id",
            f"guest_id AS {side}",
            f"size AS {side}_size",
            f"size - rarer AS {side}_rest",
        )

    pair_cols = ["small", "large", "small_size", "large_size"]
    candidates = (
        tiled_join(
            select_prefixes("small", 2 * overlap_ratio),
            select_prefixes("large", relaxed_threshold),
            ["listing_id"],
        )
        .where("(small_size, small) < (large_size, large)")
        .where(
            f"least(small_rest, large_rest) >= {overlap_ratio} * (small_size + large_size)"
        )
        .select(*pair_cols)
        .distinct()
    )
    booked = positions.select("listing_id", "guest_id")
    return (
        tiled_join(
            materialize(candidates), booked.toDF("listing_id", "small"), ["small"]
        )
        .join(booked.toDF("listing_id", "large"), ["listing_id", "large"], "left_semi")
        .groupBy(*pair_cols)
        .agg(count("*").alias("shared_listings"))
        .select(
            least("small", "large").alias("guest_a"),
            greatest("small", "large").alias("guest_b"),
            "shared_listings",
            safe_divide(
                "shared_listings", expr("small_size + large_size - shared_listings")
            ).alias("jaccard"),
        )
        .where(col("jaccard") >= min_jaccard)
    )
