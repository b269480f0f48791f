"""Batch recommendations for all listings and guests. Counts are exact, and no guests are excluded."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, desc, isnull, struct, when

from stayflow.functions.common import safe_divide
from stayflow.graph.lookups import RECOMMENDATION_COLUMNS, cast_ids_to_string
from stayflow.graph.model import Graph
from stayflow.operators.joins import lookup
from stayflow.operators.overlap import Overlaps
from stayflow.operators.ranking import DEFAULT_TOP_N, top_k_per_group
from stayflow.operators.sizing import in_small_tasks
from stayflow.scratch import materialize


def build_guest_links(booked: DataFrame) -> DataFrame:
    """Return the distinct ``(guest_id, listing_id)`` pairs, materialized because they are read several times."""
    return materialize(booked.select("guest_id", "listing_id").distinct())


def build_guest_overlaps(booked: DataFrame) -> Overlaps:
    """Build the guest overlaps between listings from materialized bookings."""
    return Overlaps(booked.select("guest_id", "listing_id"), may_repeat=True)


def with_popularity(links: DataFrame, *key: str) -> DataFrame:
    """Materialize distinct links as ``guest_id`` and ``item``, a struct of the guest count (``guests``) and the key.

    Items then sort by ascending popularity, and item pairs carry both guest counts without another join.
    """
    guest_counts = links.groupBy(*key).agg(count("*").alias("guests"))
    return materialize(
        lookup(links, guest_counts, key, "inner").select(
            "guest_id", struct("guests", *key).alias("item")
        )
    )


def top_co_booked(
    overlaps: Overlaps, top_n: int = DEFAULT_TOP_N, targets: DataFrame | None = None
) -> DataFrame:
    """Return the top listings by shared guests for each listing, or each of ``targets``. Break ties by lowest id."""
    pairs = overlaps.nearest(top_n, targets).toDF(
        "target_listing_id", "listing_id", "shared_guests"
    )
    ranked = top_k_per_group(
        pairs, ["target_listing_id"], [desc("shared_guests"), "listing_id"], top_n
    )
    return ranked.select("target_listing_id", "rank", "listing_id", "shared_guests")


def add_listing_details(ranked: DataFrame, listings: DataFrame) -> DataFrame:
    """Enrich ``top_co_booked`` rows with the vertex attributes of each recommended listing."""
    enriched = lookup(
        ranked, listings.select("listing_id", *RECOMMENDATION_COLUMNS), ["listing_id"]
    )
    return enriched.select(
        "target_listing_id",
        "rank",
        "listing_id",
        *RECOMMENDATION_COLUMNS,
        "shared_guests"
    )


def recommend_all(
    graph: Graph, top_n: int = DEFAULT_TOP_N, targets: DataFrame | None = None
) -> DataFrame:
    """Return the ``lookups.recommend`` result for every listing, or for each ``listing_id`` in ``targets``."""
    targets = None if targets is None else targets.select("listing_id").distinct()
    return cast_ids_to_string(
        add_listing_details(
            top_co_booked(build_guest_overlaps(graph.booked), top_n, targets),
            graph.listings,
        )
    )


def co_booking_counts(links: DataFrame, min_shared: int = 1) -> DataFrame:
    """Return all listing pairs with at least ``min_shared`` shared guests, where ``listing_a < listing_b``."""
    return (
        Overlaps(links)
        .at_least(min_shared)
        .toDF("listing_a", "listing_b", "shared_guests")
    )


def similar_listings(links: DataFrame, top_n: int = DEFAULT_TOP_N) -> DataFrame:
    """Return each listing's top matches by Jaccard similarity of guest sets, which normalizes for popularity."""
    # For equal overlap, the listing with fewer guests is more similar, matching the ``with_popularity`` item order.
    jaccard = safe_divide(
        "shared", col("item.guests") + col("partner.guests") - col("shared")
    )
    pairs = (
        Overlaps(with_popularity(links, "listing_id"))
        .nearest(top_n, score=jaccard)
        .select(
            "item.listing_id",
            col("partner.listing_id").alias("similar_listing_id"),
            col("shared").alias("shared_guests"),
            jaccard.alias("jaccard"),
        )
    )
    order_by = [desc("jaccard"), desc("shared_guests"), "similar_listing_id"]
    return top_k_per_group(pairs, ["listing_id"], order_by, top_n).select(
        "listing_id", "rank", *pairs.columns[1:]
    )


def recommend_for_guests(
    links: DataFrame, top_n: int = DEFAULT_TOP_N, per_listing: int = DEFAULT_TOP_N
) -> DataFrame:
    """Recommend listings co-booked with each guest's booked listings, excluding any the guest has already booked."""
    ranked = top_co_booked(Overlaps(links), per_listing).drop("rank")
    seed_listings = links.withColumnRenamed("listing_id", "target_listing_id")
    scores = (
        lookup(seed_listings, materialize(ranked), ["target_listing_id"], "inner")
        .groupBy("guest_id", "listing_id")
        .agg(F.sum("shared_guests").alias("score"), count("*").alias("n_sources"))
    )
    recommendations = top_k_per_group(
        exclude_booked(scores, links),
        ["guest_id"],
        [desc("score"), "listing_id"],
        top_n,
    )
    return recommendations.select(
        "guest_id", "rank", "listing_id", "score", "n_sources"
    )


def exclude_booked(candidates: DataFrame, links: DataFrame) -> DataFrame:
    """Return the ``(guest_id, listing_id)`` candidates that the guest has not booked."""
    return candidates.join(links, ["guest_id", "listing_id"], "left_anti")


@in_small_tasks
def recommend_with_fallback(
    booked: DataFrame, listings: DataFrame, top_n: int = DEFAULT_TOP_N
) -> DataFrame:
    """Recommend co-booked listings for every silver listing, falling back to the most booked listings in its city."""
    booking_counts = materialize(booked.groupBy("guest_id", "listing_id").count())
    locations = materialize(listings.select("listing_id", "country", "city"))
    targets = locations.withColumnRenamed("listing_id", "target_listing_id")
    # Avoid a semi-join: the optimizer would push it below the ranking, where a popular target is a hot key.
    co_booked = top_co_booked(Overlaps(booking_counts.drop("count")), top_n).join(
        targets, "target_listing_id"
    )

    # top_n + 1 per city is enough: a fallback is dropped only if it is the target or is already recommended.
    popularity = locations.dropna().join(
        booking_counts.groupBy("listing_id").agg(F.sum("count").alias("bookings")),
        "listing_id",
    )
    top_by_city = top_k_per_group(
        popularity, ["country", "city"], [desc("bookings"), "listing_id"], top_n + 1
    )
    fallbacks = lookup(targets, top_by_city, ["country", "city"], "inner").where(
        "listing_id != target_listing_id"
    )

    candidates = (
        co_booked.unionByName(fallbacks, allowMissingColumns=True)
        .groupBy("target_listing_id", "listing_id")
        .agg(
            F.max("shared_guests").alias("shared_guests"),
            F.max("bookings").alias("bookings"),
        )
        .withColumn("score", coalesce("shared_guests", "bookings"))
    )
    is_fallback = isnull("shared_guests")
    recommendations = top_k_per_group(
        candidates,
        ["target_listing_id"],
        [is_fallback, desc("score"), "listing_id"],
        top_n,
    )
    basis = when(is_fallback, "city").otherwise("co_booking").alias("basis")
    return recommendations.select(
        "target_listing_id", "rank", "listing_id", basis, "score"
    )
