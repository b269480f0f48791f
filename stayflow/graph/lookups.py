"""Graph lookup queries. A query with no matches returns an empty DataFrame."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, count_distinct, desc, lit

from stayflow.functions.common import contains_ci, to_graph_string
from stayflow.graph.model import (
    EDGES,
    ELEMENTS,
    GUEST,
    LISTING,
    OTHER_VERTEX_BY_EDGE,
    VERTICES,
    Graph,
    GraphStore,
)
from stayflow.operators.joins import lookup
from stayflow.operators.ranking import DEFAULT_TOP_N, WINDOW_GROUP_LIMIT, top_k
from stayflow.operators.stacking import union_tables
from stayflow.scratch import materialize

# A listing ID as an integer or a numeric string.
ListingId = int | str | None

# Listing columns returned by city searches, recommendations and detail lookups.
SEARCH_COLUMNS = ("city", "property_type", "room_type", "price_tag")
RECOMMENDATION_COLUMNS = (*SEARCH_COLUMNS, "capacity")
DETAIL_COLUMNS = (
    "city",
    "country",
    "property_type",
    "room_type",
    "price_per_night",
    "price_tag",
    "capacity",
)
HOST_COLUMNS = ("host_name", "host_tier", "is_superhost", "years_as_host")


def matches_listing_id(listing_id: ListingId) -> Column:
    """Return a predicate matching ``listing_id``, cast to the stored key type. An invalid ID matches no listing."""
    return col("listing_id").eqNullSafe(lit(listing_id).try_cast("long"))


def cast_ids_to_string(df: DataFrame) -> DataFrame:
    """Cast all listing ID columns to string."""
    return df.withColumns(
        {
            name: to_graph_string(name)
            for name in df.columns
            if name.endswith("listing_id")
        }
    )


def get_most_booked_listing_id(listings: DataFrame) -> int | None:
    """Return the listing ID with the most ``total_bookings`` (lowest ID on ties), or ``None`` for empty input."""
    top_listing = (
        listings.orderBy(desc("total_bookings"), "listing_id")
        .select("listing_id")
        .first()
    )
    return None if top_listing is None else top_listing.listing_id


def shared_guests(booked: DataFrame, listing_id: ListingId) -> DataFrame:
    """Count the distinct guests that each other listing shares with the target listing.

    Edges are shuffled at most once, for the semi join with the target's guests; adaptive query execution handles skew
    from high-degree guests. Only the edges of matching guests are aggregated.
    """
    is_target = matches_listing_id(listing_id)
    target_guests = materialize(booked.where(is_target).select("guest_id").distinct())
    co_bookings = booked.where(~is_target).join(target_guests, "guest_id", "left_semi")
    return co_bookings.groupBy("listing_id").agg(
        count_distinct("guest_id").alias("shared_guests")
    )


def recommend(
    graph: Graph, listing_id: ListingId, top_n: int = DEFAULT_TOP_N
) -> DataFrame:
    """Recommend the listings that share the most guests with the given listing."""
    top_listings = top_k(
        shared_guests(graph.booked, listing_id), "shared_guests", top_n, ["listing_id"]
    )
    enriched = top_listings.join(graph.listings, "listing_id").select(
        "rank", "listing_id", *RECOMMENDATION_COLUMNS, "shared_guests"
    )
    ordered = cast_ids_to_string(enriched).orderBy("rank")
    # For small results, a limit avoids the sampling pass of a global sort.
    return ordered.limit(top_n) if top_n <= WINDOW_GROUP_LIMIT else ordered


def recommend_brief(
    graph: Graph, listing_id: ListingId, top_n: int = DEFAULT_TOP_N
) -> DataFrame:
    """Return the output of ``recommend`` without the ``capacity`` column."""
    return recommend(graph, listing_id, top_n).drop("capacity")


def _get_host_profiles(graph: Graph) -> DataFrame:
    return graph.hosts.withColumnsRenamed({"name": "host_name", "tier": "host_tier"})


def join_listings_with_hosts(graph: Graph) -> DataFrame:
    """Join listings to their hosts, dropping listings without a host. IDs keep their native type."""
    hosted_listings = graph.listings.join(graph.hosted_by, "listing_id")
    enriched = lookup(
        hosted_listings,
        _get_host_profiles(graph),
        ["host_id"],
        spread_by=["listing_id"],
    )
    return enriched.select("listing_id", *DETAIL_COLUMNS, *HOST_COLUMNS)


def listing_details_all(graph: Graph, ids: DataFrame | None = None) -> DataFrame:
    """Return details for all listings, or only for those whose ``listing_id`` is in ``ids``."""
    if ids is not None:
        graph = graph._replace(
            listings=graph.listings.join(
                ids.select("listing_id").distinct(), "listing_id"
            )
        )
    return cast_ids_to_string(join_listings_with_hosts(graph))


def listing_details(graph: Graph, listing_id: ListingId) -> DataFrame:
    """Return details for one listing. ID filters are pushed down to every table scan."""
    hosted_by = graph.hosted_by.where(matches_listing_id(listing_id))
    hosts = graph.hosts.where(
        col("host_id") == hosted_by.agg(F.min("host_id")).scalar()
    )
    listings = graph.listings.where(matches_listing_id(listing_id))
    return listing_details_all(
        graph._replace(listings=listings, hosted_by=hosted_by, hosts=hosts)
    )


def vertex_with_edges(
    store: GraphStore, label: str, vertex_id: int | str | None
) -> DataFrame:
    """Return one row per incident edge of a stored ``Guest``, ``Listing`` or ``Host``, with the main properties.

    ID filters are pushed down to every table scan. Returns no rows if the ID is null or not found under the label.
    """
    vertex_type = next(
        (element for element in VERTICES if element.label == label), None
    )
    if vertex_type is None:
        raise ValueError(f"Unknown label {label!r}")
    (key,) = vertex_type.key
    target_id = lit(vertex_id).try_cast("string" if vertex_type is GUEST else "long")
    is_target = col(key) == target_id
    graph = store.read(by_other_end=vertex_type is not LISTING)
    subgraph = Graph(
        *(
            df.where(is_target if key in element.key else "false")
            for element, df in zip(ELEMENTS, graph)
        )
    )

    edges = {}
    for edge, df in zip(EDGES, subgraph[len(VERTICES) :]):
        neighbour = (
            OTHER_VERTEX_BY_EDGE[edge.label] if vertex_type is LISTING else LISTING
        )
        neighbour_cols = {
            "neighbour_label": lit(neighbour.label),
            "neighbour_id": to_graph_string(*neighbour.key),
        }
        edges[edge.label] = df.withColumns(
            {"vertex_id": to_graph_string(target_id), **neighbour_cols}
        )
    # Safe to broadcast: IDs are unique within a label, so there is at most one row.
    vertex = broadcast(
        subgraph.vertices().select(
            "label", "vertex_id", "city", "price_tag", "name", "tier"
        )
    )
    booking_cols = (
        "booking_id",
        to_graph_string("booking_date").alias("booking_date"),
        "status",
        "total_amount",
    )
    joined = union_tables(edges, "edge_type").join(vertex, "vertex_id")
    return joined.select(
        *vertex.columns, "edge_type", "neighbour_label", "neighbour_id", *booking_cols
    )


def busiest_vertex(graph: Graph, label: str) -> int | str | None:
    """Return the ID of the highest-degree vertex with ``label`` (lowest ID on ties), or ``None`` if there is none."""
    (key,) = next(element.key for element in VERTICES if element.label == label)
    endpoints = {
        edge.label: df.select(key)
        for edge, df in zip(EDGES, graph[len(VERTICES) :])
        if key in edge.key
    }
    top_vertex = (
        union_tables(endpoints, "edge_type")
        .groupBy(key)
        .count()
        .orderBy(desc("count"), key)
        .first()
    )
    return None if top_vertex is None else top_vertex[key]


def get_searchable_listings(graph: Graph) -> DataFrame:
    """Select the listing columns returned by city searches. IDs keep their native type."""
    return graph.listings.select("listing_id", *SEARCH_COLUMNS, "total_bookings")


def top_listings_in_city(
    graph: Graph, city: str, top_n: int = DEFAULT_TOP_N
) -> DataFrame:
    """Return the most booked listings, ranked across all cities whose name contains ``city`` (case-insensitive)."""
    matching = get_searchable_listings(graph).where(contains_ci("city", lit(city)))
    return cast_ids_to_string(top_k(matching, "total_bookings", top_n, ["listing_id"]))


def aggregate_host_bookings(graph: Graph, by_host_id: bool = False) -> DataFrame:
    """Count bookings and booked listings per host profile, or per host ID if ``by_host_id`` is set."""
    listings = graph.listings.join(graph.hosted_by, "listing_id")
    totals = listings.groupBy("host_id").agg(
        F.sum("total_bookings").alias("bookings"), count("*").alias("listings")
    )
    return (
        totals.join(_get_host_profiles(graph), "host_id")
        .groupBy(*HOST_COLUMNS, *(["host_id"] if by_host_id else []))
        .agg(
            F.sum("bookings").alias("total_bookings"),
            F.sum("listings").alias("total_listings"),
        )
    )


def top_hosts(
    graph: Graph, top_n: int = DEFAULT_TOP_N, by_host_id: bool = False
) -> DataFrame:
    """Return the most booked hosts. Accounts with identical profiles are grouped unless ``by_host_id`` is set."""
    totals = aggregate_host_bookings(graph, by_host_id)
    return top_k(totals, "total_bookings", top_n, tie_break=totals.columns[:-2])


def get_top_host_accounts(graph: Graph, top_n: int = DEFAULT_TOP_N) -> DataFrame:
    """Return the most booked host accounts, with ``host_id`` cast to string. Ties are broken by lowest ID."""
    top_accounts = top_k(
        aggregate_host_bookings(graph, by_host_id=True),
        "total_bookings",
        top_n,
        ["host_id"],
    )
    host_id = to_graph_string("host_id").alias("host_id")
    return top_accounts.select(
        "rank", host_id, *HOST_COLUMNS, "total_bookings", "total_listings"
    )


def graph_stats(graph: Graph) -> DataFrame:
    """Return a single row with guest, listing, host and booking counts."""
    vertex_tables = {
        "guests": graph.guests,
        "listings": graph.listings,
        "hosts": graph.hosts,
    }
    vertex_counts = [
        df.agg(count("*")).scalar().alias(name) for name, df in vertex_tables.items()
    ]
    return graph.booked.agg(count("*").alias("bookings")).select(
        *vertex_counts, "bookings"
    )
