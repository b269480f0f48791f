"""Structural analysis of the booking graph: connected components, hop distances and k-core.

Each algorithm runs to convergence with no iteration limit and checkpoints every iteration to shared storage. ``links``
must be materialized, distinct ``(guest_id, listing_id)`` rows.
"""

from functools import reduce
from itertools import count, cycle

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, min_by, struct, when, xxhash64

from stayflow.functions.common import to_graph_string
from stayflow.graph.lookups import ListingId, matches_listing_id
from stayflow.graph.model import GUEST, HOST, LISTING, Graph
from stayflow.operators.joins import lookup
from stayflow.operators.overlap import symmetrize_pairs
from stayflow.scratch import IterationCheckpointer, frees_scratch, materialize

VERTEX_ID_COLUMNS = ("guest_id", "listing_id")

# Prune processed edges after this many iterations, and again each time the iteration count doubles.
_FIRST_PRUNE_STEP = 4


def _should_prune(step: int) -> bool:
    return step >= _FIRST_PRUNE_STEP and step.bit_count() == 1


def relabel_edges(
    edges: DataFrame, labels: DataFrame, frequency: str | None = None
) -> DataFrame:
    """Replace both endpoints of ``(item, partner, ...)`` edges using a ``(vertex, label)`` mapping.

    If a third column of ``labels`` identifies high-degree vertices, pass its name as ``frequency`` to avoid a count.
    """
    relabelled = edges
    for endpoint in ("item", "partner"):
        mapping = labels.toDF(endpoint, f"new_{endpoint}", *labels.columns[2:])
        relabelled = lookup(
            relabelled, mapping, [endpoint], "inner", frequency=frequency
        ).drop(*labels.columns[2:])
    return relabelled.selectExpr(
        "new_item AS item", "new_partner AS partner", *edges.columns[2:]
    )


def _pick_representative(id_col: str, hub: int | None, seed: int) -> Column:
    """Aggregate to ``hub`` if it is in the group, otherwise to a pseudo-random member. Id hashes are unique."""
    return min_by(
        id_col,
        when(col(id_col) == hub, -(2**63)).otherwise(xxhash64(lit(seed), id_col)),
    )


def _label_components(edges: DataFrame, hub: int | None) -> DataFrame:
    """Return ``(item, label)`` for each vertex of the ``(item, partner)`` edges, one label per connected component.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020): each vertex merges into its neighbourhood's
    representative, shrinking the graph by a constant factor per iteration regardless of its diameter. ``hub`` is always
    preferred as the representative, so it absorbs the giant component of a real graph within a few iterations.
    """
    label_history = []
    checkpointer = IterationCheckpointer()
    edges = checkpointer.store(edges.where("item != partner"))
    for seed in count(1):
        neighbourhoods = symmetrize_pairs(edges).selectExpr(
            "item", "explode(array(item, partner)) AS member"
        )
        labels = materialize(
            neighbourhoods.groupBy("item").agg(
                _pick_representative("member", hub, seed).alias("label")
            )
        )
        label_history.append(labels)
        contracted = relabel_edges(edges, labels).where("item != partner")
        canonical_edges = contracted.selectExpr(
            "least(item, partner) AS item", "greatest(item, partner) AS partner"
        )
        edges = checkpointer.store(canonical_edges.distinct())
        if edges.isEmpty():
            break

    labels = label_history.pop()
    for previous_labels in reversed(label_history):
        joined = lookup(previous_labels, labels.toDF("label", "later"), ["label"])
        labels = materialize(
            joined.selectExpr("item", "coalesce(later, label) AS label")
        )
    return labels


@frees_scratch
def components(links: DataFrame) -> DataFrame:
    """Return each listing's connected component, identified by its minimum listing id, with listing and guest counts."""
    top_listing = (
        links.groupBy("listing_id").count().orderBy(desc("count"), "listing_id").first()
    )
    hub = None if top_listing is None else top_listing.listing_id
    # Guests only serve to connect listings, so replace each guest with one of their listings as a representative.
    representatives = materialize(
        links.groupBy("guest_id").agg(
            _pick_representative("listing_id", hub, seed=0).alias("partner")
        )
    )
    edges = lookup(links, representatives, ["guest_id"], "inner").selectExpr(
        "listing_id AS item", "partner"
    )
    labels = _label_components(edges, hub)

    guest_counts = links.selectExpr("listing_id AS item", "0 AS guests").union(
        representatives.selectExpr("partner", "1")
    )
    listings = materialize(
        guest_counts.groupBy("item")
        .agg(F.sum("guests").alias("guests"))
        .join(labels, "item", "left")
        .selectExpr("item AS listing_id", "coalesce(label, item) AS label", "guests")
    )
    component_sizes = listings.groupBy("label").agg(
        F.min("listing_id").alias("component_id"),
        F.count("*").alias("n_listings"),
        F.sum("guests").alias("n_guests"),
    )
    return lookup(listings.drop("guests"), component_sizes, ["label"], "inner").drop(
        "label"
    )


def compute_hop_distances(graph: Graph, source_id: ListingId) -> DataFrame:
    """Compute undirected hop distances from a listing by breadth-first search. Unreachable vertices get null."""

    def to_party_edges(edges: DataFrame, label: str, id_col: str) -> DataFrame:
        party = struct(
            lit(label).alias("label"), to_graph_string(id_col).alias("vertex_id")
        )
        return (
            edges.select("listing_id", id_col)
            .distinct()
            .select("listing_id", party.alias("party"))
        )

    guest_edges = to_party_edges(graph.booked, GUEST.label, "guest_id")
    edges = materialize(
        guest_edges.union(to_party_edges(graph.hosted_by, HOST.label, "host_id"))
    )
    frontiers = [
        materialize(
            edges.select("listing_id").where(matches_listing_id(source_id)).distinct()
        )
    ]
    remaining_edges = edges
    checkpointer = IterationCheckpointer()
    for src_col, dst_col in cycle([("listing_id", "party"), ("party", "listing_id")]):
        if _should_prune(len(frontiers)):
            visited = reduce(DataFrame.union, frontiers[-2::-2])
            remaining_edges = checkpointer.store(
                lookup(remaining_edges, visited, [dst_col], "left_anti")
            )
        neighbours = (
            lookup(remaining_edges, frontiers[-1], [src_col], "left_semi")
            .select(dst_col)
            .distinct()
        )
        # The graph is bipartite (listings and parties), so a neighbour is either unvisited or in the previous frontier.
        frontier = materialize(
            neighbours.join(frontiers[-2], dst_col, "left_anti")
            if len(frontiers) > 1
            else neighbours
        )
        if frontier.isEmpty():
            break
        frontiers.append(frontier)

    def to_vertex_distances(df: DataFrame, hops: int | None) -> DataFrame:
        listing_cols = [
            lit(LISTING.label).alias("label"),
            to_graph_string("listing_id").alias("vertex_id"),
        ]
        vertex_cols = ["party.*"] if "party" in df.columns else listing_cols
        return df.select(*vertex_cols, lit(hops).cast("int").alias("hops"))

    all_vertices = [
        to_vertex_distances(edges.select(side), None) for side in edges.columns
    ]
    reachable = [
        to_vertex_distances(frontier, hops) for hops, frontier in enumerate(frontiers)
    ]
    return (
        reduce(DataFrame.union, all_vertices + reachable)
        .groupBy("label", "vertex_id")
        .agg(F.min("hops").alias("hops"))
    )


def compute_k_core(links: DataFrame, k: int = 5) -> DataFrame:
    """Return the vertices of the largest subgraph with all degrees at least ``k``, with their core and full degrees.

    Low-degree guests and listings are removed alternately. Only the edges of removed vertices are shuffled.
    """
    degree_checkpointers = {side: IterationCheckpointer() for side in VERTEX_ID_COLUMNS}
    edge_checkpointer = IterationCheckpointer()
    degree_aggs = F.count("*").alias("core_degree"), F.count("*").alias("full_degree")
    degrees = {
        side: degree_checkpointers[side].store(links.groupBy(side).agg(*degree_aggs))
        for side in VERTEX_ID_COLUMNS
    }
    is_below_k = col("core_degree") < k
    for step, (side, other_side) in enumerate(
        cycle([VERTEX_ID_COLUMNS, VERTEX_ID_COLUMNS[::-1]])
    ):
        if _should_prune(step):
            for endpoint in VERTEX_ID_COLUMNS:
                links = lookup(links, degrees[endpoint], [endpoint], "left_semi")
            links = edge_checkpointer.store(links)
        removed_vertices = degrees[side].where(is_below_k).select(side)
        removed_edges = lookup(links, removed_vertices, [side], "left_semi")
        updated_degrees = (
            degrees[other_side]
            .union(
                removed_edges.selectExpr(
                    other_side, "-1 AS core_degree", "0 AS full_degree"
                )
            )
            .groupBy(other_side)
            .agg(
                F.sum("core_degree").alias("core_degree"),
                F.sum("full_degree").alias("full_degree"),
            )
            # Exclude previously removed vertices, which have only decrement rows.
            .where("full_degree > 0")
        )
        degrees[side] = degrees[side].where(~is_below_k)
        degrees[other_side] = materialize(updated_degrees)
        if degrees[other_side].where(is_below_k).isEmpty():
            break

    guests, listings = (
        degrees[side].select(
            lit(vertex_type.label).alias("label"),
            to_graph_string(side).alias("vertex_id"),
            "core_degree",
            "full_degree",
        )
        for side, vertex_type in zip(VERTEX_ID_COLUMNS, (GUEST, LISTING))
    )
    return guests.union(listings)
