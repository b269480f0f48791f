"""Synchronous Louvain community detection to find submarkets: groups of listings that compete for the same guests."""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, struct, when, xxhash64

from stayflow.graph.structure import relabel_edges
from stayflow.operators.joins import lookup
from stayflow.operators.overlap import Overlaps, symmetrize_pairs
from stayflow.scratch import IterationCheckpointer, frees_scratch, materialize


def _run_local_moves(
    edges: DataFrame, members: DataFrame, total_weight: int, iteration: int
) -> DataFrame:
    """Move each vertex to the neighbouring community with the highest modularity gain.

    Vertices are updated synchronously. To prevent two vertices from swapping communities, moves may only go down a
    pseudo-random ordering of the communities on even iterations, and only up the same ordering on the next iteration.
    """
    partners = members.selectExpr("item AS partner", "community", "degree")
    neighbours = lookup(
        edges.where("item != partner"),
        partners,
        ["partner"],
        "inner",
        frequency="degree",
    )
    candidates = (
        neighbours.selectExpr("item", "community", "weight")
        .union(members.selectExpr("item", "community", "0"))
        .groupBy("item", "community")
        .agg(F.sum("weight").alias("weight"))
    )
    volumes = members.groupBy("community").agg(F.sum("degree").alias("volume"))
    candidates = lookup(candidates, volumes, ["community"], "inner", frequency="volume")
    candidates = lookup(
        candidates,
        members.withColumnRenamed("community", "own"),
        ["item"],
        "inner",
        frequency="degree",
    )

    is_current = col("community") == col("own")
    volume_excluding_self = col("volume") - when(is_current, col("degree")).otherwise(0)
    gain = col("weight") - col("degree") * (volume_excluding_self / total_weight)
    best_community = F.min(struct(-gain, ~is_current, "community"))["community"]
    best_moves = candidates.groupBy("item", "degree", "own").agg(
        best_community.alias("best")
    )
    has_lower_hash = xxhash64(lit(iteration // 2), "best") < xxhash64(
        lit(iteration // 2), "own"
    )
    community = when(has_lower_hash == (iteration % 2 == 0), col("best")).otherwise(
        col("own")
    )
    return best_moves.select("item", "degree", community.alias("community"))


def _init_singleton_communities(edges: DataFrame) -> DataFrame:
    return (
        edges.groupBy("item")
        .agg(F.sum("weight").alias("degree"))
        .withColumn("community", col("item"))
    )


def _compute_modularity(
    edges: DataFrame, members: DataFrame, total_weight: int
) -> float:
    """Compute modularity using exact integer sums, so that row order cannot affect convergence."""
    # Edges are stored in both directions, so keep one direction and double its weight (except for self-loops).
    undirected = edges.where("item <= partner").withColumn(
        "weight", expr("IF(item = partner, 1, 2) * weight")
    )
    intra = relabel_edges(
        undirected, members.select("item", "community", "degree"), "degree"
    ).where("item = partner")
    volumes = members.groupBy("community").agg(
        F.sum("degree").cast("decimal(18, 0)").alias("volume")
    )
    terms = intra.selectExpr("weight", "0 AS square").union(
        volumes.selectExpr("0", "volume * volume")
    )
    intra_weight, sum_squared_volumes = terms.agg(
        F.sum("weight"), F.sum("square")
    ).first()
    return (
        (intra_weight or 0) * total_weight - int(sum_squared_volumes or 0)
    ) / total_weight**2


@frees_scratch
def _optimize_modularity(
    edges: DataFrame, total_weight: int, tolerance: float
) -> DataFrame:
    """Run local moves until an even/odd pair of iterations improves modularity by at most ``tolerance``.

    Iterations that do not improve modularity are rejected.
    """
    members = materialize(_init_singleton_communities(edges))
    modularity = prev_modularity = _compute_modularity(edges, members, total_weight)
    # At most three consecutive iterations are rejected before the loop ends.
    checkpointer = IterationCheckpointer(keep=4)
    for iteration in count():
        new_members = checkpointer.store(
            _run_local_moves(edges, members, total_weight, iteration)
        )
        if (
            new_modularity := _compute_modularity(edges, new_members, total_weight)
        ) > modularity:
            members, modularity = new_members, new_modularity
        if iteration % 2:
            if modularity - prev_modularity <= tolerance:
                return members
            prev_modularity = modularity


@frees_scratch
def listing_communities(
    links: DataFrame, min_shared: int = 2, tolerance: float = 0.005
) -> DataFrame:
    """Assign a community to each listing that shares at least ``min_shared`` guests with another listing.

    Local moves run until the modularity gain is at most ``tolerance``. Each community is then contracted into a single
    vertex for the next level, until a level produces no merges. Vertices only move along edges, so a community never
    spans multiple connected components. The result is deterministic.
    """
    edge_checkpointer = IterationCheckpointer()
    listing_checkpointer = IterationCheckpointer()
    edges = edge_checkpointer.store(
        symmetrize_pairs(
            Overlaps(links).at_least(min_shared).withColumnRenamed("shared", "weight")
        )
    )
    listings = listing_checkpointer.store(_init_singleton_communities(edges))
    total_weight = listings.agg(F.sum("degree")).first()[0] or 1
    while (
        not (members := _optimize_modularity(edges, total_weight, tolerance))
        .where("item != community")
        .isEmpty()
    ):
        moves = members.selectExpr("item AS community", "community AS moved_to")
        reassigned = lookup(listings, moves, ["community"], "inner")
        listings = listing_checkpointer.store(
            reassigned.selectExpr("item", "degree", "moved_to AS community")
        )
        merged = relabel_edges(
            edges, members.select("item", "community", "degree"), "degree"
        ).groupBy("item", "partner")
        edges = edge_checkpointer.store(merged.agg(F.sum("weight").alias("weight")))

    stats = listings.groupBy("community").agg(
        F.min("item").alias("community_id"), F.count("*").alias("community_size")
    )
    enriched = lookup(listings, stats, ["community"], "inner")
    return enriched.selectExpr(
        "item AS listing_id", "community_id", "community_size", "degree AS link_weight"
    )
