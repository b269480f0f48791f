"""Random-walk listing scores over materialized, distinct ``(guest_id, listing_id)`` edges."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from stayflow.graph.lookups import ListingId, matches_listing_id, shared_guests
from stayflow.operators.propagation import EDGES_PER_SLICE, Side, both_sides
from stayflow.scratch import IterationCheckpointer

STEPS = 20
DAMPING = 0.85

_CHECKPOINT_INTERVAL = 4


def _run_personalized_pagerank(
    guests: Side,
    listings: Side,
    restart_scores: dict[Side, Column],
    steps: int,
    damping: float,
) -> DataFrame:
    """Return ``listing_id``, ``degree`` and ``score`` after ``steps`` iterations of personalized PageRank.

    ``restart_scores`` is both the initial and the restart distribution. Listing scores depend only on the previous
    iteration's guest scores and vice versa, so each iteration computes one side of the bipartite graph.
    """
    src, dst = (guests, listings) if steps % 2 else (listings, guests)
    contribution = col("score") / col("degree")
    damped_scores = {
        side: damping * col("score") + (1 - damping) * score
        for side, score in restart_scores.items()
    }
    scores = src.degrees.withColumn("score", restart_scores[src])
    checkpointer = IterationCheckpointer()
    for step in range(1, steps + 1):
        scores = src.send(scores.withColumn("score", contribution)).withColumn(
            "score", damped_scores[dst]
        )
        if step % _CHECKPOINT_INTERVAL == 0 or step == steps:
            scores = checkpointer.store(scores)
        src, dst = dst, src
    return scores


def listing_pagerank(
    links: DataFrame,
    steps: int = STEPS,
    damping: float = DAMPING,
    edges_per_slice: int = EDGES_PER_SLICE,
) -> DataFrame:
    """Return each listing's guest count and PageRank. Guest and listing scores together sum to 1."""
    with both_sides(links, edges_per_slice) as (guests, listings):
        uniform = lit(1 / max(guests.size + listings.size, 1))
        scores = _run_personalized_pagerank(
            guests, listings, {guests: uniform, listings: uniform}, steps, damping
        )
    return scores.withColumnRenamed("degree", "n_guests")


def find_related_by_random_walk(
    links: DataFrame,
    target: ListingId,
    steps: int = STEPS,
    damping: float = DAMPING,
    edges_per_slice: int = EDGES_PER_SLICE,
) -> DataFrame:
    """Return other listings reached by a random walk with restart at ``target``, with scores and shared guest counts."""
    is_target = matches_listing_id(target)
    with both_sides(links, edges_per_slice) as (guests, listings):
        scores = _run_personalized_pagerank(
            guests,
            listings,
            {guests: lit(0.0), listings: is_target.cast("double")},
            steps,
            damping,
        )
    related = scores.where(~is_target & (col("score") > 0)).drop("degree")
    return related.join(shared_guests(links, target), "listing_id", "left").fillna(
        {"shared_guests": 0}
    )
