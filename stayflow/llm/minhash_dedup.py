"""Near-duplicate document detection using an inverted-index join on MinHash signature coordinates.

1. Documents with identical shingle sets are linked up front and deduplicated to a single set.
2. Each set is added to the posting list of every (coordinate, value) in its signature. Two sets are a candidate pair
   if they collide in at least ``min_matches`` lists.
3. Prefix filtering: with posting lists sorted by ascending length, a candidate pair must collide before the last
   ``min_matches - 1`` lists of either set. Only this prefix is merged, so long lists of boilerplate cost nothing.
4. Component skipping: each set is first compared with the most central set it collides with, which resolves a cluster
   of near duplicates in linear time. The lists are then sorted by component, so merging can skip each set's entire
   component.
5. Every candidate pair that could still connect two components is verified against the full shingle sets.
"""

from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property, partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    col,
    count,
    explode,
    expr,
    greatest,
    lit,
    min_by,
    monotonically_increasing_id,
    posexplode,
    size,
    struct,
)

from stayflow.llm.columns import (
    TEXT_KEY,
    alias_columns,
    repartition_small_input,
    text_key_columns,
    sanitize_text,
)
from stayflow.llm.components import LINK_SCHEMA, connected_components
from stayflow.llm.groups import (
    TILE_KEY,
    flatten_list_column,
    find_group_bounds,
    map_groups,
    is_compared_in_tile,
    replicate_to_tiles,
)
from stayflow.llm.minhash import compute_match_threshold, shingle_set, sketch
from stayflow.operators.joins import lookup
from stayflow.scratch import frees_scratch, materialize

_POSTING_LIST_KEY = ("value", "coordinate")
_POSTING_TILE_KEY = (*_POSTING_LIST_KEY, *TILE_KEY)
_CANDIDATE_SCHEMA = "value long, coordinate int, low_block int, high_block int, set_id long, component long, partners array<long>"
# Each set counts as at least this many shingles, which caps the number of small sets per block.
_MIN_SET_WEIGHT = 2000


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and search parameters for near-duplicate detection.

    Attributes:
        shingle_words: Words per shingle.
        min_percent: Minimum Jaccard similarity (intersection over union), as a percentage.
        n_coordinates: Length of the MinHash signature.
        miss_probability: Probability that a pair at exactly ``min_percent`` has too few collisions to be compared.
        block_shingles: Approximate number of shingles per block when a long posting list is split. Bounds task memory
            and does not affect the result.
    """

    shingle_words: int = 5
    min_percent: int = 75
    n_coordinates: int = 128
    miss_probability: float = 1e-5
    block_shingles: int = 2_000_000

    @cached_property
    def min_matches(self) -> int:
        """Minimum number of signature collisions for a candidate pair."""
        return compute_match_threshold(
            self.n_coordinates, self.min_percent / 100, self.miss_probability
        )

    def accepts(self, overlap, left_size, right_size):
        """Check whether two sets meet the Jaccard threshold. Works on scalars, arrays or columns."""
        return 100 * overlap >= self.min_percent * (left_size + right_size - overlap)


@frees_scratch
def near_duplicate_classes(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Cluster ``doc_id`` and ``text`` rows into connected components of near duplicates.

    Returns one row per input row: ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in the component) and
    ``kept`` (whether that is the row's own id). Rows with null text, no words or a null id are never matched. Rows with
    the same id count as one document, which can match through any of its texts.
    """
    texts = docs.select(
        *alias_columns(text_key_columns()), sanitize_text().alias("text")
    )
    sketch_col = sketch(
        col("text"), similarity.shingle_words, similarity.n_coordinates
    ).alias("sketch")
    sketches = materialize(
        repartition_small_input(texts)
        .select(*TEXT_KEY, sketch_col)
        .select(*TEXT_KEY, "sketch.*")
    )

    valid_sketches = sketches.where("doc_id IS NOT NULL AND n_shingles > 0")
    sets = _deduplicate_sets(valid_sketches)
    canonical_docs = sets.where("copies > 1").selectExpr(
        "fingerprint", "doc_id AS original", "copies"
    )
    exact_matches = lookup(
        valid_sketches.select("doc_id", "fingerprint"),
        canonical_docs,
        ["fingerprint"],
        "inner",
        frequency="copies",
    )

    candidate_sets = materialize(
        sets.join(_compute_prefixes(sets, similarity.min_matches), "set_id")
    )
    candidate_texts = candidate_sets.join(texts, list(TEXT_KEY)).dropDuplicates(
        [*TEXT_KEY, "set_id"]
    )
    shingles = shingle_set(col("text"), similarity.shingle_words)
    candidate_sets = materialize(
        candidate_texts.withColumn("shingles", shingles).drop("text")
    )

    initial_components = connected_components(
        _link_to_central_sets(candidate_sets, similarity)
    )
    links = (
        _link_components(initial_components, candidate_sets, similarity)
        .union(initial_components)
        .union(exact_matches.select("doc_id", "original"))
    )
    components = connected_components(links).toDF("doc_id", "component")
    return sketches.join(components, "doc_id", "left").selectExpr(
        "doc_id",
        "n_shingles",
        "coalesce(component, doc_id) AS component_id",
        "component IS NULL AS kept",
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep each component's lowest-id document with all its columns, deduplicating rows on id and text."""
    duplicate_ids = (
        near_duplicate_classes(docs, similarity).where("NOT kept").select("doc_id")
    )
    canonical_docs = docs.select(
        struct("*").alias("row"), *alias_columns(text_key_columns())
    ).join(duplicate_ids, "doc_id", "left_anti")
    return canonical_docs.dropDuplicates(list(TEXT_KEY)).select("row.*")


def _deduplicate_sets(sketches: DataFrame) -> DataFrame:
    """Return one row per distinct shingle set, with a ``set_id``, its count (``copies``) and its smallest text key."""
    first_record = min_by(
        struct(*TEXT_KEY, "n_shingles", "signature"), struct(*TEXT_KEY)
    ).alias("first")
    grouped = sketches.groupBy("fingerprint").agg(
        first_record, count("*").alias("copies")
    )
    set_id = monotonically_increasing_id().alias("set_id")
    return materialize(grouped.select(set_id, "fingerprint", "copies", "first.*"))


def _compute_prefixes(sets: DataFrame, min_matches: int) -> DataFrame:
    """Compute ``prefix`` coordinates and ``centrality`` for sets in at least ``min_matches`` shared posting lists."""
    postings = sets.select(
        "set_id", posexplode("signature").alias("coordinate", "value")
    )
    list_lengths = materialize(
        postings.groupBy(*_POSTING_LIST_KEY)
        .agg(count("*").alias("length"))
        .where("length > 1")
    )
    shared_postings = lookup(
        postings, list_lengths, _POSTING_LIST_KEY, "inner", frequency="length"
    )
    sorted_lists = shared_postings.groupBy("set_id").agg(
        expr("sort_array(collect_list(struct(length, coordinate))) AS lists"),
        F.sum("length").alias("centrality"),
    )
    return sorted_lists.where(size("lists") >= min_matches).selectExpr(
        "set_id",
        f"slice(lists.coordinate, 1, size(lists) - {min_matches} + 1) AS prefix",
        "centrality",
    )


def _build_prefix_postings(sets: DataFrame) -> DataFrame:
    return sets.withColumn("coordinate", explode("prefix")).withColumn(
        "value", expr("signature[coordinate]")
    )


def _link_to_central_sets(
    candidate_sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return verified links from each set to the most central set in its prefix posting lists."""
    postings = _build_prefix_postings(candidate_sets).select(
        *_POSTING_LIST_KEY, "set_id", "centrality"
    )
    most_central = F.max(struct("centrality", "set_id")).alias("head")
    list_centers = postings.groupBy(*_POSTING_LIST_KEY).agg(
        most_central, count("*").alias("length")
    )
    postings_with_center = lookup(
        postings, list_centers, _POSTING_LIST_KEY, "inner", frequency="length"
    )
    assignments = (
        postings_with_center.groupBy("set_id")
        .agg(expr("max(head).set_id AS leader"))
        .where("set_id != leader")
    )

    sets = candidate_sets.select(
        "set_id", struct("doc_id", "signature", "shingles", "n_shingles").alias("own")
    )
    pairs = sets.join(materialize(assignments), "set_id")
    pairs = lookup(
        pairs, sets.toDF("leader", "other"), ["leader"], "inner", spread_by=["set_id"]
    )
    collisions = size(array_intersect("own.signature", "other.signature"))
    overlap = size(array_intersect("own.shingles", "other.shingles")).cast("long")
    is_similar = similarity.accepts(
        overlap, col("own.n_shingles"), col("other.n_shingles")
    )
    return pairs.where((collisions >= similarity.min_matches) & is_similar).select(
        "own.doc_id", "other.doc_id"
    )


def _link_components(
    components: DataFrame, candidate_sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return enough verified links to merge all components connected by a near-duplicate pair."""
    labeled_sets = candidate_sets.join(
        components.toDF("doc_id", "family"), "doc_id", "left"
    ).selectExpr(
        "set_id",
        "coalesce(family, doc_id) AS component",
        "n_shingles",
        "prefix",
        "signature",
        # Truncated hashes are enough to count collisions, and halve the data replicated to every posting list.
        "transform(signature, value -> CAST(value & 2147483647 AS int)) AS digests",
    )
    postings = _build_prefix_postings(materialize(labeled_sets)).drop("signature")
    list_stats = postings.groupBy(*_POSTING_LIST_KEY).agg(
        expr("min(component) < max(component) AS is_mixed"), count("*").alias("length")
    )
    cross_component_postings = lookup(
        postings,
        materialize(list_stats.where("is_mixed")),
        _POSTING_LIST_KEY,
        "left_semi",
        ["set_id"],
        "length",
    )

    weight = greatest("n_shingles", lit(_MIN_SET_WEIGHT))
    tiled_postings = replicate_to_tiles(
        cross_component_postings,
        _POSTING_LIST_KEY,
        "set_id",
        similarity.block_shingles,
        weight,
    )
    generate_pairs = partial(_generate_candidate_pairs, similarity=similarity)
    candidates = map_groups(
        tiled_postings,
        _POSTING_TILE_KEY,
        generate_pairs,
        _CANDIDATE_SCHEMA,
        order=["component"],
    )
    with_shingles = materialize(candidates).join(
        candidate_sets.select("set_id", "shingles"), "set_id"
    )
    return map_groups(
        with_shingles,
        _POSTING_TILE_KEY,
        partial(_verify_candidates, similarity=similarity),
        LINK_SCHEMA,
    )


def _generate_candidate_pairs(postings: pa.Table, similarity: SimilarityConfig) -> dict:
    """Return the postings involved in a candidate pair, each with its ``partners`` from later rows of the same tile.

    To avoid duplicates, a pair is emitted only by the lowest-coordinate posting list common to both prefixes.
    """
    set_ids, coordinates, sizes, blocks, low_blocks, high_blocks = (
        postings[name].to_numpy()
        for name in ("set_id", "coordinate", "n_shingles", "block", *TILE_KEY)
    )
    digests = flatten_list_column(postings["digests"])[0].reshape(len(postings), -1)
    prefixes, offsets = flatten_list_column(postings["prefix"])
    in_prefix = np.zeros(digests.shape, bool)
    in_prefix[np.arange(len(postings)).repeat(np.diff(offsets)), prefixes] = True
    component_end = _find_group_ends(postings, [*_POSTING_TILE_KEY, "component"])
    tile_end = _find_group_ends(postings, _POSTING_TILE_KEY)

    partners: dict[int, np.ndarray] = {}
    is_paired = np.zeros(len(postings), bool)
    for row in np.flatnonzero(component_end < tile_end):
        other_rows = slice(component_end[row], tile_end[row])
        collisions = digests[other_rows] == digests[row]
        lower_coordinates = np.flatnonzero(in_prefix[row, : coordinates[row]])
        is_candidate = (
            (collisions.sum(axis=1) >= similarity.min_matches)
            & ~(
                collisions[:, lower_coordinates]
                & in_prefix[other_rows, lower_coordinates]
            ).any(axis=1)
            & similarity.accepts(
                np.minimum(sizes[other_rows], sizes[row]), sizes[other_rows], sizes[row]
            )
            & is_compared_in_tile(
                blocks[row], blocks[other_rows], low_blocks[row] == high_blocks[row]
            )
        )
        if is_candidate.any():
            partners[row] = set_ids[other_rows][is_candidate]
            is_paired[row] = True
            is_paired[other_rows] |= is_candidate
    rows = np.flatnonzero(is_paired)
    columns = {
        name: postings[name].take(rows)
        for name in (*_POSTING_TILE_KEY, "set_id", "component")
    }
    return {**columns, "partners": [partners.get(row, []) for row in rows]}


def _find_group_ends(table: pa.Table, key: Sequence[str]) -> np.ndarray:
    bounds = find_group_bounds(table, key)
    return bounds[1:].repeat(np.diff(bounds))


def _verify_candidates(candidates: pa.Table, similarity: SimilarityConfig) -> dict:
    """Compare full shingle sets and return links between components, skipping pairs that are already connected."""
    set_ids = candidates["set_id"].to_pylist()
    values, offsets = flatten_list_column(candidates["shingles"])
    shingles = {
        set_id: values[start:end]
        for set_id, (start, end) in zip(set_ids, pairwise(offsets))
    }
    component_by_set = dict(zip(set_ids, candidates["component"].to_pylist()))
    members = defaultdict(list)
    for set_id, component_id in component_by_set.items():
        members[component_id].append(set_id)

    links = {"vertex": [], "component": []}
    partners, offsets = flatten_list_column(candidates["partners"])
    for left, right in zip(
        np.repeat(set_ids, np.diff(offsets)).tolist(), partners.tolist()
    ):
        if component_by_set[left] == component_by_set[right]:
            continue
        overlap = len(
            np.intersect1d(shingles[left], shingles[right], assume_unique=True)
        )
        if similarity.accepts(overlap, len(shingles[left]), len(shingles[right])):
            smaller, larger = sorted(
                (component_by_set[left], component_by_set[right]),
                key=lambda c: len(members[c]),
            )
            links["vertex"].append(smaller)
            links["component"].append(larger)
            component_by_set.update(dict.fromkeys(members[smaller], larger))
            members[larger] += members.pop(smaller)
    return links
