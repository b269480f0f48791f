"""Near-duplicate embedding detection using an inverted multi-index, with exact cosine similarity verification."""

from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    count_distinct,
    lit,
    monotonically_increasing_id,
    pmod,
    xxhash64,
)

from stayflow.llm.components import connected_components, contract_to_stars
from stayflow.llm.groups import (
    TILE_KEY,
    flatten_list_column,
    find_group_bounds,
    map_groups,
    is_compared_in_tile,
    replicate_to_tiles,
)
from stayflow.llm.multi_index import MultiIndex
from stayflow.operators.joins import lookup
from stayflow.scratch import frees_scratch, materialize

MIN_COSINE = 0.98
TARGET_RECALL = 0.999
SAMPLE_ROWS = 32_768
CELL_ROWS = 256
BLOCK_ROWS = 4096

_CELL_KEY = ("label", "dimension", "cell")
_MATMUL_BATCH_ROWS = 256


@frees_scratch
def embedding_duplicates(
    vectors: DataFrame,
    min_cosine: float = MIN_COSINE,
    target_recall: float = TARGET_RECALL,
    sample_rows: int = SAMPLE_ROWS,
    cell_rows: int = CELL_ROWS,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Link (``vec_id``, ``embedding``, ``label``) rows with equal labels and cosine similarity >= ``min_cosine``.

    Codebooks are trained on at most ``sample_rows`` vectors, targeting about ``cell_rows`` vectors per cell. Each
    vector is indexed in one cell and probes enough cells to reach ``target_recall`` for pairs at exactly
    ``min_cosine``. Recall is higher for more similar pairs, and pairs below the threshold are never linked. Oversized
    cells are compared in tiles of two blocks of ``block_rows`` rows. Links are counted and contracted within each
    tile, so the full edge list is never materialized.

    Returns one row per input row: ``vec_id``, ``n_links``, ``component_id`` (the smallest id in the connected
    component) and ``kept`` (whether that id is the row's own). Vectors of different dimensions are not linked. A row
    has no links if its id, label or vector is null, or if the vector is empty, all zeros, or contains a null or
    non-finite value. Duplicate rows count as one vector, and rows with the same id belong to the same component.
    """
    if not 0 < min_cosine <= 1:
        raise ValueError(f"min_cosine must be above 0 and at most 1, got {min_cosine}")
    df = vectors.selectExpr(
        "CAST(vec_id AS long)",
        "CAST(label AS string)",
        "CAST(embedding AS array<double>)",
    )
    valid_vectors = df.dropna().where(
        "exists(embedding, x -> x != 0) AND forall(embedding, x -> abs(x) < CAST('Infinity' AS double))"
    )
    # Deduplicate identical vectors into one point with a copy count, so each is queried only once.
    distinct_vectors = valid_vectors.groupBy("label", "embedding").agg(
        F.min("vec_id").alias("first_id"), count_distinct("vec_id").alias("copies")
    )
    points = materialize(
        distinct_vectors.withColumn("point", monotonically_increasing_id())
    )
    members = lookup(
        df, points, ["label", "embedding"], spread_by=["vec_id"], frequency="copies"
    )
    point_expr = "IF(vec_id IS NULL, NULL, point) AS point"
    members = materialize(
        members.selectExpr("vec_id", point_expr, "first_id", "copies")
    )

    index = _train_index(points, min_cosine, target_recall, sample_rows, cell_rows)
    link_fn = partial(_link_tiles, min_cosine=min_cosine)
    tiled = replicate_to_tiles(
        _explode_probed_cells(points, index), _CELL_KEY, "point", block_rows
    )
    links = map_groups(
        tiled,
        [*_CELL_KEY, *TILE_KEY],
        link_fn,
        "point long, first_id long, n_links long, linked_id long",
    )
    links = materialize(links)

    components = connected_components(
        links.select("first_id", "linked_id").union(
            members.select("vec_id", "first_id")
        )
    )
    link_counts = links.groupBy("point").agg(F.sum("n_links").alias("n_links"))
    joined = lookup(members, link_counts, ["point"]).join(
        components.toDF("vec_id", "component"), "vec_id", "left"
    )
    return joined.selectExpr(
        "vec_id",
        "IF(point IS NULL, 0, coalesce(n_links, 0) + copies - 1) AS n_links",
        "coalesce(component, vec_id) AS component_id",
        "component IS NULL AS kept",
    )


def _train_index(
    points: DataFrame,
    min_cosine: float,
    target_recall: float,
    sample_rows: int,
    cell_rows: int,
) -> MultiIndex:
    n_points = points.count()
    hash_bucket = pmod(xxhash64("first_id", "embedding"), lit(max(n_points, 1)))
    sampled_points = (
        points.where(hash_bucket < sample_rows)
        .orderBy(hash_bucket, "first_id")
        .limit(sample_rows)
    )
    vectors = sampled_points.select("embedding").toArrow()["embedding"]
    sample = (
        _normalize_vectors(
            vectors, int(np.median(np.diff(flatten_list_column(vectors)[1])))
        )
        if len(vectors)
        else np.ones((1, 1))
    )
    return MultiIndex.train(
        sample, n_points // cell_rows + 1, min_cosine, target_recall
    )


def _explode_probed_cells(points: DataFrame, index: MultiIndex) -> DataFrame:
    """Return one row per point and probed ``cell``, along with the point's full list of probed ``cells``."""
    # Safe to broadcast: the index is smaller than its training sample.
    index_bc = points.sparkSession.sparkContext.broadcast(index)

    def get_probed_cells(vectors: pa.Array) -> pa.Array:
        return pa.array(
            index_bc.value.visits(
                _normalize_vectors(vectors, index_bc.value.dimension)
            ),
            pa.list_(pa.int64()),
        )

    with_cells = materialize(
        points.withColumn(
            "cells", arrow_udf(get_probed_cells, "array<long>")("embedding")
        )
    )
    return with_cells.selectExpr(
        "*", "size(embedding) AS dimension", "explode(cells) AS cell"
    )


def _normalize_vectors(
    vectors: pa.Array | pa.ChunkedArray, dimension: int
) -> np.ndarray:
    """L2-normalize vectors, then truncate or zero-pad to ``dimension``. Resizing never increases pairwise distances."""
    values, offsets = flatten_list_column(vectors)
    lengths = np.diff(offsets)
    # Scale by the largest absolute component first so that squaring extreme values does not overflow.
    values = values / np.maximum.reduceat(np.abs(values), offsets[:-1]).repeat(lengths)
    values /= np.sqrt(np.add.reduceat(values**2, offsets[:-1])).repeat(lengths)
    indices = offsets[:-1, None] + np.arange(dimension)
    return np.where(indices < offsets[1:, None], values.take(indices, mode="clip"), 0.0)


def _link_tiles(table: pa.Table, min_cosine: float) -> dict:
    """Return the link count and smallest connected id for each linked row, both computed within the row's tile."""
    first_ids = table["first_id"].to_numpy()
    copies = table["copies"].to_numpy()
    n_links = np.zeros(len(table), np.int64)
    linked_ids = first_ids.copy()
    for start, end in pairwise(find_group_bounds(table, [*_CELL_KEY, *TILE_KEY])):
        leaves = roots = np.empty(0, np.int64)
        for query_idx, match_idx in _find_tile_links(table[start:end], min_cosine):
            query_idx = start + query_idx
            match_idx = start + match_idx
            np.add.at(n_links, query_idx, copies[match_idx])
            np.add.at(n_links, match_idx, copies[query_idx])
            leaves, roots = contract_to_stars(
                np.append(leaves, query_idx), np.append(roots, match_idx)
            )
        linked_ids[leaves] = first_ids[roots]
    columns = {
        "point": table["point"].to_numpy(),
        "first_id": first_ids,
        "n_links": n_links,
        "linked_id": linked_ids,
    }
    return {name: values[n_links > 0] for name, values in columns.items()}


def _find_tile_links(
    tile: pa.Table, min_cosine: float
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of row index pairs linking the vectors that probe a cell to the vectors indexed in it.

    If two vectors probe each other's cells, the link is emitted once, with the smaller point id as the query.
    """
    cell, dimension, low_block, high_block = (
        tile[name][0].as_py() for name in ("cell", "dimension", *TILE_KEY)
    )
    probed_cells, offsets = flatten_list_column(tile["cells"])
    assigned_cells = probed_cells[offsets[:-1]]
    indexed_rows = np.flatnonzero(assigned_cells == cell)
    if not len(indexed_rows):
        return
    points = tile["point"].to_numpy()
    blocks = tile["block"].to_numpy()
    probe_keys = probed_cells * len(tile) + np.arange(len(tile)).repeat(
        np.diff(offsets)
    )
    vectors = _normalize_vectors(tile["embedding"], dimension)
    indexed_vectors = vectors[indexed_rows].T
    for start in range(0, len(tile), _MATMUL_BATCH_ROWS):
        rows, columns = np.nonzero(
            vectors[start : start + _MATMUL_BATCH_ROWS] @ indexed_vectors >= min_cosine
        )
        query_idx = start + rows
        match_idx = indexed_rows[columns]
        is_mutual = np.isin(
            assigned_cells[query_idx] * len(tile) + match_idx, probe_keys
        )
        should_emit = ~is_mutual | (points[query_idx] < points[match_idx])
        should_emit &= is_compared_in_tile(
            blocks[query_idx], blocks[match_idx], low_block == high_block
        )
        if should_emit.any():
            yield query_idx[should_emit], match_idx[should_emit]
