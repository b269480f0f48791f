import math

import numpy as np
import pytest

from stayflow.llm import queries
from stayflow.llm.embedding_dedup import embedding_duplicates
from stayflow.llm.multi_index import MultiIndex
from tests.comparison import assert_same_rows, rows_of
from tests.llm.corpora import (
    reference_connected_components,
    read_table_rows,
    with_conflicting_columns,
)


def make_embeddings_df(spark, rows):
    return with_conflicting_columns(
        spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    )


def unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def brute_force_dedup(rows: list[tuple]) -> list[tuple]:
    ids, vectors, labels = map(np.array, zip(*rows))
    adjacency = (unit(vectors) @ unit(vectors).T >= 0.98) & (labels[:, None] == labels)
    canonical_ids = reference_connected_components(ids[np.argwhere(adjacency)].tolist())
    return [
        (vec_id, count - 1, canonical_ids[vec_id], canonical_ids[vec_id] == vec_id)
        for vec_id, count in zip(ids.tolist(), adjacency.sum(1).tolist())
    ]


def test_multi_index_probes_nearest_cells_in_distance_order():
    vectors = unit(np.random.default_rng(0).normal(size=(2000, 9)))
    index = MultiIndex.train(vectors, n_cells=400, min_cosine=0.9, target_recall=0.99)
    left_codebook, right_codebook = index.codebooks
    centroids = np.array(
        [[*left, *right] for left in left_codebook for right in right_codebook]
    )
    for vector, cells in zip(vectors[:200], index.visits(vectors[:200])):
        distances = ((centroids - vector) ** 2).sum(axis=1)
        assert cells == [
            cell
            for cell in np.argsort(distances)
            if distances[cell] <= distances.min() + index.slack
        ]


@pytest.mark.parametrize("target", [0.9, 0.999])
def test_multi_index_meets_target_recall_on_held_out_pairs_at_threshold(target):
    rng = np.random.default_rng(1)
    train_vectors, test_vectors, noise = unit(rng.normal(size=(3, 5000, 64)))
    orthogonal = unit(
        noise - test_vectors * (noise * test_vectors).sum(axis=1, keepdims=True)
    )
    index = MultiIndex.train(
        train_vectors, n_cells=1024, min_cosine=0.98, target_recall=target
    )
    probe_pairs = list(
        zip(
            index.visits(test_vectors),
            index.visits(0.98 * test_vectors + math.sqrt(1 - 0.98**2) * orthogonal),
        )
    )
    assert (
        np.mean(
            [
                left[0] not in right and right[0] not in left
                for left, right in probe_pairs
            ]
        )
        < 1.2 * (1 - target) + 0.002
    )
    assert np.mean([len(left) for left, _ in probe_pairs]) < 40


def test_clusters_match_brute_force_on_skewed_data(spark, nothing_fits_broadcast):
    rng = np.random.default_rng(2)
    centroids = unit(rng.normal(size=(400, 32)))
    vectors = centroids[
        np.where(np.arange(1500) % 3 == 0, 0, rng.integers(400, size=1500))
    ]
    vectors = (vectors + rng.normal(0, 0.01, vectors.shape)) * rng.uniform(
        0.1, 9, (1500, 1)
    )
    vectors[:40] = vectors[40:80]
    rows = list(
        zip(
            rng.permutation(1500).tolist(),
            vectors.tolist(),
            rng.integers(2, size=1500).tolist(),
        )
    )
    result_df = embedding_duplicates(
        make_embeddings_df(spark, rows), sample_rows=500, cell_rows=16, block_rows=100
    )
    assert_same_rows(rows_of(result_df), brute_force_dedup(rows))


def test_high_recall_and_no_false_positives_near_threshold(spark):
    rng = np.random.default_rng(3)
    vectors = unit(rng.normal(size=(300, 64))).repeat(10, axis=0) + rng.normal(
        0, 0.018, (3000, 64)
    )
    rows = [(vec_id, vector, 0) for vec_id, vector in enumerate(vectors.tolist())]
    actual_rows = sorted(
        rows_of(embedding_duplicates(make_embeddings_df(spark, rows), cell_rows=8))
    )
    actual_counts, exact_counts = (
        np.array([row[1] for row in result])
        for result in (actual_rows, brute_force_dedup(rows))
    )
    assert (
        actual_counts <= exact_counts
    ).all() and actual_counts.sum() >= 0.99 * exact_counts.sum() > 5000


def test_embedding_duplicates_handles_edge_cases(spark):
    unit_x = [1.0, 0.0]
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 0.0],
    ]
    unmatched_vectors = [*invalid_vectors, [1.0, 0.0, 0.0], [1.0, 0.21]]
    cases = [
        *[((1, unit_x, 7), (3, 1, True))] * 2,
        ((2, unit_x, 7), (3, 1, False)),
        ((3, [1e300, -1e298], 7), (3, 1, False)),
        ((4, [1e-300, 0.0], 7), (3, 1, False)),
        ((None, unit_x, 7), (0, None, True)),
        ((5, unit_x, 8), (0, 5, True)),
        *[((vec_id, unit_x, None), (0, vec_id, True)) for vec_id in (6, 7)],
        *[
            ((vec_id, vector, 7), (0, vec_id, True))
            for vec_id, vector in enumerate(unmatched_vectors, start=10)
        ],
    ]
    result_df = embedding_duplicates(
        make_embeddings_df(spark, [row for row, _ in cases])
    )
    assert_same_rows(
        rows_of(result_df), [(row[0], *expected) for row, expected in cases]
    )
    assert embedding_duplicates(make_embeddings_df(spark, [])).isEmpty()


def test_embedding_classes_match_brute_force_on_full_table(spark, medium_dir):
    expected = brute_force_dedup(
        read_table_rows(medium_dir, "embeddings", "vec_id", "embedding", "label")
    )
    assert_same_rows(rows_of(queries.embedding_classes(spark, medium_dir)), expected)
