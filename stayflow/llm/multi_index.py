"""An inverted multi-index (Babenko and Lempitsky, 2012) for unit vectors.

Each vector is split into two subvectors with separate codebooks, and each pair of codewords defines a cell of the
product grid. The squared distance to a cell is the sum of the squared distances to its two codewords, so cells can be
probed nearest first without enumerating the grid.
"""

import heapq
import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from typing import Self

import numpy as np

_SAMPLES_PER_CODEWORD = 16
_CALIBRATION_PAIRS = 20_000
_LLOYD_TOLERANCE = 1e-3
_MATMUL_BATCH_ROWS = 1024


@dataclass(frozen=True)
class MultiIndex:
    """Inverted multi-index defined by two codebooks and a search margin.

    Attributes:
        codebooks: Codebooks for the first and second subvectors.
        slack: A search probes every cell whose squared distance is within this margin of the nearest cell's.
    """

    codebooks: tuple[np.ndarray, np.ndarray]
    slack: float

    @classmethod
    def train(
        cls, sample: np.ndarray, n_cells: int, min_cosine: float, target_recall: float
    ) -> Self:
        """Fit about ``n_cells`` cells to a sample of unit vectors and calibrate the slack to reach the target recall.

        Recall is measured on worst-case pairs: held-out vectors and neighbors at exactly ``min_cosine``. A pair is
        found if either vector probes the other's cell.
        """
        rng = np.random.default_rng(0)
        n_codewords = max(
            min(math.ceil(math.sqrt(n_cells)), len(sample) // _SAMPLES_PER_CODEWORD), 1
        )
        train_set = sample[len(sample) // 4 :]
        holdout_set = sample[: len(sample) // 4 + 1]
        first_codebook, second_codebook = (
            _fit_k_means(subvectors, n_codewords, rng)
            for subvectors in _split_subvectors(train_set)
        )
        index = cls((first_codebook, second_codebook), slack=0.0)

        required_slack = []
        for _ in range(_CALIBRATION_PAIRS // _MATMUL_BATCH_ROWS):
            vectors, neighbors = _generate_threshold_pairs(holdout_set, min_cosine, rng)
            vector_dists = index._distances(vectors)
            neighbor_dists = index._distances(neighbors)
            required_slack.append(
                np.minimum(
                    _compute_required_slack(vector_dists, neighbor_dists),
                    _compute_required_slack(neighbor_dists, vector_dists),
                )
            )
        return replace(
            index,
            slack=float(
                np.quantile(
                    np.concatenate(required_slack), target_recall, method="higher"
                )
            ),
        )

    @property
    def dimension(self) -> int:
        """Dimensionality of the indexed vectors."""
        return sum(codebook.shape[1] for codebook in self.codebooks)

    def visits(self, vectors: np.ndarray) -> Iterator[list[int]]:
        """Yield the cells to probe for each unit vector, nearest first. The first is the vector's assigned cell."""
        for start in range(0, len(vectors), _MATMUL_BATCH_ROWS):
            first_dists, second_dists = self._distances(
                vectors[start : start + _MATMUL_BATCH_ROWS]
            )
            yield from map(self._traverse, first_dists, second_dists)

    def _distances(self, vectors: np.ndarray) -> list[np.ndarray]:
        """Return each subvector's squared distance to every codeword, minus that to its nearest codeword."""
        scores = (
            _score_codewords(subvectors, codebook)
            for subvectors, codebook in zip(_split_subvectors(vectors), self.codebooks)
        )
        return [score - score.min(axis=1, keepdims=True) for score in scores]

    def _traverse(self, first_dists: np.ndarray, second_dists: np.ndarray) -> list[int]:
        """List cells within the slack using the multi-sequence algorithm, keeping the grid frontier in a min-heap."""
        rows = self._within_slack(first_dists)
        columns = self._within_slack(second_dists)
        cells, frontier = [], [(0.0, 0, 0)]
        while frontier and frontier[0][0] <= self.slack:
            _, row, column = heapq.heappop(frontier)
            cells.append(rows[row][1] * len(second_dists) + columns[column][1])
            if column + 1 < len(columns):
                heapq.heappush(
                    frontier, (rows[row][0] + columns[column + 1][0], row, column + 1)
                )
            if column == 0 and row + 1 < len(rows):
                heapq.heappush(frontier, (rows[row + 1][0], row + 1, 0))
        return cells

    def _within_slack(self, distances: np.ndarray) -> list[tuple[float, int]]:
        codewords = np.flatnonzero(distances <= self.slack)
        return sorted(zip(distances[codewords].tolist(), codewords.tolist()))


def _split_subvectors(vectors: np.ndarray) -> list[np.ndarray]:
    return np.hsplit(vectors, [vectors.shape[1] // 2])


def _score_codewords(points: np.ndarray, codebook: np.ndarray) -> np.ndarray:
    """Return squared point-to-codeword distances, minus each point's squared norm."""
    return (codebook**2).sum(axis=1) - 2 * points @ codebook.T


def _fit_k_means(
    points: np.ndarray, n_codewords: int, rng: np.random.Generator
) -> np.ndarray:
    """Fit a codebook with Lloyd's algorithm, iterating until the error converges."""
    codebook = points[rng.choice(len(points), n_codewords, replace=False)]
    error = math.inf
    while True:
        chunks = np.array_split(points, len(points) // _MATMUL_BATCH_ROWS + 1)
        labels = np.concatenate(
            [_score_codewords(chunk, codebook).argmin(axis=1) for chunk in chunks]
        )
        prev_error = error
        error = ((points - codebook[labels]) ** 2).sum()
        if error >= prev_error * (1 - _LLOYD_TOLERANCE):
            return codebook
        sums = np.zeros_like(codebook)
        counts = np.bincount(labels, minlength=n_codewords)[:, None]
        np.add.at(sums, labels, points)
        codebook = np.where(counts > 0, sums / np.maximum(counts, 1), codebook)


def _generate_threshold_pairs(
    sample: np.ndarray, cosine: float, rng: np.random.Generator
) -> tuple[np.ndarray, np.ndarray]:
    """Pair sampled vectors with copies rotated to exactly ``cosine`` similarity, in directions the sample varies in."""
    vectors, targets, sources = sample[
        rng.integers(len(sample), size=(3, _MATMUL_BATCH_ROWS))
    ]
    tangents = targets - sources + 1e-6 * rng.standard_normal(vectors.shape)
    tangents -= vectors * (tangents * vectors).sum(axis=1, keepdims=True)
    tangents /= np.maximum(np.linalg.norm(tangents, axis=1, keepdims=True), 1e-30)
    return vectors, cosine * vectors + math.sqrt(1 - cosine**2) * tangents


def _compute_required_slack(
    query_dists: list[np.ndarray], indexed_dists: list[np.ndarray]
) -> np.ndarray:
    """Return the slack each query vector needs to probe the cell of the indexed vector in the same row."""
    return sum(
        query[np.arange(len(query)), indexed.argmin(axis=1)]
        for query, indexed in zip(query_dists, indexed_dists)
    )
