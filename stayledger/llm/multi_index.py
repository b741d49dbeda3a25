"""An inverted multi-index: one codebook per vector half, whose Cartesian product forms a fine grid of cells.

See Babenko and Lempitsky, "The inverted multi-index" (2012).
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import islice
from typing import Self

import numpy as np

from stayledger.llm.arrays import lengths_to_offsets, expand_spans

# Number of sampled vectors used to fit the codebooks for each vector held out for calibration.
TRAIN_TO_HOLDOUT_RATIO = 4

_KMEANS_ITERATIONS = 12
_CALIBRATION_PAIRS = 4000
# Vectors are batched to keep the vector-by-centroid distance matrix below this many entries.
_MAX_ENTRIES_PER_BATCH = 1 << 19


@dataclass(frozen=True)
class MultiIndex:
    """An index where cell ``i * centroids + j`` pairs first-half centroid ``i`` with second-half centroid ``j``.

    A search probes the ``visits`` cells nearest to a vector; ``recall`` is the fraction of calibration pairs found
    by those cells alone. It also probes every cell whose squared distance exceeds that of the nearest by less than
    ``margin``, with no limit on their number, because a dense cluster of near-duplicates spans many adjacent cells.
    """

    codebooks: np.ndarray
    visits: int = 1
    recall: float = 0.0
    margin: float = 0.0

    @classmethod
    def fit(
        cls, sample: np.ndarray, centroids: int, threshold: float, target_recall: float
    ) -> Self:
        """Fit a k-means codebook for each vector half, then calibrate ``visits`` to reach ``target_recall``.

        Recall is measured on worst-case pairs: each sampled vector is paired with a copy rotated towards another
        vector until their cosine similarity is exactly ``threshold``. Calibration vectors are held out of the
        clustering, because training vectors lie closer to their centroids than unseen vectors do.
        """
        rng = np.random.default_rng(0)
        unit_vectors = _normalize_and_resize(
            sample, sample.shape[1] + sample.shape[1] % 2
        )
        holdout, train = np.split(
            rng.permutation(unit_vectors),
            [len(unit_vectors) // (TRAIN_TO_HOLDOUT_RATIO + 1)],
        )
        index = cls(
            np.stack(
                [
                    _fit_kmeans(half, min(centroids, len(train)), rng)
                    for half in np.hsplit(train, 2)
                ]
            )
        )
        if not len(holdout):
            return replace(index, visits=index.codebooks.shape[1] ** 2, recall=1.0)

        queries, directions = holdout[
            rng.integers(len(holdout), size=(2, _CALIBRATION_PAIRS))
        ]
        directions = directions + rng.normal(scale=1e-3, size=directions.shape)
        orthogonal = _normalize_and_resize(
            directions - queries * np.sum(queries * directions, axis=1, keepdims=True),
            unit_vectors.shape[1],
        )
        neighbours = threshold * queries + np.sqrt(1 - threshold**2) * orthogonal
        batches = zip(
            index._in_steps(queries), index._in_steps(neighbours), strict=True
        )
        required_visits = np.concatenate(
            [index._visits_to_meet(*pairs) for pairs in batches]
        )
        visits = int(np.quantile(required_visits, target_recall, method="higher"))
        return replace(
            index, visits=visits, recall=float(np.mean(required_visits <= visits))
        )

    def cells(self, vectors: np.ndarray) -> np.ndarray:
        """Return the ``visits`` cells nearest to each vector, starting with its assigned cell."""
        batches = self._in_steps(
            _normalize_and_resize(vectors, 2 * self.codebooks.shape[2])
        )
        return np.concatenate(
            [
                np.stack([*islice(self.traverse(batch), self.visits)], axis=1)
                for batch in batches
            ]
        )

    def search(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return all cells to probe for each vector, assigned cell first, as flat values and lengths."""
        cells, lengths = zip(
            *map(self._search_step, self._in_steps(vectors)), strict=True
        )
        return np.concatenate(cells), np.concatenate(lengths)

    def margins_to_meet(
        self, vectors: np.ndarray, left: np.ndarray, right: np.ndarray
    ) -> np.ndarray:
        """For each pair of indices into ``vectors``, return the margin above which one probes the other's cell.

        The margin is negative if probing the ``visits`` nearest cells already finds the pair.
        """
        (row_gaps, column_gaps), nearest_cells = self._gaps(vectors), self.cells(
            vectors
        )

        def get_cell_gaps(query_indices: np.ndarray, cells: np.ndarray) -> np.ndarray:
            rows, columns = np.divmod(cells, self.codebooks.shape[1])
            return row_gaps[query_indices, rows] + column_gaps[query_indices, columns]

        def get_required_margins(
            query_indices: np.ndarray, neighbour_indices: np.ndarray
        ) -> np.ndarray:
            target_cells = nearest_cells[neighbour_indices, 0]
            last_probed = nearest_cells[query_indices, -1]
            gaps = get_cell_gaps(query_indices, target_cells)
            return np.where(
                (target_cells == last_probed)
                | (gaps < get_cell_gaps(query_indices, last_probed)),
                -1,
                gaps,
            )

        return np.minimum(
            get_required_margins(left, right), get_required_margins(right, left)
        )

    def traverse(self, unit_vectors: np.ndarray) -> Iterator[np.ndarray]:
        """Yield each vector's cells in order of increasing distance, using a vectorized multi-sequence algorithm.

        With both codebooks sorted by distance, the next cell is the first unvisited one in some row of the grid.
        """
        distances = np.stack(
            [*map(_squared_distances, np.hsplit(unit_vectors, 2), self.codebooks)]
        )
        (rows, columns), (row_distances, column_distances) = np.argsort(
            distances, kind="stable"
        ), np.sort(distances)
        column_distances = np.pad(
            column_distances, [(0, 0), (0, 1)], constant_values=np.inf
        )
        vector_indices = np.arange(len(unit_vectors))
        centroids = rows.shape[1]
        visited = np.zeros_like(rows)
        frontier = row_distances + column_distances[:, :1]
        for step in range(centroids**2):
            row = frontier[:, : step + 1].argmin(axis=1)
            column = visited[vector_indices, row]
            yield rows[vector_indices, row] * centroids + columns[
                vector_indices, column
            ]
            visited[vector_indices, row] += 1
            frontier[vector_indices, row] = (
                row_distances[vector_indices, row]
                + column_distances[vector_indices, column + 1]
            )

    def _search_step(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        (row_gaps, column_gaps), nearest_cells, centroids = (
            self._gaps(vectors),
            self.cells(vectors),
            self.codebooks.shape[1],
        )
        (vector_indices, rows), column_mask = (
            np.nonzero(row_gaps < self.margin),
            column_gaps < self.margin,
        )
        counts = column_mask.sum(axis=1)
        columns = np.nonzero(column_mask)[1][
            expand_spans(
                lengths_to_offsets(counts)[vector_indices], counts[vector_indices]
            )
        ]
        vector_indices, rows = np.repeat(
            [vector_indices, rows], counts[vector_indices], axis=1
        )
        within_margin = (
            row_gaps[vector_indices, rows] + column_gaps[vector_indices, columns]
            < self.margin
        )

        vector_indices = np.concatenate(
            [
                np.repeat(np.arange(len(vectors)), nearest_cells.shape[1]),
                vector_indices[within_margin],
            ]
        )
        cells = np.concatenate(
            [nearest_cells.ravel(), (rows * centroids + columns)[within_margin]]
        )
        unique_indices = np.sort(
            np.unique(vector_indices * centroids**2 + cells, return_index=True)[1]
        )
        return cells[unique_indices][
            np.argsort(vector_indices[unique_indices], kind="stable")
        ], np.bincount(vector_indices[unique_indices])

    def _gaps(self, vectors: np.ndarray) -> list[np.ndarray]:
        """For each half, return every vector's squared distance to each centroid minus that to its nearest centroid."""
        halves = np.hsplit(
            _normalize_and_resize(vectors, 2 * self.codebooks.shape[2]), 2
        )
        return [
            distances - distances.min(axis=1, keepdims=True)
            for distances in map(_squared_distances, halves, self.codebooks)
        ]

    def _visits_to_meet(
        self, queries: np.ndarray, neighbours: np.ndarray
    ) -> np.ndarray:
        """Count the probes needed for either vector of each pair to reach the other's assigned cell."""
        query_cells = next(self.traverse(queries))
        neighbour_cells = next(self.traverse(neighbours))
        required_visits = np.zeros(len(queries), int)
        unmatched = np.ones(len(queries), bool)
        query_probes = self.traverse(queries)
        neighbour_probes = self.traverse(neighbours)
        while unmatched.any():
            required_visits += unmatched
            unmatched &= (next(query_probes) != neighbour_cells) & (
                next(neighbour_probes) != query_cells
            )
        return required_visits

    def _in_steps(self, vectors: np.ndarray) -> list[np.ndarray]:
        return _steps(vectors, self.codebooks.shape[1])


def _steps(vectors: np.ndarray, centroids: int) -> list[np.ndarray]:
    return np.array_split(
        vectors, len(vectors) * centroids // _MAX_ENTRIES_PER_BATCH + 1
    )


def _normalize_and_resize(vectors: np.ndarray, dimension: int) -> np.ndarray:
    """L2-normalize ``vectors``, then truncate or zero-pad them to ``dimension`` components."""
    unit_vectors = vectors / np.maximum(
        np.linalg.norm(vectors, axis=1, keepdims=True), np.finfo(float).tiny
    )
    return np.pad(
        unit_vectors[:, :dimension],
        [(0, 0), (0, max(dimension - unit_vectors.shape[1], 0))],
    )


def _squared_distances(vectors: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Return squared distances to ``centres``, omitting each vector's squared norm, which does not affect ranking."""
    return np.sum(centres**2, axis=1) - 2 * vectors @ centres.T


def _fit_kmeans(
    vectors: np.ndarray, num_clusters: int, rng: np.random.Generator
) -> np.ndarray:
    centres = rng.choice(vectors, num_clusters, replace=False)
    for _ in range(_KMEANS_ITERATIONS):
        assignments = np.concatenate(
            [
                _squared_distances(batch, centres).argmin(axis=1)
                for batch in _steps(vectors, num_clusters)
            ]
        )
        sums = np.stack(
            [
                np.bincount(assignments, component, num_clusters)
                for component in vectors.T
            ],
            axis=1,
        )
        cluster_sizes = np.bincount(assignments, minlength=num_clusters)[:, None]
        centres = np.where(
            cluster_sizes > 0, sums / np.maximum(cluster_sizes, 1), centres
        )
    return centres
