"""Vantage-point trees (Yianilos, 1993), built and searched within a single task.

Trees use the Euclidean distance between unit vectors, which is a metric and ranks neighbours the
same way as cosine similarity. A query's ``floor`` is the minimum similarity for a new neighbour.

A shard's tree is stored implicitly in its row order. A node is a range of slots: the first half
lies within ``radius`` of the vector at slot ``vantage``, and the second half lies outside it. Both
values are stored in the first row of the second half.
"""

from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa

from caselake.llm.arrays import to_list_array, counts_to_offsets

ROOT = 1

_LEAF_SIZE = 64
# Upper bound on the rounding error in the distance between nearly equal unit vectors.
_DISTANCE_TOLERANCE = 1e-6


@dataclass(frozen=True)
class RoutingTree:
    """The top levels above the per-shard trees. Node ``n`` has children ``2n`` and ``2n + 1``.

    Each leaf is a region. Vectors whose dimension differs from the tree's are assigned to ``ROOT``.
    """

    vantages: np.ndarray
    radii: np.ndarray

    @classmethod
    def fit(cls, sample: pa.Array, depth: int) -> Self:
        """Fit ``depth`` levels of median splits to at least ``2 ** depth`` vectors of one dimension."""
        points_by_node = {1: _to_unit_vectors(sample)}
        vantages = np.zeros((2**depth, points_by_node[1].shape[1]))
        radii = np.zeros(2**depth)
        for node in range(1, 2**depth):
            points = points_by_node.pop(node)
            vantage_idx, by_distance, radii[node] = _split_at_median(points)
            vantages[node] = points[vantage_idx]
            points_by_node.update(
                enumerate(np.split(points[by_distance], [len(points) // 2]), 2 * node)
            )
        return cls(vantages, radii)

    def homes(self, vectors: pa.Array) -> pa.Array:
        """Return the region that contains each vector."""
        rows, unit_vectors = self._fitting(vectors)
        nodes = np.full(len(vectors), ROOT, np.int32)
        for _ in range(len(self.radii).bit_length() - 1):
            current = nodes[rows]
            distances = _cosine_to_euclidean(
                np.einsum("nd,nd->n", unit_vectors, self.vantages[current])
            )
            nodes[rows] = 2 * current + (distances >= self.radii[current])
        return pa.array(nodes)

    def within_reach(
        self, queries: pa.Array, min_scores: pa.Array, relaxation: float
    ) -> pa.Array:
        """Return, for each query, the regions that the triangle inequality cannot prune."""
        rows, unit_vectors = self._fitting(queries)
        margins = _cosine_to_euclidean(unit_vectors @ self.vantages.T) - self.radii
        bounds = np.zeros((len(rows), 1))
        while (width := bounds.shape[1]) < len(self.radii):
            child_bounds = margins[:, width : 2 * width, None] * [1, -1]
            bounds = np.maximum(bounds[:, :, None], child_bounds).reshape(
                len(rows), 2 * width
            )
        query_idx, leaves = np.nonzero(
            _should_visit(bounds, min_scores.to_numpy()[rows, None], relaxation)
        )
        counts = np.bincount(rows[query_idx], minlength=len(queries))
        return to_list_array(
            (leaves + len(self.radii)).astype(np.int32), counts_to_offsets(counts)
        )

    def _fitting(self, vectors: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        dimension = self.vantages.shape[1]
        rows = np.flatnonzero(vectors.value_lengths().to_numpy() == dimension)
        return rows, _to_unit_vectors(vectors.take(rows)).reshape(len(rows), dimension)


def grow_tree(rows: pa.Table) -> pa.Table:
    """Return a shard's rows in tree order, with ``slot``, ``vantage`` and ``radius`` added."""
    rows = rows.sort_by("vec_id")
    unit_vectors = _to_unit_vectors(rows["vector"].combine_chunks())
    order = np.arange(len(rows))
    vantages = np.zeros(len(rows), np.int64)
    radii = np.zeros(len(rows))
    nodes = [(0, len(rows))]
    for low, high in nodes:
        if high - low > _LEAF_SIZE:
            middle = (low + high) // 2
            vantage_idx, by_distance, radii[middle] = _split_at_median(
                unit_vectors[order[low:high]]
            )
            vantages[middle] = order[low + vantage_idx]
            order[low:high] = order[low:high][by_distance]
            nodes += [(low, middle), (middle, high)]
    rows = rows.take(order).append_column("slot", [np.arange(len(rows))])
    rows = rows.append_column("vantage", [order.argsort()[vantages]])
    return rows.append_column("radius", [radii])


def search_tree(
    tree: pa.Table, queries: pa.Table, k: int, relaxation: float
) -> pa.Table:
    """Find up to ``k`` nearest neighbours for each query, given its ``vector`` and ``floor``.

    Returns one row per query with the neighbours in ``found`` and the updated ``floor``. Neighbours
    have ``vec_id`` and ``score``. Scores equal to the floor are included, to allow tie-breaking.
    """
    search = _TreeSearch(tree.sort_by("slot"), queries, k, relaxation)
    return search.run() if len(tree) and len(queries) else search.found()


def _to_matrix_and_norms(vectors: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the vectors as rows of a float64 matrix, and their L2 norms."""
    flat = vectors.flatten().to_numpy().astype(np.float64, copy=False)
    matrix = flat.reshape(len(vectors), len(flat) // max(len(vectors), 1))
    return matrix, np.sqrt(np.einsum("nd,nd->n", matrix, matrix))


def _to_unit_vectors(vectors: pa.Array) -> np.ndarray:
    matrix, norms = _to_matrix_and_norms(vectors)
    return matrix / norms[:, None]


def _cosine_to_euclidean(cosines: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(2 - 2 * cosines, 0))


def _should_visit(
    bounds: np.ndarray, min_scores: np.ndarray, relaxation: float
) -> np.ndarray:
    """Return whether a subtree must be searched, given lower ``bounds`` on its distance."""
    return (bounds - 3 * _DISTANCE_TOLERANCE) * relaxation <= _cosine_to_euclidean(
        min_scores
    )


def _split_at_median(points: np.ndarray) -> tuple[int, np.ndarray, float]:
    """Return a vantage point's index, the point indices by distance from it, and the median distance."""
    # Pick the point farthest from the centroid: outlying points give the widest spread of distances.
    vantage_idx = (points @ points.mean(axis=0)).argmin()
    distances = _cosine_to_euclidean(points @ points[vantage_idx])
    by_distance = distances.argsort(kind="stable")
    return vantage_idx, by_distance, distances[by_distance[len(points) // 2]]


class _TreeSearch:
    """A batched k-nearest-neighbour search of one tree, tracking each query's best matches so far."""

    def __init__(self, tree: pa.Table, queries: pa.Table, k: int, relaxation: float):
        self._ids = tree["vec_id"].to_numpy()
        self._vantages = tree["vantage"].to_numpy()
        self._radii = tree["radius"].to_numpy()
        self._vectors, self._norms = _to_matrix_and_norms(
            tree["vector"].combine_chunks()
        )
        self._queries, self._query_norms = _to_matrix_and_norms(
            queries["vector"].combine_chunks()
        )
        self._floors = queries["floor"].to_numpy().copy()
        self._relaxation = relaxation
        self._best_scores = np.full((len(queries), k), -np.inf)
        self._best_ids = np.zeros((len(queries), k), np.int64)
        self._homes = np.full(len(queries), -1)

    def run(self) -> pa.Table:
        """Scan each query's own leaf first to get a pruning bound, then search the rest of the tree."""
        query_idx = np.arange(len(self._queries))
        self._go_home(0, len(self._ids), query_idx)
        self._explore(0, len(self._ids), query_idx, np.zeros(len(query_idx)))
        return self.found()

    def found(self) -> pa.Table:
        is_match = np.isfinite(self._best_scores) & (
            self._best_scores >= self._floors[:, None]
        )
        fields = self._best_ids[is_match], self._best_scores[is_match]
        neighbours = pa.StructArray.from_arrays(fields, ["vec_id", "score"])
        neighbour_lists = to_list_array(
            neighbours, counts_to_offsets(is_match.sum(axis=1))
        )
        return pa.table({"found": neighbour_lists, "floor": self._floors})

    def _go_home(self, low: int, high: int, query_idx: np.ndarray) -> None:
        if high - low <= _LEAF_SIZE:
            self._homes[query_idx] = low
            self._scan(low, high, query_idx)
        elif len(query_idx):
            middle = (low + high) // 2
            is_outside = self._beyond_radius(middle, query_idx) >= 0
            self._go_home(low, middle, query_idx[~is_outside])
            self._go_home(middle, high, query_idx[is_outside])

    def _explore(
        self, low: int, high: int, query_idx: np.ndarray, bounds: np.ndarray
    ) -> None:
        is_active = _should_visit(bounds, self._floors[query_idx], self._relaxation)
        query_idx = query_idx[is_active]
        bounds = bounds[is_active]
        if high - low <= _LEAF_SIZE:
            self._scan(low, high, query_idx[self._homes[query_idx] != low])
        elif len(query_idx):
            middle = (low + high) // 2
            margins = self._beyond_radius(middle, query_idx)
            self._explore(low, middle, query_idx, np.maximum(bounds, margins))
            self._explore(middle, high, query_idx, np.maximum(bounds, -margins))

    def _beyond_radius(self, node: int, query_idx: np.ndarray) -> np.ndarray:
        vantage = self._vantages[node]
        dot_products = self._queries[query_idx] @ self._vectors[vantage]
        cosines = dot_products / (self._query_norms[query_idx] * self._norms[vantage])
        return _cosine_to_euclidean(cosines) - self._radii[node]

    def _scan(self, low: int, high: int, query_idx: np.ndarray) -> None:
        leaf_vectors = self._vectors[low:high]
        ids = self._ids[low:high]
        norms = np.outer(self._query_norms[query_idx], self._norms[low:high])
        approx_max_scores = (self._queries[query_idx] @ leaf_vectors.T / norms).max(
            axis=1
        )
        can_improve = approx_max_scores >= self._floors[query_idx] - _DISTANCE_TOLERANCE
        query_idx = query_idx[can_improve]
        # Unlike matmul, einsum rounds the same way at every row position, so duplicate vectors tie.
        scores = (
            np.einsum("qd,nd->qn", self._queries[query_idx], leaf_vectors)
            / norms[can_improve]
        )
        ids = np.hstack([self._best_ids[query_idx], np.broadcast_to(ids, scores.shape)])
        scores = np.hstack([self._best_scores[query_idx], scores])
        top_k_idx = np.lexsort((ids, -scores))[:, : self._best_ids.shape[1]]
        self._best_ids[query_idx] = np.take_along_axis(ids, top_k_idx, 1)
        self._best_scores[query_idx] = np.take_along_axis(scores, top_k_idx, 1)
        self._floors[query_idx] = np.maximum(
            self._floors[query_idx], self._best_scores[query_idx, -1]
        )
