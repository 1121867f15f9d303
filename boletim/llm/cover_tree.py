"""Maximum inner product search between blocks of vectors, using dual-tree traversal of cover trees.

The search follows Curtin and Ram (2014). Vectors and scores are integers.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np

from boletim.llm.arrays import ranges, find_runs

# Ratio between the covering distances of consecutive levels.
BASE = 1.3
LEAF_SIZE = 32

# Query leaves up to this size are batched together, as a separate traversal is not worth the cost.
_SPARSE_LEAF = 3
_NO_SCORE = np.iinfo(np.int64).min
# Relative tolerance added to bounds, so that rounding errors never prune a tie.
_SLACK = 1e-9


class CoverTree:
    """A cover tree of nested balls, stored as arrays with one entry per node. Node 0 is the root.

    A node's children have centres further apart than their level's covering distance, and hold
    the points within that distance of them. The first child keeps its parent's centre.
    """

    def __init__(self, points: np.ndarray):
        self.points = points
        self.order = np.arange(len(points))
        coordinates = points.astype(np.float64)
        extents = [(0, len(points))]
        radii = []
        child_ranges = []
        # Each node is a slice of `order` that starts with its centre. `extents` grows in the loop.
        for start, size in extents:
            rows = self.order[start : start + size]
            centred_points = coordinates[rows] - coordinates[rows[0]]
            distances = np.linalg.norm(centred_points, axis=1)
            radii.append(distances.max())
            children = (
                list(_split_node(centred_points, distances))
                if size > LEAF_SIZE and radii[-1]
                else []
            )
            child_ranges.append((len(extents), len(children)))
            if children:
                rows[:] = rows[np.concatenate(children)]
                sizes = list(map(len, children))
                extents.extend(zip(start + np.cumsum(sizes) - sizes, sizes))
        self.start, self.size = np.array(extents).T
        self.first_child, self.child_count = np.array(child_ranges).T
        self.radius = np.array(radii)
        self.centre = coordinates[self.order[self.start]]
        self.norm = np.linalg.norm(self.centre, axis=1)

    def rows(self, nodes: np.ndarray | list[int]) -> np.ndarray:
        return self.order[ranges(self.start[nodes], self.size[nodes])]

    def children(self, nodes: np.ndarray | list[int]) -> np.ndarray:
        return ranges(self.first_child[nodes], self.child_count[nodes])


def _split_node(
    centred_points: np.ndarray, distances: np.ndarray
) -> Iterator[np.ndarray]:
    """Split a node's points, given relative to its centre, into balls of the next smaller level."""
    cover_radius = BASE ** (math.ceil(math.log(distances.max(), BASE) - _SLACK) - 1)
    sq_norms = distances**2
    is_unassigned = np.ones(len(centred_points), bool)
    for centre in range(len(centred_points)):
        if is_unassigned[centre]:
            sq_distances = (
                sq_norms[centre:]
                + sq_norms[centre]
                - 2 * (centred_points[centre:] @ centred_points[centre])
            )
            sq_distances[0] = 0
            ball = centre + np.flatnonzero(
                is_unassigned[centre:] & (sq_distances <= cover_radius**2)
            )
            is_unassigned[ball] = False
            yield ball


class DualTreeSearch:
    """Finds each query's top `k` candidates, excluding its own id. Ties go to the smaller id.

    Any number of data trees can be searched in turn, and earlier results prune later searches.

    A query's norm does not affect its ranking. Queries are therefore indexed as unit vectors and
    bounds are normalized, so that a low-norm query does not weaken pruning for its whole node.
    """

    def __init__(self, queries: np.ndarray, query_ids: np.ndarray, k: int):
        self._asked = queries
        self._query_ids = query_ids
        self._k = k
        self._lengths = np.linalg.norm(queries, axis=1).clip(min=1)
        self._queries = CoverTree(queries / self._lengths[:, None])
        self._best_scores = np.full((len(query_ids), k), _NO_SCORE)
        self._best_ids = np.zeros_like(self._best_scores)
        # Lower bound on each query's kth best score.
        self._floor = np.full(len(query_ids), _NO_SCORE)
        self.scored_pairs = 0

    def visit(self, data_tree: CoverTree, ids: np.ndarray) -> None:
        """Traverse the query tree and `data_tree` together, updating each query's top `k`."""
        self._data, self._ids, query_tree = data_tree, ids, self._queries
        stack = [(0, np.zeros(1, np.int64))]
        while stack:
            query_node, nodes = stack.pop()
            if query_tree.child_count[query_node]:
                nodes, children = self._narrow(query_node, nodes), query_tree.children(
                    [query_node]
                )
                is_sparse = query_tree.size[children] <= _SPARSE_LEAF
                stack.extend(
                    (child, nodes) for child in children[~is_sparse] if len(nodes)
                )
                rows = query_tree.rows(children[is_sparse])
            else:
                rows = query_tree.rows([query_node])
                nodes = nodes[
                    self._bounds(query_node, nodes) >= self._unit_floors(rows).min()
                ]
            for start in range(0, len(rows), LEAF_SIZE):
                self._finish(rows[start : start + LEAF_SIZE], nodes)

    def matches(self) -> np.ndarray:
        """Return the best matches so far as three rows: query ids, candidate ids and scores."""
        match_indices = np.nonzero(self._best_scores != _NO_SCORE)
        query_ids = self._query_ids[match_indices[0]]
        return np.stack(
            [query_ids, self._best_ids[match_indices], self._best_scores[match_indices]]
        )

    def _narrow(self, query_node: int, nodes: np.ndarray) -> np.ndarray:
        """Expand the data nodes whose radius exceeds the query node's, pruning at each step."""
        data_tree = self._data
        rows = self._queries.rows([query_node])
        k = self._k
        while True:
            bounds = self._bounds(query_node, nodes)
            if len(nodes) >= k:
                top_nodes = nodes[np.argsort(-bounds)[: 4 * k]]
                self._raise_floor(
                    rows,
                    self._scores(rows, data_tree.order[data_tree.start[top_nodes]]),
                )
            nodes = nodes[bounds >= self._unit_floors(rows).min()]
            is_larger = data_tree.radius[nodes] > self._queries.radius[query_node]
            should_expand = is_larger & (data_tree.child_count[nodes] > 0)
            if not should_expand.any():
                return nodes
            nodes = np.append(
                nodes[~should_expand], data_tree.children(nodes[should_expand])
            )

    def _finish(self, rows: np.ndarray, nodes: np.ndarray) -> None:
        """Run a best-first search for a few queries, visiting data nodes in growing batches."""
        data_tree = self._data
        bounds = self._own_bounds(rows, nodes)
        batch_size = self._k
        while True:
            is_candidate = (bounds >= self._unit_floors(rows)).any(axis=1)
            nodes = nodes[is_candidate]
            bounds = bounds[is_candidate]
            if not len(nodes):
                return
            batch, remaining = np.split(np.argsort(-bounds.max(axis=1)), [batch_size])
            children = data_tree.children(nodes[batch])
            self._keep_best(
                rows,
                data_tree.rows(nodes[batch][data_tree.child_count[nodes[batch]] == 0]),
            )
            nodes = np.append(nodes[remaining], children)
            bounds = np.vstack([bounds[remaining], self._own_bounds(rows, children)])
            batch_size += batch_size // 2 + 1

    def _keep_best(self, rows: np.ndarray, candidates: np.ndarray) -> None:
        scores = self._scores(rows, candidates)
        meets_threshold = (scores >= self._floor[rows, None]).any(axis=0)
        candidate_ids = np.tile(self._ids[candidates[meets_threshold]], (len(rows), 1))
        ids = np.hstack([self._best_ids[rows], candidate_ids])
        scores = np.hstack([self._best_scores[rows], scores[:, meets_threshold]])
        # Sort descending with bitwise NOT, because negating the minimum int64 would overflow.
        top_k = np.lexsort((ids, ~scores))[:, : self._k]
        self._best_ids[rows] = np.take_along_axis(ids, top_k, axis=1)
        self._best_scores[rows] = np.take_along_axis(scores, top_k, axis=1)
        self._raise_floor(rows, self._best_scores[rows])

    def _bounds(self, query_node: int, nodes: np.ndarray) -> np.ndarray:
        """Return an upper bound on normalized scores between the query node and each data node."""
        query_tree, data_tree = self._queries, self._data
        norms = data_tree.norm[nodes]
        radii = data_tree.radius[nodes]
        max_norm_product = (
            query_tree.norm[query_node] + query_tree.radius[query_node]
        ) * (norms + radii)
        margin = max_norm_product * (1 + _SLACK) - query_tree.norm[query_node] * norms
        return data_tree.centre[nodes] @ query_tree.centre[query_node] + margin

    def _own_bounds(self, rows: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        """Return upper bounds on normalized scores: one row per data node, one column per query."""
        data_tree = self._data
        margin = data_tree.radius[nodes] + _SLACK * (
            data_tree.norm[nodes] + data_tree.radius[nodes]
        )
        return data_tree.centre[nodes] @ self._queries.points[rows].T + margin[:, None]

    def _scores(self, rows: np.ndarray, candidates: np.ndarray) -> np.ndarray:
        scores = self._asked[rows] @ self._data.points[candidates].T
        scores[self._query_ids[rows, None] == self._ids[candidates]] = _NO_SCORE
        self.scored_pairs += scores.size
        return scores

    def _unit_floors(self, rows: np.ndarray) -> np.ndarray:
        return self._floor[rows] / self._lengths[rows]

    def _raise_floor(self, rows: np.ndarray, scores: np.ndarray) -> None:
        if scores.shape[1] >= self._k:
            kth_scores = np.partition(scores, -self._k, axis=1)[:, -self._k]
            self._floor[rows] = np.maximum(self._floor[rows], kth_scores)
