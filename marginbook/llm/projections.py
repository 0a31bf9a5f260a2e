"""Gaussian random projections, a kd-tree over them, and top-k search within a block of vectors.

Based on Sun et al., "SRS: Solving c-Approximate Nearest Neighbor Queries in High Dimensional
Euclidean Space with a Tiny Index" (2014). A projected squared distance is the true squared distance
times a chi-square variable. The search can therefore stop once the next projected distance exceeds
a quantile times the worst distance in the current top k, since a better match is then unlikely.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np

LEAF_ROWS = 128
FIRST_BATCH_ROWS = 64
# Added to squared distances so that rounding error can't stop a search early on exact ties.
ROUNDING_TOLERANCE = 1e-12


def chi_square_quantile(dof: int, probability: float) -> float:
    """Compute a chi-square quantile by bisection on the lower incomplete gamma series."""

    def cdf(value: float) -> float:
        shapes = (dof / 2 + term for term in range(int(value) + 100))
        log_terms = (
            shape * math.log(value / 2) - value / 2 - math.lgamma(shape + 1)
            for shape in shapes
        )
        return sum(map(math.exp, log_terms))

    low, high = 0.0, 4.0 * dof + 100
    for _ in range(50):
        middle = (low + high) / 2
        low, high = (middle, high) if cdf(middle) < probability else (low, middle)
    return high


@dataclass(frozen=True)
class Projection:
    """A projection to a low-dimensional space where large inner products become small distances.

    Vectors are divided by the maximum norm (``longest``) and lifted onto the unit sphere with an
    extra component. Queries are normalized to unit length, with zero as their extra component.
    """

    matrix: np.ndarray
    longest: float

    @classmethod
    def draw(
        cls, input_dims: int, projected_dims: int, max_norm: float, seed: int
    ) -> Self:
        return cls(
            np.random.default_rng(seed).normal(size=(input_dims + 1, projected_dims)),
            max_norm,
        )

    def of_vectors(self, vectors: np.ndarray) -> np.ndarray:
        scaled = vectors / self.longest
        extra_component = np.sqrt(np.maximum(1 - _squared_norms(scaled), 0))
        return np.column_stack([scaled, extra_component]) @ self.matrix

    def of_queries(self, queries: np.ndarray) -> np.ndarray:
        return (
            queries / np.linalg.norm(queries, axis=-1, keepdims=True) @ self.matrix[:-1]
        )

    def distance(self, query: np.ndarray, score: float) -> float:
        """Convert an inner product with ``query`` to a squared distance on the unit sphere."""
        return (
            max(2 - 2 * score / (math.sqrt(query @ query) * self.longest), 0)
            + ROUNDING_TOLERANCE
        )


@dataclass(frozen=True)
class KdTree:
    """A complete median-split tree. Node n has children 2n and 2n + 1; leaves are bounding boxes."""

    axes: np.ndarray
    cuts: np.ndarray
    lows: np.ndarray
    highs: np.ndarray

    @classmethod
    def fit(cls, points: np.ndarray, num_leaves: int) -> Self:
        """Split on the highest-variance axis until there are at least ``num_leaves`` leaves."""
        num_leaves = 1 << max(num_leaves - 1, 0).bit_length()
        axes = np.zeros(num_leaves, int)
        split_values = np.zeros(num_leaves)
        highs = np.full((2 * num_leaves, points.shape[1]), np.inf)
        lows, points_by_node = -highs, {1: points}
        for node in range(1, num_leaves):
            node_points = points_by_node.pop(node)
            left = 2 * node
            right = 2 * node + 1
            if len(node_points):
                axes[node] = node_points.var(axis=0).argmax()
                split_values[node] = np.median(node_points[:, axes[node]])
            is_above = node_points[:, axes[node]] > split_values[node]
            points_by_node[left], points_by_node[right] = (
                node_points[~is_above],
                node_points[is_above],
            )
            lows[[left, right]], highs[[left, right]] = lows[node], highs[node]
            highs[left, axes[node]] = lows[right, axes[node]] = split_values[node]
        return cls(axes, split_values, lows[num_leaves:], highs[num_leaves:])

    def __len__(self) -> int:
        return len(self.lows)

    def leaf_of(self, points: np.ndarray) -> np.ndarray:
        nodes = np.ones(len(points), int)
        rows = np.arange(len(points))
        for _ in range(len(self).bit_length() - 1):
            nodes = 2 * nodes + (points[rows, self.axes[nodes]] > self.cuts[nodes])
        return nodes - len(self)

    def gaps(self, point: np.ndarray) -> np.ndarray:
        """Return the squared distance from a point to each leaf's bounding box."""
        return _squared_norms(np.clip(point, self.lows, self.highs) - point)


class VectorBlock:
    """A size-limited block of vectors, with a kd-tree over their projections."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, projection: Projection):
        self.ids = ids
        self.vectors = vectors
        self.projection = projection
        self.rough = (vectors / projection.longest).astype(np.float32)
        self.points = projection.of_vectors(vectors)
        self.squares = _squared_norms(self.points)
        self.tree = KdTree.fit(self.points, math.ceil(len(ids) / LEAF_ROWS))
        leaves = self.tree.leaf_of(self.points)
        leaf_ends = np.cumsum(np.bincount(leaves, minlength=len(self.tree)))
        self.members = np.split(np.argsort(leaves, kind="stable"), leaf_ends[:-1])

    def search(
        self,
        query_id: int,
        query: np.ndarray,
        k: int,
        quantile: float,
        min_score: float,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and scores of the approximate top ``k`` vectors.

        Excludes ``query_id`` and any vector that scores below ``min_score``.
        """
        top_rows, scores = np.empty(0, int), np.empty(0)
        norm = math.sqrt(query @ query)
        unit_query = (query / norm).astype(np.float32)
        scale = norm * self.projection.longest
        error_bound = (len(query) + 4) * float(np.finfo(np.float32).eps)
        for rows, next_distance in self._nearest_first(
            self.projection.of_queries(query)
        ):
            # A float32 prefilter with a proven error bound prunes most rows at half the memory traffic.
            rows = rows[
                self.rough.take(rows, axis=0) @ unit_query
                >= min_score / scale - error_bound
            ]
            if len(rows):
                batch_scores = np.einsum("ij,j->i", self.vectors[rows], query)
                is_candidate = (batch_scores >= min_score) & (
                    self.ids[rows] != query_id
                )
                top_rows = np.append(top_rows, rows[is_candidate])
                scores = np.append(scores, batch_scores[is_candidate])
                order = np.lexsort((self.ids[top_rows], -scores))[:k]
                top_rows, scores = top_rows[order], scores[order]
                min_score = scores[-1] if len(top_rows) == k else min_score
            if next_distance > quantile * self.projection.distance(query, min_score):
                break
        return self.ids[top_rows], scores

    def _nearest_first(self, point: np.ndarray) -> Iterator[tuple[np.ndarray, float]]:
        """Yield growing batches of row indices in order of projected distance.

        Each batch comes with a lower bound on the squared distance of the remaining rows.
        """
        leaf_distances = self.tree.gaps(point)
        leaves = np.argsort(leaf_distances, kind="stable")
        rows, distances = np.empty(0, int), np.empty(0)
        num_visited, batch_size = 0, FIRST_BATCH_ROWS
        while num_visited < len(leaves):
            new_rows = np.concatenate(
                [
                    self.members[leaf]
                    for leaf in leaves[num_visited : 8 * num_visited + 4]
                ]
            )
            num_visited = 8 * num_visited + 4
            frontier = (
                leaf_distances[leaves[num_visited]]
                if num_visited < len(leaves)
                else np.inf
            )
            dot_products = self.points.take(new_rows, axis=0) @ point
            distances = np.append(
                distances, self.squares[new_rows] - 2 * dot_products + point @ point
            )
            order = np.argsort(distances)
            rows = np.append(rows, new_rows)[order]
            distances = distances[order]
            # Defer rows beyond the nearest unvisited leaf, which may contain closer ones.
            num_ready = np.searchsorted(distances, frontier, "right")
            while num_ready > batch_size:
                yield rows[:batch_size], distances[batch_size]
                rows = rows[batch_size:]
                distances = distances[batch_size:]
                num_ready = num_ready - batch_size
                batch_size = 2 * batch_size
            yield rows[:num_ready], frontier
            rows = rows[num_ready:]
            distances = distances[num_ready:]


def _squared_norms(vectors: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", vectors, vectors)
