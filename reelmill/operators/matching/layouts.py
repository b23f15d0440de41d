"""Layouts that partition candidates into cells so that most cells can be pruned for a query.

A layout is built from a sample, like the bounds of a range partitioning. The sample only affects
how balanced the cells are: they cover the whole space, so the pruning is exact for every vector.
"""

from dataclasses import dataclass

import numpy as np

from reelmill.functions.arrays import row_norms

_SAFETY_MARGIN = 1e-9


@dataclass(frozen=True)
class LengthBands:
    """Dot product layout: bands of vector norm. A band's upper edge bounds its scores."""

    upper_edges: np.ndarray

    @classmethod
    def from_sample(cls, sample: np.ndarray, depth: int) -> "LengthBands":
        """Build ``2 ** depth`` bands from evenly spaced quantiles of the sample's norms."""
        inner_edges = np.quantile(row_norms(sample), np.arange(1, 2**depth) / 2**depth)
        return cls(np.append(inner_edges, np.inf))

    def place(self, vectors: np.ndarray) -> np.ndarray:
        """Return the cell of each candidate."""
        return np.searchsorted(self.upper_edges, row_norms(vectors), side="right")

    def first_visit(self, vectors: np.ndarray) -> np.ndarray:
        """Return the cell each query searches first: the band with the largest norms."""
        return np.full(len(vectors), len(self.upper_edges) - 1)

    def reachable(
        self, vectors: np.ndarray, min_scores: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return query rows, ascending, and the cells in which they could reach ``min_scores``."""
        upper_bounds = np.outer(row_norms(vectors), self.upper_edges[:-1]) * (
            1 + _SAFETY_MARGIN
        )
        return np.nonzero(upper_bounds >= min_scores[:, None])


@dataclass(frozen=True)
class DirectionTree:
    """Cosine layout: a k-d tree over unit vectors, rotated onto their principal axes.

    Node i splits ``axes[i]`` at ``cuts[i]`` and has the children 2i + 1 and 2i + 2. A query searches
    the leaves within ``radius_share`` of the radius implied by its score threshold; 1 is exact.
    """

    rotation: np.ndarray
    axes: np.ndarray
    cuts: np.ndarray
    radius_share: float

    @classmethod
    def from_sample(
        cls, sample: np.ndarray, depth: int, radius_share: float
    ) -> "DirectionTree":
        """Build ``2 ** depth`` leaves by median splits along each node's highest-variance axis."""
        unit_vectors = sample / row_norms(sample)[:, None]
        centered = unit_vectors - unit_vectors.mean(axis=0)
        rotation = np.linalg.eigh(centered.T @ centered).eigenvectors
        level = [unit_vectors @ rotation]
        axes = []
        cuts = []
        for _ in range(depth):
            next_level = []
            for points in level:
                axis = points.var(axis=0).argmax()
                points, median_idx = (
                    points[np.argsort(points[:, axis])],
                    len(points) // 2,
                )
                axes.append(axis)
                cuts.append(points[median_idx, axis])
                next_level += [points[: max(median_idx, 1)], points[median_idx:]]
            level = next_level
        return cls(rotation, np.array(axes, np.int64), np.array(cuts), radius_share)

    @property
    def depth(self) -> int:
        """The number of splits from the root to a leaf."""
        return len(self.cuts).bit_length()

    def place(self, vectors: np.ndarray) -> np.ndarray:
        """Return the leaf of each candidate."""
        points = self._points(vectors)
        rows = np.arange(len(vectors))
        nodes = np.zeros(len(vectors), np.int64)
        for _ in range(self.depth):
            nodes = 2 * nodes + 1 + (points[rows, self.axes[nodes]] >= self.cuts[nodes])
        return nodes - len(self.cuts)

    def first_visit(self, vectors: np.ndarray) -> np.ndarray:
        """Return the leaf each query searches first: the one that contains it."""
        return self.place(vectors)

    def reachable(
        self, vectors: np.ndarray, min_scores: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return query rows, ascending, and the leaves in which they could reach ``min_scores``."""
        points = self._points(vectors)
        rows = np.arange(len(vectors))
        squared_radius = (
            2 - 2 * min_scores.clip(-1, 1)
        ) * self.radius_share**2 + _SAFETY_MARGIN
        nodes = np.zeros(len(vectors), np.int64)
        squared_dists = np.zeros_like(points)
        for _ in range(self.depth):
            axes = self.axes[nodes]
            offsets = points[rows, axes] - self.cuts[nodes]
            far_squared_dists = squared_dists.copy()
            far_squared_dists[np.arange(len(rows)), axes] = offsets**2
            within_radius = far_squared_dists.sum(axis=1) <= squared_radius[rows]
            near = 2 * nodes + 1 + (offsets >= 0)
            far = 2 * nodes + 1 + (offsets < 0)
            rows = np.concatenate((rows, rows[within_radius]))
            nodes = np.concatenate((near, far[within_radius]))
            squared_dists = np.concatenate(
                (squared_dists, far_squared_dists[within_radius])
            )
        order = np.argsort(rows, kind="stable")
        return rows[order], nodes[order] - len(self.cuts)

    def _points(self, vectors: np.ndarray) -> np.ndarray:
        return (vectors / row_norms(vectors)[:, None]) @ self.rotation


Layout = LengthBands | DirectionTree
