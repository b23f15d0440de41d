"""Top-k search over the queries and candidates of a single task.

A matrix product shortlists candidates tile by tile. The shortlist is then rescored with a fixed
summation order, so equal vectors tie exactly regardless of how the data was partitioned.
"""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from reelmill.functions.arrays import (
    concatenated_ranges,
    row_norms,
    row_dot_products,
    to_matrix,
    unpack_lists,
)

MATCH_SCHEMA = "id bigint, wanted bigint, match_id bigint, score double"
NO_MIN_SCORE = float(-np.finfo(np.float64).max)

# The score matrix of one step takes 512 KB, so it fits in the per-core cache.
TILE_CANDIDATES = 512
TILE_QUERIES = 128

# Well above the rounding error between the two scoring methods, relative to the score upper bound.
_RELATIVE_TOLERANCE = 1e-12


class Tile(NamedTuple):
    """A block of candidates sorted by id, with the ``probes`` matrix that queries are multiplied by.

    ``reach`` is an upper bound on their scores against a unit-norm query.
    """

    ids: np.ndarray
    vectors: np.ndarray
    probes: np.ndarray
    reach: float


class Matches(NamedTuple):
    """Parallel arrays of query row index, candidate id and score."""

    rows: np.ndarray
    ids: np.ndarray
    scores: np.ndarray


def make_tiles(candidates: pa.RecordBatch | pa.Table, cosine: bool) -> Iterator[Tile]:
    """Split candidates into tiles by descending norm, as large norms give most top dot products."""
    ids = candidates["id"].to_numpy()
    vectors = to_matrix(candidates["features"])
    norms = row_norms(vectors)
    order = np.argsort(-norms)
    for start in range(0, len(ids), TILE_CANDIDATES):
        indices = order[start : start + TILE_CANDIDATES]
        indices = indices[np.argsort(ids[indices])]
        tile_vectors = vectors[indices]
        if cosine:
            yield Tile(
                ids[indices],
                tile_vectors,
                (tile_vectors / norms[indices, None]).T.copy(),
                1.0,
            )
        else:
            yield Tile(
                ids[indices], tile_vectors, tile_vectors.T.copy(), norms[indices].max()
            )


def find_top_matches(
    queries: pa.RecordBatch | pa.Table, tiles: Iterable[Tile], cosine: bool
) -> Matches:
    """Return each query's top matches, sorted by query row, descending score and ascending id.

    ``queries`` has ``features``, ``wanted`` (number of matches), ``barred`` (ids to exclude) and
    ``floor`` (the score threshold below which candidates can be pruned).
    """
    accumulator = _TopKAccumulator(queries, cosine)
    for tile in tiles:
        accumulator.offer(tile)
    return accumulator.merged()


def build_match_table(
    queries: pa.Table, tiles: Iterable[Tile], cosine: bool
) -> pa.Table:
    """Return ``find_top_matches`` results as ``MATCH_SCHEMA`` rows, to be merged across tasks."""
    matches = find_top_matches(queries, tiles, cosine)
    matched_queries = queries.select(["id", "wanted"]).take(matches.rows)
    return matched_queries.append_column("match_id", [matches.ids]).append_column(
        "score", [matches.scores]
    )


class _TopKAccumulator:
    """Running top-k per query. Once a query has k matches, its ``floor`` is the k-th best score."""

    def __init__(self, queries: pa.RecordBatch | pa.Table, cosine: bool) -> None:
        self.cosine = cosine
        self.vectors = to_matrix(queries["features"])
        self.lengths = row_norms(self.vectors)
        self.probes = self.vectors / self.lengths[:, None] if cosine else self.vectors
        self.probe_lengths = row_norms(self.probes)
        self.wanted = queries["wanted"].to_numpy()
        self.floor = queries["floor"].to_numpy().copy()
        self.n_barred, self.barred_ids = unpack_lists(queries["barred"])
        self.barred_starts = np.cumsum(self.n_barred) - self.n_barred
        self.best = Matches(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))
        self.unmerged: list[Matches] = []

    def offer(self, tile: Tile) -> None:
        """Score a tile and buffer the candidates that may enter a query's top-k."""
        upper_bounds = self.probe_lengths * tile.reach
        slack = upper_bounds * _RELATIVE_TOLERANCE
        thresholds = self.floor - slack
        active = np.flatnonzero(upper_bounds >= thresholds)
        active = active[
            _compute_max_scores(self.probes[active], tile) >= thresholds[active]
        ]
        for start in range(0, len(active), TILE_QUERIES):
            rows = active[start : start + TILE_QUERIES]
            scores = self.probes[rows] @ tile.probes
            scores[self._barred_cells(rows, tile)] = -np.inf
            local_rows, columns = _select_candidate_indices(
                scores, thresholds[rows], slack[rows], self.wanted[rows].max()
            )
            self.unmerged.append(self._scored(rows[local_rows], tile, columns))
        if 2 * sum(len(chunk.rows) for chunk in self.unmerged) >= len(self.best.rows):
            self.merged()

    def merged(self) -> Matches:
        """Merge buffered matches, update the score thresholds, and return the current top-k."""
        if self.unmerged:
            rows, ids, scores = (
                np.concatenate(arrays) for arrays in zip(self.best, *self.unmerged)
            )
            order = np.lexsort((ids, -scores, rows))
            rows = rows[order]
            ids = ids[order]
            scores = scores[order]
            counts = np.bincount(rows, minlength=len(self.wanted))
            ranks = np.arange(1, len(rows) + 1) - (np.cumsum(counts) - counts)[rows]
            is_kth = ranks == self.wanted[rows]
            in_top_k = ranks <= self.wanted[rows]
            self.floor[rows[is_kth]] = scores[is_kth]
            self.best, self.unmerged = (
                Matches(rows[in_top_k], ids[in_top_k], scores[in_top_k]),
                [],
            )
        return self.best

    def _barred_cells(
        self, rows: np.ndarray, tile: Tile
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of excluded pairs in the score matrix of these queries and the tile."""
        counts = self.n_barred[rows]
        ids = self.barred_ids[concatenated_ranges(self.barred_starts[rows], counts)]
        columns = np.searchsorted(tile.ids, ids).clip(max=len(tile.ids) - 1)
        in_tile = tile.ids[columns] == ids
        return np.repeat(np.arange(len(rows)), counts)[in_tile], columns[in_tile]

    def _scored(self, rows: np.ndarray, tile: Tile, columns: np.ndarray) -> Matches:
        candidate_vectors = tile.vectors[columns]
        scores = row_dot_products(self.vectors[rows], candidate_vectors)
        if self.cosine:
            scores /= self.lengths[rows] * row_norms(candidate_vectors)
        return Matches(rows, tile.ids[columns], scores)


def _compute_max_scores(query_vectors: np.ndarray, tile: Tile) -> np.ndarray:
    """Return each query's maximum score in the tile, which lets most queries skip most tiles."""
    chunks = np.split(
        query_vectors, range(TILE_QUERIES, len(query_vectors), TILE_QUERIES)
    )
    return np.concatenate([(chunk @ tile.probes).max(axis=1) for chunk in chunks])


def _select_candidate_indices(
    scores: np.ndarray, thresholds: np.ndarray, slack: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return row and column indices of scores that meet the threshold and may be in a row's top-k."""
    mask = scores >= thresholds[:, None]
    shortlist_budget = 2 * k * len(scores)
    if np.count_nonzero(mask) > shortlist_budget:
        kth_scores = np.partition(scores, -k, axis=1)[:, [-k]]
        mask &= scores >= kth_scores - slack[:, None]
        if np.count_nonzero(mask) > shortlist_budget:
            is_tied = scores == kth_scores
            mask &= ~is_tied | (is_tied.cumsum(axis=1, dtype=np.int32) <= k)
    return np.divmod(np.flatnonzero(mask), scores.shape[1])
