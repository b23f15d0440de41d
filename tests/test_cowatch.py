"""Tests comparing co-watch neighbors with a brute-force matrix product."""

import numpy as np
import pytest

from reelmill.operators import cowatch
from reelmill.sources.tables import create_literal_df
from tests.comparison import physical_plan, collect_sorted_rows


def brute_force_neighbors(watch_matrix, n, min_common):
    cooccurrence = watch_matrix.T @ watch_matrix
    viewer_counts = watch_matrix.sum(axis=0)
    for movie, row in enumerate(cooccurrence):
        candidates = [
            neighbor
            for neighbor in np.flatnonzero(row >= min_common)
            if neighbor != movie
        ]
        jaccard = row / (viewer_counts[movie] + viewer_counts - row)
        top_neighbors = sorted(candidates, key=lambda neighbor: -jaccard[neighbor])[:n]
        for rank, neighbor in enumerate(top_neighbors, start=1):
            yield movie, rank, neighbor, row[neighbor], jaccard[neighbor]


@pytest.mark.parametrize(
    ("block_movies", "has_split_tiles"), [(100, False), (10, True)]
)
def test_neighbors_match_brute_force_with_hot_user_and_movie(
    spark, monkeypatch, block_movies, has_split_tiles
):
    monkeypatch.setattr(cowatch, "MIN_BLOCK_MOVIES", block_movies)
    monkeypatch.setattr(cowatch, "STRIP_MOVIES", 4)
    rng = np.random.default_rng(6)
    watch_matrix = (
        rng.random((200, 65)) < rng.permutation(1 / np.arange(1, 66))
    ).astype(int)
    watch_matrix[0] = 1
    watches = create_literal_df(
        spark, "user_id long, movie_id long", np.argwhere(watch_matrix).tolist() * 2
    )
    neighbors = cowatch.co_watch_neighbors(watches, n=4)
    assert collect_sorted_rows(neighbors) == list(
        brute_force_neighbors(watch_matrix, n=4, min_common=2)
    )
    assert ("sum_shard" in physical_plan(neighbors)) == has_split_tiles
