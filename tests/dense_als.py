"""Dense reference implementation of implicit-feedback ALS, used to validate the Spark models."""

from dataclasses import dataclass

import numpy as np

from tests.comparison import select


@dataclass(frozen=True)
class Counts:
    """User-by-movie matrix of watch counts, with rows and columns sorted by ID."""

    users: list[int]
    movies: list[int]
    matrix: np.ndarray

    @classmethod
    def of(cls, data_dir: str, watches: str = "watches") -> "Counts":
        rows = np.array(select(data_dir, f"SELECT user_id, movie_id FROM {watches}"))
        users, user_indices = np.unique(rows[:, 0], return_inverse=True)
        movies, movie_indices = np.unique(rows[:, 1], return_inverse=True)
        matrix = np.zeros((len(users), len(movies)))
        np.add.at(matrix, (user_indices, movie_indices), 1)
        return cls(users.tolist(), movies.tolist(), matrix)


def solve(
    counts: np.ndarray, fixed_factors: np.ndarray, regularization: float = 0.1
) -> np.ndarray:
    """Solve for the factors of each row of ``counts``, holding the column factors fixed."""
    factors = []
    for row in counts:
        penalty = (
            regularization * np.count_nonzero(row) * np.eye(fixed_factors.shape[1])
        )
        weighted = fixed_factors.T * (1 + row)
        factors.append(
            np.linalg.solve(weighted @ fixed_factors + penalty, weighted @ (row > 0))
        )
    return np.array(factors)


def fit(
    counts: np.ndarray,
    movie_factors: np.ndarray,
    iterations: int,
    regularization: float = 0.1,
) -> tuple[np.ndarray, np.ndarray]:
    """Run ALS from the given initial movie factors and return the user and movie factors."""
    for _ in range(iterations):
        user_factors = solve(counts, movie_factors, regularization)
        movie_factors = solve(counts.T, user_factors, regularization)
    return user_factors, movie_factors


def random_start(counts: np.ndarray, rank: int) -> np.ndarray:
    """Return random initial movie factors with approximately unit norm."""
    return np.random.default_rng(0).normal(size=(counts.shape[1], rank)) / np.sqrt(rank)


def loss(
    counts: np.ndarray, user_factors: np.ndarray, movie_factors: np.ndarray
) -> float:
    """Compute the ALS objective with a regularization of 0.1."""
    watched = counts > 0
    penalty = watched.sum(1) @ (user_factors**2).sum(1) + watched.sum(0) @ (
        movie_factors**2
    ).sum(1)
    return (
        (1 + counts) * (watched - user_factors @ movie_factors.T) ** 2
    ).sum() + 0.1 * penalty
