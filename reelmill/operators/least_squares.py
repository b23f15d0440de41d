"""Exact least-squares updates of factor vectors, used by every model fit and update.

MLlib cannot warm-start from given vectors or add a user to a fitted model, and it collects all
ratings of a movie in one task. Here each task pre-aggregates the normal equations of its own
ratings and only the partial sums are shuffled, so popular movies do not cause skew.

``ratings`` has one row per pair: integer ``user_id`` and ``movie_id``, and a double ``rating``.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import asdict, dataclass
from functools import cached_property, partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmill.common.frames import run_concurrently
from reelmill.common.scratch import checkpoint
from reelmill.common.skew import join_dimension
from reelmill.functions.arrays import Batches, from_matrix, to_matrix, unpack_lists
from reelmill.functions.vectors import aggregate_elementwise
from reelmill.model import AlsSettings, FactorModel

# In a sweep, each task holds a partial sum per movie: about 80 MB for this many movies at rank 10.
SWEEP_MOVIES = 150_000
# Fits share a sweep as long as their combined sums stay within the same memory budget.
MAX_SWEEP_ELEMENTS = 10_000_000
# Approximate number of movie vectors solved per lane (shuffle bucket) after a sweep.
LANE_MOVIES = 4_096
# Approximate number of ratings a sweep processes at a time, regardless of user history length.
BLOCK_RATINGS = 150_000
# Limits the vectors and matrices of one step to about 512 KB, so they fit in the per-core cache.
STEP_NUMBERS = 65_536

_VECTOR_SCHEMA = "id bigint, features array<double>"
_SUMS_SCHEMA = "id bigint, sums array<double>"


class FitSpec(NamedTuple):
    """Initial ``movies`` vectors, one per id in ``get_rated_movies``, and the settings of a fit."""

    movies: DataFrame
    settings: AlsSettings


@dataclass(frozen=True)
class _GroupedRatings:
    """Ratings grouped by entity (the user or movie being solved), with group sizes in ``counts``.

    ``partners`` holds each rating's row index into the other side's factor matrix.
    """

    counts: np.ndarray
    partners: np.ndarray
    ratings: np.ndarray

    @cached_property
    def stacks(self) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Entities batched by rating count, with a row of partner indices and ratings for each."""
        offsets = np.cumsum(self.counts) - self.counts
        stacks = []
        for count in np.unique(self.counts[self.counts > 0]):
            entity_idx = np.flatnonzero(self.counts == count)
            positions = offsets[entity_idx, None] + np.arange(count)
            stacks.append(
                (
                    entity_idx,
                    self.partners[positions].astype(np.intp),
                    self.ratings[positions],
                )
            )
        return stacks


def fold_in_users(ratings: DataFrame, model: FactorModel) -> DataFrame:
    """Compute vectors for users missing from the model, using their ratings of known movies."""
    known_users = model.users.select(F.col("id").alias("user_id"))
    new_user_ratings = ratings.join(known_users, "user_id", "left_anti")
    return solve_side(new_user_ratings, "user", model.movies, model.fit_settings())


def get_rated_movies(ratings: DataFrame) -> DataFrame:
    """Return the distinct ``id`` of every movie with at least one rating."""
    return ratings.select(F.col("movie_id").alias("id")).distinct()


def build_warm_start(
    ratings: DataFrame, previous_factors: DataFrame, settings: AlsSettings
) -> DataFrame:
    """Build initial vectors for ``fit_als``: each rated movie's previous vector, or else zeros."""
    zeros = F.array_repeat(F.lit(0.0), settings.rank)
    features = F.coalesce(F.col("features").cast("array<double>"), zeros).alias(
        "features"
    )
    return (
        get_rated_movies(ratings)
        .join(previous_factors, "id", "left")
        .select("id", features)
    )


def fit_als(ratings: DataFrame, start: DataFrame, settings: AlsSettings) -> FactorModel:
    """Fit a model in double precision from ``start``, one vector per id in ``get_rated_movies``.

    Each iteration solves all users, then all movies. Only users and movies with a rating are
    included. The ratings are read several times, so pass a table or a checkpoint.
    """
    return fit_als_models(ratings, [FitSpec(start, settings)])[0]


def fit_als_models(
    ratings: DataFrame, fits: Sequence[FitSpec], parallelism: int = 1
) -> list[FactorModel]:
    """Run ``fit_als`` for several fits on the same ratings, sharing passes where possible.

    Fits that cannot share run ``parallelism`` at a time. The sweep plan and the join plan do the
    same arithmetic.
    """
    fits = [FitSpec(checkpoint(movies), settings) for movies, settings in fits]
    n_movies = max((fit.movies.count() for fit in fits), default=0)
    if 0 < n_movies <= SWEEP_MOVIES:
        groups, plan = _group_fits_for_sweeps(fits, n_movies), partial(
            _fit_with_sweeps, _group_ratings_by_user(ratings)
        )
    else:
        groups, plan = [[fit_idx] for fit_idx in range(len(fits))], partial(
            _fit_with_joins, ratings
        )
    jobs = [partial(plan, [fits[fit_idx] for fit_idx in group]) for group in groups]
    results = (
        run_concurrently(ratings.sparkSession, jobs, parallelism)
        if len(jobs) != 1
        else [jobs[0]()]
    )
    models = {
        fit_idx: model for pair in zip(groups, results) for fit_idx, model in zip(*pair)
    }
    return [models[fit_idx] for fit_idx in range(len(fits))]


def solve_side(
    ratings: DataFrame, side: str, fixed_factors: DataFrame, settings: AlsSettings
) -> DataFrame:
    """Solve for the vectors of one ``side``, ``user`` or ``movie``, holding the other side fixed."""
    other_side = "movie" if side == "user" else "user"
    other_factors = fixed_factors.select(
        F.col("id").alias(f"{other_side}_id"), "features"
    )
    joined = join_dimension(ratings, other_factors, [f"{other_side}_id"], "inner")

    def compute_partial_sums(batches: Batches) -> Batches:
        for batch in batches:
            ids, entity_idx = np.unique(batch["id"].to_numpy(), return_inverse=True)
            grouped = _group_ratings(
                entity_idx, np.arange(len(batch)), batch["rating"].to_numpy()
            )
            sums = np.zeros((len(ids), _packed_width(settings)))
            _accumulate_normal_equations(
                sums, grouped, to_matrix(batch["features"]), settings
            )
            yield pa.record_batch([ids, from_matrix(sums)], ["id", "sums"])

    partial_sums = (
        joined.select(F.col(f"{side}_id").alias("id"), "rating", "features")
        .sortWithinPartitions("id")
        .mapInArrow(compute_partial_sums, _SUMS_SCHEMA)
    )
    return _solve_partial_sums(
        partial_sums, _compute_distributed_gram(fixed_factors, settings), settings
    )


def _fit_with_joins(ratings: DataFrame, fits: Sequence[FitSpec]) -> list[FactorModel]:
    models = []
    for movies, settings in fits:
        for _ in range(settings.iterations):
            users = checkpoint(solve_side(ratings, "user", movies, settings))
            movies = checkpoint(solve_side(ratings, "movie", users, settings))
        models.append(FactorModel(users, movies, asdict(settings)))
    return models


def _group_ratings_by_user(ratings: DataFrame) -> DataFrame:
    """Group ratings by user once, so sweeps over a small catalog never reshuffle them."""
    # A user has at most one rating per movie, so no list is longer than SWEEP_MOVIES.
    history = F.collect_list(F.struct("movie_id", "rating")).alias("rated")
    return checkpoint(
        ratings.groupBy("user_id")
        .agg(history)
        .select("user_id", "rated.movie_id", "rated.rating")
    )


def _group_fits_for_sweeps(fits: Sequence[FitSpec], n_movies: int) -> list[list[int]]:
    """Group fit indices so each group has one iteration count and its sums fit in task memory."""
    groups, capacity, iterations = [], 0, None
    for fit_idx, (_, settings) in enumerate(fits):
        n_elements = n_movies * _packed_width(settings)
        if n_elements > capacity or settings.iterations != iterations:
            groups.append([])
            capacity = MAX_SWEEP_ELEMENTS
            iterations = settings.iterations
        groups[-1].append(fit_idx)
        capacity -= n_elements
    return groups


def _fit_with_sweeps(
    histories: DataFrame, fits: Sequence[FitSpec]
) -> list[FactorModel]:
    spark = histories.sparkSession
    fit_settings = [fit.settings for fit in fits]
    movie_tables = [fit.movies.toArrow() for fit in fits]
    for _ in range(fit_settings[0].iterations):
        user_dfs, movie_tables = _run_sweep(
            histories, [table.sort_by("id") for table in movie_tables], fit_settings
        )
    return [
        FactorModel(
            users, spark.createDataFrame(table, _VECTOR_SCHEMA), asdict(settings)
        )
        for users, table, settings in zip(user_dfs, movie_tables, fit_settings)
    ]


def _run_sweep(
    histories: DataFrame,
    movies: Sequence[pa.Table],
    fit_settings: Sequence[AlsSettings],
) -> tuple[list[DataFrame], list[pa.Table]]:
    """Run one ALS iteration for all fits in a single pass over the ratings.

    Each task solves its users and accumulates partial sums for the movies. ``movies`` has one
    table per fit, all with the same ids in the same order.
    """
    matrices = [to_matrix(table["features"]) for table in movies]
    broadcast_movies = histories.sparkSession.sparkContext.broadcast(
        (movies[0]["id"].to_numpy(), matrices)
    )
    # The sums have one slot per movie, then one per lane for the user Gram matrix all movies share.
    n_movies = len(movies[0])
    movies_per_lane = math.ceil(LANE_MOVIES / len(fit_settings))
    lanes = np.arange(math.ceil(n_movies / movies_per_lane))
    slot_to_lane = np.append(np.arange(n_movies) // movies_per_lane, lanes).astype(
        np.int32
    )
    # Each slot concatenates the packed sums of all fits.
    *offsets, width = np.cumsum([_packed_width(settings) for settings in fit_settings])

    def solve_users(fit_idx: int, batches: Batches) -> Batches:
        movie_ids, movie_factors = broadcast_movies.value
        for ids, by_user in _iter_user_blocks(batches, movie_ids):
            vectors = _solve_factors(
                by_user, movie_factors[fit_idx], fit_settings[fit_idx]
            )
            yield pa.record_batch([ids, from_matrix(vectors)], ["id", "features"])

    def compute_movie_sums(batches: Batches) -> Batches:
        movie_ids, movie_factors = broadcast_movies.value
        sums = np.zeros((len(slot_to_lane), width))
        for ids, by_user in _iter_user_blocks(batches, movie_ids):
            user_idx = np.repeat(np.arange(len(ids)), by_user.counts)
            by_movie = _group_ratings(by_user.partners, user_idx, by_user.ratings)
            for fit_sums, fit_factors, settings in zip(
                np.hsplit(sums, offsets), movie_factors, fit_settings
            ):
                vectors = _solve_factors(by_user, fit_factors, settings)
                _accumulate_normal_equations(fit_sums, by_movie, vectors, settings)
                fit_sums[n_movies:] += _compute_gram(vectors, settings)
        nonzero_slots = np.flatnonzero(sums.any(axis=1))
        for start in range(0, len(nonzero_slots), movies_per_lane):
            slots = nonzero_slots[start : start + movies_per_lane]
            columns = [slot_to_lane[slots], slots, from_matrix(sums[slots])]
            yield pa.record_batch(columns, ["lane", "slot", "sums"])

    def solve_movies(batches: Batches) -> Batches:
        sums = np.zeros((len(slot_to_lane), width))
        for batch in batches:
            _, partial_sums = unpack_lists(batch["sums"])
            for slot, partial_sum in zip(
                batch["slot"].to_pylist(), partial_sums.reshape(-1, width)
            ):
                sums[slot] += partial_sum
        slots = np.flatnonzero(sums[:, -1])
        for fit_idx, (fit_sums, settings) in enumerate(
            zip(np.hsplit(sums, offsets), fit_settings)
        ):
            vectors = _solve_packed_equations(
                fit_sums[slots] + fit_sums[n_movies + slot_to_lane[slots]], settings
            )
            columns = [
                np.full(len(slots), fit_idx),
                broadcast_movies.value[0][slots],
                from_matrix(vectors),
            ]
            yield pa.record_batch(columns, ["fit", "id", "features"])

    solved = (
        histories.mapInArrow(
            compute_movie_sums, "lane int, slot bigint, sums array<double>"
        )
        .repartition(len(lanes), "lane")
        .mapInArrow(solve_movies, f"fit bigint, {_VECTOR_SCHEMA}")
        .toArrow()
    )
    fit_indices = range(len(fit_settings))
    return (
        [
            histories.mapInArrow(partial(solve_users, fit_idx), _VECTOR_SCHEMA)
            for fit_idx in fit_indices
        ],
        [
            solved.filter(pc.equal(solved["fit"], fit_idx)).drop_columns("fit")
            for fit_idx in fit_indices
        ],
    )


def _iter_user_blocks(
    histories: Batches, movie_ids: np.ndarray
) -> Iterator[tuple[pa.Array, _GroupedRatings]]:
    """Yield user ids and their complete histories in blocks of about ``BLOCK_RATINGS`` ratings."""
    for batch in histories:
        end_offsets = np.cumsum(pc.list_value_length(batch["movie_id"]).to_numpy())
        _, starts, sizes = np.unique(
            end_offsets // BLOCK_RATINGS, return_index=True, return_counts=True
        )
        for block in map(batch.slice, starts, sizes):
            counts, ratings = unpack_lists(block["rating"])
            movie_idx = pc.index_in(
                pc.list_flatten(block["movie_id"]), pa.array(movie_ids)
            )
            yield block["user_id"], _GroupedRatings(
                counts, movie_idx.to_numpy(), ratings
            )


def _solve_partial_sums(
    partial_sums: DataFrame, gram: np.ndarray, settings: AlsSettings
) -> DataFrame:
    def solve(batches: Batches) -> Batches:
        for batch in batches:
            vectors = _solve_packed_equations(to_matrix(batch["sums"]) + gram, settings)
            yield pa.record_batch(
                [batch["id"], from_matrix(vectors)], ["id", "features"]
            )

    total = aggregate_elementwise("sum", "sums", _packed_width(settings)).alias("sums")
    return partial_sums.groupBy("id").agg(total).mapInArrow(solve, _VECTOR_SCHEMA)


def _compute_distributed_gram(vectors: DataFrame, settings: AlsSettings) -> np.ndarray:
    def compute_partial_gram(batches: Batches) -> Batches:
        grams = (
            _compute_gram(to_matrix(batch["features"]), settings) for batch in batches
        )
        total = sum(grams, np.zeros(_packed_width(settings)))
        yield pa.record_batch([np.arange(len(total)), total], ["place", "value"])

    partial_grams = vectors.select("features").mapInArrow(
        compute_partial_gram, "place bigint, value double"
    )
    totals = dict(partial_grams.groupBy("place").sum("value").collect())
    return np.array(
        [totals.get(position, 0.0) for position in range(_packed_width(settings))]
    )


def _packed_width(settings: AlsSettings) -> int:
    """Return the length of a packed row: matrix upper triangle, right-hand side and rating count."""
    return settings.rank * (settings.rank + 1) // 2 + settings.rank + 1


def _compute_gram(vectors: np.ndarray, settings: AlsSettings) -> np.ndarray:
    """Return the packed Gram matrix that implicit feedback adds to every equation, or else zeros."""
    triangle = (vectors.T @ vectors)[np.triu_indices(settings.rank)]
    return np.concatenate((triangle * settings.implicit, np.zeros(settings.rank + 1)))


def _group_ratings(
    entity_idx: np.ndarray, partner_idx: np.ndarray, ratings: np.ndarray
) -> _GroupedRatings:
    counts = np.bincount(entity_idx)
    # Downcast because NumPy sorts integers of up to 16 bits in linear time (radix sort).
    order = np.argsort(
        entity_idx.astype(np.min_scalar_type(len(counts))), kind="stable"
    )
    return _GroupedRatings(counts, partner_idx[order], ratings[order])


def _iter_normal_equations(
    grouped: _GroupedRatings, fixed_factors: np.ndarray, settings: AlsSettings
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield chunks of entity indices with their normal-equation matrices and right-hand sides."""
    for entity_idx, partner_idx, ratings in grouped.stacks:
        weights = (
            settings.alpha * ratings if settings.implicit else np.ones_like(ratings)
        )
        targets = 1 + weights if settings.implicit else ratings
        chunk_size = max(
            STEP_NUMBERS // (settings.rank * (ratings.shape[1] + settings.rank)), 1
        )
        for start in range(0, len(entity_idx), chunk_size):
            chunk = slice(start, start + chunk_size)
            vectors = fixed_factors.take(partner_idx[chunk], axis=0)
            matrices = vectors.mT @ np.einsum("orc,or->orc", vectors, weights[chunk])
            yield entity_idx[chunk], matrices, (targets[chunk, None, :] @ vectors)[:, 0]


def _accumulate_normal_equations(
    sums: np.ndarray,
    grouped: _GroupedRatings,
    fixed_factors: np.ndarray,
    settings: AlsSettings,
) -> None:
    """Add the ratings' normal-equation terms to each entity's row of packed ``sums``, in place."""
    rows, columns = np.triu_indices(settings.rank)
    for entity_idx, matrices, rhs in _iter_normal_equations(
        grouped, fixed_factors, settings
    ):
        terms = (matrices[:, rows, columns], rhs, grouped.counts[entity_idx, None])
        sums[entity_idx] += np.concatenate(terms, axis=1)


def _solve_factors(
    grouped: _GroupedRatings, fixed_factors: np.ndarray, settings: AlsSettings
) -> np.ndarray:
    """Solve each entity locally. Requires all of its ratings and all vectors of the other side."""
    gram = fixed_factors.T @ fixed_factors * settings.implicit
    penalty = settings.regularization * np.eye(settings.rank)
    vectors = np.empty((len(grouped.counts), settings.rank))
    for entity_idx, matrices, rhs in _iter_normal_equations(
        grouped, fixed_factors, settings
    ):
        matrices += gram + grouped.counts[entity_idx[0]] * penalty
        vectors[entity_idx] = np.linalg.solve(matrices, rhs[:, :, None])[:, :, 0]
    return vectors


def _solve_packed_equations(sums: np.ndarray, settings: AlsSettings) -> np.ndarray:
    rows, columns = np.triu_indices(settings.rank)
    triangles, rhs, counts = np.split(sums, [len(rows), -1], axis=1)
    matrices = np.empty((len(sums), settings.rank, settings.rank))
    matrices[:, rows, columns] = matrices[:, columns, rows] = triangles
    matrices += settings.regularization * counts[:, :, None] * np.eye(settings.rank)
    return np.linalg.solve(matrices, rhs[:, :, None])[:, :, 0]
