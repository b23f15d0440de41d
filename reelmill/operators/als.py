"""Alternating least squares (ALS) training and hyperparameter tuning."""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmill.common.frames import run_concurrently
from reelmill.common.scratch import checkpoint
from reelmill.functions.ids import seeded_uniform
from reelmill.model import AlsSettings, FactorModel
from reelmill.operators.evaluation import predict, compute_prediction_error
from reelmill.operators.interactions import PAIR_KEYS
from reelmill.operators.least_squares import (
    FitSpec,
    fit_als,
    fit_als_models,
    get_rated_movies,
)


@dataclass(frozen=True)
class Trial:
    """A candidate's settings, fitted model, and RMSE on the validation pairs it could predict."""

    settings: AlsSettings
    model: FactorModel
    n_predicted: int
    rmse: float | None


def as_ratings(pairs: DataFrame, label_column: str = "watch_count") -> DataFrame:
    """Convert user-movie pairs to the ALS input schema, using ``label_column`` as the rating."""
    return pairs.select(*PAIR_KEYS, F.col(label_column).cast("double").alias("rating"))


def fit(ratings: DataFrame, settings: AlsSettings = AlsSettings()) -> FactorModel:
    """Fit a vector for every user and movie in ``ratings``. Empty input yields an empty model.

    Movie vectors are initialized from the movie id and the seed, so the same ratings give the same
    model, up to rounding, regardless of input size and partitioning. The ratings are read several
    times, so pass a table or a checkpoint.
    """
    return fit_als(
        ratings, _init_random_vectors(get_rated_movies(ratings), settings), settings
    )


def evaluate_candidates(
    training_df: DataFrame,
    validation_df: DataFrame,
    candidates: Sequence[AlsSettings],
    parallelism: int = 3,
) -> list[Trial]:
    """Fit each candidate on the training ratings and score it on the validation ratings."""
    training_df, validation_df = checkpoint(training_df), checkpoint(validation_df)
    movies = checkpoint(get_rated_movies(training_df))
    fit_specs = [
        FitSpec(_init_random_vectors(movies, settings), settings)
        for settings in candidates
    ]
    models = fit_als_models(training_df, fit_specs, parallelism)

    def evaluate_model(settings: AlsSettings, model: FactorModel) -> Trial:
        metrics = compute_prediction_error(
            predict(validation_df, model), "rating"
        ).first()
        return Trial(settings, model, metrics.n_predicted, metrics.rmse)

    tasks = (partial(evaluate_model, *args) for args in zip(candidates, models))
    return run_concurrently(training_df.sparkSession, tasks, parallelism)


def best_trial(trials: Sequence[Trial]) -> Trial | None:
    """Return the first trial with the lowest RMSE, or None if no trial has an RMSE."""
    scored_trials = [trial for trial in trials if trial.rmse is not None]
    return min(scored_trials, key=lambda trial: trial.rmse, default=None)


def _init_random_vectors(movies: DataFrame, settings: AlsSettings) -> DataFrame:
    components = (
        (seeded_uniform(settings.seed, "id", F.lit(dim)) - 0.5)
        * math.sqrt(12 / settings.rank)
        for dim in range(settings.rank)
    )
    return movies.withColumn("features", F.array(*components))
