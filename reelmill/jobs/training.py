"""Train, evaluate and save models. Progress is reported through this module's logger."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass, replace
from itertools import product

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from reelmill.common.frames import union_all
from reelmill.common.scratch import checkpoint
from reelmill.errors import InvalidInputError, MissingInputError
from reelmill.model import AlsSettings, FactorModel
from reelmill.operators import als, interactions
from reelmill.operators.evaluation import (
    get_top_predictions,
    predict,
    compute_prediction_error,
)
from reelmill.operators.events import filter_valid_events
from reelmill.operators.least_squares import fit_als, build_warm_start
from reelmill.operators.ratings import hold_out_latest
from reelmill.schemas import WATCHES
from reelmill.sources.models import ModelRegistry, save_model
from reelmill.sources.tables import (
    event_table_paths,
    inventory_tables,
    create_literal_df,
    read_table,
)

SEARCH_RANKS = (5, 10, 20)
SEARCH_REGULARIZATIONS = (0.01, 0.1)
WARM_START_ITERATIONS = 5

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class TrainingRun:
    """The input statistics, outputs and evaluation metrics of a training job.

    ``predictions`` contains every user-movie pair with ``watch_count``, ``is_train`` and
    ``prediction``. ``rmse`` covers the test pairs with a prediction, and is None if there are none.
    """

    model: FactorModel
    predictions: DataFrame
    tables: list[Row]
    n_users: int
    n_movies: int
    n_train: int
    n_test: int
    rmse: float | None
    best_predictions: list[Row]


def train_recommender(
    spark: SparkSession,
    tables_folder: str,
    model_location: str,
    settings: AlsSettings = AlsSettings(),
    train_fraction: float = 0.8,
    table_format: str = "parquet",
    sample_watches: DataFrame | None = None,
) -> TrainingRun:
    """Split watch counts into training and test sets, then fit, evaluate and save a model.

    If no watch table is readable, falls back to ``sample_watches``, or fails if that is None.
    """
    paths = event_table_paths(tables_folder, table_format)
    tables = inventory_tables(spark, paths, table_format).collect()
    for table in tables:
        log.info("Table %s is %s, rows: %s", table.name, table.status, table.n_rows)
    if any(
        table.name == WATCHES.table and table.status == "available" for table in tables
    ):
        watches = read_table(spark, paths[WATCHES.table], table_format=table_format)
    elif sample_watches is not None:
        log.warning("No watch table, so the model is trained on the given sample")
        watches = sample_watches
    else:
        raise MissingInputError(f"No readable watch table at {paths[WATCHES.table]}")

    watch_counts = interactions.count_watches_per_pair(filter_valid_events(watches))
    pairs = checkpoint(
        interactions.split_pairs(watch_counts, train_fraction, settings.seed)
    )
    n_users, n_movies, n_pairs = interactions.compute_matrix_size(
        interactions.compute_marginals(pairs)
    )
    log.info("%d pairs of %d users and %d movies", n_pairs, n_users, n_movies)
    if n_pairs == 0:
        raise InvalidInputError("No watch has a valid user id and a valid movie id")
    if n_pairs < interactions.MIN_USEFUL_PAIRS:
        log.warning("Only %d pairs: too few for a useful model", n_pairs)

    model = save_model(
        als.fit(als.as_ratings(pairs.filter("is_train")), settings), model_location
    )
    predictions = checkpoint(predict(pairs, model))
    test_predictions = predictions.filter(~F.col("is_train"))
    n_test, n_predicted, rmse = compute_prediction_error(test_predictions).first()
    top_predictions = get_top_predictions(test_predictions).collect()
    n_train = n_pairs - n_test
    log.info(
        "%d training and %d test pairs; RMSE %s over %d",
        n_train,
        n_test,
        rmse,
        n_predicted,
    )
    for row in top_predictions:
        log.info(
            "User %d, movie %d: predicted %.4f",
            row.user_id,
            row.movie_id,
            row.prediction,
        )
    return TrainingRun(
        model,
        predictions,
        tables,
        n_users,
        n_movies,
        n_train,
        n_test,
        rmse,
        top_predictions,
    )


def build_implicit_ratings(raw_watches: DataFrame) -> DataFrame:
    """Count stored or decoded watch events per valid user-movie pair as implicit ratings."""
    return als.as_ratings(
        interactions.count_watches_per_pair(filter_valid_events(raw_watches))
    )


def run_grid_search(
    train_watches: DataFrame,
    holdout_watches: DataFrame,
    model_location: str,
    ranks: Sequence[int] = SEARCH_RANKS,
    reg_params: Sequence[float] = SEARCH_REGULARIZATIONS,
) -> DataFrame:
    """Grid-search rank and regularization, and save the model that scores best on the holdout set.

    Returns one row per combination. Nothing is saved if no model can predict any holdout pair.
    """
    param_grid = [
        AlsSettings(rank=rank, regularization=regularization)
        for rank, regularization in product(sorted(ranks), sorted(reg_params))
    ]
    trials = als.evaluate_candidates(
        build_implicit_ratings(train_watches),
        build_implicit_ratings(holdout_watches),
        param_grid,
    )
    best_trial = als.best_trial(trials)
    if best_trial is not None:
        save_model(best_trial.model, model_location)
    return create_literal_df(
        train_watches.sparkSession,
        "setting_no int, model_rank int, regularization double, n_predicted bigint, rmse double, "
        "is_best boolean",
        [
            (
                i,
                t.settings.rank,
                t.settings.regularization,
                t.n_predicted,
                t.rmse,
                t is best_trial,
            )
            for i, t in enumerate(trials, start=1)
        ],
    )


def predict_latest_ratings(
    ratings: DataFrame, settings: AlsSettings = AlsSettings(implicit=False)
) -> DataFrame:
    """Fit on each user's earlier explicit ratings, and add a ``prediction`` to their latest 20%."""
    split_df = checkpoint(hold_out_latest(checkpoint(ratings)))
    model = als.fit(als.as_ratings(split_df.filter("is_train"), "rating"), settings)
    return predict(als.as_ratings(split_df.filter(~F.col("is_train")), "rating"), model)


def retrain_with_warm_start(
    raw_watches: DataFrame, model: FactorModel, iterations: int = WARM_START_ITERATIONS
) -> FactorModel:
    """Retrain with the model's existing settings, initializing from its movie factors.

    This needs fewer iterations than random initialization and keeps old and new factors comparable.
    """
    settings = replace(model.fit_settings(), iterations=iterations)
    ratings = checkpoint(build_implicit_ratings(raw_watches))
    return fit_als(ratings, build_warm_start(ratings, model.movies, settings), settings)


def retrain_and_publish(
    registry: ModelRegistry, watch_tables: Sequence[str], table_format: str = "parquet"
) -> int:
    """Retrain the current model on a fresh snapshot of the watch tables and publish the result.

    Safe to run concurrently with ingestion and serving: the snapshot is taken once, and a single
    marker file switches the current version. Returns the new version.
    """
    return publish_retrained(
        registry, take_snapshot(registry.spark, watch_tables, table_format)
    )


def take_snapshot(
    spark: SparkSession, watch_tables: Sequence[str], table_format: str = "parquet"
) -> DataFrame:
    """Snapshot the user and movie ids in the watch tables. Rows appended later are excluded."""
    return checkpoint(
        union_all(
            read_table(spark, path, WATCHES.table_schema, table_format).select(
                *interactions.PAIR_KEYS
            )
            for path in watch_tables
        )
    )


def publish_retrained(registry: ModelRegistry, snapshot: DataFrame) -> int:
    """Retrain the current model on a watch snapshot, publish it and return the new version."""
    if filter_valid_events(snapshot).isEmpty():
        raise InvalidInputError("No valid watch to retrain on; the current model stays")
    version = registry.publish(
        retrain_with_warm_start(snapshot, registry.load(registry.current_version()))
    )
    log.info("Published model version %d in %s", version, registry.folder)
    return version
