"""Fitted models against a dense fit, exact solutions and held-out data."""

import logging
import math
import tracemalloc
from collections import Counter
from unittest import mock

import numpy as np
import pytest
from pyspark.sql import functions as F

from reelmill.errors import InvalidInputError, MissingInputError
from reelmill.jobs import training
from reelmill.model import AlsSettings
from reelmill.operators import als, least_squares
from reelmill.operators.evaluation import predict
from reelmill.operators.interactions import split_pairs
from reelmill.operators.least_squares import solve_side
from reelmill.plans import training as queries
from reelmill.plans.inputs import DataFolder
from reelmill.plans.interactions import train_test_split
from reelmill.schemas import FACTOR_SCHEMA
from reelmill.sources.models import load_model
from reelmill.sources.tables import create_literal_df
from tests import dense_als
from tests.comparison import collect_sorted_rows, select
from tests.dense_als import Counts


@pytest.fixture(params=["usual", "huge"])
def any_size(request):
    if request.param == "huge":
        request.getfixturevalue("as_if_huge")


def root_mean_square(errors):
    return math.sqrt(np.mean(np.square(errors)))


def test_the_split_is_even_overall_and_for_single_users_and_movies(spark):
    grid = spark.range(90_000).selectExpr(
        "id div 300 AS user_id", "id % 300 AS movie_id"
    )
    deviation = F.abs(F.count_if("is_train") - 0.8 * F.count("*")) / F.sqrt(
        F.count("*")
    )
    shares = (
        split_pairs(grid).cube("user_id", "movie_id").agg(deviation.alias("deviation"))
    )
    assert shares.agg(F.max("deviation")).first()[0] < 2


def test_a_pair_keeps_its_side_whatever_else_the_table_holds(spark, odd_dir):
    split = train_test_split(spark, odd_dir).where("watch_count > 1")
    assert collect_sorted_rows(
        split_pairs(split.drop("is_train").repartition(7))
    ) == collect_sorted_rows(split)


def test_the_fit_reaches_the_loss_of_a_dense_fit(spark, sample_dir, any_size):
    counts = Counts.of(sample_dir)
    fitted = queries.model_fit_factors(spark, sample_dir).orderBy("id").toPandas()
    users, movies = (fitted[fitted.side == side] for side in ("user", "movie"))
    assert (users.id.tolist(), movies.id.tolist()) == (counts.users, counts.movies)
    assert (
        users.n_interactions.tolist()
        == np.count_nonzero(counts.matrix, axis=1).tolist()
    )
    assert (
        movies.n_interactions.tolist()
        == np.count_nonzero(counts.matrix, axis=0).tolist()
    )
    dense = dense_als.fit(
        counts.matrix, dense_als.random_start(counts.matrix, 10), iterations=10
    )
    loss = dense_als.loss(
        counts.matrix, np.stack(users.features), np.stack(movies.features)
    )
    assert loss <= 1.03 * dense_als.loss(counts.matrix, *dense)


def test_warm_retraining_equals_the_dense_iterations(spark, odd_dir, any_size):
    counts = Counts.of(odd_dir)
    saved = dict(select(odd_dir, "FROM item_factors"))
    start = np.array([saved.get(movie, [0.0] * 10) for movie in counts.movies])
    users, movies = dense_als.fit(counts.matrix, start, iterations=5)
    *keys, weights = zip(
        *collect_sorted_rows(queries.model_warm_retrain(spark, odd_dir))
    )
    sides = {"movie": counts.movies, "user": counts.users}
    assert list(zip(*keys)) == [
        (s, i, c) for s in sides for i in sides[s] for c in range(1, 11)
    ]
    np.testing.assert_allclose(weights, np.vstack((movies, users)).ravel(), atol=1e-10)


def test_new_users_get_their_exact_best_vectors(spark, odd_dir, any_size):
    new = """
        new_watches ANTI JOIN model_users USING (user_id) SEMI JOIN model_movies USING (movie_id)
    """
    counts = Counts.of(odd_dir, new)
    saved = dict(select(odd_dir, "FROM item_factors"))
    unwatched = sorted(saved.keys() - counts.movies)
    expected = dense_als.solve(
        np.pad(counts.matrix, ((0, 0), (0, len(unwatched)))),
        np.array([saved[movie] for movie in counts.movies + unwatched]),
    )
    users, _, weights = zip(
        *collect_sorted_rows(queries.model_fold_in_users(spark, odd_dir))
    )
    assert list(users[::10]) == counts.users
    np.testing.assert_allclose(weights, expected.ravel(), atol=1e-12)


def test_star_ratings_are_solved_by_ridge_regression(spark):
    movies = create_literal_df(
        spark, FACTOR_SCHEMA, [(1, [1, 0]), (2, [0, 2]), (3, [5, 5])]
    )
    stars = [(9, 1, 3.0), (9, 2, 4.0)]
    ratings = create_literal_df(
        spark, "user_id long, movie_id long, rating double", stars
    )
    solved = solve_side(ratings, "user", movies, AlsSettings(rank=2, implicit=False))
    assert solved.first().features == pytest.approx([3 / 1.2, 8 / 4.2])


def test_the_trained_model_predicts_held_out_watches(spark, larger_sample_dir):
    pairs = queries.recommender_train(spark, larger_sample_dir).toPandas()
    assert len(pairs) == select(larger_sample_dir, "SELECT count(*) FROM pairs")[0][0]
    train = pairs[pairs.is_train]
    is_known = pairs.user_id.isin(train.user_id) & pairs.movie_id.isin(train.movie_id)
    assert pairs.prediction.notna().equals(is_known)
    test = pairs[is_known & ~pairs.is_train]
    (rmse,) = pairs.rmse.unique()
    assert rmse == pytest.approx(root_mean_square(test.prediction - test.watch_count))
    assert rmse < root_mean_square(test.watch_count)
    assert 0.1 < test.prediction.mean() < train.prediction.mean()


def test_training_reports_its_figures_and_saves_its_settings(spark, odd_dir, tmp_path):
    settings = AlsSettings(rank=3, iterations=2)
    run = training.train_recommender(spark, odd_dir, str(tmp_path), settings)
    counts = Counts.of(odd_dir)
    assert [table.status for table in run.tables] == ["available"] * 3
    assert (run.n_users, run.n_movies) == counts.matrix.shape
    assert run.n_train + run.n_test == np.count_nonzero(counts.matrix)
    tested = run.predictions.where("NOT is_train").toPandas().prediction
    assert [row.prediction for row in run.best_predictions] == tested.nlargest(
        10
    ).tolist()
    assert load_model(spark, str(tmp_path)).fit_settings() == settings


def test_without_a_watch_table_training_needs_a_sample(spark, tmp_path, caplog):
    locations = str(tmp_path / "tables"), str(tmp_path / "model")
    with pytest.raises(MissingInputError, match="watch table"):
        training.train_recommender(spark, *locations)
    pairs = [(str(user), str(movie)) for user in range(3) for movie in range(3)]
    sample = create_literal_df(
        spark, "user_id string, movie_id string", pairs + pairs[:1]
    )
    with caplog.at_level(logging.WARNING, "reelmill"):
        run = training.train_recommender(spark, *locations, sample_watches=sample)
    assert run.n_train + run.n_test == 9
    assert "Only 9 pairs" in caplog.text


def test_without_a_valid_pair_no_model_is_saved(spark, empty_dir, tmp_path):
    with pytest.raises(InvalidInputError, match="valid user id"):
        training.train_recommender(spark, empty_dir, str(tmp_path / "model"))
    assert not (tmp_path / "model").exists()


def test_the_search_scores_settings_like_a_dense_fit(spark, sample_dir):
    past = Counts.of(sample_dir)
    new = Counts.of(sample_dir, "new_watches")
    known = [
        (past.users.index(user), past.movies.index(movie), new.matrix[i, j])
        for i, j in zip(*new.matrix.nonzero())
        if (user := new.users[i]) in past.users
        and (movie := new.movies[j]) in past.movies
    ]
    trials = (
        queries.model_param_search(spark, sample_dir).orderBy("setting_no").collect()
    )
    settings = [(rank, penalty) for rank in (5, 10, 20) for penalty in (0.01, 0.1)]
    assert [(trial.model_rank, trial.regularization) for trial in trials] == settings
    assert [trial for trial in trials if trial.is_best] == [
        min(trials, key=lambda t: t.rmse)
    ]
    for trial in trials:
        start = dense_als.random_start(past.matrix, trial.model_rank)
        users, movies = dense_als.fit(past.matrix, start, 10, trial.regularization)
        rmse = root_mean_square([users[i] @ movies[j] - count for i, j, count in known])
        assert (trial.n_predicted, trial.rmse) == (
            len(known),
            pytest.approx(rmse, rel=0.03),
        )


def test_the_search_saves_the_best_model(spark, odd_dir, tmp_path):
    data = DataFolder(spark, odd_dir)
    trials = training.run_grid_search(
        data.raw(), data.backlog_watches(), str(tmp_path), ranks=[2]
    )
    best = trials.where("is_best").first()
    saved = load_model(spark, str(tmp_path))
    assert (saved.rank, saved.settings["regularization"]) == (2, best.regularization)


def test_no_setting_is_best_without_anything_to_predict(spark, empty_dir):
    trials = queries.model_param_search(spark, empty_dir).select(
        "n_predicted", "rmse", "is_best"
    )
    assert collect_sorted_rows(trials) == [(0, None, False)] * 6


_SPLIT_RATINGS_SQL = """
    SELECT user_id, movie_id, rating, count(*) OVER (PARTITION BY user_id) AS n,
           row_number() OVER (PARTITION BY user_id ORDER BY rated_at, movie_id) > n - n // 5 AS held
    FROM current_ratings
"""


def test_each_users_latest_fifth_is_held_out(spark, odd_dir, any_size):
    split = select(odd_dir, _SPLIT_RATINGS_SQL)
    trained = {movie for _, movie, *_, held in split if not held}
    expected = [(*row[:3], row[1] in trained) for row in split if row[-1]]
    settings = AlsSettings(rank=2, iterations=1, implicit=False)
    held_out = training.predict_latest_ratings(
        DataFolder(spark, odd_dir).ratings(), settings
    )
    assert collect_sorted_rows(
        held_out.withColumn("prediction", F.isnotnull("prediction"))
    ) == sorted(expected)


def test_predicted_stars_beat_the_mean(spark, larger_sample_dir):
    split = select(larger_sample_dir, _SPLIT_RATINGS_SQL)
    mean = np.mean([rating for _, _, rating, _, held in split if not held])
    tested = queries.model_fit_ratings(spark, larger_sample_dir).dropna().toPandas()
    error = root_mean_square(tested.prediction - tested.rating)
    assert error <= 0.9 * root_mean_square(mean - tested.rating)


def test_the_whole_chain_recommends_better_than_a_chart(spark, larger_sample_dir):
    watched = set(
        select(larger_sample_dir, "SELECT user_id, movie_id FROM new_watches")
    )
    titles = dict(
        select(larger_sample_dir, "SELECT movie_id, title FROM catalog_entries")
    )
    listed = collect_sorted_rows(
        queries.events_to_recommendations(spark, larger_sample_dir)
    )
    users = sorted({user for user, _ in watched})
    assert [row[:2] for row in listed] == [
        (user, rank) for user in users for rank in range(1, 11)
    ]
    assert all(
        title == (titles.get(movie) or "Unknown Title")
        for _, _, movie, title, _ in listed
    )
    chart_hits = sum(
        n for _, n in Counter(movie for _, movie in watched).most_common(10)
    )
    assert (
        sum((user, movie) in watched for user, _, movie, *_ in listed)
        >= 1.5 * chart_hits
    )


def test_the_same_ratings_give_the_same_model_under_every_plan(
    spark, odd_dir, request, monkeypatch
):
    ratings = training.build_implicit_ratings(DataFolder(spark, odd_dir).raw())

    def predictions(n_partitions):
        model = als.fit(
            ratings.repartition(n_partitions), AlsSettings(rank=3, iterations=3)
        )
        return [row[-1] for row in collect_sorted_rows(predict(ratings, model))]

    usual = predictions(1)
    monkeypatch.setattr(least_squares, "LANE_MOVIES", 4)
    assert predictions(3) == pytest.approx(usual, abs=1e-9)
    request.getfixturevalue("as_if_huge")
    assert predictions(5) == pytest.approx(usual, abs=1e-9)


def test_long_histories_take_little_memory_in_a_task(spark, tmp_path, monkeypatch):
    ratings = spark.range(2_000_000).selectExpr(
        "id div 1000 AS user_id",
        "id % 1000 AS movie_id",
        "double(1 + id % 7) AS rating",
    )
    map_in_arrow = type(ratings).mapInArrow

    def traced(rows, work, schema):
        def note_peak(batches):
            tracemalloc.start()
            yield from work(batches)
            (tmp_path / str(tracemalloc.get_traced_memory()[1])).touch()
            tracemalloc.stop()

        return map_in_arrow(rows, note_peak, schema)

    monkeypatch.setattr(type(ratings), "mapInArrow", traced)
    assert als.fit(ratings, AlsSettings(iterations=1)).users.count() == 2_000
    assert max(int(peak.name) for peak in tmp_path.iterdir()) < 60e6


def test_a_fit_in_small_blocks_and_steps_equals_the_dense_iterations(
    spark, odd_dir, monkeypatch
):
    map_in_arrow = type(spark.range(0)).mapInArrow

    def in_small_parts(rows, work, schema):
        def shrunk(batches):
            with mock.patch.multiple(least_squares, BLOCK_RATINGS=7, STEP_NUMBERS=300):
                yield from work(batches)

        return map_in_arrow(rows, shrunk, schema)

    monkeypatch.setattr(type(spark.range(0)), "mapInArrow", in_small_parts)
    counts = Counts.of(odd_dir)
    saved = dict(select(odd_dir, "FROM item_factors"))
    start = np.array([saved.get(movie, [0.0] * 10) for movie in counts.movies])
    users, movies = dense_als.fit(counts.matrix, start, iterations=5)
    weights = [
        row[-1]
        for row in collect_sorted_rows(queries.model_warm_retrain(spark, odd_dir))
    ]
    np.testing.assert_allclose(weights, np.vstack((movies, users)).ravel(), atol=1e-10)


def test_all_settings_of_a_search_share_one_pass_per_iteration(
    spark, odd_dir, monkeypatch
):
    ratings = training.build_implicit_ratings(DataFolder(spark, odd_dir).raw())
    map_in_arrow = type(ratings).mapInArrow
    n_read = spark.sparkContext.accumulator(0)

    def counted(rows, work, schema):
        def count_histories(batch):
            n_read.add(len(batch) if "user_id" in batch.column_names else 0)
            return batch

        return map_in_arrow(
            rows, lambda batches: work(map(count_histories, batches)), schema
        )

    monkeypatch.setattr(type(ratings), "mapInArrow", counted)
    als.evaluate_candidates(
        ratings, ratings, [AlsSettings(rank, iterations=4) for rank in (2, 3, 4)]
    )
    # One pass for each iteration, and one to score each setting.
    assert n_read.value == (4 + 3) * len(Counts.of(odd_dir).users)


def test_settings_fitted_together_give_the_models_that_they_give_alone(
    spark, odd_dir, any_size
):
    ratings = training.build_implicit_ratings(DataFolder(spark, odd_dir).raw())
    candidates = [
        AlsSettings(rank=3, iterations=2, regularization=0.01, alpha=2.0),
        AlsSettings(rank=2, iterations=2, implicit=False, seed=7),
        AlsSettings(rank=2, iterations=1),
    ]
    trials = als.evaluate_candidates(ratings, ratings, candidates)
    assert [trial.model.fit_settings() for trial in trials] == candidates
    for trial in trials:
        *keys, vectors = zip(*collect_sorted_rows(trial.model.vectors()))
        *own_keys, own_vectors = zip(
            *collect_sorted_rows(als.fit(ratings, trial.settings).vectors())
        )
        assert keys == own_keys
        np.testing.assert_allclose(vectors, own_vectors, atol=1e-9)


def test_fits_share_a_sweep_only_while_their_sums_fit_in_a_task():
    fits = [
        least_squares.FitSpec(None, AlsSettings(rank))
        for rank in (5, 5, 10, 10, 20, 20)
    ]
    assert least_squares._group_fits_for_sweeps(fits, 3_000) == [[0, 1, 2, 3, 4, 5]]
    assert least_squares._group_fits_for_sweeps(fits, 50_000) == [
        [0, 1, 2, 3],
        [4],
        [5],
    ]
