"""Tests for serving from a saved model, including while the model is being replaced."""

import json

import pytest

from reelmill.common.frames import union_all
from reelmill.errors import InvalidInputError, MissingInputError
from reelmill.jobs.serving import Recommender, build_requests
from reelmill.jobs.training import publish_retrained, retrain_and_publish, take_snapshot
from reelmill.model import FactorModel
from reelmill.operators import recommend, requests
from reelmill.operators.requests import MOVIES_FOR_USER, SIMILAR_USERS, USERS_FOR_MOVIE
from reelmill.plans.inputs import DataFolder
from reelmill.plans.sql import build_statement
from reelmill.schemas import WATCHES
from reelmill.sources.messages import MessageFolder
from reelmill.sources.models import ModelRegistry
from reelmill.sources.tables import create_literal_df, table_path
from reelmill.streaming import answers, ingest
from reelmill.streaming.runner import (
    wait_until_caught_up,
    create_stream_output,
    supervise_queries,
)
from tests.comparison import connect, collect_sorted_rows, select
from tests.made_up import HOT_USER


def test_precompute_writes_one_ranked_list_per_user(spark, odd_dir, tmp_path):
    Recommender(spark, odd_dir).precompute(str(tmp_path), n=3)
    precomputed = spark.read.parquet(str(tmp_path / "recommendations.parquet"))
    expected_sql = """
        SELECT user_id, list(movie_id ORDER BY rank), list(score ORDER BY rank)
        FROM movies_by_user WHERE rank <= 3 GROUP BY ALL
    """
    actual = precomputed.select(
        "user_id", "recommendations.movie_id", "recommendations.score"
    )
    assert collect_sorted_rows(actual) == sorted(select(odd_dir, expected_sql))


def test_user_report_includes_only_known_users(spark, odd_dir):
    watch_table = DataFolder(spark, odd_dir).path(WATCHES.table)
    report = Recommender(spark, odd_dir).user_report(
        watch_table, [HOT_USER, 12_345], n=2
    )
    for section in (report.history, report.preferences):
        assert collect_sorted_rows(section.select("user_id").distinct()) == [
            (HOT_USER,)
        ]
    recommendations = report.recommendations.select("user_id", "title")
    assert collect_sorted_rows(recommendations) == [(HOT_USER, "Unknown Title")] * 2


def test_missing_model_or_watch_table_raises_clear_error(spark, odd_dir, tmp_path):
    with pytest.raises(MissingInputError, match="No saved model"):
        Recommender(spark, str(tmp_path))
    with pytest.raises(MissingInputError, match="No table"):
        Recommender(spark, odd_dir).check(str(tmp_path / "watches"))


def test_popularity_handles_model_without_users(spark, odd_dir):
    movies = DataFolder(spark, odd_dir).model().movies
    model = FactorModel(movies.limit(0), movies)
    assert collect_sorted_rows(recommend.popular_by_best_score(model, 2)) == [
        (1, 2, 0.0),
        (2, 3, 0.0),
    ]
    assert collect_sorted_rows(recommend.popular_by_mean_score(model)) == []


def test_each_request_uses_one_model_version_across_hot_swap(spark, odd_dir, tmp_path):
    data = DataFolder(spark, odd_dir)
    output = create_stream_output(spark, "100 milliseconds")
    registry = ModelRegistry(spark, str(tmp_path / "models"))
    request_dir = str(tmp_path / "inbox")
    ids_by_kind = {
        MOVIES_FOR_USER: [HOT_USER, 1],
        USERS_FOR_MOVIE: [3],
        SIMILAR_USERS: [HOT_USER, 1],
    }
    requests_df = union_all(
        build_requests(spark, kind, ids) for kind, ids in ids_by_kind.items()
    )
    registry.publish(data.model())
    requests_df.write.parquet(request_dir)
    (query,) = answers.start(spark, request_dir, output, registry, data.catalog())
    try:
        wait_until_caught_up(query)
        retrain_and_publish(registry, [data.path(WATCHES.table)])
        requests_df.write.parquet(request_dir, mode="append")
        wait_until_caught_up(query)
    finally:
        query.stop()
    # User 1 exists only in the new model.
    for version, n_rows in ((0, 10), (1, 20)):
        replies = answers.read(spark, output).filter(f"model_version = {version}")
        model = registry.load(version)
        expected = {
            MOVIES_FOR_USER: (
                requests.movies_for_users(requests_df, model, data.catalog()),
                n_rows,
            ),
            USERS_FOR_MOVIE: (
                requests.users_for_movies(requests_df, model, data.catalog()),
                10,
            ),
            SIMILAR_USERS: (
                requests.answer_similar_user_requests(requests_df, model),
                n_rows // 2,
            ),
        }
        for kind, (expected_df, expected_count) in expected.items():
            actual = collect_sorted_rows(
                replies.filter(replies.kind == kind).select(expected_df.columns)
            )
            assert actual == collect_sorted_rows(expected_df)
            assert len(actual) == expected_count


def test_watches_after_snapshot_are_ingested_but_excluded_from_training(
    spark, odd_dir, tmp_path
):
    broker = MessageFolder(str(tmp_path / "messages"))
    output = create_stream_output(spark)
    registry = ModelRegistry(spark, str(tmp_path / "models"))
    registry.publish(DataFolder(spark, odd_dir).model())

    def ingest_watch(user_id):
        message = (WATCHES.name, json.dumps({"user_id": user_id, "movie_id": "2"}))
        broker.publish(
            create_literal_df(spark, "topic string, payload string", [message])
        )
        supervise_queries(ingest.start(spark, broker, output))

    ingest_watch("501")
    snapshot = take_snapshot(spark, [table_path(output.tables, WATCHES.table)])
    ingest_watch("502")
    retrained = registry.load(publish_retrained(registry, snapshot))
    assert collect_sorted_rows(retrained.users.select("id")) == [(501,)]
    assert collect_sorted_rows(ingest.read(spark, output).select("user_id")) == [
        ("501",),
        ("502",),
    ]


def test_retraining_on_empty_input_keeps_current_model(
    spark, odd_dir, empty_dir, tmp_path
):
    registry = ModelRegistry(spark, str(tmp_path))
    registry.publish(DataFolder(spark, odd_dir).model())
    with pytest.raises(InvalidInputError, match="current model stays"):
        retrain_and_publish(
            registry, [DataFolder(spark, empty_dir).path(WATCHES.table)]
        )
    assert registry.versions() == [0]


def test_popularity_by_mean_score_is_served_with_titles(spark, odd_dir):
    expected = (
        connect(odd_dir).sql(build_statement("popular_movies_mean_score")).fetchall()
    )
    actual = collect_sorted_rows(Recommender(spark, odd_dir).popular_movies_by_mean())
    assert actual == [
        (rank, movie, f"Movie {movie}", pytest.approx(mean, abs=0.00501))
        for rank, movie, mean in sorted(expected)
    ]
