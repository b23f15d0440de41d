"""Tests that the recommendation service replies to each request exactly once."""

import re

import pyarrow.parquet as pq
import pytest

from reelmill.common import skew
from reelmill.errors import MissingInputError
from reelmill.jobs.serving import Recommender, build_requests
from reelmill.model import FactorModel
from reelmill.operators.requests import build_replies
from reelmill.schemas import FACTOR_SCHEMA, REQUEST_SCHEMA
from reelmill.sources.models import save_model
from reelmill.sources.tables import create_literal_df
from reelmill.streaming import service
from reelmill.streaming.runner import create_stream_output, supervise_queries
from tests.comparison import physical_plan, collect_sorted_rows
from tests.made_up import to_arrow_table


@pytest.fixture
def model(spark):
    """Return a model with user and movie IDs 1 to 70, where each score is the product of the IDs."""
    vectors = create_literal_df(
        spark, FACTOR_SCHEMA, [(n, [float(n)]) for n in range(1, 71)]
    )
    return FactorModel(vectors, vectors)


def test_replies_exactly_once_from_loaded_model_across_restart(spark, tmp_path):
    vectors = create_literal_df(spark, FACTOR_SCHEMA, [(1, [1.0]), (2, [3.0])])
    model_path = str(tmp_path / "model")
    request_dir = tmp_path / "inbox"
    output = create_stream_output(spark)
    save_model(FactorModel(vectors, vectors), model_path)
    app = service.RecommendationService(spark, model_path)
    save_model(FactorModel(vectors.limit(0), vectors.limit(0)), model_path)

    request_dir.mkdir()
    for request in [
        (1, "movies_for_user", 1, None, 1),
        (2, "movies_for_user", 99, None, None),
    ]:
        pq.write_table(
            to_arrow_table("service_requests", [request]),
            request_dir / f"{request[0]}.parquet",
        )
        supervise_queries(app.start(str(request_dir), output))
    assert service.read(spark, output).orderBy("request_id").collect() == [
        ("movies_for_user", 1, 1, 2, 3.0),
        ("movies_for_user", 2, 0, None, None),
    ]
    assert app.popular("popular_mean", n=1).collect() == [
        ("popular_mean", None, 1, 2, 6.0)
    ]


@pytest.mark.parametrize("hot_rows", [2, 100], ids=["hot id", "no hot id"])
def test_results_for_any_top_n_are_matched_to_requests_in_one_join(
    spark, model, monkeypatch, hot_rows
):
    monkeypatch.setattr(skew, "HOT_KEY_ROWS", hot_rows)
    kind = "movies_for_user"
    top_n_values = [1, 32, 33, 64, 65, 2**31 - 1]
    invalid_requests = [
        (-4, kind, 2, None, 0),
        (-3, kind, 99, None, 500),
        (-2, kind, None, None, None),
    ]
    invalid_requests += [(-1, "other", 2, 2, 1), (0, None, 2, 2, 1)]
    requests_df = create_literal_df(
        spark,
        REQUEST_SCHEMA,
        invalid_requests + [(n, kind, 2, None, n) for n in top_n_values],
    )
    replies = build_replies(requests_df, model)
    expected = [(request[1], request[0], 0, None, None) for request in invalid_requests]
    expected += [
        (kind, n, r + 1, 70 - r, 140.0 - 2 * r)
        for n in top_n_values
        for r in range(70)[:n]
    ]
    assert sorted(collect_sorted_rows(replies), key=lambda row: row[1:3]) == expected
    assert not re.search(r"keys .*(request_id|top_n)", physical_plan(replies))


def test_duplicate_request_ids_share_results_and_null_ids_get_empty_replies(
    spark, model
):
    kind = "users_for_movie"
    id_pairs = [(None, 1), (1, 1), (1, 99), (2, 99), (2, 99)]
    requests_df = create_literal_df(
        spark,
        REQUEST_SCHEMA,
        [(request_id, kind, None, movie, 1) for request_id, movie in id_pairs],
    )
    assert collect_sorted_rows(build_replies(requests_df, model)) == [
        (kind, None, 0, None, None),
        *[(kind, 1, 1, 70, 70.0)] * 2,
        *[(kind, 2, 0, None, None)] * 2,
    ]


def test_both_user_request_kinds_share_one_factor_join(spark, model, monkeypatch):
    plans = []
    original_checkpoint = type(model.users).checkpoint
    monkeypatch.setattr(
        type(model.users),
        "checkpoint",
        lambda df: plans.append(physical_plan(df)) or original_checkpoint(df),
    )
    user_requests = [
        (1, "movies_for_user", 1, None, 1),
        (2, "similar_users", 1, None, 2),
    ]
    requests_df = create_literal_df(
        spark, REQUEST_SCHEMA, [*user_requests, (3, "users_for_movie", None, 1, 1)]
    )
    replies = build_replies(requests_df, model).select("request_id", "answer_id")
    assert collect_sorted_rows(replies) == [(1, 70), (2, 2), (2, 3), (3, 70)]
    assert sum("Join" in plan for plan in plans) == len(["users", "movies"])


def test_unknown_user_gets_no_recommendations(spark, odd_dir):
    requests_df = build_requests(spark, "movies_for_user", [999])
    assert Recommender(spark, odd_dir).movies_for_users(requests_df).collect() == []


def test_service_init_raises_without_saved_model(spark, tmp_path):
    with pytest.raises(MissingInputError, match="No saved model"):
        service.RecommendationService(spark, str(tmp_path))
