"""Tests for the physical plan properties that queries need to scale to large datasets."""

import re
from dataclasses import replace

import pytest

from reelmill.operators.events import filter_timestamped_events
from reelmill.operators.matching import search
from reelmill.operators.recommend import recommend_users_for_movies
from reelmill.plans import get_named_queries
from reelmill.plans.inputs import DataFolder
from tests.comparison import physical_plan, collect_sorted_rows


def get_plan_operators(df):
    """Return the physical plan's operator names in bottom-up order, starting with the scans."""
    return re.findall(r"^\(\d+\) (\w+)", physical_plan(df), re.MULTILINE)


@pytest.mark.parametrize(
    "name",
    [
        "watch_counts_raw",
        "interactions_clean",
        "train_test_split",
        "approx_movie_viewers",
    ],
)
def test_counts_prune_columns_and_partially_aggregate_before_single_shuffle(
    spark, odd_dir, name
):
    result = get_named_queries()[name](spark, odd_dir)
    operators = get_plan_operators(result)
    assert "ReadSchema: struct<user_id:string,movie_id:string>" in physical_plan(result)
    assert operators.count("Exchange") == 1
    assert operators[operators.index("Exchange") - 1].endswith("HashAggregate")


@pytest.mark.parametrize(
    "name", ["catalog_title_map", "review_top_words", "trending_risers"]
)
def test_top_k_limit_is_applied_before_shuffle(spark, odd_dir, name):
    assert "WindowGroupLimit Exchange" in " ".join(
        get_plan_operators(get_named_queries()[name](spark, odd_dir))
    )


def test_topic_filter_is_pushed_down_and_values_are_parsed_once(spark, odd_dir):
    plan = physical_plan(
        filter_timestamped_events(DataFolder(spark, odd_dir).backlog_watches())
    )
    assert "EqualTo(topic,movie-stream)" in plan
    for parser in ("from_json", "RLIKE(user_id", "RLIKE(time_text"):
        assert plan.count(parser) == 1, parser


@pytest.mark.parametrize(
    "name", ["recs_unseen", "audience_all_movies", "serve_similar_users"]
)
def test_scoring_avoids_cross_joins_and_row_wise_udfs(spark, odd_dir, name):
    operators = get_plan_operators(get_named_queries()[name](spark, odd_dir))
    assert not {"CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython"} & set(
        operators
    )


def test_audiences_broadcast_movies_and_score_users_in_parallel(
    spark, larger_sample_dir, monkeypatch
):
    model = DataFolder(spark, larger_sample_dir).model()
    model = replace(model, movies=model.movies.orderBy("id").limit(20))
    single_task_rows = collect_sorted_rows(
        recommend_users_for_movies(model).drop("score")
    )
    broadcast_sizes = []
    original_broadcast = spark.sparkContext.broadcast
    monkeypatch.setattr(
        spark.sparkContext,
        "broadcast",
        lambda rows: broadcast_sizes.append(len(rows)) or original_broadcast(rows),
    )
    monkeypatch.setattr(search, "MIN_TASK_PAIRS", 1_000)
    audiences = recommend_users_for_movies(model)
    assert broadcast_sizes == [20]
    assert re.search(
        r"hashpartitioning\(id#\w+, 4\), REPARTITION_BY_NUM", physical_plan(audiences)
    )
    assert collect_sorted_rows(audiences.drop("score")) == single_task_rows
