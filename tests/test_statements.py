"""Tests comparing named queries with their brute-force DuckDB reference SQL."""

import pytest

from reelmill.plans import get_named_queries
from reelmill.plans.sql import list_sql_queries, build_statement
from tests.comparison import assert_matches_sql

# One query for each operator that selects its plan based on data size or skew.
SIZE_DEPENDENT = [
    "audience_all_movies",
    "co_watch_neighbors",
    "genre_trends_weekly",
    "model_coverage_daily",
    "model_predict_pairs",
    "ranking_metrics",
    "recs_all_users",
    "recs_cold_start_fallback",
    "serve_similar_users",
    "serve_user_recommendations",
    "stream_like_attribution",
    "stream_recs_refresh",
    "stream_score_watches",
    "trending_daily",
    "user_engagement",
    "user_erasure",
    "user_history",
    "user_preferences",
    "watch_like_review_funnel",
]


def check(spark, query_name, data_dir):
    assert_matches_sql(
        get_named_queries()[query_name](spark, data_dir),
        build_statement(query_name),
        data_dir,
    )


@pytest.mark.parametrize("data", ["sample_dir", "odd_dir", "empty_dir"])
@pytest.mark.parametrize("name", list_sql_queries())
def test_query_matches_reference_sql(spark, request, name, data):
    check(spark, name, request.getfixturevalue(data))


@pytest.mark.parametrize("name", SIZE_DEPENDENT)
def test_large_data_plan_matches_reference_sql(spark, odd_dir, as_if_huge, name):
    check(spark, name, odd_dir)


@pytest.mark.parametrize(
    "name",
    sorted(
        get_named_queries().keys()
        - {*list_sql_queries(), "recommender_train", "model_param_search"}
    ),
)
def test_queries_without_reference_sql_return_no_rows_for_empty_tables(
    spark, empty_dir, name
):
    assert get_named_queries()[name](spark, empty_dir).collect() == []
