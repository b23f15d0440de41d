"""Tests comparing sketches, approximate quantiles and clusters with exact results."""

from bisect import bisect_left, bisect_right
from datetime import date

import numpy as np
import pytest

from reelmill.model import FactorModel
from reelmill.operators import monitoring, reach
from reelmill.operators.clusters import cluster_users
from reelmill.plans import analytics, operations, serving
from reelmill.schemas import FACTOR_SCHEMA
from reelmill.sources.tables import create_literal_df
from tests.comparison import collect_sorted_rows, select


def assert_estimates_close(actual, expected):
    """Assert that each row's key and count match exactly and its estimates are within 5%."""
    assert [row[:2] for row in actual] == [row[:2] for row in expected]
    np.testing.assert_allclose(
        [row[2:] for row in actual], [row[2:] for row in expected], rtol=0.05
    )


def test_approx_movie_viewers_are_close_to_exact_counts(spark, odd_dir):
    exact_sql = (
        "SELECT movie_id, count(*), count(DISTINCT user_id) FROM watches GROUP BY ALL"
    )
    actual = collect_sorted_rows(analytics.approx_movie_viewers(spark, odd_dir))
    assert_estimates_close(actual, sorted(select(odd_dir, exact_sql)))


def test_rolling_viewers_count_distinct_users(spark, larger_sample_dir):
    exact_sql = """
        SELECT d.event_day, count(*) FILTER (w.event_day = d.event_day),
               count(DISTINCT user_id) FILTER (w.event_day = d.event_day),
               count(DISTINCT user_id) FILTER (w.event_day > d.event_day - 7),
               count(DISTINCT user_id)
        FROM (SELECT DISTINCT event_day FROM timed_watches) d
        JOIN timed_watches w ON w.event_day BETWEEN d.event_day - 27 AND d.event_day
        GROUP BY ALL
    """
    actual = collect_sorted_rows(
        analytics.approx_rolling_viewers(spark, larger_sample_dir)
    )
    assert_estimates_close(actual, sorted(select(larger_sample_dir, exact_sql)))


def test_sketches_stay_accurate_at_high_cardinality(spark):
    watches = spark.range(400_000).selectExpr(
        "id % 150000 AS user_id",
        "id % 2 AS movie_id",
        "timestamp_seconds(id) AS event_time",
    )
    movie_reach = collect_sorted_rows(reach.estimate_movie_reach(watches))
    assert_estimates_close(movie_reach, [(0, 200_000, 75_000), (1, 200_000, 75_000)])
    period_reach = reach.estimate_viewers_between(
        reach.build_daily_summaries(watches), date(1970, 1, 2), date(1970, 1, 3)
    )
    assert collect_sorted_rows(period_reach) == [
        (2 * 86_400, pytest.approx(150_000, rel=0.03))
    ]


def test_lag_quantiles_are_observed_values_at_expected_ranks(spark, odd_dir):
    exact_sql = """
        SELECT table_name, arrival_day, count(*), list(lag_seconds ORDER BY lag_seconds)
        FROM stored_events WHERE event_time IS NOT NULL GROUP BY ALL
    """
    actual = collect_sorted_rows(operations.approx_lag_quantiles(spark, odd_dir))
    expected = select(odd_dir, exact_sql)
    for row, (*key, n, lags) in zip(actual, sorted(expected), strict=True):
        assert row[:3] == (*key, n)
        for quantile, lag in zip(
            monitoring.LAG_QUANTILES.values(), row[3:], strict=True
        ):
            assert lag in lags
            assert bisect_left(lags, lag) <= quantile * n <= bisect_right(lags, lag) + 1


def test_lag_quantiles_stay_accurate_at_high_volume(spark):
    events = spark.range(1, 200_001).selectExpr(
        "'1' AS user_id",
        "'1' AS movie_id",
        "timestamp_seconds(0) AS kafka_timestamp",
        "timestamp_seconds(-id) AS event_time",
    )
    quantiles = monitoring.compute_lag_quantiles({"busy": events}).select(
        "p50", "p95", "p99"
    )
    assert tuple(quantiles.first()) == pytest.approx(
        (100_000, 190_000, 198_000), abs=200
    )


def test_clusters_are_compact_and_assign_users_to_nearest_centroid(
    spark, larger_sample_dir
):
    users, vectors = zip(
        *select(larger_sample_dir, "SELECT #1, v FROM model_users WHERE norm > 0")
    )
    unit_vectors = np.array(vectors)[np.argsort(users)]
    unit_vectors /= np.linalg.norm(unit_vectors, axis=1, keepdims=True)
    ids, clusters, distances = zip(
        *collect_sorted_rows(serving.user_taste_clusters(spark, larger_sample_dir))
    )
    assert list(ids) == sorted(users)
    centroids = np.array(
        [
            unit_vectors[np.array(clusters) == cluster].mean(axis=0)
            for cluster in range(8)
        ]
    )
    squared_distances = ((unit_vectors[:, None] - centroids) ** 2).sum(axis=2)
    np.testing.assert_allclose(
        distances, squared_distances[np.arange(len(ids)), clusters]
    )
    assert np.mean(squared_distances.argmin(axis=1) == clusters) >= 0.9
    assert (
        sum(distances) <= 0.55 * ((unit_vectors - unit_vectors.mean(axis=0)) ** 2).sum()
    )


@pytest.mark.parametrize("n_users", [0, 1, 3])
def test_handles_fewer_distinct_vectors_than_clusters(spark, n_users):
    factors = create_literal_df(
        spark, FACTOR_SCHEMA, [(i, [i, 0]) for i in range(n_users + 1)]
    )
    clustered = cluster_users(FactorModel(factors, factors)).drop("cluster_no")
    assert collect_sorted_rows(clustered) == [
        (user, 0.0) for user in range(1, n_users + 1)
    ]
