"""Tests for movie-to-movie transitions, with and without hot user keys."""

import pytest
from pyspark.sql import functions as F

from reelmill.common import skew
from reelmill.operators.journeys import transitions
from reelmill.sources.tables import create_literal_df
from tests.comparison import physical_plan, collect_sorted_rows

# Synthetic (movie_id, second) watches: duplicates, timestamp ties, and gaps around the maximum.
HISTORY = [
    (1, 0),
    (1, 0),
    (3, 1_799),
    (2, 1_799),
    (2, 1_799),
    (4, 3_599),
    (5, 5_400),
    (6, 5_400.5),
]
EDGE_CASE_ROWS = [(None, 5_500), (7, 5_600), (8, None)]


@pytest.fixture
def watches(spark):
    rows = [
        (user, *watch)
        for user in (None, 1, *[2] * 5)
        for watch in HISTORY + EDGE_CASE_ROWS
    ]
    df = create_literal_df(
        spark, "user_id bigint, movie_id bigint, second double", rows
    )
    return df.withColumn("event_time", F.timestamp_seconds("second"))


@pytest.mark.parametrize("shift", [0, -1, -1_800, -5_400.25])
@pytest.mark.parametrize(
    "hot_rows", [1, 20, 100], ids=["all hot", "one hot", "none hot"]
)
def test_transitions_are_counted_once_across_period_boundaries(
    watches, monkeypatch, hot_rows, shift
):
    monkeypatch.setattr(skew, "HOT_KEY_ROWS", hot_rows)
    shifted = watches.withColumn(
        "event_time", F.timestamp_seconds(F.col("second") + shift)
    )
    assert collect_sorted_rows(transitions(shifted)) == [
        (1, 2, 3),
        (3, 4, 3),
        (5, 6, 3),
    ]


def test_unskewed_watches_are_shuffled_once(watches):
    assert physical_plan(transitions(watches)).count("hashpartitioning(user_id") == 1


def test_hot_period_is_partitioned_by_slot(watches, monkeypatch):
    monkeypatch.setattr(skew, "HOT_KEY_ROWS", 20)
    plan = physical_plan(transitions(watches))
    assert any("lead(" in line and "slot#" in line for line in plan.splitlines())
