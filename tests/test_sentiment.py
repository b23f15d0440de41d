"""Tests for review sentiment: accuracy on held-out reviews and training data selection."""

from datetime import UTC, datetime

import pytest
from pyspark.sql import functions as F

from reelmill.operators.sentiment import join_reviews_with_ratings, with_sentiment
from reelmill.plans.analytics import review_sentiment
from reelmill.sources.tables import create_literal_df

RATED_TEXT_SCHEMA = "text string, rating double, held_out boolean"


def test_held_out_rmse_beats_mean_baseline(spark, largest_sample_dir):
    rated = review_sentiment(spark, largest_sample_dir).filter("rating IS NOT NULL")
    train_mean = rated.filter("NOT held_out").agg(F.avg("rating")).first()[0]
    rmse_exprs = (
        F.sqrt(F.avg((F.col("rating") - pred) ** 2))
        for pred in (F.col("sentiment"), train_mean)
    )
    model_rmse, baseline_rmse, n_held_out = (
        rated.filter("held_out").agg(*rmse_exprs, F.count("*")).first()
    )
    assert n_held_out >= 500
    assert model_rmse <= 0.92 * baseline_rmse


def test_sentiment_ignores_held_out_labels_and_is_case_insensitive(spark):
    # These reviews are synthetic test data.
    train_rows = [("superb", 5.0, False), ("dreary", 1.0, False)] * 3
    test_rows = [("SUPERB", 0.5, True)] * 20 + [("", None, False), ("映画", None, True)]
    scored = with_sentiment(
        create_literal_df(spark, RATED_TEXT_SCHEMA, train_rows + test_rows)
    )
    predictions = dict(scored.select("text", "sentiment").collect())
    assert (
        predictions["SUPERB"] == predictions["superb"] > 4.5
        and predictions["dreary"] < 1.5
    )
    assert predictions[""] == predictions["映画"] == pytest.approx(3, abs=0.1)


@pytest.mark.parametrize(
    ("rating", "held_out", "expected"), [(4.0, False, 4.0), (4.0, True, None)]
)
def test_sentiment_with_one_or_zero_training_examples(
    spark, rating, held_out, expected
):
    reviews = create_literal_df(
        spark, RATED_TEXT_SCHEMA, [("fine", rating, held_out), ("other", None, False)]
    )
    assert [row.sentiment for row in with_sentiment(reviews).collect()] == [
        expected
    ] * 2


def test_user_movie_pair_is_held_out_based_on_first_non_null_review(spark):
    before_cutoff = datetime(2024, 1, 1, tzinfo=UTC)
    cutoff = datetime(2024, 2, 1, tzinfo=UTC)
    key_schema = "user_id bigint, movie_id bigint"
    rows = [
        (1, 1, "a", before_cutoff),
        (1, 1, "b", cutoff),
        (2, 1, None, before_cutoff),
    ] + [(2, 1, "", cutoff)] * 2
    reviews = create_literal_df(
        spark, f"{key_schema}, text string, kafka_timestamp timestamp", rows
    )
    ratings = create_literal_df(spark, f"{key_schema}, rating double", [(1, 1, 3.0)])
    actual = sorted(
        map(tuple, join_reviews_with_ratings(reviews, ratings, cutoff).collect())
    )
    assert actual == [
        (1, 1, "a", 3.0, False),
        (1, 1, "b", 3.0, False),
        (2, 1, "", None, True),
    ]
