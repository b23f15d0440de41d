"""Queries for dashboards: trends, engagement and reach."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from reelmill.common.scratch import new_scratch_path
from reelmill.jobs.maintenance import summarize_days
from reelmill.operators import cowatch, engagement, journeys, reach, sentiment, trends
from reelmill.operators.catalog import with_titles
from reelmill.plans.inputs import DataFolder
from reelmill.schemas import REVIEWS, TOPICS

REVIEWS_HELD_OUT_FROM = datetime(2024, 4, 15, tzinfo=UTC)


def trending_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most watched movies per day, with titles."""
    data = DataFolder(spark, data_dir)
    top_movies = with_titles(trends.get_daily_top_movies(data.timed()), data.catalog())
    return top_movies.select(
        "event_day", "rank", "movie_id", "title", "watches", "viewers"
    )


def trending_risers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's top ten movies by increase in watches over their trailing 7-day mean."""
    return trends.get_daily_trending_movies(DataFolder(spark, data_dir).timed())


def genre_trends_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weekly watches, viewers and share of watches per genre."""
    data = DataFolder(spark, data_dir)
    return trends.aggregate_weekly_genres(data.timed(), data.catalog())


def movie_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each movie's title, watches, likes, reviews, viewers and like rate."""
    data = DataFolder(spark, data_dir)
    return engagement.aggregate_by_movie(*map(data.valid, TOPICS), data.catalog())


def user_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's activity across the three event tables, with their favorite genre."""
    data = DataFolder(spark, data_dir)
    return engagement.aggregate_by_user(*map(data.valid, TOPICS), data.catalog())


def feedback_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return watches, likes, reviews and the star rating for each user-movie pair."""
    data = DataFolder(spark, data_dir)
    return engagement.build_feedback_matrix(*map(data.valid, TOPICS), data.ratings())


def watch_like_review_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each movie's viewer conversion funnel from watch to like to review."""
    return engagement.compute_funnel(*map(DataFolder(spark, data_dir).timed, TOPICS))


def review_top_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each movie's top ten review words by document frequency, for word clouds."""
    return engagement.get_top_review_words(DataFolder(spark, data_dir).raw(REVIEWS))


def review_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a star rating from each review's text, training on reviews before the holdout date."""
    data = DataFolder(spark, data_dir)
    reviews = sentiment.join_reviews_with_ratings(
        data.valid(REVIEWS), data.ratings(), REVIEWS_HELD_OUT_FROM
    )
    return sentiment.with_sentiment(reviews)


def watch_next_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each movie, return the ten movies most often watched next within 30 minutes."""
    return journeys.get_top_next_movies(DataFolder(spark, data_dir).timed())


def viewer_retention_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return retention by week for each weekly cohort of first-time viewers."""
    return journeys.compute_weekly_retention(DataFolder(spark, data_dir).valid())


def co_watch_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each movie's top ten neighbors by audience overlap."""
    return cowatch.co_watch_neighbors(DataFolder(spark, data_dir).valid())


def approx_movie_viewers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the watch count and estimated distinct viewers per movie."""
    return reach.estimate_movie_reach(DataFolder(spark, data_dir).valid())


def approx_rolling_viewers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate rolling 1-, 7- and 28-day active viewers from stored daily summaries."""
    summaries = summarize_days(
        DataFolder(spark, data_dir).raw(), new_scratch_path(spark, "viewers")
    )
    return reach.estimate_rolling_viewers(summaries)
