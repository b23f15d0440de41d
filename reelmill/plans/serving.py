"""Serving queries backed by the saved model."""

from pyspark.sql import DataFrame, SparkSession

from reelmill.common.scratch import new_scratch_path
from reelmill.jobs.serving import Recommender
from reelmill.operators import recommend
from reelmill.operators.clusters import cluster_users
from reelmill.plans.inputs import DataFolder
from reelmill.schemas import WATCHES
from reelmill.sources.exports import MOVIES


def serve_user_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serve all requests for a user's top movie recommendations, with titles."""
    data = DataFolder(spark, data_dir)
    return _create_recommender_with_titles(data).movies_for_users(data.requests())


def serve_movie_audience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serve all requests for a movie's top-scoring users."""
    data = DataFolder(spark, data_dir)
    return _create_recommender_with_titles(data).users_for_movies(data.requests())


def serve_similar_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serve all requests for the users most similar to a given user."""
    return Recommender(spark, data_dir).similar_users(
        DataFolder(spark, data_dir).requests()
    )


def serve_popular_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten movies by maximum predicted rating across users, with titles."""
    return _create_recommender_with_titles(DataFolder(spark, data_dir)).popular_movies()


def popular_movies_mean_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten movies by mean predicted rating over each movie's top ten users."""
    return recommend.popular_by_mean_score(DataFolder(spark, data_dir).model())


def recommendation_check_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report five recommendations as text for each of the five most active users, with a summary."""
    return Recommender(spark, data_dir).check(
        DataFolder(spark, data_dir).path(WATCHES.table)
    )


def recs_all_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precompute and store a top-ten movie list per model user, then read back and explode it."""
    recommendations = Recommender(spark, data_dir).precompute(
        new_scratch_path(spark, "recommendations")
    )
    return recommend.explode_recommendations(recommendations)


def audience_all_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten users for each movie in the model."""
    return recommend.recommend_users_for_movies(DataFolder(spark, data_dir).model())


def recs_unseen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend the top ten unseen movies for each user in the model."""
    data = DataFolder(spark, data_dir)
    return recommend.recommend_movies(data.model(), seen=data.valid())


def recs_cold_start_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten unseen movies per viewer, falling back to the most viewed on cold start."""
    data = DataFolder(spark, data_dir)
    return recommend.recommend_with_fallback(data.model(), data.valid())


def similar_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each movie's ten nearest neighbors in the model."""
    return recommend.find_similar_movies(DataFolder(spark, data_dir).model())


def similar_users_all_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find five similar users per model user, searching only nearby cells if the model is large."""
    model = DataFolder(spark, data_dir).model()
    return recommend.similar_users(
        model, radius_share=recommend.APPROXIMATE_RADIUS_SHARE
    )


def user_taste_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the model's users into eight clusters with similar preferences."""
    return cluster_users(DataFolder(spark, data_dir).model())


def _create_recommender_with_titles(data: DataFolder) -> Recommender:
    return Recommender(data.spark, data.root, data.path(MOVIES.line_table))
