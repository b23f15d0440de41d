"""Queries on the interaction matrix and per-user activity."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmill.operators import interactions
from reelmill.plans.inputs import DataFolder


def watch_counts_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count watches per user-movie pair using the raw string IDs, before cleaning."""
    return interactions.count_watches_per_pair(DataFolder(spark, data_dir).raw())


def interactions_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the implicit-feedback matrix of watch counts per pair of valid integer IDs."""
    counts = interactions.count_watches_per_pair(DataFolder(spark, data_dir).valid())
    return counts.withColumn("watch_count", F.col("watch_count").cast("float"))


def interaction_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize training data size before and after cleaning, and flag insufficient data."""
    return interactions.summarize_interactions(DataFolder(spark, data_dir).raw())


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the interaction matrix with a reproducible random 80/20 train/test split."""
    return interactions.split_pairs(
        interactions.count_watches_per_pair(DataFolder(spark, data_dir).valid())
    )


def active_users_top(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five users by watch count."""
    watch_counts = interactions.count_watches_per_user(
        DataFolder(spark, data_dir).valid()
    )
    return interactions.get_most_active_users(watch_counts)


def known_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all users with watch data, numbered in ID order."""
    return interactions.get_known_users(DataFolder(spark, data_dir).raw())


def requested_users_known(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each requested user has a watch history and whether they are in the model."""
    data = DataFolder(spark, data_dir)
    return interactions.compute_user_coverage(
        data.requests(), data.raw(), data.model().users
    )


def user_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each requested user's stored watches, numbered chronologically."""
    data = DataFolder(spark, data_dir)
    return interactions.get_viewing_history(data.raw(), data.requests())


def user_preferences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each requested user's movies by that user's watch count."""
    data = DataFolder(spark, data_dir)
    return interactions.preferences(data.valid(), data.requests())
