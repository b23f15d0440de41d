"""Serve requests from a saved model. Results are DataFrames, whether for one id or millions."""

from collections.abc import Iterable
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmill.common.scratch import checkpoint
from reelmill.jobs.loading import read_catalog
from reelmill.operators import interactions, recommend, requests
from reelmill.operators.catalog import with_titles
from reelmill.operators.events import filter_valid_events
from reelmill.schemas import REQUEST_SCHEMA
from reelmill.sources.models import load_model
from reelmill.sources.tables import create_literal_df, read_table, write_table


@dataclass(frozen=True)
class UserReport:
    """Viewing history, most-watched movies and recommendations for a set of users."""

    history: DataFrame
    preferences: DataFrame
    recommendations: DataFrame


class Recommender:
    """Serves recommendations from a saved model, with titles looked up in a catalog.

    Initialization fails if there is no model at ``model_location``. Without a catalog, every movie
    gets a placeholder title.
    """

    def __init__(
        self,
        spark: SparkSession,
        model_location: str,
        catalog_location: str | None = None,
    ) -> None:
        self.spark = spark
        self.model = load_model(spark, model_location)
        self._catalog = read_catalog(spark, catalog_location)

    @cached_property
    def catalog(self) -> DataFrame:
        """The title lookup table, checkpointed on first access and then reused."""
        return checkpoint(self._catalog.select("movie_id", "title"))

    def movies_for_users(self, requests_df: DataFrame) -> DataFrame:
        """Serve the ``movies_for_user`` requests in ``requests_df``."""
        return requests.movies_for_users(requests_df, self.model, self.catalog)

    def users_for_movies(self, requests_df: DataFrame) -> DataFrame:
        """Serve the ``users_for_movie`` requests in ``requests_df``."""
        return requests.users_for_movies(requests_df, self.model, self.catalog)

    def similar_users(self, requests_df: DataFrame) -> DataFrame:
        """Serve the ``similar_users`` requests in ``requests_df``."""
        return requests.answer_similar_user_requests(requests_df, self.model)

    def popular_movies(self, n: int = 10) -> DataFrame:
        """Return the top ``n`` movies by maximum score across users, with titles."""
        top_movies = with_titles(
            recommend.popular_by_best_score(self.model, n), self.catalog
        )
        score = F.bround("score", 2).alias("popularity_score")
        return top_movies.select("rank", "movie_id", "title", score)

    def popular_movies_by_mean(self, n: int = 10, n_top_users: int = 10) -> DataFrame:
        """Return the top ``n`` movies, with titles, by mean of their ``n_top_users`` top scores."""
        top_movies = recommend.popular_by_mean_score(self.model, n, n_top_users)
        score = F.bround("mean_score", 2).alias("popularity_score")
        return with_titles(top_movies, self.catalog).select(
            "rank", "movie_id", "title", score
        )

    def precompute(self, output_folder: str, n: int = 10) -> DataFrame:
        """Write the ``recommendations`` table: one ranked list per user in the model."""
        recommendations = recommend.build_recommendation_lists(
            self.model.users, self.model.movies, n
        )
        return write_table(recommendations, output_folder, "recommendations")

    def check(
        self,
        watch_table: str,
        n_users: int = 5,
        n_movies: int = 5,
        table_format: str = "parquet",
    ) -> DataFrame:
        """Sanity-check the model on the most active users.

        Returns their recommendations as text, along with the size of the interaction matrix.
        """
        watches = filter_valid_events(
            read_table(self.spark, watch_table, table_format=table_format)
        )
        total_watches = F.sum("watch_count").alias("total_watches")
        marginals = checkpoint(
            interactions.compute_marginals(
                interactions.count_watches_per_pair(watches), total_watches
            )
        )
        matrix_size = interactions.compute_matrix_size(marginals)
        user_totals = marginals.filter("side = 'user'").select(
            F.col("id").alias("user_id"), "total_watches"
        )
        active_users = checkpoint(
            interactions.get_most_active_users(user_totals, n_users)
        )
        user_factors = recommend.get_user_vectors(self.model, active_users)
        recommendations = recommend.build_recommendation_lists(
            user_factors, self.model.movies, n_movies
        )
        return active_users.join(
            recommend.format_recommendations(recommendations), "user_id", "left"
        ).select(
            F.col("rank").alias("activity_rank"),
            "user_id",
            "total_watches",
            "recommendations",
            F.lit(matrix_size.n_users).cast("bigint").alias("n_users"),
            F.lit(matrix_size.n_movies).cast("bigint").alias("n_movies"),
            F.lit(matrix_size.n_interactions).cast("bigint").alias("n_interactions"),
        )

    def user_report(
        self,
        watch_table: str,
        user_ids: Iterable[int],
        n: int = 10,
        table_format: str = "parquet",
    ) -> UserReport:
        """Build a detailed report for a small set of users. Unknown users produce no rows."""
        watches = read_table(self.spark, watch_table, table_format=table_format)
        requests_df = build_requests(self.spark, requests.MOVIES_FOR_USER, user_ids, n)
        return UserReport(
            interactions.get_viewing_history(watches, requests_df),
            interactions.preferences(filter_valid_events(watches), requests_df),
            self.movies_for_users(requests_df),
        )


def build_requests(
    spark: SparkSession, request_type: str, ids: Iterable[int], top_n: int | None = None
) -> DataFrame:
    """Build a small DataFrame with one request of the given type per user or movie id."""
    is_movie_request = request_type == requests.USERS_FOR_MOVIE
    rows = (
        (
            request_id,
            request_type,
            *((None, entity_id) if is_movie_request else (entity_id, None)),
            top_n,
        )
        for request_id, entity_id in enumerate(ids, start=1)
    )
    return create_literal_df(spark, REQUEST_SCHEMA, rows)
