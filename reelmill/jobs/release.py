"""Promote a candidate model only if it outperforms the saved model on newer watch events."""

import logging
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmill.common.frames import union_all
from reelmill.common.scratch import checkpoint
from reelmill.common.skew import join_dimension
from reelmill.jobs.training import build_implicit_ratings
from reelmill.model import AlsSettings, FactorModel, cast_to_storage_schema
from reelmill.operators import als
from reelmill.operators.events import filter_valid_events
from reelmill.operators.interactions import PAIR_KEYS, get_distinct_pairs
from reelmill.operators.recommend import (
    explode_recommendations,
    build_recommendation_lists,
)
from reelmill.sources.models import ModelRegistry, load_model, save_model
from reelmill.sources.tables import create_literal_df

SAVED, CANDIDATE = "saved", "candidate"

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ModelComparison:
    """Both models' hit counts and ranked recommendation ``lists``, flagged with ``is_hit``."""

    lists: DataFrame
    saved_hits: int
    candidate_hits: int

    @property
    def winner(self) -> str:
        """The name of the model to serve. Ties go to the saved model."""
        return CANDIDATE if self.candidate_hits > self.saved_hits else SAVED


def release_if_better(
    train_watches: DataFrame,
    holdout_watches: DataFrame,
    model_location: str,
    decision_table: str,
    settings: AlsSettings = AlsSettings(),
    n: int = 10,
) -> ModelComparison:
    """Train a candidate and promote it if it beats the saved model on ``holdout_watches``.

    Both watch inputs have string ids. If the location is a registry, a winning candidate becomes
    its next version. Every run appends the hit counts and the decision to ``decision_table``.
    """
    spark = train_watches.sparkSession
    saved_model = load_model(spark, model_location)
    ratings = checkpoint(build_implicit_ratings(train_watches))
    fitted_model = als.fit(ratings, settings)
    # Evaluate the candidate at the numeric precision used for serving.
    user_factors = checkpoint(cast_to_storage_schema(fitted_model.users))
    movie_factors = cast_to_storage_schema(fitted_model.movies)
    candidate = replace(fitted_model, users=user_factors, movies=movie_factors)
    comparison = compare_models(
        saved_model,
        candidate,
        ratings,
        get_distinct_pairs(filter_valid_events(holdout_watches)),
        n,
    )

    if comparison.winner == CANDIDATE:
        registry = ModelRegistry(spark, model_location)
        if registry.versions():
            registry.publish(candidate)
        else:
            save_model(candidate, model_location)
    decision = (comparison.saved_hits, comparison.candidate_hits, comparison.winner)
    log.info(
        "The saved model has %d hits and the candidate %d; serving the %s one",
        *decision
    )
    schema = "saved_hits bigint, candidate_hits bigint, live_model string"
    decision_df = create_literal_df(spark, schema, [decision])
    decision_df.withColumn("decided_at", F.current_timestamp()).write.parquet(
        decision_table, "append"
    )
    return comparison


def compare_models(
    saved_model: FactorModel,
    candidate: FactorModel,
    seen_df: DataFrame,
    holdout_df: DataFrame,
    n: int = 10,
) -> ModelComparison:
    """Count how many of each model's top ``n`` unseen movies per user appear in ``holdout_df``.

    ``seen_df`` and ``holdout_df`` have one row per user-movie pair. Only users in the holdout set
    and both models are evaluated. Recommendations are checkpointed, so they remain readable after
    a model is overwritten.
    """
    holdout_df = checkpoint(holdout_df)
    eval_users = checkpoint(
        holdout_df.select(F.col("user_id").alias("id"))
        .distinct()
        .join(saved_model.users, "id", "left_semi")
        .join(candidate.users, "id", "left_semi")
    )
    excluded_pairs = join_dimension(
        seen_df, eval_users.toDF("user_id"), ["user_id"], "left_semi"
    )

    def get_recommendations(name: str, model: FactorModel) -> DataFrame:
        user_factors = model.users.join(eval_users, "id", "left_semi")
        ranked_df = explode_recommendations(
            build_recommendation_lists(user_factors, model.movies, n, excluded_pairs)
        )
        return ranked_df.withColumn("model", F.lit(name))

    recommendations = checkpoint(
        union_all(
            [
                get_recommendations(SAVED, saved_model),
                get_recommendations(CANDIDATE, candidate),
            ]
        )
        .join(holdout_df.withColumn("is_hit", F.lit(True)), PAIR_KEYS, "left")
        .fillna(False, ["is_hit"])
        .select("model", "user_id", "rank", "movie_id", "score", "is_hit")
    )
    hit_counts = dict(
        recommendations.filter("is_hit").groupBy("model").count().collect()
    )
    return ModelComparison(
        recommendations, hit_counts.get(SAVED, 0), hit_counts.get(CANDIDATE, 0)
    )
