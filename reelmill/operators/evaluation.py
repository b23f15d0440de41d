"""Model evaluation: prediction error, ranking metrics and catalog exposure."""

import math
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmill.common.frames import union_all
from reelmill.common.ranking import top_n_rows
from reelmill.common.scratch import checkpoint
from reelmill.common.skew import join_dimension, salted_join
from reelmill.functions.vectors import dot
from reelmill.model import FactorModel
from reelmill.operators.interactions import (
    PAIR_KEYS,
    get_distinct_pairs,
    count_movie_viewers,
)
from reelmill.operators.recommend import (
    explode_recommendations,
    recommend_popular_unseen,
    recommend_movies,
    build_recommendation_lists,
    get_user_vectors,
)


def predict(pairs: DataFrame, model: FactorModel) -> DataFrame:
    """Add each pair's ``prediction``, null if its user or movie is missing from the model.

    With one row per pair, no user has more rows than there are movies, so only the ``movie_id``
    join key can be skewed.
    """
    with_user_factors = pairs.join(
        _alias_factor_columns(model.users, "user"), "user_id", "left"
    )
    return _with_prediction(with_user_factors, model).select(
        *pairs.columns, "prediction"
    )


def predict_events(events: DataFrame, model: FactorModel) -> DataFrame:
    """Add ``prediction`` to an event batch, which covers few model users but may be skewed by user.

    The events are read several times: pass a cached batch or a table.
    """
    user_factors = _alias_factor_columns(get_user_vectors(model, events), "user")
    with_user_factors = salted_join(events, user_factors, ["user_id"], "left")
    return _with_prediction(with_user_factors, model).select(
        *events.columns, "prediction"
    )


def compute_prediction_error(
    predictions: DataFrame, label_col: str = "watch_count"
) -> DataFrame:
    """Return one row with ``n_pairs``, ``n_predicted`` and ``rmse`` (null without predictions).

    An implicit model predicts a preference of roughly 0 to 1, not a count. Its error against counts
    is only useful for comparing models; use ``compute_ranking_metrics`` to assess recommendations.
    """
    return predictions.agg(
        F.count("*").alias("n_pairs"),
        F.count("prediction").alias("n_predicted"),
        F.sqrt(F.avg((F.col("prediction") - F.col(label_col)) ** 2)).alias("rmse"),
    )


def get_top_predictions(predictions: DataFrame, n: int = 10) -> DataFrame:
    """Return the top ``n`` pairs ranked by ``prediction``."""
    return top_n_rows(
        predictions.dropna(subset="prediction"), [F.desc("prediction"), *PAIR_KEYS], n
    )


def compute_ranking_metrics(
    model: FactorModel, past_watches: DataFrame, new_watches: DataFrame, n: int = 10
) -> DataFrame:
    """Compute mean precision, recall and NDCG at ``n`` for the model and a popularity baseline.

    A movie is relevant to a user who watches it for the first time in ``new_watches``. Metrics are
    averaged over the model's users with at least one relevant movie.
    """
    seen = checkpoint(get_distinct_pairs(past_watches))
    relevant = checkpoint(
        get_distinct_pairs(new_watches).join(seen, PAIR_KEYS, "left_anti")
    )
    relevant_counts = relevant.groupBy(F.col("user_id").alias("id")).agg(
        F.count("*").alias("relevant")
    )
    user_factors = checkpoint(model.users.join(relevant_counts, "id"))
    eval_users = user_factors.select(F.col("id").alias("user_id"), "relevant")
    popularity = (
        model.movies.select(F.col("id").alias("movie_id"))
        .join(
            seen.groupBy("movie_id").agg(F.count("*").alias("viewers")),
            "movie_id",
            "left",
        )
        .fillna(0)
    )
    eval_seen = join_dimension(
        seen, eval_users.select("user_id"), ["user_id"], "left_semi"
    )
    recommendations_by_method = {
        "model": explode_recommendations(
            build_recommendation_lists(user_factors, model.movies, n, eval_seen)
        ),
        "popular": recommend_popular_unseen(eval_users, popularity, eval_seen, n),
    }

    n_users = F.lit(eval_users.count()).cast("bigint")
    ideal_dcgs = F.lit(
        list(accumulate(1 / math.log2(rank + 1) for rank in range(1, n + 1)))
    )
    ideal_dcg = F.element_at(ideal_dcgs, F.least("relevant", F.lit(n)).cast("int"))
    hit_contributions = {
        f"precision_at_{n}": F.lit(1 / n),
        f"recall_at_{n}": 1 / F.col("relevant"),
        f"ndcg_at_{n}": 1 / F.log2(F.col("rank") + 1) / ideal_dcg,
    }
    mean_metrics = [
        F.try_divide(F.coalesce(F.sum(contribution), F.lit(0.0)), n_users).alias(name)
        for name, contribution in hit_contributions.items()
    ]
    return union_all(
        recommendations.join(relevant, PAIR_KEYS, "left_semi")
        .join(eval_users, "user_id")
        .agg(F.lit(method).alias("method"), n_users.alias("n_users"), *mean_metrics)
        for method, recommendations in recommendations_by_method.items()
    )


def compute_catalog_exposure(
    model: FactorModel, watches: DataFrame, n: int = 10
) -> DataFrame:
    """Count the top-``n`` lists containing each model movie, alongside its actual ``viewers``."""
    exposure = (
        recommend_movies(model, n)
        .groupBy("movie_id")
        .agg(F.count("*").alias("n_lists"), F.min("rank").alias("best_rank"))
    )
    user_share = F.try_divide("n_lists", F.lit(model.users.count())).alias("user_share")
    return (
        model.movies.select(F.col("id").alias("movie_id"))
        .join(exposure, "movie_id", "left")
        .join(count_movie_viewers(watches), "movie_id", "left")
        .fillna(0, ["n_lists", "viewers"])
        .select("movie_id", "n_lists", user_share, "best_rank", "viewers")
    )


def _alias_factor_columns(factors: DataFrame, entity: str) -> DataFrame:
    return factors.select(
        F.col("id").alias(f"{entity}_id"), F.col("features").alias(f"_{entity}")
    )


def _with_prediction(with_user_factors: DataFrame, model: FactorModel) -> DataFrame:
    with_factors = join_dimension(
        with_user_factors, _alias_factor_columns(model.movies, "movie"), ["movie_id"]
    )
    return with_factors.withColumn("prediction", dot("_user", "_movie", model.rank))
