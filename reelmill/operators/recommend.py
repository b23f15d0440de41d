"""Movie and user recommendations, popularity rankings and nearest neighbors from a factor model.

Rankings are exact by default and break ties by ascending id. ``seen`` and ``watches`` have
integer ``user_id`` and ``movie_id`` columns; duplicate rows do not affect the results.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmill.common.ranking import top_n_rows
from reelmill.common.scratch import checkpoint
from reelmill.common.skew import broadcast_if_small
from reelmill.functions.text import placeholder_title, format_two_decimals
from reelmill.model import FactorModel
from reelmill.operators.interactions import get_distinct_pairs
from reelmill.operators.matching import top_match_lists, top_matches, unpack_matches

ENTRIES_TYPE = "array<struct<movie_id: bigint, score: double>>"

# Gives well over 90% nearest-neighbor recall at rank 10, regardless of the number of users.
APPROXIMATE_RADIUS_SHARE = 0.5


def build_recommendation_lists(
    users: DataFrame, movies: DataFrame, n: int = 10, seen: DataFrame | None = None
) -> DataFrame:
    """Build a ranked ``recommendations`` array per user vector, excluding ``seen`` movies."""
    if seen is not None:
        seen = seen.select(
            F.col("user_id").alias("id"), F.col("movie_id").alias("match_id")
        )
    match_lists = top_match_lists(_with_match_limit(users, n), movies, excluded=seen)
    return match_lists.select(
        F.col("id").alias("user_id"),
        F.col("matches").cast(ENTRIES_TYPE).alias("recommendations"),
    )


def explode_recommendations(user_recs: DataFrame) -> DataFrame:
    """Explode recommendations into rows of ``user_id``, ``rank``, ``movie_id`` and ``score``."""
    return unpack_matches(
        user_recs.select("user_id", "recommendations"), "recommendations"
    )


def format_recommendations(user_recs: DataFrame) -> DataFrame:
    """Format recommendations as ``Movie 12 (0.90), Movie 7 (0.85)``, or null for an empty list."""
    entries = F.transform(
        "recommendations",
        lambda entry: F.concat(
            placeholder_title(entry["movie_id"]),
            F.lit(" ("),
            format_two_decimals(entry["score"]),
            F.lit(")"),
        ),
    )
    return user_recs.withColumn(
        "recommendations", F.nullif(F.array_join(entries, ", "), F.lit(""))
    )


def recommend_movies(
    model: FactorModel, n: int = 10, seen: DataFrame | None = None
) -> DataFrame:
    """Return the top ``n`` movies for each user in the model, as ranked rows."""
    return explode_recommendations(
        build_recommendation_lists(model.users, model.movies, n, seen)
    )


def get_user_vectors(model: FactorModel, users: DataFrame) -> DataFrame:
    """Look up the model vector for each distinct ``user_id``, skipping unknown users."""
    ids = users.select(F.col("user_id").alias("id")).distinct()
    return model.users.join(broadcast_if_small(ids), "id", "left_semi")


def recommend_popular_unseen(
    users: DataFrame, viewer_counts: DataFrame, seen: DataFrame, n: int = 10
) -> DataFrame:
    """Return the top ``n`` unseen movies by ``viewers`` for each distinct ``user_id``.

    Popularity is expressed as a rank-1 factor model in which all users have the same vector.
    """
    user_vectors = users.select(
        F.col("user_id").alias("id"), F.array(F.lit(1.0)).alias("features")
    )
    movie_vectors = viewer_counts.select(
        F.col("movie_id").alias("id"),
        F.array(F.col("viewers").cast("double")).alias("features"),
    )
    return explode_recommendations(
        build_recommendation_lists(user_vectors, checkpoint(movie_vectors), n, seen)
    ).drop("score")


def recommend_with_fallback(
    model: FactorModel, watches: DataFrame, n: int = 10
) -> DataFrame:
    """Recommend unseen movies per viewer. ``source`` is ``model``, or ``popular`` on cold start."""
    seen = checkpoint(get_distinct_pairs(watches))
    viewer_counts = seen.groupBy("movie_id").agg(F.count("*").alias("viewers"))
    users = seen.select(F.col("user_id").alias("id")).distinct()
    users = checkpoint(users.join(model.users, "id", "left"))
    known_users = users.filter(F.col("features").isNotNull())
    cold_users = users.filter(F.col("features").isNull()).select(
        F.col("id").alias("user_id")
    )
    personalized_recs = explode_recommendations(
        build_recommendation_lists(known_users, model.movies, n, seen)
    )
    popular_recs = recommend_popular_unseen(
        cold_users, viewer_counts, seen.join(cold_users, "user_id", "left_semi"), n
    )
    return (
        personalized_recs.withColumn("source", F.lit("model"))
        .unionByName(
            popular_recs.withColumn("source", F.lit("popular")),
            allowMissingColumns=True,
        )
        .select("user_id", "rank", "movie_id", "source", "score")
    )


def recommend_users_for_movies(model: FactorModel, n: int = 10) -> DataFrame:
    """Return the top ``n`` users per movie as ``movie_id``, ``rank``, ``user_id`` and ``score``."""
    matches = top_matches(_with_match_limit(model.movies, n), model.users)
    return matches.withColumnsRenamed({"id": "movie_id", "match_id": "user_id"})


def popular_by_best_score(model: FactorModel, n: int = 10) -> DataFrame:
    """Return the top ``n`` movies by maximum ``score`` across users (0 if there are no users)."""
    max_scores = (
        model.movies.select(F.col("id").alias("movie_id"))
        .join(recommend_users_for_movies(model, 1), "movie_id", "left")
        .select("movie_id", F.coalesce("score", F.lit(0.0)).alias("score"))
    )
    return top_n_rows(max_scores, [F.desc("score"), "movie_id"], n)


def popular_by_mean_score(
    model: FactorModel, n: int = 10, best_users: int = 10
) -> DataFrame:
    """Return the top ``n`` movies by ``mean_score`` over each movie's highest-scoring users."""
    top_users = recommend_users_for_movies(model, best_users)
    mean_scores = top_users.groupBy("movie_id").agg(F.avg("score").alias("mean_score"))
    return top_n_rows(mean_scores, [F.desc("mean_score"), "movie_id"], n)


def find_similar_movies(model: FactorModel, n: int = 10) -> DataFrame:
    """Find each movie's ``n`` nearest neighbors by cosine similarity, excluding itself."""
    matches = top_matches(
        _with_match_limit(model.movies, n), model.movies, neighbors=True
    )
    return matches.toDF("movie_id", "rank", "similar_movie_id", "similarity")


def similar_users(
    model: FactorModel, n: int = 5, radius_share: float = 1.0
) -> DataFrame:
    """Find each user's top ``n`` neighbors by cosine similarity; approximate if ``radius_share < 1``."""
    matches = top_matches(
        _with_match_limit(model.users, n),
        model.users,
        neighbors=True,
        radius_share=radius_share,
    )
    return matches.toDF("user_id", "rank", "similar_user_id", "similarity")


def _with_match_limit(vectors: DataFrame, n: int) -> DataFrame:
    if n < 1:
        raise ValueError(f"A list needs at least one entry, not {n}")
    return vectors.withColumn("wanted", F.lit(n))
