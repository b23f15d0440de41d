"""Build the user-by-movie interaction matrix for training and derive user statistics from watches.

``watches`` and ``events`` have integer ids here, as returned by ``events.filter_valid_events``.
``raw_watches`` is the table as stored, with string ids.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmill.common.ranking import with_row_number, top_n_per_group, top_n_rows
from reelmill.common.scratch import checkpoint
from reelmill.common.skew import join_dimension
from reelmill.functions.ids import parse_id, seeded_uniform
from reelmill.operators.events import cast_event_ids

PAIR_KEYS = ["user_id", "movie_id"]
MIN_USEFUL_PAIRS = 10


class MatrixSize(NamedTuple):
    """Dimensions and entry count of an interaction matrix."""

    n_users: int
    n_movies: int
    n_interactions: int


def count_watches_per_pair(watches: DataFrame) -> DataFrame:
    """Return the ``watch_count`` of each user-movie pair. Also accepts raw string ids."""
    return watches.groupBy(*PAIR_KEYS).agg(F.count("*").alias("watch_count"))


def get_distinct_pairs(events: DataFrame) -> DataFrame:
    """Return the distinct user-movie pairs."""
    return events.select(*PAIR_KEYS).distinct()


def count_movie_viewers(watches: DataFrame) -> DataFrame:
    """Count the distinct ``viewers`` of each movie."""
    return (
        get_distinct_pairs(watches)
        .groupBy("movie_id")
        .agg(F.count("*").alias("viewers"))
    )


def compute_marginals(pairs: DataFrame, *agg_exprs: Column) -> DataFrame:
    """Aggregate distinct pairs into one row per user and one per movie, in a single shuffle.

    Each row has ``side``, ``id``, the pair count as ``n_interactions``, and any ``agg_exprs``.
    """
    side = F.when(F.grouping("user_id") == 0, "user").otherwise("movie").alias("side")
    entity_id = F.coalesce(*PAIR_KEYS).alias("id")
    groups = pairs.groupingSets([["user_id"], ["movie_id"]], *PAIR_KEYS)
    return groups.agg(
        side, entity_id, F.count("*").alias("n_interactions"), *agg_exprs
    ).drop(*PAIR_KEYS)


def compute_matrix_size(marginals: DataFrame) -> MatrixSize:
    """Compute the matrix size from the output of ``compute_marginals``."""
    is_user = F.col("side") == "user"
    n_pairs = F.col("n_interactions")
    counts = marginals.agg(
        F.count_if(is_user), F.count_if(~is_user), F.sum(F.when(is_user, n_pairs))
    )
    return MatrixSize(*(count or 0 for count in counts.first()))


def summarize_interactions(raw_watches: DataFrame) -> DataFrame:
    """Return one row of matrix sizes before and after cleaning. A null raw id counts as a value."""
    # Wrapping a value in a struct makes a distinct count include null.
    pairs = cast_event_ids(
        count_watches_per_pair(raw_watches).withColumns(
            {"raw_user": F.struct("user_id"), "raw_movie": F.struct("movie_id")}
        )
    )
    is_valid = F.col("user_id").isNotNull() & F.col("movie_id").isNotNull()
    return pairs.agg(
        F.coalesce(F.sum("watch_count"), F.lit(0)).alias("n_watches"),
        F.count("*").alias("raw_pairs"),
        F.count_distinct("raw_user").alias("raw_users"),
        F.count_distinct("raw_movie").alias("raw_movies"),
        F.count_distinct(*PAIR_KEYS).alias("clean_pairs"),
        F.count_distinct(F.when(is_valid, F.col("user_id"))).alias("clean_users"),
        F.count_distinct(F.when(is_valid, F.col("movie_id"))).alias("clean_movies"),
    ).withColumn("too_small", F.col("raw_pairs") < MIN_USEFUL_PAIRS)


def split_pairs(
    pairs: DataFrame, train_fraction: float = 0.8, seed: int = 42
) -> DataFrame:
    """Add a deterministic ``is_train`` flag that is stable as the table grows or is rewritten."""
    return pairs.withColumn(
        "is_train", seeded_uniform(seed, *PAIR_KEYS) < train_fraction
    )


def count_watches_per_user(watches: DataFrame) -> DataFrame:
    """Return one row per user with ``total_watches``."""
    return watches.groupBy("user_id").agg(F.count("*").alias("total_watches"))


def get_most_active_users(watch_counts: DataFrame, n: int = 5) -> DataFrame:
    """Return the top ``n`` users ranked by ``total_watches``."""
    return top_n_rows(watch_counts, [F.desc("total_watches"), "user_id"], n)


def get_users_with_history(raw_watches: DataFrame) -> DataFrame:
    """Return the distinct valid user ids, regardless of whether other columns are valid."""
    user_ids = (
        raw_watches.select("user_id")
        .distinct()
        .select(parse_id("user_id").alias("user_id"))
    )
    return user_ids.dropna().distinct()


def get_known_users(raw_watches: DataFrame) -> DataFrame:
    """Return the users with watch history, numbered by ``position`` in id order."""
    return with_row_number(
        get_users_with_history(raw_watches), [], ["user_id"], "position"
    )


def compute_user_coverage(
    requests: DataFrame, raw_watches: DataFrame, model_users: DataFrame
) -> DataFrame:
    """Return ``n_requests``, ``has_history`` and ``in_model`` for each requested user."""
    users_with_history = get_users_with_history(raw_watches).withColumn(
        "has_history", F.lit(True)
    )
    users_in_model = model_users.select(
        F.col("id").alias("user_id"), F.lit(True).alias("in_model")
    )
    return (
        requests.filter(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(F.count("*").alias("n_requests"))
        .join(users_with_history, "user_id", "left")
        .join(users_in_model, "user_id", "left")
        .fillna(False)
    )


def get_viewing_history(raw_watches: DataFrame, users: DataFrame) -> DataFrame:
    """Return the raw watches of the given users, numbered by ``position`` in time order.

    This view is for debugging stored data, so nothing is cleaned: a row matches a user only if its
    string id is exactly the plain decimal form of the user's id.
    """
    string_ids = users.select(F.col("user_id").cast("string")).dropna().distinct()
    history = raw_watches.select("user_id", "movie_id", "watch_time", "event_time")
    history = join_dimension(history, string_ids, ["user_id"], "left_semi")
    history = checkpoint(
        history.withColumn("user_id", F.col("user_id").try_cast("bigint"))
    )
    numbered = with_row_number(
        history, ["user_id"], ["event_time", "movie_id", "watch_time"], "position"
    )
    return numbered.select(
        "user_id", "position", "movie_id", "watch_time", "event_time"
    )


def preferences(watches: DataFrame, users: DataFrame) -> DataFrame:
    """Return all movies watched by each given user, ranked by descending ``watch_count``."""
    user_ids = users.select(F.col("user_id").cast("bigint")).dropna().distinct()
    counts = checkpoint(
        count_watches_per_pair(
            join_dimension(
                watches.select(*PAIR_KEYS), user_ids, ["user_id"], "left_semi"
            )
        )
    )
    ranked = with_row_number(
        counts, ["user_id"], [F.desc("watch_count"), "movie_id"], "rank"
    )
    return ranked.withColumn("rank", F.col("rank").cast("int"))


def most_recent_movies(sightings: DataFrame, n: int) -> DataFrame:
    """Return each user's ``n`` most recent distinct movies, ranked by ``last_watched``."""
    latest = sightings.groupBy(*PAIR_KEYS).agg(
        F.max("last_watched").alias("last_watched")
    )
    return top_n_per_group(latest, ["user_id"], [F.desc("last_watched"), "movie_id"], n)
