"""Engagement metrics over watches, likes and reviews, given as valid events with integer ids."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmill.common.frames import union_all, with_columns_no_pushdown
from reelmill.common.ranking import top_n_per_group
from reelmill.common.scratch import checkpoint
from reelmill.common.skew import join_dimension, salted_join
from reelmill.functions.ids import parse_id
from reelmill.functions.text import distinct_words
from reelmill.functions.times import utc_day
from reelmill.operators.catalog import display_title
from reelmill.operators.interactions import PAIR_KEYS

_EVENT_TYPES = ("watches", "likes", "reviews")


def build_feedback_matrix(
    watches: DataFrame, likes: DataFrame, reviews: DataFrame, ratings: DataFrame
) -> DataFrame:
    """Return the counts by event type and the current star ``rating`` for each user-movie pair."""
    feedback = union_all(
        [
            _union_event_tables(watches, likes, reviews),
            ratings.select(*PAIR_KEYS, "rating"),
        ]
    )
    return feedback.groupBy(*PAIR_KEYS).agg(
        *_event_count_columns(), F.max("rating").alias("rating")
    )


def aggregate_by_movie(
    watches: DataFrame, likes: DataFrame, reviews: DataFrame, catalog: DataFrame
) -> DataFrame:
    """Return the title, event counts, ``viewers`` and viewer ``like_rate`` of each known movie."""
    watched = F.col("watches") > 0
    liked = F.col("likes") > 0
    movie_stats = (
        _union_event_tables(watches, likes, reviews)
        .groupBy(*PAIR_KEYS)
        .agg(*_event_count_columns())
        .groupBy("movie_id")
        .agg(
            *(F.sum(event_type).alias(event_type) for event_type in _EVENT_TYPES),
            F.count_if(watched).alias("viewers"),
            F.try_divide(F.count_if(watched & liked), F.count_if(watched)).alias(
                "like_rate"
            ),
        )
    )
    return (
        movie_stats.join(catalog, "movie_id", "full")
        .select(
            "movie_id",
            display_title().alias("title"),
            *_EVENT_TYPES,
            "viewers",
            "like_rate",
        )
        .fillna(0, [*_EVENT_TYPES, "viewers"])
    )


def aggregate_by_user(
    watches: DataFrame, likes: DataFrame, reviews: DataFrame, catalog: DataFrame
) -> DataFrame:
    """Return each user's event counts, active days, activity time range and most watched genre."""
    activity = (
        _union_event_tables(watches, likes, reviews)
        .groupBy("user_id")
        .agg(
            *_event_count_columns(),
            F.count_distinct(utc_day("event_time")).alias("active_days"),
            F.min("event_time").alias("first_seen"),
            F.max("event_time").alias("last_seen"),
        )
    )
    genre_counts = (
        join_dimension(
            watches.select(*PAIR_KEYS),
            catalog.select("movie_id", "genres"),
            ["movie_id"],
            "inner",
        )
        .select("user_id", F.explode("genres").alias("favorite_genre"))
        .groupBy("user_id", "favorite_genre")
        .count()
    )
    top_genres = top_n_per_group(
        genre_counts, ["user_id"], [F.desc("count"), "favorite_genre"], 1
    )
    return activity.join(
        top_genres.select("user_id", "favorite_genre"), "user_id", "left"
    )


def compute_funnel(
    watches: DataFrame, likes: DataFrame, reviews: DataFrame
) -> DataFrame:
    """Count users at each stage of the watch-like-review funnel per movie. Requires event times.

    A user reaches the second stage with any like at or after their first watch, and the third if
    such a like is at or before their last review. Watches and reviews can therefore be reduced to
    two timestamps per user-movie pair.
    """
    time_bounds = checkpoint(
        union_all(
            [
                watches.select(*PAIR_KEYS, F.col("event_time").alias("first_watch")),
                reviews.select(*PAIR_KEYS, F.col("event_time").alias("last_review")),
            ]
        )
        .groupBy(*PAIR_KEYS)
        .agg(
            F.min("first_watch").alias("first_watch"),
            F.max("last_review").alias("last_review"),
        )
        .dropna(subset="first_watch")
    )
    conversion_counts = (
        salted_join(
            likes.select(*PAIR_KEYS, "event_time"), time_bounds, PAIR_KEYS, "inner"
        )
        .filter(F.col("event_time") >= F.col("first_watch"))
        .groupBy(*PAIR_KEYS)
        .agg(F.bool_or(F.col("event_time") <= F.col("last_review")).alias("reviewed"))
        .groupBy("movie_id")
        .agg(F.count("*").alias("likers"), F.count_if("reviewed").alias("reviewers"))
    )
    viewer_counts = time_bounds.groupBy("movie_id").agg(F.count("*").alias("viewers"))
    return viewer_counts.join(conversion_counts, "movie_id", "left").fillna(0)


def get_top_review_words(
    raw_reviews: DataFrame, n: int = 10, min_letters: int = 4
) -> DataFrame:
    """Return each movie's top ``n`` words by review count. Only the movie id has to be valid."""
    word_counts = (
        with_columns_no_pushdown(raw_reviews, movie_id=parse_id("movie_id"))
        .dropna(subset="movie_id")
        .select(
            "movie_id", F.explode(distinct_words("text", min_letters)).alias("word")
        )
        .groupBy("movie_id", "word")
        .agg(F.count("*").alias("n_reviews"))
    )
    return top_n_per_group(word_counts, ["movie_id"], [F.desc("n_reviews"), "word"], n)


def _union_event_tables(*tables: DataFrame) -> DataFrame:
    """Union the event tables, tagged by type, so that a single shuffle replaces outer joins."""
    return union_all(
        table.select(*PAIR_KEYS, "event_time", F.lit(index).alias("kind_no"))
        for index, table in enumerate(tables)
    )


def _event_count_columns() -> list[Column]:
    return [
        F.count_if(F.col("kind_no") == index).alias(event_type)
        for index, event_type in enumerate(_EVENT_TYPES)
    ]
