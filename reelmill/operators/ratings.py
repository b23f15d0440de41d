"""Parse, validate and deduplicate exported star ratings into one rating per user and movie."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmill.common.frames import with_columns_no_pushdown
from reelmill.common.medians import compute_medians
from reelmill.common.ranking import latest_per_key, with_row_number
from reelmill.common.scratch import checkpoint
from reelmill.common.skew import salted_join
from reelmill.functions.ids import parse_id
from reelmill.functions.text import parse_decimal, parse_digits
from reelmill.operators.interactions import PAIR_KEYS

LOWEST_RATING, HIGHEST_RATING = 0.5, 5.0


def parse_ratings(lines: DataFrame) -> DataFrame:
    """Parse each line's four fields into typed columns, with null for invalid values.

    Invalid lines get their first error in ``fault`` and keep ``line_text``; both are null otherwise.
    """
    parsed = with_columns_no_pushdown(
        lines,
        user_id=parse_id("userId"),
        movie_id=parse_id("movieId"),
        rating=parse_decimal(F.col("rating")),
        rated_at=F.timestamp_seconds(parse_digits(F.col("timestamp"), 10)),
    )
    in_range = F.col("rating").between(LOWEST_RATING, HIGHEST_RATING)
    reject_reason = (
        F.when(F.col("user_id").isNull(), "bad_user_id")
        .when(F.col("movie_id").isNull(), "bad_movie_id")
        .when(F.col("rating").isNull(), "bad_rating")
        .when(F.col("rated_at").isNull(), "bad_timestamp")
    )
    rejected_text = F.when(reject_reason.isNotNull(), F.col("line_text")).alias(
        "line_text"
    )
    return parsed.withColumn("rating", F.when(in_range, F.col("rating"))).select(
        "line_no",
        *PAIR_KEYS,
        "rating",
        "rated_at",
        reject_reason.alias("fault"),
        rejected_text
    )


def get_latest_ratings(parsed: DataFrame) -> DataFrame:
    """Return the latest valid rating per user and movie, breaking ties by highest line number."""
    valid = parsed.filter(F.col("fault").isNull()).drop("fault", "line_text")
    return latest_per_key(valid, PAIR_KEYS, ["rated_at", "line_no"])


def get_rejected_lines(parsed: DataFrame) -> DataFrame:
    """Return the raw text of each invalid line with its rejection ``reason``."""
    rejected = parsed.filter(F.col("fault").isNotNull())
    return rejected.select("line_no", "line_text", F.col("fault").alias("reason"))


def with_line_status(parsed: DataFrame, latest_ratings: DataFrame) -> DataFrame:
    """Add a ``status`` to each parsed line: its rejection reason, ``current`` or ``superseded``."""
    # Join on line number rather than user and movie to avoid skew from frequently re-rated pairs.
    current_lines = latest_ratings.select("line_no", F.lit("current").alias("outcome"))
    status = F.coalesce("fault", "outcome", F.lit("superseded")).alias("status")
    return parsed.join(current_lines, "line_no", "left").select(
        "line_no", *PAIR_KEYS, "rating", "rated_at", status
    )


def compute_movie_statistics(ratings: DataFrame) -> DataFrame:
    """Compute the count, mean, exact median and sample standard deviation of ratings per movie.

    No single task holds all of a movie's ratings, or all of its distinct rating values.
    """
    movie_ratings = checkpoint(ratings.select("movie_id", "rating"))
    moments = movie_ratings.groupBy("movie_id").agg(
        F.count("*").alias("n_ratings"),
        F.avg("rating").alias("mean_rating"),
        F.stddev_samp("rating").alias("stddev_rating"),
    )
    median = F.col("median").alias("median_rating")
    return moments.join(
        compute_medians(movie_ratings, "movie_id", "rating"), "movie_id"
    ).select("movie_id", "n_ratings", "mean_rating", median, "stddev_rating")


def hold_out_latest(ratings: DataFrame, holdout_divisor: int = 5) -> DataFrame:
    """Add ``is_train``, false for the latest ``1 / holdout_divisor`` of each user's ratings."""
    rating_counts = ratings.groupBy("user_id").agg(F.count("*").alias("n_ratings"))
    ranked = with_row_number(
        ratings, ["user_id"], [F.desc("rated_at"), F.desc("movie_id")], "age"
    )
    return salted_join(ranked, rating_counts, ["user_id"], "inner").select(
        *ratings.columns,
        (F.col("age") * holdout_divisor > F.col("n_ratings")).alias("is_train")
    )
