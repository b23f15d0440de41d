"""Sessionize each user's watch events by inactivity gap.

A session is stored as one partial session (*piece*) per movie: ``user_id``, ``session_start``,
``session_end``, ``movie_id`` and ``watches``. A single watch is also a partial session, so one
function both builds sessions and merges those bridged by a late event. Row size is independent
of session length.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelmill.functions.times import seconds_between, time_bucket

SESSION_GAP_SECONDS = 30 * 60

_SESSION_KEYS = ["user_id", "session_start", "session_end"]


def to_partial_sessions(watches: DataFrame) -> DataFrame:
    """Convert each timestamped watch into a single-event partial session."""
    return watches.select(
        "user_id",
        F.col("event_time").alias("session_start"),
        F.col("event_time").alias("session_end"),
        "movie_id",
        F.lit(1).cast("bigint").alias("watches"),
    )


def merge_pieces(
    pieces: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS
) -> DataFrame:
    """Merge each user's sessions that overlap or are at most ``gap_seconds`` apart.

    Partial sessions that start in the same ``gap_seconds`` time bucket always merge. The window
    therefore sorts a user's buckets (at most 48 a day by default) rather than individual watches,
    which avoids skew from shared accounts.
    """
    bucketed = pieces.withColumn("slot", time_bucket("session_start", gap_seconds))
    user_window = Window.partitionBy("user_id").orderBy("slot")
    previous_end = F.max("end").over(
        user_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_within_gap = seconds_between("previous_end", "start") <= gap_seconds
    new_session_start = F.when(is_within_gap, None).otherwise(F.col("start"))
    session_bounds = (
        bucketed.groupBy("user_id", "slot")
        .agg(F.min("session_start").alias("start"), F.max("session_end").alias("end"))
        .withColumn("previous_end", previous_end)
        .withColumn("session_start", F.max(new_session_start).over(user_window))
        .withColumn(
            "session_end", F.max("end").over(Window.partitionBy(*_SESSION_KEYS[:2]))
        )
    )
    return (
        bucketed.groupBy("user_id", "slot", "movie_id")
        .agg(F.sum("watches").alias("watches"))
        .join(session_bounds.select(*_SESSION_KEYS, "slot"), ["user_id", "slot"])
        .groupBy(*_SESSION_KEYS, "movie_id")
        .agg(F.sum("watches").alias("watches"))
    )


def aggregate_sessions(pieces: DataFrame) -> DataFrame:
    """Count ``watches`` and distinct ``movies`` per session from merged partial sessions."""
    return pieces.groupBy(*_SESSION_KEYS).agg(
        F.sum("watches").alias("watches"), F.count("*").alias("movies")
    )
