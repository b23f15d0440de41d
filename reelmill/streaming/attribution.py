"""Attributes each like to the user's latest watch of that movie within a lookback window.

A stream-stream join would pair every like with every qualifying watch for a user and movie.
Instead, the state holds only the distinct watch and like timestamps per user, movie and period.
Timestamps have second precision, so a state row's size is bounded regardless of event volume.
Events may arrive in either order: whenever a row changes, its likes are matched again.
"""

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from reelmill.common.skew import salted_join
from reelmill.functions.times import (
    HOUR_SECONDS,
    add_seconds,
    seconds_between,
    time_bucket,
)
from reelmill.operators.events import filter_timestamped_events
from reelmill.operators.interactions import PAIR_KEYS
from reelmill.schemas import LIKES, WATCHES
from reelmill.sources.messages import MessageSource
from reelmill.sources.versioned import TableSpec
from reelmill.streaming.inputs import read_event_stream, drop_future_dated_events
from reelmill.streaming.runner import StreamOutput, start_queries

LIKES_TABLE = "like_messages"
LIKES_SCHEMA = "partition_no int, offset_no bigint, user_id bigint, movie_id bigint, liked_at timestamp"

_LIKE_KEYS = [*PAIR_KEYS, "liked_at"]
_DELAYS_PER_PERIOD = 6

MATCHES = TableSpec(
    "like_matches",
    "user_id bigint, movie_id bigint, liked_at timestamp, watched_at timestamp",
    merge=lambda matches: matches.groupBy(*_LIKE_KEYS).agg(
        F.max("watched_at").alias("watched_at")
    ),
)


def start(
    spark: SparkSession,
    source: MessageSource,
    output: StreamOutput,
    max_delay_seconds: int = HOUR_SECONDS,
    horizon: str | None = None,
) -> list[StreamingQuery]:
    """Start one query that appends likes and another that upserts their matches.

    A ``horizon`` such as ``14 days`` sets a watermark that evicts periods that far behind the
    latest. Likes that arrive after eviction, or are future-dated, are stored but not matched.
    """

    def generate_queries() -> Iterator[StreamingQuery]:
        likes = filter_timestamped_events(read_event_stream(spark, source, LIKES))
        likes = likes.withColumnRenamed("event_time", "liked_at")
        yield output.append(
            likes.select("partition_no", "offset_no", *_LIKE_KEYS), LIKES_TABLE
        )
        events = filter_timestamped_events(
            read_event_stream(spark, source, WATCHES, LIKES)
        )
        yield output.commit(
            _build_timelines(events, max_delay_seconds, horizon),
            {
                MATCHES: lambda batch, version: _match_likes_to_watches(
                    batch, max_delay_seconds
                )
            },
        )

    return start_queries(generate_queries())


def read(spark: SparkSession, output: StreamOutput) -> DataFrame:
    """Return every like message with ``watched_at`` and ``delay_seconds`` (null if unmatched)."""
    likes = output.read(spark, LIKES_TABLE, LIKES_SCHEMA)
    joined = salted_join(
        likes, MATCHES.open(spark, output.tables).read(), _LIKE_KEYS, "left"
    )
    delay = (
        seconds_between("watched_at", "liked_at").cast("bigint").alias("delay_seconds")
    )
    return joined.select(*likes.columns, "watched_at", delay)


def _build_timelines(
    events: DataFrame, max_delay_seconds: int, horizon: str | None
) -> DataFrame:
    """Collect distinct watch and like timestamps per user, movie and period.

    A watch near the end of a period is also included in the next one.
    """
    event_time = F.col("event_time")
    is_watch = F.col("topic") == WATCHES.name
    valid_until = F.when(
        is_watch, add_seconds(event_time, max_delay_seconds)
    ).otherwise(event_time)
    period_seconds = _DELAYS_PER_PERIOD * max_delay_seconds
    periods = F.sequence(
        time_bucket(event_time, period_seconds),
        time_bucket(valid_until, period_seconds),
    )
    bucketed = events.withColumn("period", F.explode(periods))
    bucketed = bucketed.withColumn(
        "period", F.timestamp_seconds(F.col("period") * period_seconds)
    )
    if horizon is not None:
        bucketed = drop_future_dated_events(bucketed).withWatermark("period", horizon)
    return (
        bucketed.groupBy(*PAIR_KEYS, "period")
        .agg(
            F.collect_set(F.when(is_watch, event_time)).alias("watch_times"),
            F.collect_set(F.when(~is_watch, event_time)).alias("like_times"),
        )
        .filter((F.size("watch_times") > 0) & (F.size("like_times") > 0))
    )


def _match_likes_to_watches(timelines: DataFrame, max_delay_seconds: int) -> DataFrame:
    """Match each like to the latest watch at or before it, within ``max_delay_seconds``."""
    is_watch = F.col("place") < F.col("n_watches")
    running_window = Window.partitionBy(*PAIR_KEYS, "period").orderBy("time")
    return (
        timelines.select(
            *PAIR_KEYS,
            "period",
            F.size("watch_times").alias("n_watches"),
            F.posexplode(F.concat("watch_times", "like_times")).alias("place", "time"),
        )
        .withColumn(
            "watched_at", F.max(F.when(is_watch, F.col("time"))).over(running_window)
        )
        .filter(
            ~is_watch & (seconds_between("watched_at", "time") <= max_delay_seconds)
        )
        .withColumnRenamed("time", "liked_at")
    )
