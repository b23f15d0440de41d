"""Deduplicates events, regardless of how often or how late they are resent.

The state holds one small row per event. It never expires unless the job is given a horizon.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from reelmill.operators.events import filter_timestamped_events
from reelmill.schemas import TOPICS
from reelmill.sources.messages import MessageSource
from reelmill.sources.versioned import TableSpec
from reelmill.streaming.inputs import read_event_stream
from reelmill.streaming.runner import StreamOutput, unchanged

UNIQUE_EVENTS = TableSpec(
    "unique_events",
    "topic string, user_id bigint, movie_id bigint, event_time timestamp, "
    "kafka_timestamp timestamp",
)

_DEDUP_KEYS = ["topic", "user_id", "movie_id", "event_time"]


def start(
    spark: SparkSession,
    source: MessageSource,
    output: StreamOutput,
    horizon: str | None = None,
) -> list[StreamingQuery]:
    """Start appending the first occurrence of each valid event.

    A ``horizon`` such as ``14 days`` bounds the state: an event is evicted that long after it
    arrives. Unlike event time, arrival time is not affected by producer clock skew.
    """
    events = filter_timestamped_events(
        read_event_stream(spark, source, *TOPICS)
    ).select(*_DEDUP_KEYS, "kafka_timestamp")
    if horizon is None:
        deduplicated = _filter_first_seen_events(events)
    else:
        deduplicated = events.withWatermark(
            "kafka_timestamp", horizon
        ).dropDuplicatesWithinWatermark(_DEDUP_KEYS)
    return [output.commit(deduplicated, {UNIQUE_EVENTS: unchanged})]


def read(spark: SparkSession, output: StreamOutput) -> DataFrame:
    """Return the deduplicated events."""
    return UNIQUE_EVENTS.open(spark, output.tables).read()


def _filter_first_seen_events(events: DataFrame) -> DataFrame:
    """Return one row for each event first seen in the current micro-batch.

    ``dropDuplicates`` would shuffle every duplicate from a producer's retry storm to one task,
    whereas partial aggregation combines them before the shuffle. In a stream, ``current_timestamp``
    is the batch's recorded start time, which stays the same on replay.
    """
    return (
        events.withColumn("batch_time", F.current_timestamp())
        .groupBy(*_DEDUP_KEYS)
        .agg(
            F.min("kafka_timestamp").alias("kafka_timestamp"),
            (F.min("batch_time") == F.max("batch_time")).alias("is_new"),
        )
        .filter("is_new")
    )
