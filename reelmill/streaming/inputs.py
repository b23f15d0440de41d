"""Decoded event streams used as input to the streaming jobs."""

from pyspark.sql import DataFrame, SparkSession

from reelmill.functions.times import HOUR_SECONDS, seconds_between
from reelmill.operators.events import decode_messages
from reelmill.schemas import Topic
from reelmill.sources.messages import MessageSource


def read_event_stream(
    spark: SparkSession, source: MessageSource, *topics: Topic
) -> DataFrame:
    """Subscribe to the given topics and decode their payloads."""
    return decode_messages(source.stream(spark, topics), topics)


def drop_future_dated_events(
    events: DataFrame, max_seconds_ahead: int = HOUR_SECONDS
) -> DataFrame:
    """Drop events dated too far past their arrival, which would irreversibly advance a watermark."""
    return events.filter(
        seconds_between("kafka_timestamp", "event_time") <= max_seconds_ahead
    )
