"""Decode, encode and validate event messages in batch or streaming DataFrames."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmill.common.frames import union_all, with_columns_no_pushdown
from reelmill.functions.ids import parse_id
from reelmill.functions.payloads import decode_payload, encode_payload
from reelmill.functions.times import format_time, parse_time
from reelmill.schemas import TOPICS, Topic


def decode_messages(messages: DataFrame, topics: Sequence[Topic] = TOPICS) -> DataFrame:
    """Filter messages to the given topics and add their payload fields as raw strings.

    Each topic's time field appears as ``time_text``, and parsed as ``event_time``. Rows whose
    payload is not a JSON object are retained, with null fields and ``is_object`` set to false.
    """
    raw_values = _value_for_topic(
        {topic: decode_payload("payload", topic.fields) for topic in topics}
    )

    def extract_field(field_by_topic: Mapping[Topic, str]) -> Column:
        return _value_for_topic(
            {
                t: F.col("_texts")[t.fields.index(name)]
                for t, name in field_by_topic.items()
            }
        )

    field_names = dict.fromkeys(
        name for t in topics for name in t.fields if name != t.time_field
    )
    topic_messages = messages.filter(
        F.col("topic").isin([topic.name for topic in topics])
    )
    decoded = with_columns_no_pushdown(topic_messages, _texts=raw_values).select(
        *messages.columns,
        F.col("_texts").isNotNull().alias("is_object"),
        *(
            extract_field({t: name for t in topics if name in t.fields}).alias(name)
            for name in field_names
        ),
        extract_field({topic: topic.time_field for topic in topics}).alias("time_text"),
    )
    return with_columns_no_pushdown(decoded, event_time=parse_time("time_text"))


def encode_events(tables: Mapping[Topic, DataFrame]) -> DataFrame:
    """Encode each stored event as a (``topic``, ``payload``) message with a canonical timestamp."""

    def encode(topic: Topic, events: DataFrame) -> DataFrame:
        fields = {field: F.col(field) for field in topic.fields}
        fields[topic.time_field] = format_time("event_time")
        payload = encode_payload(fields)
        return events.select(F.lit(topic.name).alias("topic"), payload.alias("payload"))

    return union_all(encode(topic, events) for topic, events in tables.items())


def cast_event_ids(events: DataFrame) -> DataFrame:
    """Cast the string ids to integers, setting invalid ids to null."""
    return with_columns_no_pushdown(
        events, user_id=parse_id("user_id"), movie_id=parse_id("movie_id")
    )


def filter_valid_events(events: DataFrame) -> DataFrame:
    """Return the events whose user and movie ids are both valid, with ids cast to integers."""
    return cast_event_ids(events).filter("user_id IS NOT NULL AND movie_id IS NOT NULL")


def filter_timestamped_events(events: DataFrame) -> DataFrame:
    """Return the valid events that have a non-null ``event_time``."""
    return filter_valid_events(events.filter("event_time IS NOT NULL"))


def validate_messages(messages: DataFrame) -> DataFrame:
    """Decode messages, cast their ids and set ``status`` to the first failed check, or ``ok``."""
    status = (
        F.when(~F.col("is_object"), "not_json_object")
        .when(F.col("user_id").isNull(), "bad_user_id")
        .when(F.col("movie_id").isNull(), "bad_movie_id")
        .when(F.col("event_time").isNull(), "bad_time")
        .otherwise("ok")
    )
    return cast_event_ids(decode_messages(messages)).withColumn("status", status)


def _value_for_topic(values: Mapping[Topic, Column]) -> Column:
    """Build an expression that selects the value mapped to each message's topic."""
    return F.coalesce(
        *(F.when(F.col("topic") == t.name, value) for t, value in values.items())
    )
