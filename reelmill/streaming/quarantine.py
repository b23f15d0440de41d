"""Routes valid events to one typed table per topic and invalid messages to a quarantine table.

A single query writes all four tables, so each payload is parsed once and there is one checkpoint.
Every message is written to exactly one table, even across restarts.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from reelmill.common.frames import union_all
from reelmill.operators.events import validate_messages
from reelmill.schemas import TOPICS
from reelmill.sources.messages import MessageSource
from reelmill.sources.versioned import TableSpec
from reelmill.streaming.runner import BatchStep, StreamOutput

_TYPED_EVENT_SCHEMA = (
    "topic string, partition_no int, offset_no bigint, user_id bigint, movie_id bigint, "
    "event_time timestamp, kafka_timestamp timestamp"
)

QUARANTINE = TableSpec(
    "quarantine", f"{_TYPED_EVENT_SCHEMA}, status string, payload string"
)
TYPED_TABLES = {
    topic: TableSpec(
        f"typed_{topic.table}",
        ", ".join([_TYPED_EVENT_SCHEMA, *(f"{f} string" for f in topic.extra_fields)]),
    )
    for topic in TOPICS
}


def start(
    spark: SparkSession, source: MessageSource, output: StreamOutput
) -> list[StreamingQuery]:
    """Start validating messages from the three topics."""
    is_valid = F.col("status") == "ok"
    transforms = {QUARANTINE: _make_filter_step(~is_valid)}
    for topic, spec in TYPED_TABLES.items():
        transforms[spec] = _make_filter_step(is_valid & (F.col("topic") == topic.name))
    validated = validate_messages(source.stream(spark, TOPICS)).drop(
        "is_object", "time_text"
    )
    # The batch is cached for all four writes, but only quarantined rows need their payload.
    pruned = validated.withColumn("payload", F.when(~is_valid, F.col("payload")))
    return [output.commit(pruned, transforms, has_state=False)]


def read(spark: SparkSession, output: StreamOutput) -> DataFrame:
    """Return every stored message with its ``status``: ``ok`` or the quarantine reason."""
    specs = (QUARANTINE, *TYPED_TABLES.values())
    messages = union_all(spec.open(spark, output.tables).read() for spec in specs)
    return messages.fillna({"status": "ok"}).select(
        "topic",
        "partition_no",
        "offset_no",
        "status",
        "user_id",
        "movie_id",
        "event_time",
    )


def _make_filter_step(condition: Column) -> BatchStep:
    return lambda batch, version: batch.filter(condition)
