"""Ingests raw messages into the watch, like and review tables.

No cleaning is applied: a malformed payload becomes a row of nulls, and duplicate or late events are
kept. Each table has its own query subscribed to a single topic, so the broker serves each message
once and a slow table does not block the others.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from reelmill.common.frames import union_all
from reelmill.schemas import TOPICS, Topic
from reelmill.sources.messages import MessageSource
from reelmill.streaming.inputs import read_event_stream
from reelmill.streaming.runner import StreamOutput, start_queries

_LINEAGE_SCHEMA = "partition_no int, offset_no bigint, run_no int"


def start(
    spark: SparkSession,
    source: MessageSource,
    output: StreamOutput,
    run_no: int | None = None,
) -> list[StreamingQuery]:
    """Start one query per topic.

    If ``run_no`` is given, each row also gets lineage columns: the message's partition and offset,
    and the run that ingested it.
    """

    def read_topic(topic: Topic) -> DataFrame:
        events = read_event_stream(spark, source, topic).withColumnRenamed(
            "time_text", topic.time_field
        )
        columns = [*topic.fields, "kafka_timestamp", "event_time"]
        if run_no is not None:
            columns += ["partition_no", "offset_no", F.lit(run_no).alias("run_no")]
        return events.select(*columns)

    return start_queries(
        output.append(read_topic(topic), topic.table) for topic in TOPICS
    )


def read(spark: SparkSession, output: StreamOutput) -> DataFrame:
    """Union the three tables, adding ``topic`` and renaming each time field to ``time_text``."""
    return union_all(
        output.read(spark, topic.table, f"{topic.table_schema}, {_LINEAGE_SCHEMA}")
        .withColumnRenamed(topic.time_field, "time_text")
        .withColumn("topic", F.lit(topic.name))
        for topic in TOPICS
    )
