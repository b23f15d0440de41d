"""Sessionizes streamed watches without dropping late events.

Spark's session windows require a watermark, which drops late watches. Instead, each batch commits
partial sessions, and the table merges overlapping or adjacent sessions across commits.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from reelmill.operators.events import filter_timestamped_events
from reelmill.operators.sessions import (
    merge_pieces,
    aggregate_sessions,
    to_partial_sessions,
)
from reelmill.schemas import WATCHES
from reelmill.sources.messages import MessageSource
from reelmill.sources.versioned import TableSpec
from reelmill.streaming.inputs import read_event_stream
from reelmill.streaming.runner import StreamOutput

SESSION_MOVIES = TableSpec(
    "session_movies",
    "user_id bigint, session_start timestamp, session_end timestamp, movie_id bigint, "
    "watches bigint",
    merge=merge_pieces,
)


def start(
    spark: SparkSession, source: MessageSource, output: StreamOutput
) -> list[StreamingQuery]:
    """Start the sessionization query."""
    partial_sessions = to_partial_sessions(
        filter_timestamped_events(read_event_stream(spark, source, WATCHES))
    )
    transforms = {SESSION_MOVIES: lambda batch, version: merge_pieces(batch)}
    return [output.commit(partial_sessions, transforms, has_state=False)]


def read(spark: SparkSession, output: StreamOutput) -> DataFrame:
    """Return one row per session, including sessions that may still be open."""
    return aggregate_sessions(SESSION_MOVIES.open(spark, output.tables).read())
