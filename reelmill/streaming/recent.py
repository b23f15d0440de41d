"""Maintains each user's most recently watched movies.

A watch outside a user's top N within a batch cannot enter their overall top N, so each batch
commits only its top N per user and the table merges those lists on read.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from reelmill.operators.events import filter_timestamped_events
from reelmill.operators.interactions import PAIR_KEYS, most_recent_movies
from reelmill.schemas import WATCHES
from reelmill.sources.messages import MessageSource
from reelmill.sources.versioned import TableSpec
from reelmill.streaming.inputs import read_event_stream
from reelmill.streaming.runner import StreamOutput

LIST_LENGTH = 10

_build_recent_lists = partial(most_recent_movies, n=LIST_LENGTH)

RECENT_MOVIES = TableSpec(
    "recent_movies",
    "user_id bigint, rank int, movie_id bigint, last_watched timestamp",
    merge=_build_recent_lists,
)


def start(
    spark: SparkSession, source: MessageSource, output: StreamOutput
) -> list[StreamingQuery]:
    """Start updating the recently watched lists."""
    watches = filter_timestamped_events(read_event_stream(spark, source, WATCHES))
    watch_times = watches.select(*PAIR_KEYS, F.col("event_time").alias("last_watched"))
    transforms = {RECENT_MOVIES: lambda batch, version: _build_recent_lists(batch)}
    return [output.commit(watch_times, transforms, has_state=False)]


def read(spark: SparkSession, output: StreamOutput) -> DataFrame:
    """Return each user's recently watched movies, ranked by event time."""
    return RECENT_MOVIES.open(spark, output.tables).read()
