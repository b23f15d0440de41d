"""Maintains the most watched movies per sliding window, including arbitrarily late watches.

The state holds watch counts per window and movie. Counts only increase, so a movie can enter a
window's top N only in a batch that updates its count, and only if it ranks in the top N of the
updated rows. Each batch therefore commits only those rows.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from reelmill.common.ranking import top_n_per_group
from reelmill.operators.events import filter_timestamped_events
from reelmill.schemas import WATCHES
from reelmill.sources.messages import MessageSource
from reelmill.sources.versioned import TableSpec
from reelmill.streaming.inputs import read_event_stream
from reelmill.streaming.runner import StreamOutput

TRENDING_TOP_N = 10


def _rank_movies_per_window(counts: DataFrame) -> DataFrame:
    return top_n_per_group(
        counts, ["window_start"], [F.desc("watches"), "movie_id"], TRENDING_TOP_N
    )


def _merge_rankings(entries: DataFrame) -> DataFrame:
    latest_counts = entries.groupBy("window_start", "movie_id").agg(
        F.max("watches").alias("watches")
    )
    return _rank_movies_per_window(latest_counts)


TRENDING = TableSpec(
    "trending",
    "window_start timestamp, rank int, movie_id bigint, watches bigint",
    merge=_merge_rankings,
)


def start(
    spark: SparkSession,
    source: MessageSource,
    output: StreamOutput,
    length: str = "6 hours",
    step: str = "1 hour",
) -> list[StreamingQuery]:
    """Start ranking movies over event-time windows of duration ``length``, sliding by ``step``."""
    counts = (
        filter_timestamped_events(read_event_stream(spark, source, WATCHES))
        .groupBy(
            F.window("event_time", length, step)["start"].alias("window_start"),
            "movie_id",
        )
        .agg(F.count("*").alias("watches"))
    )
    return [
        output.commit(
            counts, {TRENDING: lambda batch, version: _rank_movies_per_window(batch)}
        )
    ]


def read(spark: SparkSession, output: StreamOutput) -> DataFrame:
    """Return the current top movies for each window."""
    return TRENDING.open(spark, output.tables).read()
