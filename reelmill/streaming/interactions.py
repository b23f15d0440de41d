"""Incrementally updates the training matrix by merging streamed watches into the stored counts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from reelmill.operators.events import filter_valid_events
from reelmill.operators.interactions import PAIR_KEYS
from reelmill.schemas import WATCHES
from reelmill.sources.messages import MessageSource
from reelmill.sources.tables import read_table
from reelmill.sources.versioned import TableSpec
from reelmill.streaming.inputs import read_event_stream
from reelmill.streaming.runner import StreamOutput


def _merge_counts(counts: DataFrame) -> DataFrame:
    return counts.groupBy(*PAIR_KEYS).agg(
        F.sum("watch_count").alias("watch_count"),
        F.max("last_watched").alias("last_watched"),
    )


INTERACTIONS = TableSpec(
    "interactions",
    "user_id bigint, movie_id bigint, watch_count bigint, last_watched timestamp",
    merge=_merge_counts,
)


def start(
    spark: SparkSession, source: MessageSource, output: StreamOutput, history: str
) -> list[StreamingQuery]:
    """Start upserting counts. The first run seeds version 0 from the watch table at ``history``."""
    historical_watches = filter_valid_events(
        read_table(spark, history, WATCHES.table_schema)
    )
    INTERACTIONS.open(spark, output.tables).commit(
        _aggregate_watches(historical_watches), version=0
    )
    watches = filter_valid_events(read_event_stream(spark, source, WATCHES)).select(
        *PAIR_KEYS, "event_time"
    )
    transforms = {INTERACTIONS: lambda batch, version: _aggregate_watches(batch)}
    return [output.commit(watches, transforms, first_version=1, has_state=False)]


def read(spark: SparkSession, output: StreamOutput) -> DataFrame:
    """Return one row per user and movie with ``watch_count`` and ``last_watched``."""
    return INTERACTIONS.open(spark, output.tables).read()


def _aggregate_watches(watches: DataFrame) -> DataFrame:
    return _merge_counts(
        watches.withColumns({"watch_count": F.lit(1), "last_watched": "event_time"})
    )
