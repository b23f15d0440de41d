"""Appends final hourly watch counts per movie, exactly once, with bounded state.

An hourly window is finalized when the latest event time is ``wait`` past its end. Its counts are
then written, its state is evicted, and late watches for that window are dropped.

This is correct only if batches are processed in arrival order. Broker batches are, but files in a
directory are unordered. New files are therefore partitioned by arrival day, and the days are
counted in order.
"""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from reelmill.common import files
from reelmill.functions.times import DAY_SECONDS, HOUR_SECONDS, add_seconds, utc_day
from reelmill.operators.events import filter_timestamped_events
from reelmill.schemas import WATCHES
from reelmill.sources.messages import MessageFolder, MessageSource
from reelmill.sources.tables import table_path
from reelmill.streaming.inputs import read_event_stream, drop_future_dated_events
from reelmill.streaming.runner import StreamOutput, supervise_queries

TABLE = "hourly_watches"
SCHEMA = "hour_start timestamp, movie_id bigint, watches bigint"

_STAGING_TABLE = "hourly_watch_arrivals"
_STAGING_SCHEMA = "movie_id bigint, event_time timestamp, watches bigint"

# Spark's initial watermark is the Unix epoch, so pre-1970 events would always be late. Timestamps
# are shifted 2,000 years forward for windowing, which also shifts the watermark in progress reports.
_CLOCK_SHIFT = 730_485 * DAY_SECONDS


def start(
    spark: SparkSession,
    source: MessageSource,
    output: StreamOutput,
    wait: str = "24 hours",
    max_seconds_ahead: int = HOUR_SECONDS,
) -> list[StreamingQuery]:
    """Start counting watches per hour and movie.

    Watches dated more than ``max_seconds_ahead`` after their arrival are dropped first. Otherwise,
    one producer with clock skew could advance the watermark and permanently close every window.
    """
    is_file_source = isinstance(source, MessageFolder)
    if is_file_source:
        # Staging is stateless, so it needs no batch size limit.
        source = replace(source, max_batch_bytes=None)
    events = filter_timestamped_events(read_event_stream(spark, source, WATCHES))
    watches = drop_future_dated_events(events, max_seconds_ahead).withColumn(
        "watches", F.lit(1)
    )
    return [
        (_count_by_arrival_day if is_file_source else _start_count_query)(
            watches, output, wait
        )
    ]


def read(spark: SparkSession, output: StreamOutput) -> DataFrame:
    """Return the counts for all finalized hourly windows."""
    return output.read(spark, TABLE, SCHEMA)


def _start_count_query(
    watches: DataFrame, output: StreamOutput, wait: str
) -> StreamingQuery:
    counts = (
        watches.withColumn("shifted_time", add_seconds("event_time", _CLOCK_SHIFT))
        .withWatermark("shifted_time", wait)
        .groupBy(F.window("shifted_time", "1 hour"), "movie_id")
        .agg(F.sum("watches").alias("watches"))
        .withColumn("hour_start", add_seconds("window.start", -_CLOCK_SHIFT))
        .select("hour_start", "movie_id", "watches")
    )
    return output.append(counts, TABLE)


def _count_by_arrival_day(
    watches: DataFrame, output: StreamOutput, wait: str
) -> StreamingQuery:
    """Stage one partition per arrival day, in order, running the count query after each."""
    spark = watches.sparkSession
    staging_path = table_path(output.tables, _STAGING_TABLE)

    def count_staged_watches() -> None:
        reader = spark.readStream.schema(_STAGING_SCHEMA)
        staged = reader.parquet(files.join_path(staging_path, "*"))
        supervise_queries(
            [_start_count_query(staged, replace(output, interval=None), wait)]
        )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        partial_counts = (
            _preaggregate_watches(batch).sortWithinPartitions("day").persist()
        )
        try:
            days = sorted(
                row.day for row in partial_counts.select("day").distinct().collect()
            )
            paths = {
                day: files.join_path(staging_path, f"{batch_id}-{day}") for day in days
            }
            # After a crash, overwrite any partially written partition before the count query runs.
            pending_days = [
                day for day in days if not files.exists(spark, f"{paths[day]}/_staged")
            ]
            for day in pending_days:
                day_counts = partial_counts.filter(F.col("day") == day).hint(
                    "rebalance"
                )
                day_counts.write.parquet(paths[day], mode="overwrite")
                files.write_text(spark, f"{paths[day]}/_staged", "")
                count_staged_watches()
            if not pending_days:
                count_staged_watches()
        finally:
            partial_counts.unpersist()

    return output.for_each_batch(watches, _STAGING_TABLE, process_batch)


def _preaggregate_watches(watches: DataFrame) -> DataFrame:
    """Sum watches by arrival day, hour and movie, keeping the max event time for the watermark."""
    hour = F.floor(F.unix_seconds("event_time") / HOUR_SECONDS).alias("hour")
    return (
        watches.groupBy(utc_day("kafka_timestamp").alias("day"), hour, "movie_id")
        .agg(F.max("event_time").alias("event_time"), F.sum("watches").alias("watches"))
        .drop("hour")
    )
