"""Maintenance jobs for the event tables: compaction, backfill, daily archiving and replay."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmill.common.frames import union_all
from reelmill.common.scratch import checkpoint, new_scratch_path
from reelmill.functions.times import utc_day, week_start
from reelmill.operators.events import (
    decode_messages,
    encode_events,
    filter_timestamped_events,
    cast_event_ids,
)
from reelmill.operators.interactions import PAIR_KEYS
from reelmill.operators.reach import build_daily_summaries
from reelmill.schemas import WATCHES, Topic
from reelmill.sources.messages import MessageSource
from reelmill.sources.tables import create_literal_df, write_table
from reelmill.sources.versioned import TableSpec, VersionedTable

CLEAN_WATCHES = TableSpec(
    "clean_watches",
    "user_id bigint, movie_id bigint, event_time timestamp, kafka_timestamp timestamp, "
    "origin string, event_week date",
    partition_by=("event_week",),
)
WATCH_ARCHIVE = TableSpec("watch_archive", WATCHES.table_schema)

_EVENT_KEY = [*PAIR_KEYS, "event_time"]
_VERSION_SCHEMA = (
    "version int, commit_day date, n_rows bigint, n_interactions bigint, "
    "latest_event_time timestamp"
)


def compact_watches(raw_watches: DataFrame, output_folder: str) -> DataFrame:
    """Deduplicate events into ``compact_watches``, partitioned by day, and return the table.

    Rows without valid ids or an event time are written unchanged to ``unusable_watches``.
    Rebalancing writes a small partition as one file and splits a large one across many tasks.
    """
    typed_df = cast_event_ids(
        raw_watches.withColumn("as_stored", F.struct(*raw_watches.columns))
    )
    invalid_df = typed_df.filter(" OR ".join(f"{name} IS NULL" for name in _EVENT_KEY))
    write_table(
        invalid_df.select("as_stored.*").hint("rebalance"),
        output_folder,
        "unusable_watches",
    )
    events = (
        filter_timestamped_events(raw_watches)
        .groupBy(*_EVENT_KEY)
        .agg(
            F.min("kafka_timestamp").alias("kafka_timestamp"),
            F.count("*").alias("copies"),
        )
        .select(
            *_EVENT_KEY,
            utc_day("event_time").alias("event_day"),
            "kafka_timestamp",
            "copies",
        )
        .hint("rebalance", "event_day")
    )
    return write_table(
        events, output_folder, "compact_watches", partition_by=["event_day"]
    )


def init_clean_watches(raw_watches: DataFrame, folder: str) -> VersionedTable:
    """Commit the valid stored watches as version 0 of ``clean_watches``, unless it exists."""
    table = CLEAN_WATCHES.open(raw_watches.sparkSession, folder)
    table.commit(
        _rebalance_by_week(filter_timestamped_events(raw_watches), "stored"), version=0
    )
    return table


def backfill(table: VersionedTable, messages: DataFrame) -> int | None:
    """Insert the watch events in ``messages`` that are missing from ``clean_watches``.

    The insert is a single commit, so an interrupted or repeated run creates no duplicates. Only the
    affected week partitions are read. Returns the new version, or None if nothing was inserted.
    """
    events = checkpoint(
        filter_timestamped_events(decode_messages(messages, [WATCHES]))
        .groupBy(*_EVENT_KEY)
        .agg(F.min("kafka_timestamp").alias("kafka_timestamp"))
    )
    weeks = _collect_distinct_dates(events.select(week_start("event_time")))
    existing_keys = (
        table.read()
        .filter(F.col("event_week").isin(weeks))
        .select(*_EVENT_KEY)
        .distinct()
    )
    new_events = checkpoint(events.join(existing_keys, _EVENT_KEY, "left_anti"))
    return (
        None
        if new_events.isEmpty()
        else table.append(_rebalance_by_week(new_events, "backlog"))
    )


def archive_by_day(messages: DataFrame, folder: str) -> VersionedTable:
    """Append the watch messages to ``watch_archive``, one commit per UTC day of arrival.

    Already archived rows are skipped with a multiset difference, which preserves duplicate counts.
    An interrupted run is safe to retry: a partially archived day gets another commit with the rest.
    """
    spark = messages.sparkSession
    table = WATCH_ARCHIVE.open(spark, folder)
    watches = decode_messages(messages, [WATCHES]).select(
        *PAIR_KEYS,
        F.col("time_text").alias("watch_time"),
        "kafka_timestamp",
        "event_time",
    )
    if table.versions():
        min_timestamp_micros = messages.agg(
            F.min(F.unix_micros("kafka_timestamp"))
        ).first()[0]
        time_filter = F.col("kafka_timestamp") >= F.timestamp_micros(
            F.lit(min_timestamp_micros)
        )
        watches = watches.exceptAll(
            table.read().filter(time_filter).select(watches.columns)
        )
    watches = watches.withColumn("day", utc_day("kafka_timestamp"))
    # Stage the rows partitioned by day so each commit scans one partition instead of all messages.
    staged_df = write_table(
        watches, new_scratch_path(spark, "archive"), "watches", partition_by=["day"]
    )
    for day in _collect_distinct_dates(staged_df.select("day")):
        table.append(staged_df.filter(F.col("day") == day))
    return table


def describe_versions(archive: VersionedTable) -> DataFrame:
    """Summarize the size of the training data as of each archive version."""

    def describe_version(version: int) -> DataFrame:
        return cast_event_ids(archive.read(as_of=version)).agg(
            F.lit(version).alias("version"),
            utc_day(F.max("kafka_timestamp")).alias("commit_day"),
            F.count("*").alias("n_rows"),
            F.count_distinct(*PAIR_KEYS).alias("n_interactions"),
            F.max("event_time").alias("latest_event_time"),
        )

    empty_df = create_literal_df(archive.spark, _VERSION_SCHEMA)
    return union_all([empty_df, *map(describe_version, archive.versions())])


def replay_events(
    tables: Mapping[Topic, DataFrame], destination: MessageSource
) -> None:
    """Republish every stored event to its topic for the streaming jobs to reprocess."""
    destination.publish(encode_events(tables))


def summarize_days(raw_watches: DataFrame, output_folder: str) -> DataFrame:
    """Write ``daily_viewers``, one compact summary row per day for querying any date range."""
    return write_table(
        build_daily_summaries(filter_timestamped_events(raw_watches)),
        output_folder,
        "daily_viewers",
    )


def _rebalance_by_week(events: DataFrame, origin: str) -> DataFrame:
    columns = {"origin": F.lit(origin), "event_week": week_start("event_time")}
    return events.withColumns(columns).hint("rebalance", "event_week")


def _collect_distinct_dates(dates: DataFrame) -> list[date]:
    """Collect the sorted distinct values of a single date column, which has low cardinality."""
    return sorted(row[0] for row in dates.distinct().collect())
