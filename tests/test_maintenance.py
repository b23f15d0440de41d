"""Tests for the stored output and idempotency of the maintenance jobs."""

import json

from reelmill.jobs import maintenance
from reelmill.plans.inputs import DataFolder
from reelmill.plans.operations import events_publish
from reelmill.plans.sql import build_statement
from reelmill.schemas import TOPICS
from reelmill.sources.messages import MessageFolder
from reelmill.streaming import ingest
from reelmill.streaming.runner import create_stream_output, supervise_queries
from tests.comparison import assert_matches_sql, collect_sorted_rows


def test_compaction_accounts_for_all_rows_and_writes_one_file_per_day(
    spark, odd_dir, tmp_path
):
    watches = DataFolder(spark, odd_dir).raw()
    maintenance.compact_watches(watches, str(tmp_path))
    filtered = watches.filter("year(event_time) = 2024 OR event_time IS NULL")
    compacted = maintenance.compact_watches(filtered, str(tmp_path))
    quarantined = spark.read.parquet(str(tmp_path / "unusable_watches.parquet"))
    assert quarantined.columns == watches.columns
    assert (
        compacted.groupBy().sum("copies").first()[0] + quarantined.count()
        == filtered.count()
    )
    partitions = sorted((tmp_path / "compact_watches.parquet").glob("event_day=*"))
    assert [path.name for path in partitions] == [
        f"event_day=2024-03-{day:02}" for day in range(8, 13)
    ]
    assert all(len(list(path.glob("*.parquet"))) == 1 for path in partitions)


def test_overlapping_and_repeated_backfills_insert_each_event_once(
    spark, odd_dir, tmp_path
):
    data = DataFolder(spark, odd_dir)
    earlier_messages = data.messages().filter(
        "kafka_timestamp < TIMESTAMP '2024-05-02 00:00:00Z'"
    )
    versions = []
    for messages in (earlier_messages, data.messages(), data.messages()):
        table = maintenance.init_clean_watches(data.raw(), str(tmp_path))
        versions.append(maintenance.backfill(table, messages))
    assert versions == [1, 2, None]
    assert_matches_sql(
        table.read().drop("event_week"),
        build_statement("watches_backfill_merge"),
        odd_dir,
    )


def test_archiving_resumes_after_last_archived_day(spark, odd_dir, tmp_path):
    messages = DataFolder(spark, odd_dir).messages()
    earlier_messages = messages.filter(
        "kafka_timestamp < TIMESTAMP '2024-05-02 00:00:00Z'"
    )
    maintenance.archive_by_day(earlier_messages, str(tmp_path))
    archive = maintenance.archive_by_day(messages, str(tmp_path))
    assert_matches_sql(
        maintenance.describe_versions(archive),
        build_statement("watches_time_travel"),
        odd_dir,
    )


def test_published_payloads_contain_only_topic_fields(spark, odd_dir):
    published = events_publish(spark, odd_dir).collect()
    for topic in TOPICS:
        messages = [message for message in published if message.topic == topic.name]
        assert len(messages) == DataFolder(spark, odd_dir).raw(topic).count()
        for message in messages:
            decoded = message.asDict() | {topic.time_field: message.time_text}
            non_null_fields = {
                name: decoded[name]
                for name in topic.fields
                if decoded[name] is not None
            }
            assert json.loads(message.payload) == non_null_fields


def test_replayed_events_are_ingested_unchanged(spark, odd_dir, tmp_path):
    tables = {topic: DataFolder(spark, odd_dir).raw(topic) for topic in TOPICS}
    broker = MessageFolder(str(tmp_path / "messages"))
    output = create_stream_output(spark)
    for _ in range(2):
        maintenance.replay_events(tables, broker)
    offsets = broker.read(spark).select("topic", "partition_no", "offset_no")
    assert offsets.distinct().count() == offsets.count()
    supervise_queries(ingest.start(spark, broker, output))
    for topic, events in tables.items():
        columns = ["user_id", "movie_id", *topic.extra_fields, "event_time"]
        ingested = output.read(spark, topic.table, topic.table_schema)
        assert collect_sorted_rows(ingested.select(columns)) == collect_sorted_rows(
            events.union(events).select(columns)
        )


def test_archiving_partial_day_loses_no_rows(spark, odd_dir, tmp_path):
    messages = DataFolder(spark, odd_dir).messages()
    full_archive = maintenance.archive_by_day(messages, str(tmp_path / "at once"))
    for batch in (messages.filter("offset_no % 2 = 0"), messages):
        incremental_archive = maintenance.archive_by_day(
            batch, str(tmp_path / "in parts")
        )
    assert incremental_archive.read().count() == full_archive.read().count()
    assert full_archive.read().exceptAll(incremental_archive.read()).isEmpty()
    versions = incremental_archive.versions()
    assert (
        maintenance.archive_by_day(messages, str(tmp_path / "in parts")).versions()
        == versions
    )
