"""Test streaming jobs across micro-batches, restarts and crashes, using synthetic messages."""

import json
import signal
from dataclasses import replace
from datetime import UTC, datetime, timedelta
from pathlib import Path
from random import Random
from threading import Timer

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from reelmill.errors import InvalidInputError, MissingInputError, StreamFailedError
from reelmill.plans.inputs import DataFolder
from reelmill.plans.sql import build_statement
from reelmill.schemas import LIKES, MESSAGE_SCHEMA, TOPICS, WATCHES
from reelmill.sources.messages import (
    KafkaBroker,
    MessageFolder,
    from_kafka,
    stream_table,
)
from reelmill.sources.tables import create_literal_df
from reelmill.streaming import (
    attribution,
    dedup,
    hourly_counts,
    ingest,
    interactions,
    quarantine,
    recent,
    refresh,
    scoring,
    sessions,
    trending,
)
from reelmill.streaming.runner import (
    StreamOutput,
    run_until_shutdown,
    supervise_queries,
)
from tests import made_up
from tests.comparison import assert_matches_sql, connect, collect_sorted_rows

NOON = datetime(2024, 5, 1, 12, tzinfo=UTC)

JOBS = {
    "stream_ingest": ingest,
    "stream_quarantine": quarantine,
    "stream_dedup": dedup,
    "stream_interactions_upsert": interactions,
    "stream_trending_sliding": trending,
    "stream_watch_sessions": sessions,
    "stream_like_attribution": attribution,
    "stream_score_watches": scoring,
    "stream_recent_history": recent,
    "stream_recs_refresh": refresh,
}


class FakeBroker:
    """File-based message source that writes one Parquet file per delivery."""

    def __init__(self, folder: Path) -> None:
        folder.mkdir()
        self.folder = folder
        self.source = MessageFolder(str(folder))
        self.n_sent = 0

    def deliver(self, messages: list[tuple]) -> None:
        table = made_up.to_arrow_table("topic_messages", messages)
        pq.write_table(table, self.folder / ".arriving")
        (self.folder / ".arriving").rename(self.folder / f"{self.n_sent}.parquet")
        self.n_sent += len(messages)

    def send(self, *minutes: float, topic=WATCHES, clock_ahead=timedelta(0)) -> None:
        """Send events for a single user and movie at the given minute offsets from ``NOON``."""
        messages = []
        for offset, minute in enumerate(minutes, start=self.n_sent):
            event_time = NOON + timedelta(minutes=minute)
            payload = {
                "user_id": "1",
                "movie_id": "5",
                topic.time_field: f"{event_time:%Y-%m-%d %H:%M:%S}",
            }
            messages.append(
                (topic.name, 0, offset, json.dumps(payload), event_time - clock_ahead)
            )
        self.deliver(messages)


@pytest.fixture
def broker(tmp_path):
    return FakeBroker(tmp_path / "messages")


@pytest.fixture
def output(tmp_path):
    return StreamOutput(
        str(tmp_path / "tables"), str(tmp_path / "progress"), None, compact_every=1
    )


def delete_last_commit(output):
    """Simulate a crash between writing the last batch and committing it to the checkpoint."""
    for commits_dir in Path(output.progress).glob("*/commits"):
        last_batch_id = max(
            int(commit_file.name) for commit_file in commits_dir.glob("[0-9]*")
        )
        for commit_file in (
            commits_dir / str(last_batch_id),
            commits_dir / f".{last_batch_id}.crc",
        ):
            commit_file.unlink(missing_ok=True)


def count_state_rows(spark, output, table):
    return spark.read.load(f"{output.progress}/{table}", "statestore").count()


def minutes_since_noon(column):
    return (F.unix_seconds(column) - NOON.timestamp()) / 60


@pytest.mark.parametrize("name", JOBS)
def test_output_is_independent_of_order_batching_restarts_and_replays(
    spark, odd_dir, broker, output, name
):
    job, data = JOBS[name], DataFolder(spark, odd_dir)
    extra_args = {
        interactions: [data.path(WATCHES.table)],
        scoring: [data.model(), data.catalog()],
        refresh: [data.model(), data.path(WATCHES.table)],
    }

    def run_job():
        supervise_queries(
            job.start(spark, broker.source, output, *extra_args.get(job, []))
        )

    messages = made_up.make_edge_case_tables()["topic_messages"]
    Random(1).shuffle(messages)
    for batch in (messages[:300], messages[300:600]):
        broker.deliver(batch)
        run_job()
    delete_last_commit(output)
    broker.deliver(messages[600:])
    run_job()

    # Arrival order determines which duplicate is kept, and therefore its Kafka timestamp.
    columns = "* EXCLUDE kafka_timestamp" if job is dedup else "*"
    expected_sql = f"SELECT {columns} FROM ({build_statement(name)})"
    result_df = job.read(spark, output).select(
        connect(odd_dir).sql(expected_sql).columns
    )
    assert_matches_sql(result_df, expected_sql, odd_dir)


def test_ingest_writes_each_topic_with_its_own_schema(spark, odd_dir, output):
    supervise_queries(ingest.start(spark, DataFolder(spark, odd_dir).backlog(), output))
    for topic in TOPICS:
        written_df = spark.read.parquet(f"{output.tables}/{topic.table}.parquet")
        assert written_df.schema == DataFolder(spark, odd_dir).raw(topic).schema


def test_rerun_without_new_messages_appends_no_rows(spark, broker, output):
    broker.send(0, 0)
    for run_no in (1, 2):
        supervise_queries(ingest.start(spark, broker.source, output, run_no))
    assert collect_sorted_rows(
        ingest.read(spark, output).select("offset_no", "run_no")
    ) == [(0, 1), (1, 1)]


def test_long_running_service_starts_from_latest_offsets(spark, broker, output):
    broker.send(0, 1)
    source = replace(broker.source, start_marks=output.progress)
    queries = ingest.start(spark, source, replace(output, interval="100 milliseconds"))
    broker.send(2)
    supervise_queries(queries, until=lambda: ingest.read(spark, output).count() > 0)
    assert collect_sorted_rows(
        ingest.read(spark, output).select(minutes_since_noon("event_time"))
    ) == [(2,)]
    assert not spark.streams.active


@pytest.mark.parametrize("kind", [signal.SIGINT, signal.SIGTERM])
def test_signal_triggers_graceful_shutdown(spark, broker, output, kind):
    original_handler = signal.getsignal(kind)
    queries = ingest.start(spark, broker.source, replace(output, interval="1 hour"))
    Timer(1, signal.raise_signal, [kind]).start()
    run_until_shutdown(queries)
    assert not spark.streams.active
    assert signal.getsignal(kind) == original_handler


def test_query_failure_stops_all_queries_and_raises(spark, broker, output):
    broker.send(0)
    hourly_output = replace(output, interval="1 hour")
    failing_df = broker.source.stream(spark, TOPICS).filter(
        F.raise_error("payload").isNull()
    )
    queries = [
        *ingest.start(spark, broker.source, hourly_output),
        hourly_output.append(failing_df, "doomed"),
    ]
    with pytest.raises(StreamFailedError, match="doomed"):
        supervise_queries(queries)
    assert not spark.streams.active


def test_existing_table_without_checkpoint_is_rejected(spark, broker, output):
    broker.send(0)
    supervise_queries(ingest.start(spark, broker.source, output))
    Path(output.progress, LIKES.table).rename(Path(output.progress, "mislaid"))
    with pytest.raises(InvalidInputError, match="no saved progress"):
        ingest.start(spark, broker.source, replace(output, interval="1 hour"))
    assert not spark.streams.active


def test_state_store_config_applies_to_query_without_changing_session(
    spark, broker, output
):
    broker.send(0)
    original_conf = spark.conf.getAll
    (query,) = trending.start(spark, broker.source, replace(output, partitions=2))
    supervise_queries([query])
    (state_operator,) = query.lastProgress.stateOperators
    assert state_operator.numShufflePartitions == 2
    assert "rocksdbPutCount" in state_operator.customMetrics
    assert spark.conf.getAll == original_conf


def test_missing_source_raises_error_with_path(spark, output, tmp_path):
    with pytest.raises(MissingInputError, match="nowhere"):
        ingest.start(spark, MessageFolder(str(tmp_path / "nowhere")), output)


def test_hourly_windows_are_emitted_once_and_evicted_from_state(spark, broker, output):
    def run_job():
        (query,) = hourly_counts.start(spark, broker.source, output)
        supervise_queries([query])
        finalized_df = hourly_counts.read(spark, output).select(
            minutes_since_noon("hour_start"), "watches"
        )
        return collect_sorted_rows(finalized_df), count_state_rows(
            spark, output, hourly_counts.TABLE
        )

    day_minutes = 24 * 60
    broker.send(0, 60, day_minutes + 59)
    broker.send(400 * day_minutes, clock_ahead=timedelta(days=400))
    assert run_job() == ([], 3)
    broker.send(59, day_minutes + 60)
    assert run_job() == ([(0, 2)], 3)
    delete_last_commit(output)
    broker.send(30, 90, day_minutes + 120)
    assert run_job() == ([(0, 2), (60, 2)], 3)


@pytest.mark.parametrize("max_batch_bytes", [1, None])
def test_out_of_order_files_do_not_drop_on_time_watches(
    spark, broker, output, max_batch_bytes
):
    minutes = list(range(0, 3 * 24 * 60, 30))
    Random(1).shuffle(minutes)
    for file_index in range(4):
        broker.send(*minutes[file_index::4])
    broker.send(0, clock_ahead=-timedelta(days=3))
    source = replace(broker.source, max_batch_bytes=max_batch_bytes)
    supervise_queries(hourly_counts.start(spark, source, output))
    finalized_df = hourly_counts.read(spark, output).select(
        minutes_since_noon("hour_start"), "watches"
    )
    assert collect_sorted_rows(finalized_df) == [(60 * hour, 2) for hour in range(47)]
    assert count_state_rows(spark, output, hourly_counts.TABLE) == 25
    assert (
        len(list(Path(output.progress, hourly_counts.TABLE, "commits").glob("[0-9]*")))
        >= 4
    )


@pytest.mark.parametrize("files_expire", [True, False])
def test_only_message_source_ignores_missing_files(spark, broker, output, files_expire):
    broker.send(0)
    broker.send(1)
    offsets_read = []

    def delete_file_then_read(batch_df, batch_id):
        (broker.folder / "0.parquet").unlink()
        offsets_read.extend(collect_sorted_rows(batch_df.select("offset_no")))

    if files_expire:
        messages_df = broker.source.stream(spark, TOPICS)
        supervise_queries(
            [output.for_each_batch(messages_df, "offsets", delete_file_then_read)]
        )
        assert offsets_read == [(1,)]
    else:
        table_df = stream_table(spark, broker.source.path, MESSAGE_SCHEMA)
        with pytest.raises(StreamFailedError, match="FILE_NOT_EXIST"):
            supervise_queries(
                [output.for_each_batch(table_df, "offsets", delete_file_then_read)]
            )


def test_pre_epoch_watch_in_first_batch_is_not_dropped_as_late(spark, broker, output):
    last_hour_of_1969 = -NOON.timestamp() / 60 - 60
    broker.send(last_hour_of_1969, 0)
    supervise_queries(hourly_counts.start(spark, broker.source, output))
    finalized_df = hourly_counts.read(spark, output).select(
        minutes_since_noon("hour_start")
    )
    assert collect_sorted_rows(finalized_df) == [(last_hour_of_1969,)]


def test_deduplicates_only_within_horizon(spark, broker, output):
    def run_job():
        supervise_queries(dedup.start(spark, broker.source, output, horizon="1 day"))
        return collect_sorted_rows(
            dedup.read(spark, output).select(minutes_since_noon("event_time"))
        )

    broker.send(0, 0)
    assert run_job() == [(0,)]
    broker.send(0, clock_ahead=timedelta(hours=-23))
    broker.send(1, clock_ahead=timedelta(days=-5))
    assert run_job() == [(0,), (1,)]
    broker.send(0, 1, clock_ahead=timedelta(days=-5))
    assert run_job() == [(0,), (0,), (1,)]


def test_late_watch_merges_two_sessions(spark, broker, output):
    def run_job():
        supervise_queries(sessions.start(spark, broker.source, output))
        bounds = minutes_since_noon("session_start"), minutes_since_noon("session_end")
        return collect_sorted_rows(
            sessions.read(spark, output).select(*bounds, "watches", "movies")
        )

    broker.send(0, 60, 90.5)
    assert run_job() == [(0, 0, 1, 1), (60, 60, 1, 1), (90.5, 90.5, 1, 1)]
    broker.send(30)
    assert run_job() == [(0, 60, 3, 1), (90.5, 90.5, 1, 1)]


def test_like_is_attributed_to_late_arriving_watch(spark, broker, output):
    def run_job():
        supervise_queries(attribution.start(spark, broker.source, output))
        attribution_df = attribution.read(spark, output)
        return collect_sorted_rows(
            attribution_df.select(minutes_since_noon("liked_at"), "delay_seconds")
        )

    broker.send(10, 10.5, topic=LIKES)
    broker.send(-50, 11)
    assert run_job() == [(10, 3_600), (10.5, None)]
    broker.send(10)
    assert run_job() == [(10, 0), (10.5, 30)]


def test_attribution_horizon_evicts_old_state_but_keeps_likes(spark, broker, output):
    def run_job():
        supervise_queries(
            attribution.start(spark, broker.source, output, horizon="1 day")
        )
        attribution_df = attribution.read(spark, output).select(
            minutes_since_noon("liked_at"), "delay_seconds"
        )
        return collect_sorted_rows(attribution_df), count_state_rows(
            spark, output, attribution.MATCHES.name
        )

    week_minutes = 7 * 24 * 60
    broker.send(0, week_minutes)
    broker.send(1, topic=LIKES)
    broker.send(99 * week_minutes, clock_ahead=timedelta(weeks=99))
    assert run_job() == ([(1, 60)], 1)
    broker.send(2, week_minutes + 2, topic=LIKES)
    assert run_job() == ([(1, 60), (2, None), (week_minutes + 2, 120)], 1)


def test_kafka_options_use_latest_offsets_and_tolerate_data_loss():
    assert KafkaBroker("broker.invalid:9092").reader_options([WATCHES, LIKES]) == {
        "kafka.bootstrap.servers": "broker.invalid:9092",
        "subscribe": "movie-stream,movie-likes",
        "startingOffsets": "latest",
        "failOnDataLoss": "false",
    }


def test_kafka_payloads_are_decoded_as_utf8(spark):
    raw_payloads = ["é".encode(), b"a\xff", None]
    records_df = create_literal_df(
        spark,
        "topic string, partition int, offset bigint, value binary, timestamp timestamp",
        [
            (WATCHES.name, 0, offset, payload, NOON)
            for offset, payload in enumerate(raw_payloads)
        ],
    )
    payloads_df = from_kafka(records_df).select("offset_no", "payload")
    assert collect_sorted_rows(payloads_df) == [
        (0, "é"),
        (1, "a\N{REPLACEMENT CHARACTER}"),
        (2, None),
    ]
