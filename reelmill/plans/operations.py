"""Monitoring and maintenance queries for the event tables."""

from pyspark.sql import DataFrame, SparkSession

from reelmill.common.scratch import new_scratch_path
from reelmill.jobs import erasure, maintenance
from reelmill.operators import monitoring
from reelmill.operators.events import decode_messages, filter_valid_events
from reelmill.operators.requests import SIMILAR_USERS
from reelmill.plans.inputs import DataFolder
from reelmill.schemas import TOPICS
from reelmill.sources.messages import MessageFolder


def ingest_health_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report volume, invalid rows, late rows and clock skew per event table and arrival date."""
    return monitoring.compute_ingest_health(DataFolder(spark, data_dir).raw_tables())


def approx_lag_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail lag from event time to arrival, per event table and day."""
    return monitoring.compute_lag_quantiles(DataFolder(spark, data_dir).raw_tables())


def offset_gap_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find offset gaps in the broker log. Ingestion silently skips these lost messages."""
    return monitoring.find_offset_gaps(DataFolder(spark, data_dir).messages())


def model_coverage_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the saved model's daily coverage of new traffic, to indicate when to retrain."""
    data = DataFolder(spark, data_dir)
    return monitoring.compute_model_coverage(
        filter_valid_events(data.backlog_watches()), data.model()
    )


def events_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish all stored events to a message folder, then read them back and decode them."""
    data = DataFolder(spark, data_dir)
    destination = MessageFolder(new_scratch_path(spark, "messages"))
    maintenance.replay_events({topic: data.raw(topic) for topic in TOPICS}, destination)
    published = decode_messages(destination.read(spark))
    return published.select(
        "topic", "payload", "user_id", "movie_id", "text", "time_text"
    )


def watches_dedup_compact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate and compact the watch table, organizing the output by day."""
    raw_watches = DataFolder(spark, data_dir).raw()
    return maintenance.compact_watches(raw_watches, new_scratch_path(spark, "compact"))


def watches_backfill_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned stored watches, backfilled with missing events from the backlog."""
    data = DataFolder(spark, data_dir)
    table = maintenance.init_clean_watches(
        data.raw(), new_scratch_path(spark, "backfill")
    )
    maintenance.backfill(table, data.messages())
    return table.read().drop("event_week")


def watches_time_travel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the backlog's watches day by day and report the archive size at each version."""
    messages = DataFolder(spark, data_dir).messages()
    archive = maintenance.archive_by_day(messages, new_scratch_path(spark, "archive"))
    return maintenance.describe_versions(archive)


def user_erasure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run erasure of the users in ``similar_users`` requests, reporting rows before and after."""
    data = DataFolder(spark, data_dir)
    requests = data.requests()
    users_to_erase = requests.filter(requests["kind"] == SIMILAR_USERS)
    locations = {name: data.path(name) for name in erasure.PERSONAL_DATA_TABLES}
    return erasure.erase_users(
        users_to_erase, locations, new_scratch_path(spark, "erasure")
    )
