"""Queries that run a streaming job over the entire backlog and return its output table."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from reelmill.common import files
from reelmill.common.frames import union_all
from reelmill.plans.inputs import DataFolder
from reelmill.schemas import WATCHES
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
    service,
    sessions,
    trending,
)
from reelmill.streaming.runner import (
    StreamOutput,
    create_stream_output,
    supervise_queries,
)

BACKLOG_BYTES_PER_PARTITION = 2**30


def stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest watch, like and review messages into their tables, with arrival and event times."""
    data, output = _prepare_stream_run(spark, data_dir)
    supervise_queries(ingest.start(spark, data.backlog(), output))
    return ingest.read(spark, output).select(
        "topic",
        "user_id",
        "movie_id",
        "text",
        "time_text",
        "kafka_timestamp",
        "event_time",
    )


def stream_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each message with typed fields and its accepted status or quarantine reason."""
    data, output = _prepare_stream_run(spark, data_dir)
    supervise_queries(quarantine.start(spark, data.backlog(), output))
    return quarantine.read(spark, output)


def stream_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate valid events, dropping resent copies."""
    data, output = _prepare_stream_run(spark, data_dir)
    supervise_queries(dedup.start(spark, data.backlog(), output))
    return dedup.read(spark, output)


def stream_interactions_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert streamed watches into the interaction matrix built from the stored watches."""
    data, output = _prepare_stream_run(spark, data_dir)
    supervise_queries(
        interactions.start(spark, data.backlog(), output, data.path(WATCHES.table))
    )
    return interactions.read(spark, output)


def stream_trending_sliding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most watched movies per six-hour window, sliding hourly."""
    data, output = _prepare_stream_run(spark, data_dir)
    supervise_queries(trending.start(spark, data.backlog(), output))
    return trending.read(spark, output)


def stream_closed_window_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return final watch counts per movie for hours ending at least a day before the last event."""
    data, output = _prepare_stream_run(spark, data_dir)
    supervise_queries(hourly_counts.start(spark, data.backlog(), output))
    return hourly_counts.read(spark, output)


def stream_watch_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each user's watches, ending a session after a gap of more than 30 minutes."""
    data, output = _prepare_stream_run(spark, data_dir)
    supervise_queries(sessions.start(spark, data.backlog(), output))
    return sessions.read(spark, output)


def stream_like_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each like with its attributed watch from the preceding hour, if any."""
    data, output = _prepare_stream_run(spark, data_dir)
    supervise_queries(attribution.start(spark, data.backlog(), output))
    return attribution.read(spark, output)


def stream_score_watches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each valid watch with the movie title and the saved model's prediction."""
    data, output = _prepare_stream_run(spark, data_dir)
    supervise_queries(
        scoring.start(spark, data.backlog(), output, data.model(), data.catalog())
    )
    return scoring.read(spark, output)


def stream_recent_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's ten most recently watched movies."""
    data, output = _prepare_stream_run(spark, data_dir)
    supervise_queries(recent.start(spark, data.backlog(), output))
    return recent.read(spark, output)


def stream_recs_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten unseen movies per model user in the stream, refreshed on each of their watches."""
    data, output = _prepare_stream_run(spark, data_dir, WATCHES.table)
    supervise_queries(
        refresh.start(
            spark, data.backlog(), output, data.model(), data.path(WATCHES.table)
        )
    )
    return refresh.read(spark, output)


def recommendation_service(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the saved model's response to each streamed request, plus both popularity lists."""
    rec_service = service.RecommendationService(spark, data_dir)
    output = create_stream_output(spark)
    supervise_queries(
        rec_service.start(DataFolder(spark, data_dir).path("service_requests"), output)
    )
    return union_all(
        [
            service.read(spark, output),
            *map(rec_service.popular, service.POPULARITY_LISTS),
        ]
    )


def _prepare_stream_run(
    spark: SparkSession, data_dir: str, *tables: str
) -> tuple[DataFolder, StreamOutput]:
    """Return the data folder and a new output with enough partitions for the backlog and ``tables``."""
    data = DataFolder(spark, data_dir)
    input_paths = [data.backlog().path, *map(data.path, tables)]
    total_bytes = sum(files.size_in_bytes(spark, path) for path in input_paths)
    min_partitions = total_bytes // BACKLOG_BYTES_PER_PARTITION
    num_partitions = max(min_partitions, spark.sparkContext.defaultParallelism)
    return data, replace(create_stream_output(spark), partitions=num_partitions)
