"""Commands that run a streaming job until it fails, is interrupted or, with --once, completes."""

from argparse import Namespace
from functools import partial

from pyspark.sql import SparkSession

from reelmill.cli.options import (
    CATALOG,
    MODEL,
    REGISTRY,
    TOP_N,
    WATCH_TABLE,
    build_message_source,
    broker_options,
    location,
    option,
    stream_options,
    build_stream_output,
)
from reelmill.errors import JobError
from reelmill.jobs.loading import read_catalog
from reelmill.sources.models import ModelRegistry, load_model
from reelmill.streaming import (
    answers,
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
from reelmill.streaming.runner import run_until_shutdown
from reelmill.streaming.service import RecommendationService

_MESSAGE_ONLY_JOBS = {
    "ingest": ingest.start,
    "quarantine": quarantine.start,
    "dedup": dedup.start,
    "trending": trending.start,
    "hourly-counts": hourly_counts.start,
    "sessions": sessions.start,
    "attribution": attribution.start,
    "recent": recent.start,
}
_JOBS_WITH_HORIZON = ("dedup", "attribution")
_REQUESTS_FOLDER = location("--requests", "folder that request files are added to")


def stream(spark: SparkSession, options: Namespace) -> None:
    """Run a streaming job whose only input is the message source."""
    start_job = _MESSAGE_ONLY_JOBS[options.job]
    if options.job in _JOBS_WITH_HORIZON:
        start_job = partial(start_job, horizon=options.horizon)
    elif options.horizon:
        raise JobError(f"Only {' and '.join(_JOBS_WITH_HORIZON)} take a horizon")
    run_until_shutdown(
        start_job(spark, build_message_source(options), build_stream_output(options))
    )


def stream_counts(spark: SparkSession, options: Namespace) -> None:
    """Merge streamed watches into the stored counts per user and movie."""
    run_until_shutdown(
        interactions.start(
            spark,
            build_message_source(options),
            build_stream_output(options),
            options.watches,
        )
    )


def stream_scores(spark: SparkSession, options: Namespace) -> None:
    """Enrich each streamed watch with the movie title and the model's prediction."""
    model = load_model(spark, options.model)
    catalog = read_catalog(spark, options.catalog)
    run_until_shutdown(
        scoring.start(
            spark,
            build_message_source(options),
            build_stream_output(options),
            model,
            catalog,
        )
    )


def stream_refresh(spark: SparkSession, options: Namespace) -> None:
    """Refresh a user's recommendations of unseen movies on each new watch."""
    model = load_model(spark, options.model)
    output = build_stream_output(options)
    run_until_shutdown(
        refresh.start(
            spark,
            build_message_source(options),
            output,
            model,
            options.watches,
            options.top_n,
        )
    )


def stream_answers(spark: SparkSession, options: Namespace) -> None:
    """Serve requests from incoming files using the registry's current model."""
    registry = ModelRegistry(spark, options.registry)
    catalog = read_catalog(spark, options.catalog)
    run_until_shutdown(
        answers.start(
            spark, options.requests, build_stream_output(options), registry, catalog
        )
    )


def stream_replies(spark: SparkSession, options: Namespace) -> None:
    """Respond to every incoming request using one saved model, even if the result is empty."""
    service = RecommendationService(spark, options.model)
    run_until_shutdown(service.start(options.requests, build_stream_output(options)))


COMMANDS = {
    stream: [
        option("job", choices=_MESSAGE_ONLY_JOBS),
        broker_options,
        stream_options,
        option(
            "--horizon",
            help="how long dedup or attribution keep state, such as '14 days'",
        ),
    ],
    stream_counts: [broker_options, stream_options, WATCH_TABLE],
    stream_scores: [broker_options, stream_options, MODEL, CATALOG],
    stream_refresh: [broker_options, stream_options, MODEL, WATCH_TABLE, TOP_N],
    stream_answers: [_REQUESTS_FOLDER, stream_options, REGISTRY, CATALOG],
    stream_replies: [_REQUESTS_FOLDER, stream_options, MODEL],
}
