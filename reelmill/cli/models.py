"""Commands for training and querying models."""

from argparse import ArgumentParser, Namespace

from pyspark.sql import DataFrame, SparkSession

from reelmill.cli.options import (
    BACKLOG,
    CATALOG,
    EVENT_TABLES,
    FORMAT,
    MODEL,
    OUTPUT,
    REGISTRY,
    TOP_N,
    WATCH_TABLE,
    build_message_source,
    broker_options,
    fit_options,
    fit_settings,
    location,
    option,
    positive,
)
from reelmill.jobs import training
from reelmill.jobs.chain import run_recommendation_pipeline
from reelmill.jobs.release import release_if_better
from reelmill.jobs.serving import Recommender, build_requests
from reelmill.operators.events import decode_messages
from reelmill.operators.requests import MOVIES_FOR_USER, SIMILAR_USERS, USERS_FOR_MOVIE
from reelmill.schemas import REQUEST_SCHEMA, WATCHES
from reelmill.sources.messages import MessageFolder
from reelmill.sources.models import ModelRegistry, export_for_mllib, load_model
from reelmill.sources.tables import read_table

_RESULT_SORT_COLUMNS = ("request_id", "rank")


def train(spark: SparkSession, options: Namespace) -> None:
    """Fit a model on the stored watches, evaluate it and save it."""
    training.train_recommender(
        spark,
        options.tables,
        options.model,
        fit_settings(options),
        table_format=options.format,
        sample_watches=read_table(spark, options.sample) if options.sample else None,
    )


def release(spark: SparkSession, options: Namespace) -> None:
    """Publish a saved model as the registry's current version."""
    version = ModelRegistry(spark, options.registry).publish(
        load_model(spark, options.model)
    )
    print(f"Published version {version}")


def challenge(spark: SparkSession, options: Namespace) -> None:
    """Train a candidate and promote it if it gets more hits than the served model on newer watches."""
    history_df = read_table(spark, options.watches, table_format=options.format)
    holdout_df = decode_messages(MessageFolder(options.messages).read(spark), [WATCHES])
    settings = fit_settings(options)
    release_if_better(
        history_df,
        holdout_df,
        options.model,
        options.decisions,
        settings,
        options.top_n,
    )


def retrain(spark: SparkSession, options: Namespace) -> None:
    """Retrain the registry's current model, warm-starting from its movie factors, and publish it."""
    registry = ModelRegistry(spark, options.registry)
    training.retrain_and_publish(registry, [options.watches], options.format)


def run_all(spark: SparkSession, options: Namespace) -> DataFrame:
    """Load the catalog, ingest available messages, train, and recommend movies to every viewer."""
    settings = fit_settings(options)
    return run_recommendation_pipeline(
        spark,
        options.movies,
        build_message_source(options),
        options.workspace,
        settings,
        options.top_n,
    )


def recommend(spark: SparkSession, options: Namespace) -> DataFrame:
    """List the top movie recommendations for the given users."""
    requests_df = _build_requests(spark, options, MOVIES_FOR_USER)
    return (
        _load_recommender(spark, options)
        .movies_for_users(requests_df)
        .orderBy(*_RESULT_SORT_COLUMNS)
    )


def audience(spark: SparkSession, options: Namespace) -> DataFrame:
    """List the users most likely to be interested in the given movies."""
    requests_df = _build_requests(spark, options, USERS_FOR_MOVIE)
    return (
        _load_recommender(spark, options)
        .users_for_movies(requests_df)
        .orderBy(*_RESULT_SORT_COLUMNS)
    )


def similar(spark: SparkSession, options: Namespace) -> DataFrame:
    """List the users most similar to the given users."""
    requests_df = _build_requests(spark, options, SIMILAR_USERS)
    return (
        Recommender(spark, options.model)
        .similar_users(requests_df)
        .orderBy(*_RESULT_SORT_COLUMNS)
    )


def popular(spark: SparkSession, options: Namespace) -> DataFrame:
    """List the top movies by maximum predicted rating, or by the mean over their top users."""
    recommender = _load_recommender(spark, options)
    if options.mean_of:
        return recommender.popular_movies_by_mean(
            options.top_n, options.mean_of
        ).orderBy("rank")
    return recommender.popular_movies(options.top_n).orderBy("rank")


def export_mllib(spark: SparkSession, options: Namespace) -> DataFrame:
    """Export a model for MLlib's ALSModel.load, and list the factors with unsupported ids."""
    return export_for_mllib(load_model(spark, options.model), options.output)


def precompute(spark: SparkSession, options: Namespace) -> None:
    """Write a table of recommendations for every user in the model."""
    Recommender(spark, options.model).precompute(options.output, options.top_n)


def check_model(spark: SparkSession, options: Namespace) -> DataFrame:
    """Show recommendations for the most active users, and the size of the watch data."""
    report = Recommender(spark, options.model).check(
        options.watches, table_format=options.format
    )
    return report.orderBy("activity_rank")


def check_user(spark: SparkSession, options: Namespace) -> DataFrame:
    """Show the watch history, most watched movies and recommendations for the given users."""
    recommender = _load_recommender(spark, options)
    report = recommender.user_report(
        options.watches, options.ids, options.top_n, options.format
    )
    report.history.orderBy("user_id", "position").show(options.rows, truncate=False)
    report.preferences.orderBy("user_id", "rank").show(options.rows)
    return report.recommendations.orderBy(*_RESULT_SORT_COLUMNS)


def _add_request_options(parser: ArgumentParser) -> None:
    group = parser.add_mutually_exclusive_group(required=True)
    group.add_argument("--ids", type=int, nargs="+", help="the ids to ask about")
    group.add_argument("--requests", metavar="PATH", help="a table of requests")
    parser.add_argument(
        "-n", "--top-n", type=positive, help="length of each list for --ids"
    )


def _build_requests(
    spark: SparkSession, options: Namespace, request_type: str
) -> DataFrame:
    if options.requests:
        return read_table(spark, options.requests, REQUEST_SCHEMA)
    return build_requests(spark, request_type, options.ids, options.top_n)


def _load_recommender(spark: SparkSession, options: Namespace) -> Recommender:
    return Recommender(spark, options.model, options.catalog)


COMMANDS = {
    train: [
        EVENT_TABLES,
        FORMAT,
        MODEL,
        fit_options,
        location(
            "--sample",
            "watches to train on if the watch table is absent",
            required=False,
        ),
    ],
    release: [MODEL, REGISTRY],
    challenge: [
        WATCH_TABLE,
        FORMAT,
        BACKLOG,
        MODEL,
        location("--decisions", "table to append the hits and the decision to"),
        fit_options,
        TOP_N,
    ],
    retrain: [REGISTRY, WATCH_TABLE, FORMAT],
    run_all: [
        location("--movies", "the movie export"),
        broker_options,
        location("--workspace", "folder for the tables, the progress and the model"),
        fit_options,
        TOP_N,
    ],
    recommend: [MODEL, CATALOG, _add_request_options],
    audience: [MODEL, CATALOG, _add_request_options],
    similar: [MODEL, _add_request_options],
    popular: [
        MODEL,
        CATALOG,
        TOP_N,
        option(
            "--mean-of",
            type=positive,
            help="rank by the mean over this many best users",
        ),
    ],
    export_mllib: [MODEL, OUTPUT],
    precompute: [MODEL, OUTPUT, TOP_N],
    check_model: [MODEL, WATCH_TABLE, FORMAT],
    check_user: [
        option("ids", type=int, nargs="+"),
        MODEL,
        CATALOG,
        WATCH_TABLE,
        FORMAT,
        TOP_N,
    ],
}
