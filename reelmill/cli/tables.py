"""Commands that load, check, query and maintain tables."""

from argparse import Namespace

from pyspark.sql import DataFrame, SparkSession

from reelmill.cli.options import (
    BACKLOG,
    EVENT_TABLES,
    FORMAT,
    MODEL,
    OUTPUT,
    WATCH_TABLE,
    build_message_source,
    broker_options,
    location,
    option,
)
from reelmill.jobs import erasure, loading, maintenance
from reelmill.plans import get_named_queries
from reelmill.schemas import TOPICS
from reelmill.sources import tables
from reelmill.sources.messages import MessageFolder


def load(spark: SparkSession, options: Namespace) -> DataFrame:
    """Load the four text exports into the ratings, movies, catalog and titles tables."""
    return loading.load_all(spark, options.input, options.output)


def load_catalog(spark: SparkSession, options: Namespace) -> DataFrame:
    """Load the movie export into the title lookup table."""
    return loading.load_catalog(spark, options.movies, options.output)


def check_catalog(spark: SparkSession, options: Namespace) -> DataFrame:
    """Show the movie table's columns, first rows, missing titles and duplicate ids."""
    report = loading.check_movies(spark, options.movies)
    print("Columns:", ", ".join(report.columns))
    report.preview.show(truncate=False)
    return report.figures


def validate_ratings(spark: SparkSession, options: Namespace) -> DataFrame:
    """Write the current star ratings and the rejected lines, and count the lines by status."""
    statuses_df = loading.validate_ratings(spark, options.ratings, options.output)
    return statuses_df.groupBy("status").count().orderBy("status")


def inventory(spark: SparkSession, options: Namespace) -> DataFrame:
    """Report which event tables are readable, with their row counts."""
    paths = tables.event_table_paths(options.tables, options.format)
    return tables.inventory_tables(spark, paths, options.format)


def publish(spark: SparkSession, options: Namespace) -> None:
    """Replay all stored events to their topics."""
    paths = tables.event_table_paths(options.tables, options.format)
    events_by_topic = {
        t: tables.read_table(spark, paths[t.table], None, options.format)
        for t in TOPICS
    }
    maintenance.replay_events(events_by_topic, build_message_source(options))


def compact(spark: SparkSession, options: Namespace) -> None:
    """Deduplicate the watch table and rewrite it partitioned by day."""
    maintenance.compact_watches(_read_watches(spark, options), options.output)


def backfill(spark: SparkSession, options: Namespace) -> None:
    """Backfill the cleaned watch table with missing watches from a replayed backlog."""
    table = maintenance.init_clean_watches(
        _read_watches(spark, options), options.output
    )
    version = maintenance.backfill(table, MessageFolder(options.messages).read(spark))
    print("Nothing was missing" if version is None else f"Committed version {version}")


def archive(spark: SparkSession, options: Namespace) -> None:
    """Add missing watch messages to the versioned archive, one version per day."""
    table = maintenance.archive_by_day(
        MessageFolder(options.messages).read(spark), options.output
    )
    print(f"The archive has {len(table.versions())} versions")


def erase(spark: SparkSession, options: Namespace) -> DataFrame:
    """Copy the tables to a new folder without the given users. Delete the originals separately."""
    paths = tables.event_table_paths(options.tables) | {
        "topic_messages": options.messages,
        "rating_lines": options.ratings,
        "user_factors": tables.table_path(options.model, "user_factors"),
    }
    audit_df = erasure.erase_users(
        tables.read_table(spark, options.users), paths, options.output
    )
    totals_df = audit_df.groupBy("table_name").sum("rows_before", "rows_after")
    return totals_df.toDF("table_name", "rows_before", "rows_after").orderBy(
        "table_name"
    )


def query(spark: SparkSession, options: Namespace) -> DataFrame:
    """Run a named query on a data folder."""
    return get_named_queries()[options.name](spark, options.data)


def _read_watches(spark: SparkSession, options: Namespace) -> DataFrame:
    return tables.read_table(spark, options.watches, table_format=options.format)


COMMANDS = {
    load: [location("--input", "folder of the text exports"), OUTPUT],
    load_catalog: [location("--movies", "the movie export"), OUTPUT],
    check_catalog: [location("--movies", "the movie export or the movies table")],
    validate_ratings: [location("--ratings", "the ratings export"), OUTPUT],
    inventory: [EVENT_TABLES, FORMAT],
    publish: [EVENT_TABLES, FORMAT, broker_options],
    compact: [WATCH_TABLE, FORMAT, OUTPUT],
    backfill: [WATCH_TABLE, FORMAT, BACKLOG, OUTPUT],
    archive: [BACKLOG, OUTPUT],
    erase: [
        location("--users", "table with the integer user_id of everyone to erase"),
        EVENT_TABLES,
        BACKLOG,
        location("--ratings", "the table of archived rating lines"),
        MODEL,
        OUTPUT,
    ],
    query: [
        option(
            "name",
            choices=get_named_queries(),
            metavar="NAME",
            help="one of: %(choices)s",
        ),
        location("--data", "folder of the service's Parquet tables"),
    ],
}
