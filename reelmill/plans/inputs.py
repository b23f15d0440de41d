"""Accessors for the input tables in a data directory."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from reelmill.model import FactorModel
from reelmill.operators.catalog import build_catalog
from reelmill.operators.events import (
    decode_messages,
    filter_timestamped_events,
    filter_valid_events,
)
from reelmill.operators.ratings import get_latest_ratings, parse_ratings
from reelmill.schemas import REQUEST_SCHEMA, TOPICS, WATCHES, Topic
from reelmill.sources.exports import MOVIES, RATINGS, ExportSpec, read_export
from reelmill.sources.messages import MessageFolder
from reelmill.sources.models import load_model
from reelmill.sources.tables import read_table, table_path


@dataclass(frozen=True)
class DataFolder:
    """A directory containing the service's Parquet tables.

    It holds the three event tables, the broker backlog, the archived lines of the four exports,
    the saved model's two factor tables, and the service requests.
    """

    spark: SparkSession
    root: str

    def path(self, table_name: str) -> str:
        """Return the path of the named table."""
        return table_path(self.root, table_name)

    def raw(self, topic: Topic = WATCHES) -> DataFrame:
        """Read a raw event table, with IDs as strings."""
        return read_table(self.spark, self.path(topic.table), topic.table_schema)

    def raw_tables(self) -> dict[str, DataFrame]:
        """Return all raw event tables, keyed by table name."""
        return {topic.table: self.raw(topic) for topic in TOPICS}

    def valid(self, topic: Topic = WATCHES) -> DataFrame:
        """Return stored events with valid user and movie IDs."""
        return filter_valid_events(self.raw(topic))

    def timed(self, topic: Topic = WATCHES) -> DataFrame:
        """Return stored events with valid user and movie IDs and an event time."""
        return filter_timestamped_events(self.raw(topic))

    def backlog(self) -> MessageFolder:
        """Return the source of messages that have not been ingested yet."""
        return MessageFolder(self.path("topic_messages"))

    def messages(self) -> DataFrame:
        """Read the backlog as a batch DataFrame."""
        return self.backlog().read(self.spark)

    def backlog_watches(self) -> DataFrame:
        """Decode the backlog's watch messages, keeping IDs as strings."""
        return decode_messages(self.messages(), [WATCHES])

    def export(self, spec: ExportSpec) -> DataFrame:
        """Read an export's data lines with their line numbers and parsed fields."""
        return read_export(self.spark, self.path(spec.line_table), spec)

    def catalog(self) -> DataFrame:
        """Return the movie catalog, with one row per movie ID."""
        return build_catalog(self.export(MOVIES))

    def ratings(self) -> DataFrame:
        """Return the latest star rating for each user-movie pair."""
        return get_latest_ratings(parse_ratings(self.export(RATINGS)))

    def model(self) -> FactorModel:
        """Load the saved model."""
        return load_model(self.spark, self.root)

    def requests(self) -> DataFrame:
        """Read the recommendation service requests."""
        return read_table(self.spark, self.path("service_requests"), REQUEST_SCHEMA)
