"""Event message sources and sinks: a Kafka cluster, or a directory that emulates one.

Both provide ``topic, partition_no, offset_no, payload, kafka_timestamp``, so every streaming job
runs unchanged on live traffic and on a backlog dump.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmill.common import files
from reelmill.common.scratch import checkpoint
from reelmill.common.skew import broadcast_if_small
from reelmill.schemas import MESSAGE_SCHEMA, Topic
from reelmill.sources.versioned import TableSpec

_TOPIC_PARTITION_KEYS = ["topic", "partition_no"]
_START_OFFSETS = TableSpec(
    "start_offsets", "topic string, partition_no int, next_offset bigint"
)
_ROW_INDEX_MASK = 2**33 - 1


@dataclass(frozen=True)
class KafkaBroker:
    """A Kafka source and sink. Requires Spark's Kafka connector on the classpath.

    A job without a checkpoint starts at ``starting_offsets``. Messages that expire before they are
    read are skipped instead of failing the job. ``options`` are passed through to the connector.
    """

    servers: str
    starting_offsets: str = "latest"
    options: Mapping[str, str] = field(default_factory=dict)

    def reader_options(self, topics: Sequence[Topic]) -> dict[str, str]:
        """Return the connector options for subscribing to exactly these topics."""
        return {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": ",".join(topic.name for topic in topics),
            "startingOffsets": self.starting_offsets,
            "failOnDataLoss": "false",
            **self.options,
        }

    def stream(self, spark: SparkSession, topics: Sequence[Topic]) -> DataFrame:
        """Read messages from the given topics as a streaming DataFrame."""
        return from_kafka(
            spark.readStream.load(format="kafka", **self.reader_options(topics))
        )

    def publish(self, messages: DataFrame) -> None:
        """Send each row's ``payload`` to its ``topic`` as UTF-8."""
        records = messages.select(
            "topic", F.col("payload").cast("binary").alias("value")
        )
        options = {"kafka.bootstrap.servers": self.servers, **self.options}
        records.write.save(format="kafka", **options)


@dataclass(frozen=True)
class MessageFolder:
    """A directory of Parquet message files, to which new files may be added at any time.

    ``max_batch_bytes`` limits the micro-batch size; with ``None``, a batch reads all available files.
    If ``start_marks`` is set to a dedicated directory, the first stream records each partition's
    end offset there, and that stream and all later ones return only newer messages. Files that
    expire before they are read are skipped.
    """

    path: str
    max_batch_bytes: int | None = 64 * 2**30
    start_marks: str | None = None

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all messages currently in the directory."""
        files.require_exists(spark, self.path, "messages")
        return spark.read.schema(MESSAGE_SCHEMA).parquet(self.path)

    def stream(self, spark: SparkSession, topics: Sequence[Topic]) -> DataFrame:
        """Read messages from the given topics as a streaming DataFrame."""
        max_bytes = self.max_batch_bytes
        messages = stream_table(
            spark, self.path, MESSAGE_SCHEMA, max_bytes, files_expire=True
        )
        messages = messages.filter(
            F.col("topic").isin([topic.name for topic in topics])
        )
        if self.start_marks is None:
            return messages
        return (
            messages.join(
                broadcast_if_small(self.subscribe(spark)), _TOPIC_PARTITION_KEYS, "left"
            )
            .filter(
                F.col("next_offset").isNull()
                | (F.col("offset_no") >= F.col("next_offset"))
            )
            .drop("next_offset")
        )

    def subscribe(self, spark: SparkSession) -> DataFrame:
        """Return each partition's start offset, pinned to its log end offset on the first call."""
        offsets_table = _START_OFFSETS.open(spark, self.start_marks)
        offsets_table.commit(self._log_ends(spark), version=0)
        return offsets_table.read()

    def publish(self, messages: DataFrame) -> None:
        """Append rows of ``topic`` and ``payload``. Each task writes to its own topic partition."""
        spark = messages.sparkSession
        records = messages.select(
            "topic",
            F.spark_partition_id().alias("partition_no"),
            F.monotonically_increasing_id()
            .bitwiseAND(_ROW_INDEX_MASK)
            .alias("offset_no"),
            "payload",
            F.current_timestamp().alias("kafka_timestamp"),
        )
        if files.exists(spark, self.path):
            records = (
                records.join(
                    broadcast_if_small(checkpoint(self._log_ends(spark))),
                    _TOPIC_PARTITION_KEYS,
                    "left",
                )
                .withColumn(
                    "offset_no",
                    F.col("offset_no") + F.coalesce("next_offset", F.lit(0)),
                )
                .drop("next_offset")
            )
        records.write.mode("append").parquet(self.path)

    def _log_ends(self, spark: SparkSession) -> DataFrame:
        partitions = self.read(spark).groupBy(*_TOPIC_PARTITION_KEYS)
        return partitions.agg((F.max("offset_no") + 1).alias("next_offset"))


MessageSource = KafkaBroker | MessageFolder


def from_kafka(records: DataFrame) -> DataFrame:
    """Convert Kafka connector records to messages with UTF-8 string payloads."""
    return records.select(
        "topic",
        F.col("partition").alias("partition_no"),
        F.col("offset").alias("offset_no"),
        F.make_valid_utf8(F.col("value").cast("string")).alias("payload"),
        F.col("timestamp").alias("kafka_timestamp"),
    )


def stream_table(
    spark: SparkSession,
    path: str,
    schema: str,
    max_batch_bytes: int | None = None,
    files_expire: bool = False,
) -> DataFrame:
    """Read a Parquet table as a stream: existing rows first, then rows from new files.

    A file deleted between listing and reading causes an error unless ``files_expire`` is set.
    """
    files.require_exists(spark, path, "table")
    if files.is_file(spark, path):
        # The file source requires a directory or a glob, so express a single file as a glob.
        path = f"{path[:-1]}[{path[-1]}]"
    reader = spark.readStream.schema(schema).option("ignoreMissingFiles", files_expire)
    if max_batch_bytes is not None:
        reader = reader.option("maxBytesPerTrigger", max_batch_bytes)
    return reader.parquet(path)
