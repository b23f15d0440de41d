"""Utilities for starting, monitoring and stopping a streaming job's queries."""

import signal
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from reelmill.common import files
from reelmill.common.scratch import new_scratch_path
from reelmill.errors import InvalidInputError, StreamFailedError
from reelmill.sources.tables import read_table, table_path
from reelmill.sources.versioned import TableSpec

DEFAULT_INTERVAL = "10 seconds"
SNAPSHOT_GROWTH = 0.25

_POLL_SECONDS = 0.05

# Unless overridden by the session, store state off-heap in RocksDB and use changelog checkpointing
# to upload only the changes after each batch.
_STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

BatchStep = Callable[[DataFrame, int], DataFrame]


@dataclass(frozen=True)
class StreamOutput:
    """Sink, checkpoint and trigger configuration for a streaming job.

    ``tables`` and ``progress`` are the output and checkpoint directories on shared storage. If
    ``interval`` is None, the job processes all available data and stops. ``table_format`` applies
    to append-only tables. Every ``compact_every`` commits, a versioned table is compacted if it has
    grown enough.

    ``partitions`` overrides the session's shuffle partition count. For a stateful job, the count
    is fixed on the first run, so size it for future traffic.
    """

    tables: str
    progress: str
    interval: str | None = DEFAULT_INTERVAL
    table_format: str = "parquet"
    partitions: int | None = None
    compact_every: int = 32

    def append(self, df: DataFrame, name: str) -> StreamingQuery:
        """Append a stream to an unversioned table, exactly once, using Spark's built-in sink."""
        path = table_path(self.tables, name, self.table_format)
        writer = df.writeStream.format(self.table_format).option("path", path)
        has_content = bool(files.list_names(df.sparkSession, path))
        return self._start(df.sparkSession, writer, name, has_content)

    def read(self, spark: SparkSession, name: str, schema: str) -> DataFrame:
        """Read the committed rows of a table written by ``append``."""
        path = table_path(self.tables, name, self.table_format)
        return read_table(spark, path, schema, self.table_format)

    def commit(
        self,
        df: DataFrame,
        transforms: Mapping[TableSpec, BatchStep],
        first_version: int = 0,
        has_state: bool = True,
    ) -> StreamingQuery:
        """Write each micro-batch as one commit to each versioned table.

        Each transform takes the batch and version number and returns the rows to commit. The
        version is derived from the batch ID, so replays are idempotent. For stateless streams, set
        ``has_state=False`` to avoid an extra pass over every batch.
        """
        targets = [
            (spec.open(df.sparkSession, self.tables), transform)
            for spec, transform in transforms.items()
        ]

        def process_batch(batch: DataFrame, batch_id: int) -> None:
            version = first_version + batch_id
            batch.persist()
            try:
                # Stateful operators commit their state only when every partition is consumed, so
                # materialize the batch even if all table commits already exist.
                if has_state:
                    batch.count()
                for table, transform in targets:
                    if not table.has_version(version):
                        table.commit(transform(batch, version), version)
                    if version and version % self.compact_every == 0:
                        table.compact(SNAPSHOT_GROWTH)
            finally:
                batch.unpersist()

        writer = df.writeStream.outputMode("update").foreachBatch(process_batch)
        has_content = any(table.has_version(first_version) for table, _ in targets)
        return self._start(
            df.sparkSession, writer, next(iter(transforms)).name, has_content
        )

    def for_each_batch(
        self, df: DataFrame, name: str, process_batch: Callable[[DataFrame, int], None]
    ) -> StreamingQuery:
        """Pass each micro-batch and its ID to ``process_batch``, which writes the table ``name``.

        After a crash, the last batch is replayed with the same ID.
        """
        has_content = bool(
            files.list_names(df.sparkSession, table_path(self.tables, name))
        )
        writer = df.writeStream.foreachBatch(process_batch)
        return self._start(df.sparkSession, writer, name, has_content)

    def _start(
        self,
        spark: SparkSession,
        writer: DataStreamWriter,
        name: str,
        has_content: bool,
    ) -> StreamingQuery:
        checkpoint_path = files.join_path(self.progress, name)
        if has_content and not files.exists(spark, checkpoint_path):
            raise InvalidInputError(
                f"Table {name} in {self.tables} has content but no saved progress at {checkpoint_path}; "
                "new batches would be mistaken for replays and dropped"
            )
        if self.interval is None:
            writer = writer.trigger(availableNow=True)
        else:
            writer = writer.trigger(processingTime=self.interval)
        writer = writer.queryName(files.join_path(self.tables, name))
        settings = {
            key: spark.conf.get(key, default)
            for key, default in _STATE_DEFAULTS.items()
        }
        if self.partitions is not None:
            settings["spark.sql.shuffle.partitions"] = str(self.partitions)
        with _override_conf(spark, settings):
            return writer.option("checkpointLocation", checkpoint_path).start()


def create_stream_output(
    spark: SparkSession, interval: str | None = None
) -> StreamOutput:
    """Create an output in a new shared scratch directory, using ``availableNow`` by default."""
    base_path = new_scratch_path(spark, "stream")
    return StreamOutput(
        files.join_path(base_path, "tables"),
        files.join_path(base_path, "progress"),
        interval,
    )


def unchanged(batch: DataFrame, version: int) -> DataFrame:
    """Return the batch unchanged (the identity ``BatchStep``)."""
    return batch


def start_queries(pending_queries: Iterable[StreamingQuery]) -> list[StreamingQuery]:
    """Consume a generator that starts queries. If one fails to start, stop the earlier ones."""
    queries = []
    try:
        for query in pending_queries:
            queries.append(query)
    except BaseException:
        stop_all(queries)
        raise
    return queries


def supervise_queries(
    queries: Sequence[StreamingQuery], until: Callable[[], bool] = lambda: False
) -> None:
    """Block until all queries terminate or ``until`` returns true, then stop any still running.

    The first failure stops the other queries and raises ``StreamFailedError`` naming the table.
    """
    active_queries = list(queries)
    try:
        while active_queries and not until():
            for query in tuple(active_queries):
                try:
                    if query.awaitTermination(_POLL_SECONDS):
                        active_queries.remove(query)
                except StreamingQueryException as exc:
                    raise StreamFailedError(
                        f"Writing {query.name} failed: {exc}"
                    ) from exc
    finally:
        stop_all(queries)


def run_until_shutdown(queries: Sequence[StreamingQuery]) -> None:
    """Run ``supervise_queries``, stopping cleanly on SIGINT or SIGTERM. Main thread only."""
    # Only record the signal: raising from the handler would break any JVM call it interrupts.
    received_signals = []
    previous_handlers = {
        sig: signal.signal(sig, lambda signum, frame: received_signals.append(signum))
        for sig in (signal.SIGINT, signal.SIGTERM)
    }
    try:
        supervise_queries(queries, until=lambda: bool(received_signals))
    finally:
        for sig, handler in previous_handlers.items():
            signal.signal(sig, handler)


def wait_until_caught_up(query: StreamingQuery) -> None:
    """Block until a long-running query has processed all data that arrived before this call."""
    # The first wait can return early if a trigger polled the source just before this call.
    query.processAllAvailable()
    query.processAllAvailable()


def stop_all(queries: Iterable[StreamingQuery]) -> None:
    """Stop the queries. Any in-flight batch is replayed on restart."""
    for query in queries:
        query.stop()


@contextmanager
def _override_conf(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings. Queries started in the block keep their own copy."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
