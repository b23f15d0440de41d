"""Versioned Parquet tables built from numbered commits.

Each commit is a directory that becomes visible once its empty marker file is written. This gives
plain Parquet the guarantees the jobs need: atomic writes, idempotent micro-batch replays, and time
travel to any earlier version.

A table with a ``merge`` function uses merge-on-read upserts instead of appends: a commit holds only
the changed keys, and readers merge the commits. Write cost therefore scales with batch size rather
than table size. Snapshots limit read amplification.

A table supports one writer at a time. Committed directories are never modified or deleted.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from reelmill.common import files
from reelmill.errors import MissingInputError
from reelmill.sources.tables import create_literal_df

_COMMIT = "commit"
_SNAPSHOT = "snapshot"


@dataclass(frozen=True)
class TableSpec:
    """The name, schema, merge function and partitioning of a versioned table.

    ``merge`` combines rows from multiple commits into the table's contents. Each commit must
    already be in merged form, and merging incrementally must equal merging all commits at once.
    """

    name: str
    schema: str
    merge: Callable[[DataFrame], DataFrame] | None = None
    partition_by: tuple[str, ...] = ()

    def open(self, spark: SparkSession, base_path: str) -> "VersionedTable":
        """Return a handle to this table under ``base_path``. The table need not exist yet."""
        return VersionedTable(spark, files.join_path(base_path, self.name), self)


@dataclass(frozen=True)
class VersionedTable:
    """A versioned table stored at a given path."""

    spark: SparkSession
    path: str
    spec: TableSpec

    def versions(self) -> list[int]:
        """Return the committed version numbers in ascending order."""
        return self._log()[_COMMIT]

    def has_version(self, version: int) -> bool:
        """Return whether the given version has been committed."""
        return files.exists(self.spark, self._marker(_COMMIT, version))

    def commit(self, df: DataFrame, version: int) -> None:
        """Commit ``df`` as the given version, unless that version already exists."""
        if not self.has_version(version):
            self._write(df, _COMMIT, version)

    def append(self, df: DataFrame) -> int:
        """Commit ``df`` as the next version and return its version number."""
        version = max(self.versions(), default=-1) + 1
        self._write(df, _COMMIT, version)
        return version

    def read(self, as_of: int | None = None) -> DataFrame:
        """Read the table as of a version (default: latest), isolated from later commits."""
        paths = [self._folder(kind, version) for kind, version in self._parts(as_of)]
        if not paths:
            return create_literal_df(self.spark, self.spec.schema)
        reader = self.spark.read.schema(self.spec.schema).option("basePath", self.path)
        df = reader.parquet(*paths).select(*self._columns())
        if self.spec.merge is None or len(paths) == 1:
            return df
        return self.spec.merge(df).select(*self._columns())

    def compact(self, min_growth: float = 0.0) -> bool:
        """Compact the table into a snapshot and return whether one was written.

        Compaction is skipped until the commits since the last snapshot reach ``min_growth`` times
        its size, which keeps the total bytes rewritten proportional to the data committed.
        """
        parts = self._parts(None)
        sizes = [files.size_in_bytes(self.spark, self._folder(*part)) for part in parts]
        if len(parts) < 2 or sum(sizes[1:]) < min_growth * sizes[0]:
            return False
        _, version = parts[-1]
        snapshot = self.read(version).hint("rebalance", *self.spec.partition_by)
        self._write(snapshot, _SNAPSHOT, version)
        return True

    def _parts(self, as_of: int | None) -> list[tuple[str, int]]:
        """Return the latest snapshot and subsequent commits, up to and including ``as_of``."""
        log = self._log()
        if as_of is None:
            as_of = max(log[_COMMIT], default=-1)
        elif as_of not in log[_COMMIT]:
            raise MissingInputError(f"No version {as_of} of the table at {self.path}")
        base = max(
            (version for version in log[_SNAPSHOT] if version <= as_of), default=-1
        )
        commits = [
            (_COMMIT, version) for version in log[_COMMIT] if base < version <= as_of
        ]
        return commits if base < 0 else [(_SNAPSHOT, base), *commits]

    def _log(self) -> dict[str, list[int]]:
        log = {_COMMIT: [], _SNAPSHOT: []}
        for name in sorted(
            files.list_names(self.spark, files.join_path(self.path, "_log"))
        ):
            kind, _, version = name.partition("-")
            if kind in log and version.isdigit():
                log[kind].append(int(version))
        return log

    def _write(self, df: DataFrame, kind: str, version: int) -> None:
        writer = df.select(*self._columns()).write.option(
            "partitionOverwriteMode", "static"
        )
        writer.parquet(
            self._folder(kind, version),
            mode="overwrite",
            partitionBy=list(self.spec.partition_by) or None,
        )
        files.write_text(self.spark, self._marker(kind, version), "")

    def _columns(self) -> list[str]:
        return StructType.fromDDL(self.spec.schema).names

    def _folder(self, kind: str, version: int) -> str:
        return files.join_path(self.path, f"part={kind}-{version:010d}")

    def _marker(self, kind: str, version: int) -> str:
        return files.join_path(self.path, "_log", f"{kind}-{version:010d}")
