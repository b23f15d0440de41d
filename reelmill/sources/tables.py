"""I/O helpers for plain tables, each stored as ``<name>.<format>`` under a base directory."""

from collections.abc import Iterable, Mapping, Sequence
from functools import partial

import pyarrow as pa
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from reelmill.common import files
from reelmill.common.frames import run_concurrently
from reelmill.errors import InvalidInputError, MissingInputError
from reelmill.schemas import TOPICS

_READ_FAILURES = (PySparkException, Py4JJavaError)


def table_path(base_dir: str, name: str, table_format: str = "parquet") -> str:
    """Return the path of the named table under ``base_dir``."""
    return files.join_path(base_dir, f"{name}.{table_format}")


def event_table_paths(base_dir: str, table_format: str = "parquet") -> dict[str, str]:
    """Return the paths of the three event tables under ``base_dir``, keyed by table name."""
    return {
        topic.table: table_path(base_dir, topic.table, table_format) for topic in TOPICS
    }


def read_table(
    spark: SparkSession,
    path: str,
    schema: str | None = None,
    table_format: str = "parquet",
) -> DataFrame:
    """Read a table's current contents. For Parquet, passing ``schema`` skips schema inference."""
    files.require_exists(spark, path, "table")
    try:
        return spark.read.load(
            path, table_format, schema if table_format == "parquet" else None
        )
    except _READ_FAILURES as exc:
        raise InvalidInputError(
            f"{path} holds no readable {table_format} table"
        ) from exc


def write_table(
    df: DataFrame, base_dir: str, name: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write a Parquet table, overwriting any existing table of that name, and read it back."""
    path = table_path(base_dir, name)
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
    writer.parquet(path, partitionBy=list(partition_by) or None)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def create_literal_df(
    spark: SparkSession, schema: str, rows: Iterable[tuple] = ()
) -> DataFrame:
    """Create a small DataFrame from local rows, using Arrow so its plan needs no Python workers."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def require_columns(df: DataFrame, columns: Iterable[str], description: str) -> None:
    """Raise ``InvalidInputError`` listing any required columns missing from ``df``."""
    missing_columns = [column for column in columns if column not in df.columns]
    if missing_columns:
        raise InvalidInputError(
            f"The {description} lacks {missing_columns}; its columns are {df.columns}"
        )


def inventory_tables(
    spark: SparkSession, locations: Mapping[str, str], table_format: str = "parquet"
) -> DataFrame:
    """Return one row per named table with its ``status`` and, if it is available, ``n_rows``.

    The status is ``available``, ``missing`` or ``unreadable``. Each table is counted in a separate
    Spark job, so a corrupt file affects only that table's status.
    """

    def check_table(name: str) -> tuple[str, str, int | None]:
        try:
            return (
                name,
                "available",
                read_table(spark, locations[name], None, table_format).count(),
            )
        except MissingInputError:
            return name, "missing", None
        except (InvalidInputError, *_READ_FAILURES):
            return name, "unreadable", None

    results = run_concurrently(
        spark, (partial(check_table, name) for name in locations)
    )
    return create_literal_df(
        spark, "name string, status string, n_rows bigint", results
    )
