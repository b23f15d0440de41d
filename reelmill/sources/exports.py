"""Readers for the delimited text exports: star ratings, movies and the external title dataset.

Lines are split manually instead of by the CSV reader, because in these exports quotes and
backslashes are literal characters, whitespace padding is significant, and headers repeat mid-file.
"""

import re
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelmill.common import files
from reelmill.common.scratch import checkpoint
from reelmill.common.skew import broadcast_if_small
from reelmill.schemas import LINE_SCHEMA


@dataclass(frozen=True)
class ExportSpec:
    """The format of an export, with the names of its text file and archived line table."""

    file_name: str
    line_table: str
    separator: str
    fields: tuple[str, ...]
    has_headers: bool = False
    null_marks: tuple[str, ...] = ("",)


# File names, separators and fields are defined by the upstream systems.
RATINGS = ExportSpec(
    "ratings.dat", "rating_lines", "::", ("userId", "movieId", "rating", "timestamp")
)
MOVIES = ExportSpec("movies.dat", "movie_lines", "::", ("movieId", "title", "genres"))
TITLE_BASICS = ExportSpec(
    "title.basics.tsv",
    "title_basics_lines",
    "\t",
    (
        "tconst",
        "titleType",
        "primaryTitle",
        "originalTitle",
        "isAdult",
        "startYear",
        "endYear",
        "runtimeMinutes",
        "genres",
    ),
    has_headers=True,
    null_marks=("", "\\N"),
)
TITLE_RATINGS = ExportSpec(
    "title.ratings.tsv",
    "title_rating_lines",
    "\t",
    ("tconst", "averageRating", "numVotes"),
    has_headers=True,
    null_marks=("", "\\N"),
)
EXPORTS = (RATINGS, MOVIES, TITLE_BASICS, TITLE_RATINGS)


def read_export(
    spark: SparkSession, path: str, spec: ExportSpec, numbered: bool = True
) -> DataFrame:
    """Read an export's data lines and split them into fields.

    ``path`` is a UTF-8 text file, a directory of such files ordered by name or, if it ends in
    ``.parquet``, an archived table of ``line_no`` and ``line_text``. Numbering the lines of text
    files requires a checkpoint, so jobs that ignore line order pass ``numbered=False``.
    """
    files.require_exists(spark, path, f"{spec.file_name} export")
    if is_parquet_path(path):
        lines = spark.read.schema(LINE_SCHEMA).parquet(path)
    else:
        lines = spark.read.schema("line_text string").text(path)
        lines = _add_line_numbers(lines) if numbered else lines
    return split_fields(lines, spec)


def read_ordered(spark: SparkSession, path: str, spec: ExportSpec) -> DataFrame:
    """Like ``read_export``, but ``line_no`` is only a sort key, which avoids counting lines."""
    if is_parquet_path(path):
        return read_export(spark, path, spec)
    files.require_exists(spark, path, f"{spec.file_name} export")
    indexed_lines = _add_line_positions(
        spark.read.schema("line_text string").text(path)
    )
    sort_key = F.struct("file", "split", "place").alias("line_no")
    return split_fields(indexed_lines.select(sort_key, "line_text"), spec)


def is_parquet_path(path: str) -> bool:
    """Return whether the path has a ``.parquet`` extension."""
    return str(path).rstrip("/").endswith(".parquet")


def split_fields(lines: DataFrame, spec: ExportSpec) -> DataFrame:
    """Drop blank lines and headers, and split ``line_text`` into raw string columns.

    Empty and missing fields become null, and extra fields are ignored.
    """
    text = F.col("line_text")
    is_data = F.btrim(text, F.lit(" \t")) != ""
    if spec.has_headers:
        is_data &= F.substring_index(text, spec.separator, 1) != spec.fields[0]
    field_cols = {
        name: F.get("_pieces", index) for index, name in enumerate(spec.fields)
    }
    return (
        lines.filter(is_data)
        .withColumn("_pieces", F.split(text, re.escape(spec.separator)))
        .withColumns(
            {
                name: F.when(~col.isin(*spec.null_marks), col)
                for name, col in field_cols.items()
            }
        )
        .drop("_pieces")
    )


def _add_line_positions(lines: DataFrame) -> DataFrame:
    indexed_lines = lines.select(
        "line_text",
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("split"),
        F.monotonically_increasing_id().alias("place"),
    )
    # File splits depend on the cluster size at read time, so all consumers must share one scan.
    return checkpoint(indexed_lines)


def _add_line_numbers(lines: DataFrame) -> DataFrame:
    """Add ``line_no`` using cumulative line counts across file splits, without sorting the lines."""
    indexed_lines = _add_line_positions(lines)
    cumulative_count = F.sum("n_lines").over(Window.orderBy("file", "split"))
    split_offsets = (
        indexed_lines.groupBy("file", "split")
        .agg(F.count("*").alias("n_lines"), F.max("place").alias("last_place"))
        .select(
            "file", "split", (cumulative_count - F.col("last_place")).alias("shift")
        )
    )
    return indexed_lines.join(
        broadcast_if_small(split_offsets), ["file", "split"]
    ).select((F.col("place") + F.col("shift")).alias("line_no"), "line_text")
