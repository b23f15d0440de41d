"""Load the text exports into tables. Rerunning a load overwrites its previous output."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmill.common import files
from reelmill.common.frames import run_concurrently
from reelmill.common.scratch import checkpoint
from reelmill.operators import catalog, ratings, titles
from reelmill.operators.monitoring import profile_text_columns
from reelmill.sources import exports
from reelmill.sources.exports import read_export, read_ordered, split_fields
from reelmill.sources.tables import (
    create_literal_df,
    read_table,
    require_columns,
    write_table,
)


@dataclass(frozen=True)
class CatalogReport:
    """Results of the data quality checks on the movie table."""

    columns: list[str]
    figures: DataFrame
    preview: DataFrame


def load_all(spark: SparkSession, input_folder: str, output_folder: str) -> DataFrame:
    """Write the ``ratings``, ``movies`` and ``titles`` tables, and profile the written data.

    Also writes the ``catalog`` title lookup table. Checks that all four exports exist before
    writing, so a missing export leaves existing tables untouched.
    """
    paths = {
        export: files.join_path(input_folder, export.file_name)
        for export in exports.EXPORTS
    }
    for export, path in paths.items():
        files.require_exists(spark, path, f"{export.file_name} export")
    title_paths = paths[exports.TITLE_BASICS], paths[exports.TITLE_RATINGS]

    def load_movies_and_catalog() -> DataFrame:
        lines = read_ordered(spark, paths[exports.MOVIES], exports.MOVIES)
        write_table(catalog.build_catalog(lines), output_folder, "catalog")
        return _write_movies(lines, output_folder)

    loaders = {
        "ratings": lambda: load_ratings(spark, paths[exports.RATINGS], output_folder),
        "movies": load_movies_and_catalog,
        "titles": lambda: load_titles(spark, *title_paths, output_folder),
    }
    return profile_text_columns(
        dict(zip(loaders, run_concurrently(spark, loaders.values()), strict=True))
    )


def load_ratings(
    spark: SparkSession, export_path: str, output_folder: str
) -> DataFrame:
    """Write the ``ratings`` table: one row per data line, with all columns as strings."""
    lines = read_export(spark, export_path, exports.RATINGS, numbered=False)
    return write_table(lines.select(*exports.RATINGS.fields), output_folder, "ratings")


def load_movies(spark: SparkSession, export_path: str, output_folder: str) -> DataFrame:
    """Write the ``movies`` table: one row per data line in file order, all columns as strings."""
    return _write_movies(
        read_ordered(spark, export_path, exports.MOVIES), output_folder
    )


def load_titles(
    spark: SparkSession, basics_path: str, ratings_path: str, output_folder: str
) -> DataFrame:
    """Write the ``titles`` table: title basics joined with their average rating, if any."""
    basics = read_export(spark, basics_path, exports.TITLE_BASICS, numbered=False)
    avg_ratings = read_export(
        spark, ratings_path, exports.TITLE_RATINGS, numbered=False
    )
    return write_table(
        titles.with_average_rating(basics, avg_ratings), output_folder, "titles"
    )


def load_catalog(
    spark: SparkSession, export_path: str, output_folder: str
) -> DataFrame:
    """Write the ``catalog`` title lookup table, with one row per movie id."""
    catalog_df = catalog.build_catalog(read_ordered(spark, export_path, exports.MOVIES))
    return write_table(catalog_df, output_folder, "catalog")


def read_catalog(spark: SparkSession, location: str | None) -> DataFrame:
    """Read the catalog from the movie export, the ``movies`` table or the ``catalog`` table.

    Returns an empty catalog if ``location`` is None, so every movie gets a placeholder title.
    """
    if location is None:
        return create_literal_df(spark, "movie_id bigint, title string")
    df = read_movies(spark, location)
    if "movieId" in df.columns:
        return catalog.build_catalog(df)
    require_columns(df, ["movie_id", "title"], f"catalog at {location}")
    return df.drop("line_no")


def read_movies(spark: SparkSession, location: str) -> DataFrame:
    """Read movie records from the export or a loaded table, with ``line_no`` as the sort key."""
    if not exports.is_parquet_path(location):
        return read_export(spark, location, exports.MOVIES)
    df = read_table(spark, location)
    if "line_text" in df.columns:
        return split_fields(df, exports.MOVIES)
    return df.withColumn(
        "line_no", F.struct("_metadata.file_name", "_metadata.row_index")
    )


def check_movies(spark: SparkSession, location: str) -> CatalogReport:
    """Check the movie export or ``movies`` table for data issues that would break title lookups."""
    movies = read_movies(spark, location)
    require_columns(movies, ["movieId", "title"], f"movie table at {location}")
    columns = [name for name in movies.columns if name not in ("line_no", "line_text")]
    preview_df = catalog.preview(movies).select(columns)
    return CatalogReport(columns, catalog.compute_quality_metrics(movies), preview_df)


def validate_ratings(
    spark: SparkSession, export_path: str, output_folder: str
) -> DataFrame:
    """Write ``current_ratings`` and ``rejected_ratings``, and return the status of every line."""
    parsed_df = checkpoint(
        ratings.parse_ratings(read_export(spark, export_path, exports.RATINGS))
    )
    write_table(
        ratings.get_rejected_lines(parsed_df), output_folder, "rejected_ratings"
    )
    latest_df = write_table(
        ratings.get_latest_ratings(parsed_df), output_folder, "current_ratings"
    )
    return ratings.with_line_status(parsed_df, latest_df)


def _write_movies(lines: DataFrame, output_folder: str) -> DataFrame:
    """Write ``movies`` sorted, so ``read_movies`` can recover line order from part file order."""
    sorted_df = lines.orderBy("line_no").select(*exports.MOVIES.fields)
    return write_table(sorted_df, output_folder, "movies")
