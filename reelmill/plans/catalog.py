"""Queries for the movie catalog, star ratings and external title dataset."""

import logging

from pyspark.sql import DataFrame, SparkSession

from reelmill.common.scratch import new_scratch_path
from reelmill.jobs import loading
from reelmill.operators import catalog, ratings, titles
from reelmill.plans.inputs import DataFolder
from reelmill.schemas import TOPICS
from reelmill.sources.exports import MOVIES, RATINGS, TITLE_BASICS, TITLE_RATINGS

log = logging.getLogger(__name__)


def catalog_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the movie table's rows, missing titles, duplicate ids and invalid ids in one row."""
    report = loading.check_movies(
        spark, DataFolder(spark, data_dir).path(MOVIES.line_table)
    )
    if log.isEnabledFor(logging.INFO):
        log.info(
            "Columns: %s. First rows: %s", report.columns, report.preview.collect()
        )
    return report.figures


def catalog_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first ten data lines of the movie export, split into fields."""
    preview = catalog.preview(DataFolder(spark, data_dir).export(MOVIES))
    return preview.withColumnRenamed("movieId", "movie_id")


def catalog_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the movie table's distinct raw id strings, as used by event producers."""
    return catalog.raw_ids(DataFolder(spark, data_dir).export(MOVIES))


def catalog_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the id and title of every line that has both."""
    return catalog.filter_titled_movies(DataFolder(spark, data_dir).export(MOVIES))


def catalog_title_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each integer movie id to the title on its last line in the export."""
    return DataFolder(spark, data_dir).catalog().select("movie_id", "title")


def catalog_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a reproducible random sample of ten id and title pairs for spot checks."""
    return catalog.sample_titles(DataFolder(spark, data_dir).export(MOVIES))


def catalog_title_link(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each catalog entry to an external title by name and year, and add its rating."""
    data = DataFolder(spark, data_dir)
    title_tables = data.export(TITLE_BASICS), data.export(TITLE_RATINGS)
    return titles.link_catalog(data.catalog(), *title_tables)


def top_titles_by_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the external dataset's ten top-rated movies per genre with at least 100 votes."""
    data = DataFolder(spark, data_dir)
    return titles.get_top_rated_by_genre(
        data.export(TITLE_BASICS), data.export(TITLE_RATINGS)
    )


def unknown_movie_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find movies referenced by events or the model that have no title in the catalog."""
    data = DataFolder(spark, data_dir)
    return catalog.find_untitled_movies(
        *map(data.raw, TOPICS), data.model().movies, data.catalog()
    )


def ratings_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse every rating line and mark it as current, superseded or rejected with a reason."""
    export_path = DataFolder(spark, data_dir).path(RATINGS.line_table)
    return loading.validate_ratings(
        spark, export_path, new_scratch_path(spark, "ratings")
    )


def movie_rating_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count, mean, median and standard deviation of each movie's current ratings."""
    data = DataFolder(spark, data_dir)
    statistics = ratings.compute_movie_statistics(data.ratings())
    return (
        data.catalog().select("movie_id", "title").join(statistics, "movie_id", "right")
    )
