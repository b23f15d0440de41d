"""Operators for the external title dataset: ``basics`` and ``ratings``, both keyed by ``tconst``."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmill.common.ranking import latest_per_key, top_n_per_group
from reelmill.common.skew import left_join_many_to_many
from reelmill.functions.text import (
    ascii_lower,
    split_distinct,
    parse_decimal,
    parse_digits,
    extract_title_name,
    extract_title_year,
)


def with_average_rating(basics: DataFrame, ratings: DataFrame) -> DataFrame:
    """Left join ``basics`` to ``ratings`` on ``tconst``, keeping all matches for duplicate keys."""
    title_details = basics.select("tconst", "primaryTitle", "startYear", "genres")
    title_ratings = ratings.select("tconst", "averageRating").dropna(subset="tconst")
    return left_join_many_to_many(title_details, title_ratings, ["tconst"])


def link_catalog(
    catalog: DataFrame, basics: DataFrame, ratings: DataFrame
) -> DataFrame:
    """Match each catalog entry to an external title by name and year, and add its rating.

    The datasets share no id. ``n_candidates`` counts the titles with the same name and year, and
    the one with the smallest ``tconst`` is selected.
    """
    catalog_movies = catalog.select(
        "movie_id",
        ascii_lower(extract_title_name("title")).alias("name"),
        extract_title_year("title").alias("year"),
    )
    external_movies = basics.filter(F.col("titleType") == "movie").select(
        "tconst",
        ascii_lower("primaryTitle").alias("name"),
        F.col("startYear").alias("year"),
    )
    candidates = (
        external_movies.dropna()
        .groupBy("name", "year")
        .agg(
            F.count_distinct("tconst").alias("n_candidates"),
            F.min("tconst").alias("tconst"),
        )
    )
    return (
        catalog_movies.join(candidates, ["name", "year"], "left")
        .join(_get_latest_title_lines(ratings, "averageRating"), "tconst", "left")
        .select(
            "movie_id",
            F.coalesce("n_candidates", F.lit(0)).alias("n_candidates"),
            "tconst",
            F.col("averageRating").alias("average_rating"),
        )
    )


def get_top_rated_by_genre(
    basics: DataFrame, ratings: DataFrame, n: int = 10, min_votes: int = 100
) -> DataFrame:
    """Return the ``n`` top-rated movies per genre among those with at least ``min_votes`` votes."""
    movies = _get_latest_title_lines(
        basics, "titleType", "primaryTitle", "genres"
    ).filter("titleType = 'movie'")
    eligible_ratings = (
        _get_latest_title_lines(ratings, "averageRating", "numVotes")
        .select(
            "tconst",
            parse_decimal(F.col("averageRating")).alias("average_rating"),
            parse_digits(F.col("numVotes"), 18).alias("num_votes"),
        )
        .filter(F.col("average_rating").isNotNull() & (F.col("num_votes") >= min_votes))
    )
    movie_genres = movies.join(eligible_ratings, "tconst").select(
        F.explode(split_distinct("genres", ",")).alias("genre"),
        "tconst",
        F.col("primaryTitle").alias("primary_title"),
        "average_rating",
        "num_votes",
    )
    order_by = [F.desc("average_rating"), F.desc("num_votes"), "tconst"]
    return top_n_per_group(movie_genres, ["genre"], order_by, n)


def _get_latest_title_lines(lines: DataFrame, *columns: str) -> DataFrame:
    keyed = lines.select("tconst", "line_no", *columns).dropna(subset="tconst")
    return latest_per_key(keyed, ["tconst"], ["line_no"]).drop("line_no")
