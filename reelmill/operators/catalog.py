"""Data quality checks for the movies table, and the catalog used for title lookups.

``movies`` is the raw export, with the string columns ``movieId``, ``title`` and ``genres``.
The ``catalog`` has one row per integer ``movie_id``.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmill.common.frames import union_all
from reelmill.common.ranking import latest_per_key
from reelmill.common.skew import join_dimension
from reelmill.functions.ids import parse_id, seeded_uniform
from reelmill.functions.text import split_distinct, placeholder_title


def build_catalog(movies: DataFrame) -> DataFrame:
    """Return ``movie_id``, ``title`` and a ``genres`` array from the last row for each valid id.

    Rows with an invalid id are dropped without affecting other rows.
    """
    parsed_df = movies.select(
        parse_id("movieId").alias("movie_id"), "line_no", "title", "genres"
    )
    deduped_df = latest_per_key(
        parsed_df.dropna(subset="movie_id"), ["movie_id"], ["line_no"]
    )
    return deduped_df.select(
        "movie_id", "title", split_distinct("genres", "|").alias("genres")
    )


def display_title(default: str | None = None) -> Column:
    """Return ``title``, falling back to ``default`` if given, or else to a placeholder title."""
    fallback = (
        placeholder_title(F.col("movie_id")) if default is None else F.lit(default)
    )
    return F.coalesce("title", fallback)


def with_titles(
    df: DataFrame, catalog: DataFrame, default: str | None = None
) -> DataFrame:
    """Add the display ``title`` for each row's ``movie_id``."""
    joined_df = join_dimension(df, catalog.select("movie_id", "title"), ["movie_id"])
    return joined_df.withColumn("title", display_title(default))


def raw_ids(movies: DataFrame) -> DataFrame:
    """Return the distinct raw id strings, exactly as event producers read them from the table."""
    return movies.select(F.col("movieId").alias("movie_id")).dropna().distinct()


def filter_titled_movies(movies: DataFrame) -> DataFrame:
    """Return ``line_no``, ``movie_id`` and ``title`` for rows with both an id and a title."""
    return movies.select(
        "line_no", F.col("movieId").alias("movie_id"), "title"
    ).dropna()


def sample_titles(movies: DataFrame, n: int = 10, seed: int = 42) -> DataFrame:
    """Randomly sample ``n`` rows with titles, deterministically for a given seed and input."""
    return (
        filter_titled_movies(movies)
        .orderBy(seeded_uniform(seed, "line_no"), "line_no")
        .limit(n)
    )


def preview(movies: DataFrame, n: int = 10) -> DataFrame:
    """Return the first ``n`` rows, without the raw ``line_text`` column."""
    return movies.orderBy("line_no").drop("line_text").limit(n)


def compute_quality_metrics(movies: DataFrame) -> DataFrame:
    """Return a one-row summary counting rows, missing titles, duplicate ids and invalid ids."""
    # Wrapping the id in a struct makes the distinct count treat null as one more value.
    return movies.agg(
        F.count("*").alias("n_rows"),
        F.count_if(F.col("title").isNull()).alias("missing_titles"),
        (F.count("*") - F.count_distinct(F.struct("movieId"))).alias("duplicate_ids"),
        F.count_if(parse_id("movieId").isNull()).alias("invalid_ids"),
    )


def find_untitled_movies(
    raw_watches: DataFrame,
    raw_likes: DataFrame,
    raw_reviews: DataFrame,
    model_movies: DataFrame,
    catalog: DataFrame,
) -> DataFrame:
    """Return movies in the events or the model that have no catalog title, with usage counts."""
    event_tables = {"watches": raw_watches, "likes": raw_likes, "reviews": raw_reviews}
    # Aggregate first so that ids are parsed once per distinct string instead of once per event.
    event_counts = [
        events.groupBy("movie_id")
        .agg(F.count("*").alias(name))
        .withColumn("movie_id", F.explode(F.array(parse_id("movie_id"))))
        for name, events in event_tables.items()
    ]
    in_model_df = model_movies.select(
        F.col("id").alias("movie_id"), F.lit(True).alias("in_model")
    )
    usage_df = (
        union_all([*event_counts, in_model_df])
        .dropna(subset="movie_id")
        .groupBy("movie_id")
        .agg(
            *(F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in event_tables),
            (F.count("in_model") > 0).alias("in_model"),
        )
    )
    titles_df = catalog.select("movie_id", "title", F.lit("no_title").alias("problem"))
    problem = F.coalesce("problem", F.lit("not_in_catalog")).alias("problem")
    return (
        usage_df.join(titles_df, "movie_id", "left")
        .filter(F.col("title").isNull())
        .select("movie_id", problem, *event_tables, "in_model")
    )
