"""Daily and weekly viewing trends. ``watches`` are valid events with integer ids and an event time."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelmill.common.ranking import top_n_per_group
from reelmill.common.scratch import checkpoint
from reelmill.common.skew import join_dimension
from reelmill.functions.times import utc_day, week_start

NO_GENRE = "(none)"

_DAY_MOVIE_KEYS = ["event_day", "movie_id"]


def get_daily_top_movies(watches: DataFrame, n: int = 10) -> DataFrame:
    """Return the ``n`` most watched movies per UTC day, with ``watches`` and distinct ``viewers``.

    The distinct count is expensive, so it is computed only for each day's top movies.
    """
    top_movies = checkpoint(
        top_n_per_group(
            _count_daily_watches(watches),
            ["event_day"],
            [F.desc("watches"), "movie_id"],
            n,
        )
    )
    events = watches.select(
        utc_day("event_time").alias("event_day"), "movie_id", "user_id"
    )
    return (
        join_dimension(events, top_movies, _DAY_MOVIE_KEYS, "inner")
        .groupBy(*top_movies.columns)
        .agg(F.count_distinct("user_id").alias("viewers"))
    )


def get_daily_trending_movies(
    watches: DataFrame, n: int = 10, baseline_days: int = 7
) -> DataFrame:
    """Return each day's top ``n`` movies by increase in watches over their trailing daily mean."""
    baseline_window = (
        Window.partitionBy("movie_id")
        .orderBy(F.unix_date("event_day"))
        .rangeBetween(-baseline_days, -1)
    )
    increase = (
        F.col("watches") * baseline_days - F.col("prior_watches")
    ) / baseline_days
    trending = (
        _count_daily_watches(watches)
        .withColumn(
            "prior_watches",
            F.coalesce(F.sum("watches").over(baseline_window), F.lit(0)),
        )
        .withColumn("rise", increase)
        .filter(F.col("rise") > 0)
    )
    return top_n_per_group(trending, ["event_day"], [F.desc("rise"), "movie_id"], n)


def aggregate_weekly_genres(watches: DataFrame, catalog: DataFrame) -> DataFrame:
    """Compute ``watches``, distinct ``viewers`` and ``share`` of all watches per week and genre.

    A watch counts toward every genre of its movie. The weekly total is computed in the same pass
    by counting each watch under its movie's first genre only, which avoids double counting.
    """
    events = watches.select(
        week_start("event_time").alias("week_start"), "movie_id", "user_id"
    )
    genres = F.when(F.array_size("genres") > 0, F.col("genres")).otherwise(
        F.array(F.lit(NO_GENRE))
    )
    week_total = F.sum("as_first_genre").over(Window.partitionBy("week_start"))
    return (
        join_dimension(events, catalog.select("movie_id", "genres"), ["movie_id"])
        .select("week_start", "user_id", F.posexplode(genres).alias("place", "genre"))
        .groupBy("week_start", "genre")
        .agg(
            F.count("*").alias("watches"),
            F.count_distinct("user_id").alias("viewers"),
            F.count_if(F.col("place") == 0).alias("as_first_genre"),
        )
        .withColumn("share", F.col("watches") / week_total)
        .drop("as_first_genre")
    )


def _count_daily_watches(watches: DataFrame) -> DataFrame:
    grouped = watches.withColumn("event_day", utc_day("event_time")).groupBy(
        *_DAY_MOVIE_KEYS
    )
    return grouped.agg(F.count("*").alias("watches"))
