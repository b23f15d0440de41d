"""Approximate distinct viewer counts that shuffle small HyperLogLog sketches instead of user ids."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmill.functions.times import utc_day

# Log2 of the sketch bucket count. Standard error is about 1.6% per movie and 0.8% per day.
MOVIE_PRECISION = 12
DAY_PRECISION = 14


def estimate_movie_reach(watches: DataFrame) -> DataFrame:
    """Return the exact ``watches`` count and estimated distinct viewers per movie."""
    sketch = F.hll_sketch_agg("user_id", MOVIE_PRECISION)
    return watches.groupBy("movie_id").agg(
        F.count("*").alias("watches"),
        F.hll_sketch_estimate(sketch).alias("viewers_estimate"),
    )


def build_daily_summaries(watches: DataFrame) -> DataFrame:
    """Aggregate each UTC day into a ``watches`` count and a mergeable ``viewers_sketch``."""
    return watches.groupBy(utc_day("event_time").alias("event_day")).agg(
        F.count("*").alias("watches"),
        F.hll_sketch_agg("user_id", DAY_PRECISION).alias("viewers_sketch"),
    )


def estimate_rolling_viewers(
    summaries: DataFrame, window_days: tuple[int, ...] = (1, 7, 28)
) -> DataFrame:
    """Estimate ``viewers_<days>d`` over the trailing windows ending on each summarized day."""
    day_offset = F.col("age")
    estimates = (
        F.hll_sketch_estimate(
            F.hll_union_agg(F.when(day_offset < days, F.col("viewers_sketch")))
        ).alias(f"viewers_{days}d")
        for days in window_days
    )
    return (
        summaries.withColumn(
            "age", F.explode(F.sequence(F.lit(0), F.lit(max(window_days) - 1)))
        )
        .groupBy(F.date_add("event_day", day_offset).alias("event_day"))
        .agg(
            F.sum(F.when(day_offset == 0, F.col("watches"))).alias("watches"),
            *estimates,
        )
        .dropna(subset="watches")
    )


def estimate_viewers_between(
    summaries: DataFrame, first_day: date, last_day: date
) -> DataFrame:
    """Return one row of total ``watches`` and estimated ``viewers`` for an inclusive date range."""
    return summaries.filter(F.col("event_day").between(first_day, last_day)).agg(
        F.coalesce(F.sum("watches"), F.lit(0)).alias("watches"),
        F.hll_sketch_estimate(F.hll_union_agg("viewers_sketch")).alias("viewers"),
    )
