"""Exact medians of groups that are too large to sort in one task."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelmill.common.scratch import checkpoint
from reelmill.common.skew import join_dimension

BUCKETS = 1_024


def compute_medians(rows: DataFrame, key: str, value_col: str) -> DataFrame:
    """Compute the exact ``median`` per ``key``. Values must be finite and non-null.

    Each of the two middle values is tracked by its rank (``place``) within a search range. Each
    pass splits the range into ``BUCKETS`` histogram buckets and keeps the one containing that rank,
    until a single value remains. The input is scanned once per pass, so use a table or a checkpoint.
    """
    n = F.count("*")
    middle_ranks = F.array(F.floor((n + 1) / 2), F.floor(n / 2) + 1).alias("middles")
    ranges_df = checkpoint(
        rows.groupBy(key)
        .agg(
            F.min(value_col).alias("low"), F.max(value_col).alias("high"), middle_ranks
        )
        .select(key, "low", "high", F.posexplode("middles").alias("side", "place"))
    )
    while not ranges_df.filter("low < high").isEmpty():
        ranges_df = checkpoint(
            _narrow_ranges(
                join_dimension(rows, ranges_df, [key], "inner"), key, value_col
            )
        )
    return ranges_df.groupBy(key).agg(F.avg("low").alias("median"))


def _narrow_ranges(joined_df: DataFrame, key: str, value_col: str) -> DataFrame:
    low, high = F.col("low"), F.col("high")
    bucket = F.floor(F.try_divide(F.col(value_col) - low, high - low) * BUCKETS).alias(
        "bucket"
    )
    preceding_count = F.sum("n").over(
        Window.partitionBy(key, "side").orderBy("bucket")
    ) - F.col("n")
    return (
        joined_df.filter(F.col(value_col).between(low, high))
        .groupBy(key, "side", "place", bucket)
        .agg(
            F.min(value_col).alias("low"),
            F.max(value_col).alias("high"),
            F.count("*").alias("n"),
        )
        .withColumn("place", F.col("place") - preceding_count)
        .filter(F.col("place").between(1, F.col("n")))
        .select(key, "low", "high", "side", "place")
    )
