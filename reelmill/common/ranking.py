"""Top-N and row numbering helpers that avoid shuffling a large group into a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelmill.common.scratch import checkpoint
from reelmill.common.skew import build_hot_key_predicate

SortOrder = Sequence[Column | str]


def top_n_rows(df: DataFrame, order_by: SortOrder, n: int) -> DataFrame:
    """Return the global top ``n`` rows with a leading ``rank``. Each task emits at most n rows."""
    top_df = df.orderBy(*order_by).limit(n)
    return top_df.select(
        F.row_number().over(Window.orderBy(*order_by)).alias("rank"), "*"
    )


def top_n_per_group(
    df: DataFrame, group_cols: Sequence[str], order_by: SortOrder, n: int
) -> DataFrame:
    """Return the top ``n`` rows per group, with the group columns first, then ``rank``, then the rest.

    Spark also applies a constant rank limit before the shuffle, so each task shuffles at most n
    rows per group, regardless of group size.
    """
    rank = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    other_cols = [column for column in df.columns if column not in group_cols]
    return df.select(*group_cols, rank.alias("rank"), *other_cols).filter(
        F.col("rank") <= n
    )


def latest_per_key(
    df: DataFrame, keys: Sequence[str], recency_cols: Sequence[str]
) -> DataFrame:
    """Return the latest row for each key, ordered by ``recency_cols`` descending."""
    return top_n_per_group(
        df, keys, [F.desc(column) for column in recency_cols], 1
    ).drop("rank")


def with_row_number(
    df: DataFrame, group_cols: Sequence[str], order_by: SortOrder, output_col: str
) -> DataFrame:
    """Add a 1-based bigint row number within each group, regardless of group size.

    Non-skewed groups use a regular window. Hot groups, or the whole table if ``group_cols`` is
    empty, use a distributed sort. The group columns must not be null.
    """
    if not group_cols:
        return _with_distributed_row_number(df, group_cols, order_by, output_col)
    row_number = (
        F.row_number()
        .over(Window.partitionBy(*group_cols).orderBy(*order_by))
        .cast("bigint")
    )
    is_hot = build_hot_key_predicate(df, group_cols)
    if is_hot is None:
        return df.withColumn(output_col, row_number)
    non_hot_df = df.filter(~is_hot).withColumn(output_col, row_number)
    return non_hot_df.unionByName(
        _with_distributed_row_number(
            df.filter(is_hot), group_cols, order_by, output_col
        )
    )


def _with_distributed_row_number(
    df: DataFrame, group_cols: Sequence[str], order_by: SortOrder, output_col: str
) -> DataFrame:
    """Range-partition and sort, then offset local row numbers by the counts in preceding partitions."""
    # Use the source partition id as the last range key so identical rows can span partitions.
    # Range bounds are sampled, so checkpoint to give both reads below the same partitioning.
    partitioned_df = checkpoint(
        df.withColumn("_source", F.spark_partition_id())
        .repartitionByRange(*group_cols, *order_by, "_source")
        .sortWithinPartitions(*group_cols, *order_by)
        .withColumns(
            {
                "_range": F.spark_partition_id(),
                "_place": F.monotonically_increasing_id(),
            }
        )
    )
    cumulative_count = F.sum("_rows").over(
        Window.partitionBy(*group_cols).orderBy("_range")
    )
    # At most one row per partition plus one per hot group, regardless of table size.
    offsets_df = (
        partitioned_df.groupBy(*group_cols, "_range")
        .agg(F.count("*").alias("_rows"), F.max("_place").alias("_last_place"))
        .select(
            *group_cols,
            "_range",
            (cumulative_count - F.col("_last_place")).alias("_shift")
        )
    )
    return partitioned_df.join(F.broadcast(offsets_df), [*group_cols, "_range"]).select(
        *df.columns, (F.col("_place") + F.col("_shift")).alias(output_col)
    )
