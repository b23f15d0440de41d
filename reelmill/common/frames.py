"""DataFrame and parallelism utilities shared by the operators."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from functools import reduce
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

Result = TypeVar("Result")


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def with_columns_no_pushdown(df: DataFrame, **columns: Column) -> DataFrame:
    """Like ``withColumns``, but blocks predicate pushdown through expensive expressions.

    Catalyst pushes a filter below a projection by inlining the projected expressions, so every id
    or payload would be parsed at least twice. A filter on a generator's output is not pushed down.
    """
    projected_df = df.withColumns(columns)
    passthrough_cols = [name for name in df.columns if name not in columns]
    return projected_df.select(
        *passthrough_cols, F.inline(F.array(F.struct(*columns)))
    ).select(projected_df.columns)


def task_count(spark: SparkSession) -> int:
    """Return the number of tasks to use for a compute-bound stage."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(shuffle_partitions, spark.sparkContext.defaultParallelism)


def run_concurrently(
    spark: SparkSession, steps: Iterable[Callable[[], Result]], max_workers: int = 4
) -> list[Result]:
    """Run independent steps in a thread pool to make use of idle cores."""
    with ThreadPoolExecutor(max_workers) as pool:
        # Each wrapper holds one copy of the caller's local properties, so wrap each step separately.
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
        return [future.result() for future in futures]
