"""Skew-aware joins that keep partitions balanced when a key holds a large share of the rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField

from reelmill.common.frames import task_count
from reelmill.common.scratch import checkpoint

HOT_KEY_ROWS = 250_000
MAX_HOT_KEYS = 1_000
BROADCAST_BYTES = 32 * 2**20

_FIELD_OVERHEAD_BYTES = 16
_SAMPLES_PER_HOT_KEY = 1_000


def build_hot_key_predicate(rows: DataFrame, keys: Sequence[str]) -> Column | None:
    """Return a predicate matching rows with hot keys, or None if there are no hot keys.

    Key frequencies are estimated from a sample, which only affects routing, never which rows are
    kept. Only the hashes of the ``MAX_HOT_KEYS`` most frequent keys are collected to the driver;
    any key beyond that limit holds less than 0.1% of the rows.
    """
    key_hash = F.xxhash64(*keys)
    sample_fraction = min(_SAMPLES_PER_HOT_KEY / HOT_KEY_ROWS, 1.0)
    hot_keys = (
        rows.sample(sample_fraction, seed=0)
        .groupBy(key_hash.alias("key_hash"))
        .count()
        .filter(F.col("count") > HOT_KEY_ROWS * sample_fraction)
        .orderBy(F.desc("count"))
        .take(MAX_HOT_KEYS)
    )
    return key_hash.isin([row.key_hash for row in hot_keys]) if hot_keys else None


def salted_join(
    left_df: DataFrame, right_df: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join with salting to spread the left side's hot keys across all tasks.

    Only right-side rows with hot keys are replicated per salt. ``how`` must be ``inner``, ``left``,
    ``left_semi`` or ``left_anti``, and the join keys must have the same types on both sides.
    """
    is_hot = build_hot_key_predicate(left_df, keys)
    if is_hot is None:
        return left_df.join(right_df, list(keys), how)
    num_salts = task_count(left_df.sparkSession)
    # Include the source partition id in the salt so identical rows are spread out too.
    left_salt = F.pmod(
        F.xxhash64(*left_df.columns, F.spark_partition_id()), num_salts
    ).cast("int")
    all_salts = F.sequence(F.lit(0), F.when(is_hot, num_salts - 1).otherwise(0))
    return (
        left_df.withColumn("_salt", F.when(is_hot, left_salt).otherwise(0))
        .join(right_df.withColumn("_salt", F.explode(all_salts)), [*keys, "_salt"], how)
        .drop("_salt")
    )


def join_dimension(
    fact_df: DataFrame, dim_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join facts to a dimension, using a broadcast join if it fits and a salted join otherwise.

    The dimension is evaluated twice: once to estimate its size and once for the join.
    """
    if fits_broadcast(dim_df):
        return fact_df.join(F.broadcast(dim_df), list(keys), how)
    return salted_join(fact_df, dim_df, keys, how)


def left_join_many_to_many(
    left_df: DataFrame, right_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Perform a many-to-many left join, handling hot keys on either side.

    Left rows replicated across tasks cannot be outer-joined. However, a key that is hot on the
    right always has a match, so those keys use an inner join with the sides swapped. Each side is
    checkpointed before it is sized or sampled, so it is computed only once.
    """
    right_df = checkpoint(right_df)
    if fits_broadcast(right_df):
        return left_df.join(F.broadcast(right_df), list(keys), "left")
    left_df = checkpoint(left_df)
    is_hot = build_hot_key_predicate(right_df, keys)
    if is_hot is None:
        return salted_join(left_df, right_df, keys, "left")
    hot_right_df = right_df.filter(is_hot)
    # Safe to broadcast: at most MAX_HOT_KEYS keys.
    non_hot_left_df = left_df.join(
        F.broadcast(hot_right_df.select(*keys).distinct()), list(keys), "left_anti"
    )
    return salted_join(
        non_hot_left_df, right_df.filter(~is_hot), keys, "left"
    ).unionByName(salted_join(hot_right_df, left_df.filter(is_hot), keys, "inner"))


def broadcast_if_small(dim_df: DataFrame) -> DataFrame:
    """Add a broadcast hint if the dimension is small enough, for joins that do not need salting."""
    return F.broadcast(dim_df) if fits_broadcast(dim_df) else dim_df


def fits_broadcast(rows: DataFrame) -> bool:
    """Return whether the estimated size, including strings and arrays, is within ``BROADCAST_BYTES``."""
    row_bytes = sum(_estimate_field_bytes(field) for field in rows.schema)
    return (rows.agg(F.sum(row_bytes)).first()[0] or 0) <= BROADCAST_BYTES


def _estimate_field_bytes(field: StructField) -> Column:
    value = F.col(field.name)
    variable_bytes = F.lit(0)
    if isinstance(field.dataType, StringType):
        variable_bytes = F.octet_length(value)
    elif isinstance(field.dataType, ArrayType):
        variable_bytes = F.array_size(value) * 8
        if isinstance(field.dataType.elementType, StringType):
            variable_bytes += F.octet_length(F.concat_ws("", value))
    return F.coalesce(variable_bytes, F.lit(0)).cast("bigint") + _FIELD_OVERHEAD_BYTES
