"""DataFrame helpers for building narrow intermediate tables and joining them back to documents."""

import uuid
from collections.abc import Callable, Mapping, Sequence
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelmill.common.scratch import get_checkpoint_folder, temporary_folder
from reelmill.llm.text import text_or_empty
from reelmill.sources.tables import write_table

NUM_SALTS = 256

_working_folder: ContextVar[str | None] = ContextVar("working_folder", default=None)


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write the DataFrame to a new table in the shared folder and read it back."""
    folder = _working_folder.get() or get_checkpoint_folder(df.sparkSession)
    return write_table(df, folder, f"{name}-{uuid.uuid4().hex}")


def materialize_and_clean_up(
    spark: SparkSession, step: Callable[[], DataFrame], name: str
) -> DataFrame:
    """Materialize the result of ``step``, then delete the intermediate tables it materialized.

    Calls can be nested: an inner result is retained until the outer call has written its own.
    """
    with temporary_folder(spark, name) as folder:
        context_token = _working_folder.set(folder)
        try:
            df = step()
        finally:
            _working_folder.reset(context_token)
        return materialize(df, name)


def with_group_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    aggregates: Sequence[Column],
    spread_by: str,
    having: Column | None = None,
) -> DataFrame:
    """Add group aggregates to each row, keeping only the groups that satisfy ``having``.

    Unlike a window, this never requires a whole group in one partition. Aggregates are partially
    computed before the shuffle, then joined back in up to ``NUM_SALTS`` tasks per group, salted by
    the ``spread_by`` column. They are replicated only to the salts their group uses, so small groups
    add no overhead. The keys must not be null, and ``df`` is read twice.
    """
    salted = df.withColumn(
        "_salt", F.pmod(F.xxhash64(spread_by), NUM_SALTS).cast("short")
    )
    groups = salted.groupBy(*keys).agg(
        *aggregates, F.collect_set("_salt").alias("_salt")
    )
    if having is not None:
        groups = groups.filter(having)
    salted_groups = groups.withColumn("_salt", F.explode("_salt"))
    return salted.join(salted_groups.hint("merge"), [*keys, "_salt"]).drop("_salt")


def document_key(*extra_columns: Column) -> Column:
    """Build the document join key: the id, plus a hash that distinguishes rows sharing an id.

    The key is a struct and is never null, so documents with a null id still join to their results.
    """
    key = F.struct("doc_id", F.xxhash64(text_or_empty(), *extra_columns))
    # Match the type of a materialized key. Otherwise a join would add a cast and an extra shuffle.
    return key.cast("struct<doc_id: bigint, tag: bigint>").alias("key")


def annotate(
    docs: DataFrame,
    results: DataFrame,
    build_columns: Callable[[Column], Mapping[str, Column]],
    key: Column | None = None,
) -> DataFrame:
    """Add columns to each document, computed from its matching row in ``results``.

    ``results`` must have at most one row per ``key``, which defaults to ``document_key()``.
    ``build_columns`` receives that row as a struct, which is null for unmatched documents.
    """
    key_col = temp_column_name()
    result_col = temp_column_name()
    packed = results.select(
        F.col("key").alias(key_col), F.struct("*").alias(result_col)
    )
    joined = docs.withColumn(key_col, document_key() if key is None else key).join(
        packed, key_col, "left"
    )
    return joined.withColumns(dict(build_columns(F.col(result_col)))).drop(
        key_col, result_col
    )


def get_dropped_keys(
    spark: SparkSession, compute_results: Callable[[], DataFrame]
) -> DataFrame:
    """Return the ``key`` of each result where ``kept`` is false, deleting intermediate tables."""
    return materialize_and_clean_up(
        spark,
        lambda: compute_results().filter(~F.col("kept")).select("key"),
        "dropped_keys",
    )


def exclude_and_deduplicate(docs: DataFrame, dropped_keys: DataFrame) -> DataFrame:
    """Exclude documents whose key is in ``dropped_keys`` and deduplicate by id and text."""
    key_col = temp_column_name()
    rank_col = temp_column_name()
    tiebreaker = F.struct(*map(column, docs.drop("text").columns)).cast("string")
    # The window leaves the documents sorted by key, so a merge join does not shuffle them again.
    excluded_keys = dropped_keys.select(F.col("key").alias(key_col)).hint("merge")
    return (
        docs.withColumn(key_col, document_key())
        .withColumn(
            rank_col,
            F.row_number().over(Window.partitionBy(key_col).orderBy(tiebreaker)),
        )
        .filter(F.col(rank_col) == 1)
        .join(excluded_keys, key_col, "left_anti")
        .drop(key_col, rank_col)
    )


def carried(names: Sequence[str]) -> Column:
    """Pack pass-through columns into a struct to avoid name collisions with operator columns."""
    return F.struct(*map(column, names)).alias("carried")


def select_with_carried_columns(
    df: DataFrame, result_columns: Sequence[str]
) -> DataFrame:
    """Select the columns packed by ``carried``, followed by the result columns."""
    reserved = {name.lower() for name in result_columns}
    names = [
        name
        for name in df.schema["carried"].dataType.names
        if name.lower() not in reserved
    ]
    return df.select(
        *(F.col("carried")[name].alias(name) for name in names), *result_columns
    )


def column(name: str) -> Column:
    """Reference a column by its exact name, even if it contains dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def temp_column_name() -> str:
    """Generate a unique column name that will not collide with the caller's columns."""
    return f"_{uuid.uuid4().hex}"
