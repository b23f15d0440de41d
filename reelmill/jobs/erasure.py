"""Rewrite tables that contain personal data, excluding the rows of the given users.

Source tables are never modified and cleaned tables go to a new folder, so an interrupted run loses
no data and can be retried with another folder. This job deletes no files. Erasure is complete only
after the data owner reviews the audit, switches to the cleaned tables and deletes the originals.
"""

from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmill.common import files
from reelmill.common.frames import run_concurrently, union_all, with_columns_no_pushdown
from reelmill.common.scratch import checkpoint
from reelmill.common.skew import join_dimension
from reelmill.errors import InvalidInputError
from reelmill.functions.ids import parse_id
from reelmill.functions.payloads import decode_payload
from reelmill.schemas import TOPICS
from reelmill.sources.exports import RATINGS
from reelmill.sources.tables import read_table, table_path


def _with_event_owner(events: DataFrame) -> DataFrame:
    return events.withColumn("_owner", parse_id("user_id"))


def _with_message_owner(messages: DataFrame) -> DataFrame:
    values = decode_payload("payload", ("user_id",))
    # Decoding with each topic's full field list lets typical payloads skip the JSON parser.
    for topic in TOPICS:
        topic_values = decode_payload("payload", topic.fields)
        values = F.when(F.col("topic") == topic.name, topic_values).otherwise(values)
    return with_columns_no_pushdown(messages, _owner=values[0]).withColumn(
        "_owner", parse_id("_owner")
    )


def _with_rating_owner(lines: DataFrame) -> DataFrame:
    first_field = F.substring_index("line_text", RATINGS.separator, 1)
    return lines.withColumn("_owner", first_field).withColumn(
        "_owner", parse_id("_owner")
    )


def _with_vector_owner(vectors: DataFrame) -> DataFrame:
    return vectors.withColumn("_owner", F.col("id").cast("bigint"))


# Maps each table name to a transform that adds the row's integer user id as ``_owner``.
PERSONAL_DATA_TABLES: Mapping[str, Callable[[DataFrame], DataFrame]] = {
    **{topic.table: _with_event_owner for topic in TOPICS},
    "topic_messages": _with_message_owner,
    RATINGS.line_table: _with_rating_owner,
    "user_factors": _with_vector_owner,
}


def erase_users(
    users: DataFrame, table_paths: Mapping[str, str], output_folder: str
) -> DataFrame:
    """Copy each table without the rows of the given ``user_id`` values and return an audit report.

    ``table_paths`` maps names in ``PERSONAL_DATA_TABLES`` to Parquet paths. Ids are normalized
    before matching. All other rows are preserved, including duplicate and malformed ones.

    The report has ``rows_before`` and ``rows_after`` per ``table_name`` and ``user_id``, with
    ``rows_after`` counted from the written table. Rows without a valid user id count under null.
    """
    spark = users.sparkSession
    if unknown_tables := sorted(table_paths.keys() - PERSONAL_DATA_TABLES.keys()):
        raise InvalidInputError(f"Cannot tell whose rows those of {unknown_tables} are")
    if files.list_names(spark, output_folder):
        raise InvalidInputError(
            f"{output_folder} is not empty; cleaned tables need a new folder"
        )
    source_tables = {
        name: read_table(spark, path) for name, path in table_paths.items()
    }
    user_ids = users.select(F.col("user_id").cast("bigint").alias("_owner"))
    ids_to_erase = checkpoint(user_ids.dropna().distinct())

    def erase_from_table(name: str) -> DataFrame:
        with_owner = PERSONAL_DATA_TABLES[name]
        path = table_path(output_folder, name)
        before_df = with_owner(source_tables[name])
        retained_df = join_dimension(
            before_df, ids_to_erase, ["_owner"], "left_anti"
        ).drop("_owner")
        retained_df.write.parquet(path)
        after_df = with_owner(spark.read.schema(retained_df.schema).parquet(path))
        return _build_audit_report(before_df, after_df).select(
            F.lit(name).alias("table_name"), "*"
        )

    return union_all(
        run_concurrently(
            spark, (partial(erase_from_table, name) for name in source_tables)
        )
    )


def _build_audit_report(before_df: DataFrame, after_df: DataFrame) -> DataFrame:
    combined_df = union_all(
        df.select(F.col("_owner").alias("user_id"), F.lit(is_after).alias("is_after"))
        for df, is_after in ((before_df, False), (after_df, True))
    )
    return combined_df.groupBy("user_id").agg(
        F.count_if(~F.col("is_after")).alias("rows_before"),
        F.count_if("is_after").alias("rows_after"),
    )
