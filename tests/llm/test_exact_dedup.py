"""Tests for exact deduplication."""

import re

from pyspark.sql import functions as F

from reelmill.llm import exact_dedup, queries
from reelmill.llm.frames import (
    document_key,
    exclude_and_deduplicate,
    materialize,
    with_group_aggregates,
)
from reelmill.llm.sql import get_statement
from tests.comparison import assert_matches_sql, physical_plan, collect_sorted_rows
from tests.llm.made_up import make_documents_df, prose


def test_query_matches_reference_sql(spark, corpus_with):
    long_text = prose(2, 6_000)
    width = exact_dedup.INITIAL_DIGIT_WIDTH
    boundary_texts = ["é" * length for length in (width - 1, width, width + 1)] * 2
    data_dir = corpus_with(
        long_text + "a",
        long_text + "b",
        long_text.upper() + "A",
        long_text,
        *boundary_texts,
    )
    assert_matches_sql(
        queries.exact_copies(spark, data_dir), get_statement("exact_copies"), data_dir
    )


def test_handles_null_ids_duplicate_ids_and_duplicate_rows(spark):
    rows = [
        (None, "a"),
        (1, "A"),
        (None, "b"),
        (2, "c"),
        (2, "c"),
        (2, "d"),
        (3, None),
        (4, ""),
    ]
    docs = make_documents_df(spark, rows)
    assert collect_sorted_rows(exact_dedup.mark_copies(docs)) == [
        (None, "a", 1, 2, False),
        (None, "b", None, 1, True),
        (1, "A", 1, 2, True),
        (2, "c", 2, 2, True),
        (2, "c", 2, 2, True),
        (2, "d", 2, 1, True),
        (3, None, 4, 2, False),
        (4, "", 4, 2, True),
    ]
    expected = [(None, "a"), (None, "b"), (1, "A"), (2, "c"), (2, "d"), (4, "")]
    assert (
        collect_sorted_rows(exact_dedup.drop_exact_duplicates(docs, ignore_case=False))
        == expected
    )


def test_skewed_group_is_distributed_across_partitions(spark):
    df = spark.range(9_000).withColumn("group", F.expr("if(id % 3 = 0, -1, id)"))
    spark.conf.set("spark.sql.adaptive.enabled", False)
    try:
        counted = with_group_aggregates(
            df, ["group"], [F.count("*").alias("n")], spread_by="id"
        )
        partition_counts = counted.groupBy(F.spark_partition_id()).agg(
            F.count_if(F.col("n") == 3_000)
        )
        hot_rows_per_partition = [count for _, count in partition_counts.collect()]
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")
    assert sum(hot_rows_per_partition) == 3_000
    assert max(hot_rows_per_partition) < 1_100


def test_excluding_documents_shuffles_text_column_once(spark):
    docs = materialize(make_documents_df(spark, ["a", "b"]), "documents")
    excluded_keys = materialize(docs.select(document_key()), "dropped").hint("merge")
    shuffle_inputs = re.findall(
        r"\) Exchange\n(.*)",
        physical_plan(exclude_and_deduplicate(docs, excluded_keys)),
    )
    assert sum("text#" in columns for columns in shuffle_inputs) == 1
