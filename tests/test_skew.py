"""Tests that joins and row numbering stay correct and balanced when one key has a third of the rows."""

import statistics

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from reelmill.common import medians, skew
from reelmill.common.ranking import with_row_number
from reelmill.operators.ratings import compute_movie_statistics
from reelmill.sources.tables import create_literal_df
from tests.comparison import physical_plan, collect_sorted_rows

N_ROWS, N_TASKS = 6_000, 16


@pytest.fixture
def facts(spark, monkeypatch):
    """Return a fact table where a third of the rows are identical. AQE and auto-broadcast are disabled."""
    monkeypatch.setattr(skew, "HOT_KEY_ROWS", 1_000)
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", False)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.shuffle.partitions", N_TASKS)
    value = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id"))
    df = session.range(N_ROWS, numPartitions=N_TASKS)
    return df.select((value % 500).alias("key"), value.alias("value"))


def make_dimension_df(facts):
    keys = facts.sparkSession.range(400)
    return keys.select(F.col("id").alias("key"), (F.col("id") * 2).alias("partner"))


def get_max_partition_fraction(df):
    sizes = [size for _, size in df.groupBy(F.spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(facts, how):
    salted = skew.salted_join(facts, make_dimension_df(facts), ["key"], how)
    assert collect_sorted_rows(salted) == collect_sorted_rows(
        facts.join(make_dimension_df(facts), "key", how)
    )


def test_salted_join_distributes_identical_rows_across_partitions(facts):
    assert (
        get_max_partition_fraction(facts.join(make_dimension_df(facts), "key", "left"))
        > 1 / 3
    )
    assert (
        get_max_partition_fraction(
            skew.salted_join(facts, make_dimension_df(facts), ["key"], "left")
        )
        < 1 / 6
    )


def test_uniform_data_has_no_hot_keys(facts):
    assert skew.build_hot_key_predicate(facts.filter("value > 0"), ["key"]) is None


def test_left_join_distributes_right_side_hot_key(facts, monkeypatch):
    monkeypatch.setattr(skew, "BROADCAST_BYTES", 0)
    left_df = make_dimension_df(facts).union(
        create_literal_df(facts.sparkSession, "a long, b long", [(None, 1)])
    )
    joined = skew.left_join_many_to_many(left_df, facts, ["key"])
    unsalted = left_df.join(facts, "key", "left")
    assert collect_sorted_rows(joined) == collect_sorted_rows(unsalted)
    assert (
        get_max_partition_fraction(joined)
        < 1 / 6
        < 1 / 3
        < get_max_partition_fraction(unsalted)
    )


def test_dimension_broadcast_depends_on_byte_size_not_row_count(facts, monkeypatch):
    monkeypatch.setattr(skew, "BROADCAST_BYTES", 100_000)

    def get_join_plan(label):
        dimension = make_dimension_df(facts).withColumn("label", label)
        return physical_plan(skew.join_dimension(facts, dimension, ["key"]))

    long_text = F.repeat(F.lit("x"), 1_000)
    assert "BroadcastHashJoin" in get_join_plan(F.lit("x"))
    assert "BroadcastHashJoin" not in get_join_plan(long_text)
    assert "BroadcastHashJoin" not in get_join_plan(F.array(long_text))


@pytest.mark.parametrize("group", [["key"], []])
def test_row_numbers_match_window_function_without_partition_skew(facts, group):
    order_by = [F.desc("value")]
    numbered = with_row_number(facts, group, order_by, "number")
    window_row_number = F.row_number().over(
        Window.partitionBy(*group).orderBy(*order_by)
    )
    assert collect_sorted_rows(numbered) == collect_sorted_rows(
        facts.withColumn("number", window_row_number)
    )
    assert get_max_partition_fraction(numbered) < 1 / 6


def test_median_is_exact_for_movie_with_many_distinct_ratings(spark, monkeypatch):
    monkeypatch.setattr(medians, "BUCKETS", 16)
    ratings_by_movie = {
        1: [0.5 + 4.5 * (step / 2_000) ** 5 for step in range(2_000)],
        2: [3.3] * 7,
        3: [1.0, 3.0, 3.0000000000000004, 5.0],
        4: [2.5],
    }
    rows = [
        (movie, rating)
        for movie, ratings in ratings_by_movie.items()
        for rating in ratings
    ]
    result = compute_movie_statistics(
        create_literal_df(spark, "movie_id bigint, rating double", rows)
    )
    expected = [
        (movie, statistics.median(ratings))
        for movie, ratings in ratings_by_movie.items()
    ]
    assert collect_sorted_rows(result.select("movie_id", "median_rating")) == expected
    assert collect_sorted_rows(
        result.filter("movie_id IN (2, 4)").select("stddev_rating")
    ) == [(None,), (0.0,)]
