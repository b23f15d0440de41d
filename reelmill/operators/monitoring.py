"""Monitoring metrics for loaded tables, the event stream and the saved model."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelmill.common.frames import union_all
from reelmill.common.skew import join_dimension
from reelmill.functions.ids import parse_id
from reelmill.functions.times import HOUR_SECONDS, seconds_between, utc_day
from reelmill.model import FactorModel

LAG_QUANTILES = {"p50": 0.5, "p95": 0.95, "p99": 0.99}

_TOPIC_PARTITION_KEYS = ["topic", "partition_no"]
_WORD_BITS = 6
_SEGMENT_BITS = 20


def profile_text_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count rows, nulls, distinct values and characters for each column of all-string tables."""

    def profile_table(name: str, table: DataFrame) -> DataFrame:
        column_stats = (
            F.struct(
                F.lit(name).alias("table_name"),
                F.lit(column).alias("column_name"),
                F.count("*").alias("n_rows"),
                (F.count("*") - F.count(column)).alias("n_nulls"),
                F.count_distinct(column).alias("n_distinct"),
                F.coalesce(F.sum(F.length(column)), F.lit(0)).alias("n_chars"),
            )
            for column in table.columns
        )
        return table.agg(F.array(*column_stats).alias("figures")).select(
            F.inline("figures")
        )

    return union_all(profile_table(name, table) for name, table in tables.items())


def compute_ingest_health(
    tables: Mapping[str, DataFrame], late_seconds: int = HOUR_SECONDS
) -> DataFrame:
    """Compute total, invalid, late and future-dated row counts per event table and arrival day."""
    has_invalid_id = parse_id("user_id").isNull() | parse_id("movie_id").isNull()
    return (
        _union_event_arrivals(tables)
        .groupBy("table_name", "arrival_day")
        .agg(
            F.count("*").alias("n_rows"),
            F.count_if(has_invalid_id).alias("bad_ids"),
            F.count_if(F.col("lag").isNull()).alias("bad_times"),
            F.count_if(F.col("lag") > late_seconds).alias("late_rows"),
            F.count_if(F.col("lag") < 0).alias("early_rows"),
            F.max("lag").alias("max_lag_seconds"),
        )
    )


def compute_lag_quantiles(
    tables: Mapping[str, DataFrame], accuracy: int = 5_000
) -> DataFrame:
    """Estimate ingest lag quantiles per table and arrival day, with rank error up to 1/accuracy."""
    quantiles = F.percentile_approx("lag", list(LAG_QUANTILES.values()), accuracy)
    return (
        _union_event_arrivals(tables)
        .dropna(subset="lag")
        .groupBy("table_name", "arrival_day")
        .agg(F.count("*").alias("n_rows"), quantiles.alias("quantiles"))
        .withColumns(
            {name: F.col("quantiles")[i] for i, name in enumerate(LAG_QUANTILES)}
        )
        .drop("quantiles")
    )


def find_offset_gaps(messages: DataFrame) -> DataFrame:
    """Find the ranges of missing offsets between the messages of each topic partition.

    Offsets are packed into 64-bit bitmaps before the shuffle. Gaps are then found within and
    between segments of about a million offsets, so no task sorts a whole topic partition.
    """
    offset = F.col("offset_no")
    bitmaps = messages.groupBy(
        *_TOPIC_PARTITION_KEYS,
        F.shiftleft(F.shiftright(offset, _WORD_BITS), _WORD_BITS).alias("base"),
    ).agg(F.bit_or(F.expr("shiftleft(1L, int(offset_no & 63))")).alias("bits"))
    bits = F.col("bits")
    run_starts = _get_set_bit_positions(
        bits.bitwiseAND(F.bitwise_not(F.shiftleft(bits, 1)))
    )
    run_ends = _get_set_bit_positions(
        bits.bitwiseAND(F.bitwise_not(F.shiftrightunsigned(bits, 1)))
    )
    runs = bitmaps.select(
        *_TOPIC_PARTITION_KEYS,
        "base",
        F.inline(F.arrays_zip(run_starts, run_ends)).alias("first", "last"),
    ).select(
        *_TOPIC_PARTITION_KEYS,
        F.shiftright("base", _SEGMENT_BITS).alias("stretch"),
        (F.col("base") + F.col("first")).alias("first"),
        (F.col("base") + F.col("last")).alias("last"),
    )
    segments = messages.groupBy(
        *_TOPIC_PARTITION_KEYS, F.shiftright(offset, _SEGMENT_BITS)
    ).agg(F.min(offset).alias("first"), F.max(offset).alias("last"))
    return _find_range_gaps(runs, [*_TOPIC_PARTITION_KEYS, "stretch"]).unionByName(
        _find_range_gaps(segments, _TOPIC_PARTITION_KEYS)
    )


def compute_model_coverage(watches: DataFrame, model: FactorModel) -> DataFrame:
    """Count scorable valid watches and cold-start users and movies per arrival day."""
    events = watches.select(
        utc_day("kafka_timestamp").alias("arrival_day"), "user_id", "movie_id"
    )
    for entity, factors in (("user", model.users), ("movie", model.movies)):
        known_ids = factors.select(
            F.col("id").alias(f"{entity}_id"), F.lit(True).alias(f"{entity}_known")
        )
        events = join_dimension(events, known_ids, [f"{entity}_id"])
    n_scorable = F.count_if(F.col("user_known") & F.col("movie_known"))
    return events.groupBy("arrival_day").agg(
        F.count("*").alias("watches"),
        n_scorable.alias("scorable"),
        (n_scorable / F.count("*")).alias("coverage"),
        F.count_distinct(F.when(F.isnull("user_known"), F.col("user_id"))).alias(
            "cold_users"
        ),
        F.count_distinct(F.when(F.isnull("movie_known"), F.col("movie_id"))).alias(
            "cold_movies"
        ),
    )


def _union_event_arrivals(tables: Mapping[str, DataFrame]) -> DataFrame:
    return union_all(
        events.select(
            F.lit(name).alias("table_name"),
            utc_day("kafka_timestamp").alias("arrival_day"),
            "user_id",
            "movie_id",
            seconds_between("event_time", "kafka_timestamp").alias("lag"),
        )
        for name, events in tables.items()
    )


def _get_set_bit_positions(bitmap: Column) -> Column:
    return F.filter(
        F.sequence(F.lit(0), F.lit(63)), lambda bit: F.getbit(bitmap, bit) == 1
    )


def _find_range_gaps(ranges: DataFrame, group_keys: Sequence[str]) -> DataFrame:
    """Find the gaps between consecutive ``[first, last]`` ranges in each group."""
    previous_last = F.lag("last").over(Window.partitionBy(*group_keys).orderBy("first"))
    return (
        ranges.withColumn("first_missing", previous_last + 1)
        .filter(F.col("first_missing") < F.col("first"))
        .select(
            *_TOPIC_PARTITION_KEYS,
            "first_missing",
            (F.col("first") - 1).alias("last_missing"),
            (F.col("first") - F.col("first_missing")).alias("n_missing"),
        )
    )
