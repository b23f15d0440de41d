"""User journey analytics: movie-to-movie transitions and weekly cohort retention."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelmill.common.frames import task_count
from reelmill.common.ranking import top_n_per_group
from reelmill.common.scratch import checkpoint
from reelmill.common.skew import build_hot_key_predicate
from reelmill.functions.times import seconds_between, time_bucket, week_start
from reelmill.operators.sessions import SESSION_GAP_SECONDS

# A slot is a time bucket one session gap long. Periods overlap by one slot, so about one in this
# many watches is shuffled twice.
SLOTS_PER_PERIOD = 48

_USER_PERIOD_KEYS = ["user_id", "period"]
_WATCH_ORDER = ["event_time", "movie_id"]


def transitions(
    watches: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS
) -> DataFrame:
    """Count transitions from ``movie_id`` to ``next_movie_id`` in consecutive timestamped watches.

    The next watch must be of a different movie, more than 0 and at most ``gap_seconds`` later.
    Duplicate watches count once, and timestamp ties are broken by movie id.

    Each user's history is sorted per period, so duplicates are adjacent and produce no transition.
    Only hot (user, period) keys are deduplicated first and further partitioned by slot.
    """
    slot = time_bucket("event_time", gap_seconds)
    # Replicate each period's first slot into the previous period to capture boundary transitions.
    periods = F.explode(F.sequence(_slot_to_period(slot - 1), _slot_to_period(slot)))
    watches = watches.select("user_id", periods.alias("period"), *_WATCH_ORDER)
    is_hot = build_hot_key_predicate(watches, _USER_PERIOD_KEYS)
    watch_pairs = _with_next_watch(
        watches if is_hot is None else watches.filter(~is_hot), _USER_PERIOD_KEYS
    )
    if is_hot is not None:
        bucketed = _bucket_by_slot(watches.filter(is_hot), slot)
        watch_pairs = watch_pairs.unionByName(
            _with_next_watch(bucketed, [*_USER_PERIOD_KEYS, "slot"]).drop("slot")
        )
    gap = seconds_between("event_time", "next_time")
    return (
        watch_pairs.filter(F.col("period") == _slot_to_period(slot))
        .filter(
            (F.col("movie_id") != F.col("next_movie_id"))
            & (gap > 0)
            & (gap <= gap_seconds)
        )
        .groupBy("movie_id", "next_movie_id")
        .agg(F.count("*").alias("transitions"))
    )


def _slot_to_period(slot: Column) -> Column:
    return F.floor(slot / SLOTS_PER_PERIOD)


def _with_next_watch(watches: DataFrame, partition_keys: list[str]) -> DataFrame:
    """Add ``next_movie_id`` and ``next_time`` from the next watch in the same window partition."""
    window = Window.partitionBy(*partition_keys).orderBy(*_WATCH_ORDER)
    # These rows compress so well that size-based partitioning would sort too many in one task.
    return watches.repartition(
        task_count(watches.sparkSession), *partition_keys
    ).select(
        "*",
        F.lead("movie_id").over(window).alias("next_movie_id"),
        F.lead("event_time").over(window).alias("next_time"),
    )


def _bucket_by_slot(watches: DataFrame, slot: Column) -> DataFrame:
    """Deduplicate and bucket watches by ``slot``, copying each slot's last watch into the next."""
    # Checkpoint to avoid rescanning all watches for the boundary rows.
    bucketed = checkpoint(watches.distinct()).withColumn("slot", slot)
    boundary_rows = (
        bucketed.groupBy(*_USER_PERIOD_KEYS, "slot")
        .agg(F.max(F.struct(*_WATCH_ORDER)).alias("last"))
        .select(*_USER_PERIOD_KEYS, "last.*", (F.col("slot") + 1).alias("slot"))
    )
    return bucketed.unionByName(boundary_rows)


def get_top_next_movies(watches: DataFrame, n: int = 10) -> DataFrame:
    """Return each movie's top ``n`` next movies, with their ``share`` of all its transitions."""
    transition_counts = transitions(watches)
    # Each window partition has at most one row per other movie, regardless of watch volume.
    total = F.sum("transitions").over(Window.partitionBy("movie_id"))
    with_share = transition_counts.withColumn("share", F.col("transitions") / total)
    return top_n_per_group(
        with_share, ["movie_id"], [F.desc("transitions"), "next_movie_id"], n
    )


def compute_weekly_retention(watches: DataFrame) -> DataFrame:
    """Compute weekly active users and retention for cohorts defined by week of first watch.

    Weeks are based on arrival time and run from the cohort week to the latest week with any watch.
    Weeks without activity are reported as 0.
    """
    user_weeks = watches.groupBy("user_id").agg(
        F.collect_set(week_start("kafka_timestamp")).alias("weeks")
    )
    # The unpartitioned window that finds the latest week sees only one row per cohort week.
    cohorts = (
        user_weeks.select(
            F.array_min("weeks").alias("cohort_week"), F.explode("weeks").alias("week")
        )
        .groupBy("cohort_week", "week")
        .count()
        .groupBy("cohort_week")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("week", "count"))).alias(
                "active"
            ),
            F.max("week").alias("last_week"),
        )
        .withColumn("last_week", F.max("last_week").over(Window.partitionBy()))
    )
    n_weeks = (F.datediff("last_week", "cohort_week") / 7).cast("int")
    cohort_size = F.try_element_at("active", "cohort_week")
    week = F.date_add("cohort_week", F.col("week_no") * 7)
    active_users = F.coalesce(F.try_element_at("active", week), F.lit(0))
    return cohorts.withColumn(
        "week_no", F.explode(F.sequence(F.lit(0), n_weeks))
    ).select(
        "cohort_week",
        "week_no",
        cohort_size.alias("cohort_users"),
        active_users.alias("active_users"),
        (active_users / cohort_size).alias("retention"),
    )
