"""Refreshes a user's stored recommendations whenever they watch a movie.

The state holds each user's set of watched movies that are in the model. The historical watch table
is loaded into state once, as a second stream, so batches never rescan it. The state is tied to one
model: use a new output to switch models.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from reelmill.common.ranking import latest_per_key
from reelmill.common.skew import broadcast_if_small
from reelmill.model import FactorModel
from reelmill.operators.events import filter_valid_events
from reelmill.operators.interactions import PAIR_KEYS
from reelmill.operators.recommend import (
    ENTRIES_TYPE,
    explode_recommendations,
    build_recommendation_lists,
    get_user_vectors,
)
from reelmill.schemas import WATCHES
from reelmill.sources.messages import MessageSource, stream_table
from reelmill.sources.versioned import TableSpec
from reelmill.streaming.inputs import read_event_stream
from reelmill.streaming.runner import StreamOutput

FRESH_RECOMMENDATIONS = TableSpec(
    "fresh_recommendations",
    f"user_id bigint, recommendations {ENTRIES_TYPE}, version bigint",
    merge=lambda df: latest_per_key(df, ["user_id"], ["version"]),
)


def start(
    spark: SparkSession,
    source: MessageSource,
    output: StreamOutput,
    model: FactorModel,
    history: str,
    n: int = 10,
) -> list[StreamingQuery]:
    """Start refreshing each user's top ``n`` unseen movies. ``history`` is the watch table path."""
    historical = stream_table(spark, history, WATCHES.table_schema).withColumn(
        "is_live", F.lit(False)
    )
    live = read_event_stream(spark, source, WATCHES).withColumn("is_live", F.lit(True))
    watches = filter_valid_events(
        historical.select(*PAIR_KEYS, "is_live").union(
            live.select(*PAIR_KEYS, "is_live")
        )
    )
    # Collect only IDs known to the model, so each set is bounded by the model's movie count.
    model_movie_ids = broadcast_if_small(
        model.movies.select(F.col("id").alias("movie_id"), "id")
    )
    active_users = (
        watches.join(model_movie_ids, "movie_id", "left")
        .groupBy("user_id")
        .agg(F.collect_set("id").alias("seen"), F.bool_or("is_live").alias("is_live"))
        .filter("is_live")
    )

    def refresh_recommendations(updated_users: DataFrame, version: int) -> DataFrame:
        seen = updated_users.select("user_id", F.explode("seen").alias("movie_id"))
        recommendations = build_recommendation_lists(
            get_user_vectors(model, updated_users), model.movies, n, seen
        )
        return recommendations.withColumn("version", F.lit(version).cast("bigint"))

    return [
        output.commit(active_users, {FRESH_RECOMMENDATIONS: refresh_recommendations})
    ]


def read(spark: SparkSession, output: StreamOutput) -> DataFrame:
    """Return current recommendations as ranked rows for users in the model with a live watch."""
    return explode_recommendations(
        FRESH_RECOMMENDATIONS.open(spark, output.tables).read()
    )
