"""Enriches each incoming watch with the movie title and the model's prediction.

A stream-static join would shuffle all user vectors for every batch and skew a shared account's
watches onto one task. Joining per micro-batch lets the join strategy adapt to each batch's data.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from reelmill.common.scratch import checkpoint
from reelmill.model import FactorModel
from reelmill.operators.catalog import with_titles
from reelmill.operators.evaluation import predict_events
from reelmill.operators.events import filter_valid_events
from reelmill.operators.interactions import PAIR_KEYS
from reelmill.schemas import WATCHES
from reelmill.sources.messages import MessageSource
from reelmill.sources.versioned import TableSpec
from reelmill.streaming.inputs import read_event_stream
from reelmill.streaming.runner import StreamOutput

SCORED_WATCHES = TableSpec(
    "scored_watches",
    "partition_no int, offset_no bigint, user_id bigint, movie_id bigint, event_time timestamp, "
    "title string, prediction double",
)


def start(
    spark: SparkSession,
    source: MessageSource,
    output: StreamOutput,
    model: FactorModel,
    catalog: DataFrame,
) -> list[StreamingQuery]:
    """Start scoring valid watches. Restart the job to use a different model or catalog."""
    titles = checkpoint(catalog.select("movie_id", "title"))

    def score_batch(batch: DataFrame, version: int) -> DataFrame:
        return with_titles(predict_events(batch, model), titles)

    watches = filter_valid_events(read_event_stream(spark, source, WATCHES))
    watches = watches.select("partition_no", "offset_no", *PAIR_KEYS, "event_time")
    return [output.commit(watches, {SCORED_WATCHES: score_batch}, has_state=False)]


def read(spark: SparkSession, output: StreamOutput) -> DataFrame:
    """Return the scored watches. The prediction is null for users or movies not in the model."""
    return SCORED_WATCHES.open(spark, output.tables).read()
