"""Serves request replies and popularity rankings from a single loaded model.

Unlike ``answers``, which tracks a model registry and writes only displayable results, this service
pins the model it was created with and replies to every request, even when there are no results.
"""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from reelmill.common.scratch import checkpoint
from reelmill.operators import recommend, requests
from reelmill.schemas import REQUEST_SCHEMA
from reelmill.sources.messages import stream_table
from reelmill.sources.models import load_model
from reelmill.sources.tables import create_literal_df
from reelmill.sources.versioned import TableSpec
from reelmill.streaming.runner import StreamOutput

REPLIES = TableSpec(
    "replies",
    "kind string, request_id bigint, rank int, answer_id bigint, value double",
)
POPULARITY_LISTS = {
    "popular_best": recommend.popular_by_best_score,
    "popular_mean": recommend.popular_by_mean_score,
}


class RecommendationService:
    """Serves from a checkpointed copy of a saved model, so the original can be safely overwritten.

    Initialization fails if no model exists at ``model_path``.
    """

    def __init__(self, spark: SparkSession, model_path: str) -> None:
        model = load_model(spark, model_path)
        self.spark = spark
        self.model = replace(
            model, users=checkpoint(model.users), movies=checkpoint(model.movies)
        )

    def start(self, requests_path: str, output: StreamOutput) -> list[StreamingQuery]:
        """Start replying exactly once to each existing or new request in ``requests_path``."""
        request_stream = stream_table(self.spark, requests_path, REQUEST_SCHEMA)
        transforms = {
            REPLIES: lambda batch, version: requests.build_replies(batch, self.model)
        }
        return [output.commit(request_stream, transforms, has_state=False)]

    def popular(self, kind: str, n: int = 10) -> DataFrame:
        """Return the top ``n`` of a ``POPULARITY_LISTS`` ranking as a reply with no request ID."""
        entries = POPULARITY_LISTS[kind](self.model, n).toDF(
            "rank", "answer_id", "value"
        )
        request = create_literal_df(
            self.spark, "kind string, request_id bigint", [(kind, None)]
        )
        return requests.explode_replies(
            request, entries.withColumn("kind", F.lit(kind)), ["kind"]
        )


def read(spark: SparkSession, output: StreamOutput) -> DataFrame:
    """Return all committed replies."""
    return REPLIES.open(spark, output.tables).read()
