"""Answers streaming requests of all kinds using the current model version.

Each micro-batch pins one published version, so a model can be retrained and published at any time
without a request failing or being answered from two different models.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from reelmill.common.scratch import checkpoint
from reelmill.operators.requests import answer_all_requests
from reelmill.schemas import REQUEST_SCHEMA
from reelmill.sources.messages import stream_table
from reelmill.sources.models import ModelRegistry
from reelmill.sources.versioned import TableSpec
from reelmill.streaming.runner import StreamOutput

ANSWERS = TableSpec(
    "answers",
    "request_id bigint, kind string, rank int, user_id bigint, movie_id bigint, title string, "
    "predicted_rating double, similar_user_id bigint, similarity double, model_version int",
)


def start(
    spark: SparkSession,
    requests_path: str,
    output: StreamOutput,
    registry: ModelRegistry,
    catalog: DataFrame,
) -> list[StreamingQuery]:
    """Start answering requests from existing and new files in ``requests_path``."""
    titles = checkpoint(catalog.select("movie_id", "title"))

    def answer_batch(batch: DataFrame, version: int) -> DataFrame:
        model_version = registry.current_version()
        answers = answer_all_requests(batch, registry.load(model_version), titles)
        return answers.withColumn("model_version", F.lit(model_version))

    request_stream = stream_table(spark, requests_path, REQUEST_SCHEMA)
    return [output.commit(request_stream, {ANSWERS: answer_batch}, has_state=False)]


def read(spark: SparkSession, output: StreamOutput) -> DataFrame:
    """Return all committed answers, each with the model version that produced it."""
    return ANSWERS.open(spark, output.tables).read()
