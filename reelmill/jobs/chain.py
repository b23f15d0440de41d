"""End-to-end recommendation pipeline. Each stage reads the output of the previous stage."""

from pyspark.sql import DataFrame, SparkSession

from reelmill.common import files
from reelmill.common.scratch import checkpoint
from reelmill.functions.text import UNKNOWN_TITLE
from reelmill.jobs.loading import load_catalog
from reelmill.jobs.training import build_implicit_ratings
from reelmill.model import AlsSettings
from reelmill.operators import als
from reelmill.operators.catalog import with_titles
from reelmill.operators.recommend import recommend_movies
from reelmill.schemas import WATCHES
from reelmill.sources.messages import MessageSource
from reelmill.sources.models import save_model
from reelmill.streaming import ingest
from reelmill.streaming.runner import StreamOutput, supervise_queries


def run_recommendation_pipeline(
    spark: SparkSession,
    movie_export_path: str,
    source: MessageSource,
    workspace: str,
    settings: AlsSettings = AlsSettings(),
    n: int = 10,
) -> DataFrame:
    """Load the catalog, ingest available messages, train and save a model, and score all users.

    Creates the ``tables``, ``progress`` and ``model`` folders in the workspace. Subsequent runs
    ingest incrementally and replace the model with one trained on the full history.
    """
    tables_folder = files.join_path(workspace, "tables")
    catalog = load_catalog(spark, movie_export_path, tables_folder)

    output = StreamOutput(
        tables_folder, files.join_path(workspace, "progress"), interval=None
    )
    supervise_queries(ingest.start(spark, source, output))

    ratings = checkpoint(
        build_implicit_ratings(output.read(spark, WATCHES.table, WATCHES.table_schema))
    )
    saved_model = save_model(
        als.fit(ratings, settings), files.join_path(workspace, "model")
    )

    recommendations = with_titles(
        recommend_movies(saved_model, n), catalog, UNKNOWN_TITLE
    )
    return recommendations.select("user_id", "rank", "movie_id", "title", "score")
