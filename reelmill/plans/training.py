"""Queries that fit, update or evaluate a model."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmill.common.scratch import checkpoint, new_scratch_path
from reelmill.jobs import chain, release, training
from reelmill.operators import als, evaluation
from reelmill.operators.events import filter_valid_events
from reelmill.operators.interactions import compute_marginals, count_watches_per_pair
from reelmill.operators.least_squares import fold_in_users
from reelmill.plans.inputs import DataFolder
from reelmill.sources.exports import MOVIES
from reelmill.sources.models import ModelRegistry


def recommender_train(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the training job and return each pair with its train/test label, prediction and the RMSE."""
    run = training.train_recommender(spark, data_dir, new_scratch_path(spark, "model"))
    return run.predictions.withColumn("rmse", F.lit(run.rmse).cast("double"))


def events_to_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full pipeline on the backlog and return ten recommendations per viewer, with titles."""
    data = DataFolder(spark, data_dir)
    return chain.run_recommendation_pipeline(
        spark,
        data.path(MOVIES.line_table),
        data.backlog(),
        new_scratch_path(spark, "chain"),
    )


def model_fit_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit ALS on all watches and return the user and movie factors, each with its pair count."""
    ratings = checkpoint(
        training.build_implicit_ratings(DataFolder(spark, data_dir).raw())
    )
    factors = als.fit(ratings).vectors()
    float_factors = factors.withColumn(
        "features", factors["features"].cast("array<float>")
    )
    return compute_marginals(ratings).join(float_factors, ["side", "id"])


def model_fit_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's latest star ratings with predictions based on their earlier ratings."""
    return training.predict_latest_ratings(DataFolder(spark, data_dir).ratings())


def model_param_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grid-search six configurations on stored watches, report backlog errors and save the best model."""
    data = DataFolder(spark, data_dir)
    return training.run_grid_search(
        data.raw(), data.backlog_watches(), new_scratch_path(spark, "model")
    )


def model_warm_retrain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Warm-start five iterations from the saved movie factors and return one row per component."""
    data = DataFolder(spark, data_dir)
    return _explode_components(
        training.retrain_with_warm_start(data.raw(), data.model()).vectors()
    )


def model_release_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run a release on a copy of the saved model.

    Returns both models' recommendations and hits, along with the winning model.
    """
    data = DataFolder(spark, data_dir)
    registry = ModelRegistry(spark, new_scratch_path(spark, "models"))
    registry.publish(data.model())
    result = release.release_if_better(
        data.raw(),
        data.backlog_watches(),
        registry.folder,
        new_scratch_path(spark, "decisions"),
    )
    return result.lists.withColumn("live_model", F.lit(result.winner))


def model_fold_in_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fold in backlog users who are new to the model and return one row per factor component."""
    data = DataFolder(spark, data_dir)
    user_factors = fold_in_users(
        training.build_implicit_ratings(data.backlog_watches()), data.model()
    )
    return _explode_components(user_factors).withColumnRenamed("id", "user_id")


def model_predict_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each watched pair whose user and movie are both in the saved model."""
    return _predict_watched_pairs(spark, data_dir).dropna(subset="prediction")


def model_top_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten watched pairs by the saved model's prediction."""
    return evaluation.get_top_predictions(_predict_watched_pairs(spark, data_dir))


def model_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the saved model's RMSE against the watch counts."""
    return evaluation.compute_prediction_error(_predict_watched_pairs(spark, data_dir))


def ranking_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the model's top ten on the backlog's new watches against a popularity baseline."""
    data = DataFolder(spark, data_dir)
    new_watches = filter_valid_events(data.backlog_watches())
    return evaluation.compute_ranking_metrics(data.model(), data.valid(), new_watches)


def recs_catalog_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare how often each movie is recommended with its actual audience size."""
    data = DataFolder(spark, data_dir)
    return evaluation.compute_catalog_exposure(data.model(), data.valid())


def _predict_watched_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    data = DataFolder(spark, data_dir)
    return evaluation.predict(count_watches_per_pair(data.valid()), data.model())


def _explode_components(factors: DataFrame) -> DataFrame:
    exploded = factors.select(
        "*", F.posexplode("features").alias("component", "weight")
    )
    return exploded.drop("features").withColumn("component", F.col("component") + 1)
