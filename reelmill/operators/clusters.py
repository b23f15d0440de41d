"""Cluster users into audience segments with similar preferences."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmill.common.scratch import checkpoint
from reelmill.functions.vectors import (
    aggregate_elementwise,
    is_nonzero_vector,
    squared_distance,
    unit_vector,
)
from reelmill.model import FactorModel


def cluster_users(model: FactorModel, k: int = 8, seed: int = 42) -> DataFrame:
    """Group users into at most ``k`` clusters using k-means on their normalized factor vectors.

    Magnitude reflects how much a user watches rather than what, so vectors are scaled to unit norm
    and zero vectors are excluded. ``squared_distance`` is measured to the user's cluster centroid.
    """
    rank = model.rank
    normalized_df = checkpoint(
        model.users.filter(is_nonzero_vector("features")).select(
            F.col("id").alias("user_id"), unit_vector("features", rank).alias("taste")
        )
    )
    # MLlib's k-means fails on fewer than two distinct points.
    if normalized_df.agg(F.min("taste") != F.max("taste")).first()[0]:
        features_df = normalized_df.withColumn("features", array_to_vector("taste"))
        assignments = (
            KMeans(k=k, seed=seed, predictionCol="cluster_no")
            .fit(features_df)
            .transform(features_df)
        )
    else:
        assignments = normalized_df.withColumn("cluster_no", F.lit(0))
    # Recompute the centroids because the fitted centers lag one step behind the final assignment.
    centroids = assignments.groupBy("cluster_no").agg(
        aggregate_elementwise("avg", "taste", rank).alias("mean")
    )
    distance = squared_distance("taste", "mean", rank).alias("squared_distance")
    return assignments.join(F.broadcast(centroids), "cluster_no").select(
        "user_id", "cluster_no", distance
    )
