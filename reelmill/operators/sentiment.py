"""Review sentiment scoring, trained on the star ratings that reviewers gave the same movies.

Sentiment is predicted by ridge regression on L2-normalized term frequencies.
Feature hashing fixes the number of features, so the model does not grow with the vocabulary.
"""

from datetime import datetime

from pyspark.ml import Pipeline
from pyspark.ml.feature import HashingTF, Normalizer
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmill.common.scratch import checkpoint
from reelmill.common.skew import salted_join
from reelmill.operators.interactions import PAIR_KEYS
from reelmill.operators.ratings import HIGHEST_RATING, LOWEST_RATING

WORD_VALUES = 2**17
# L2 regularization strength as a number of reviews, so its effect shrinks with more training data.
PRIOR_REVIEWS = 1.0
ITERATIONS = 30


def join_reviews_with_ratings(
    reviews: DataFrame, ratings: DataFrame, holdout_start: datetime
) -> DataFrame:
    """Deduplicate reviews by user, movie and non-null ``text``, and left join the ``rating``.

    If a user-movie pair's first review arrived at or after ``holdout_start``, all its reviews are
    marked ``held_out``, so no rating leaks between the training and test sets.
    """
    distinct_reviews = checkpoint(
        reviews.filter(F.col("text").isNotNull())
        .groupBy(*PAIR_KEYS, "text")
        .agg(F.min("kafka_timestamp").alias("arrived"))
    )
    pairs = (
        distinct_reviews.groupBy(*PAIR_KEYS)
        .agg((F.min("arrived") >= F.lit(holdout_start)).alias("held_out"))
        .join(ratings.select(*PAIR_KEYS, "rating"), PAIR_KEYS, "left")
    )
    return salted_join(distinct_reviews, pairs, PAIR_KEYS, "inner").select(
        *PAIR_KEYS, "text", "rating", "held_out"
    )


def with_sentiment(reviews: DataFrame) -> DataFrame:
    """Add ``sentiment``, the rating predicted from the lowercased review text alone.

    The model is trained on rated rows that are not held out; if there are none, ``sentiment`` is
    null. A review with only out-of-vocabulary words gets the intercept.
    """
    tokens = F.regexp_extract_all(F.lower("text"), F.lit(r"[\p{L}\p{M}]+"), 0)
    tokenized = checkpoint(reviews).withColumn("words", tokens)
    training_data = tokenized.filter(F.col("rating").isNotNull() & ~F.col("held_out"))
    n_examples = training_data.count()
    if not n_examples:
        return tokenized.select(
            *reviews.columns, F.lit(None).cast("double").alias("sentiment")
        )
    reg_param = PRIOR_REVIEWS / n_examples
    stages = [
        HashingTF(inputCol="words", outputCol="counts", numFeatures=WORD_VALUES),
        Normalizer(inputCol="counts", outputCol="features"),
        LinearRegression(
            labelCol="rating",
            regParam=reg_param,
            maxIter=ITERATIONS,
            standardization=False,
        ),
    ]
    predictions = Pipeline(stages=stages).fit(training_data).transform(tokenized)
    clipped_rating = F.least(
        F.greatest("prediction", F.lit(LOWEST_RATING)), F.lit(HIGHEST_RATING)
    )
    return predictions.select(*reviews.columns, clipped_rating.alias("sentiment"))
