"""Train compression dictionaries, calibrate their thresholds, and score documents for toxicity."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from reelmill.common.frames import task_count, union_all
from reelmill.llm.frames import materialize, temp_column_name
from reelmill.llm.text import text_or_empty
from reelmill.llm.toxicity import dictionaries
from reelmill.llm.toxicity.dictionaries import (
    WINDOW_BYTES,
    Dictionaries,
    normalize_text,
    compression_savings,
)

# Calibration defaults: about one discriminative word per two windows, or three in one window.
_DEFAULT_SPREAD_THRESHOLD = 2.0
_DEFAULT_PEAK_THRESHOLD = 16.0
_SPREAD_THRESHOLDS = _DEFAULT_SPREAD_THRESHOLD * 2 ** np.linspace(-4, 6, 101)
_CALIBRATION_STRIDE = 3
_STEEPNESS = 4


@dataclass(frozen=True)
class ToxicityModel:
    """Two dictionaries and the compression savings at which a text is classified as toxic.

    ``spread_threshold`` applies to total savings divided by the square root of the window count.
    ``peak_threshold`` applies to the top window, to catch a single toxic passage in a long text.
    """

    dictionaries: Dictionaries
    spread_threshold: float
    peak_threshold: float


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, max_per_class: int = 3_000
) -> ToxicityModel:
    """Fit a model on the labelled documents. ``labels`` has the columns ``doc_id`` and ``toxic``.

    At most ``max_per_class`` documents per class are sampled by id hash. Thresholds are calibrated
    on a held-out third of the sample, using dictionaries trained on the rest. The final
    dictionaries use the full sample.

    Labels with a null id or value are ignored, and an id with conflicting labels is toxic.
    Duplicate ids use the lexicographically greatest text. If either class has no examples, every
    text scores 0.
    """
    labels_by_doc = labels.dropna(subset=["doc_id", "toxic"]).groupBy("doc_id")
    deduped_labels = labels_by_doc.agg(
        F.bool_or(F.col("toxic").cast("boolean")).alias("toxic")
    )
    sampled_labels = union_all(
        deduped_labels.filter(F.col("toxic") == is_toxic)
        .orderBy(F.xxhash64("doc_id"))
        .limit(max_per_class)
        for is_toxic in (True, False)
    )
    examples = materialize(
        docs.select("doc_id", text_or_empty().alias("text"))
        .join(F.broadcast(sampled_labels), "doc_id")
        .groupBy("doc_id", "toxic")
        .agg(normalize_text(F.max("text")).alias("plain"))
        .withColumn("calibrates", F.pmod(F.hash("doc_id"), _CALIBRATION_STRIDE) == 0)
        .repartition(task_count(docs.sparkSession)),
        "toxicity_examples",
    )
    counts = materialize(dictionaries.count_word_contexts(examples), "toxicity_words")
    holdout_savings = compression_savings(
        F.col("plain"),
        dictionaries.train_dictionaries(counts.filter(~F.col("calibrates"))),
    )
    calibration_df = examples.filter("calibrates").select(
        "toxic", holdout_savings.alias("saved")
    )
    calibration_rows = calibration_df.select(
        "toxic", _spread_score(F.col("saved")), "saved.peak"
    ).collect()
    return ToxicityModel(
        dictionaries.train_dictionaries(counts),
        *_calibrate_thresholds(calibration_rows),
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a ``toxicity`` score from 0 to 1, where 0.5 corresponds to reaching either threshold.

    Scores depend only on the text, so duplicate rows score the same. Null and empty texts score 0.
    """
    temp_column = temp_column_name()
    savings = F.col(temp_column)
    threshold_ratio = F.greatest(
        _spread_score(savings) / model.spread_threshold,
        savings["peak"] / model.peak_threshold,
        F.lit(0.0),
    )
    return (
        docs.withColumn(
            temp_column,
            compression_savings(normalize_text(text_or_empty()), model.dictionaries),
        )
        .withColumn("toxicity", 1 - 1 / (1 + threshold_ratio**_STEEPNESS))
        .drop(temp_column)
    )


def _spread_score(savings: Column) -> Column:
    return savings["total"] / F.sqrt(1 + savings["size"] / WINDOW_BYTES)


def _calibrate_thresholds(calibration_rows: Sequence[Row]) -> tuple[float, float]:
    """Choose the spread and peak thresholds from (toxic, spread, peak) calibration rows.

    The peak threshold is set well above nearly all non-toxic texts. The spread threshold minimizes
    misclassifications, with a penalty of one error per factor of two away from the default.
    """
    labels, spread, peak = np.array(calibration_rows, float).reshape(-1, 3).T
    is_toxic = labels > 0
    non_toxic_peak = np.quantile(peak[~is_toxic], 0.999) if not is_toxic.all() else 0
    error_counts = ((spread >= _SPREAD_THRESHOLDS[:, None]) != is_toxic).sum(axis=1)
    best_index = np.argmin(
        error_counts + np.abs(np.log2(_SPREAD_THRESHOLDS / _DEFAULT_SPREAD_THRESHOLD))
    )
    return float(_SPREAD_THRESHOLDS[best_index]), float(
        max(_DEFAULT_PEAK_THRESHOLD, 1.5 * non_toxic_peak)
    )
