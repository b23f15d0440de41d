"""Compute signals in one pass, fit the label model on vote counts, and score each document."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmill.llm.frames import (
    select_with_carried_columns,
    document_key,
    materialize,
    temp_column_name,
)
from reelmill.llm.quality import label_model, signals
from reelmill.llm.quality.rules import RULES, Rule

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
# Fitting collects one count per vote pattern to the driver, so at most 3**MAX_RULES rows.
MAX_RULES = 10


def score_quality(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    min_probability: float = 0.5,
    carry: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Return each row's ``carry`` columns, signal counts, ``votes``, score and filter flags.

    ``quality`` is the probability that a text is good, given the votes and the rules' accuracies on
    this corpus, so one bad vote does not necessarily reject it. ``base_failed`` flags texts that
    are too short (including null and empty) or too repetitive, regardless of the votes. ``kept`` is
    true for the remaining texts whose ``quality`` is at least ``min_probability``.

    Ids do not affect scoring. Duplicate rows all count in the fit and get the same result.
    """
    if not 0 < len(rules) <= MAX_RULES:
        raise ValueError(f"Give 1 to {MAX_RULES} rules, not {len(rules)}")
    signals_df = materialize(signals.compute_signals(docs, carry), "quality_signals")
    votes_df = signals_df.withColumn("votes", F.array(*(rule.vote() for rule in rules)))
    histogram = {
        tuple(votes): n for votes, n in votes_df.groupBy("votes").count().collect()
    }
    quality = label_model.fit(histogram, len(rules)).probability_column(F.col("votes"))
    is_repetitive = 100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col(
        "n_words"
    )
    base_failed = (F.col("n_words") < MIN_WORDS) | is_repetitive
    scored_df = votes_df.withColumns(
        {
            "quality": quality,
            "base_failed": base_failed,
            "kept": ~base_failed & (quality >= min_probability),
        }
    )
    return select_with_carried_columns(scored_df, scored_df.drop("carried").columns)


def drop_low_quality(
    docs: DataFrame, rules: Sequence[Rule] = RULES, min_probability: float = 0.5
) -> DataFrame:
    """Return the input rows that ``score_quality`` marks as ``kept``, unchanged."""
    join_key = temp_column_name()
    keyed_df = docs.withColumn(join_key, document_key())
    rejected_df = score_quality(
        keyed_df, rules, min_probability, carry=[join_key]
    ).filter(~F.col("kept"))
    return keyed_df.join(
        rejected_df.select(join_key).distinct(), join_key, "left_anti"
    ).drop(join_key)
