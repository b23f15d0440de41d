"""Tests for quality metrics, the label model, and predictions against unseen labels."""

import math
from collections import Counter
from itertools import product

import pytest

from reelmill.llm import queries
from reelmill.llm.quality import drop_low_quality, label_model, score_quality
from reelmill.llm.quality.rules import ABSTAIN, BAD, GOOD
from tests.comparison import collect_sorted_rows
from tests.llm.made_up import ascii_words, make_documents_df, prose, read_texts, words


def compute_reference_metrics(text):
    tokens = ascii_words(text)
    lines = [line for line in text.split("\n") if ascii_words(line)]
    trigrams = list(zip(tokens, tokens[1:], tokens[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        i + offset
        for i, gram in enumerate(trigrams)
        if counts[gram] > 1
        for offset in range(3)
    }
    return (
        len(tokens),
        sum(map(len, tokens)),
        sum(character in "#*$%&|<>" for character in text),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(tokens) < 50 or 100 * len(repeated_positions) > 50 * len(tokens),
    )


def test_metrics_match_reference_implementation(spark, corpus_with):
    half_repeated = " ".join(words(1, 15) * 2 + words(2, 30))
    data_dir = corpus_with(
        half_repeated, "w " * 50_000, "x\n \nx\n \nx \n<a>|#", prose(3, 50)
    )
    result = queries.quality_verdicts(spark, data_dir)
    expected = [
        (doc_id, *compute_reference_metrics(text))
        for doc_id, text in read_texts(data_dir).items()
    ]
    assert collect_sorted_rows(result.drop("kept", "quality")) == expected
    assert result.filter("base_failed AND kept").isEmpty()


def test_predictions_agree_with_labels(spark, larger_sample_dir):
    labels = spark.read.parquet(f"{larger_sample_dir}/labels.parquet")
    predictions = queries.quality_verdicts(spark, larger_sample_dir).filter(
        "NOT base_failed"
    )
    confusion = Counter(
        collect_sorted_rows(
            predictions.join(labels, "doc_id").select(labels.quality, "kept")
        )
    )
    assert confusion[1, False] <= 0.01 * confusion[1, True]
    assert confusion[0, True] <= 0.05 * confusion[0, False]


def test_label_model_recovers_known_accuracies_without_labels():
    accuracy_on_good = (0.95, 0.9, 0.99, 0.7)
    accuracy_on_bad = (0.9, 0.6, 0.5, 0.8)
    coverage = 0.8

    def likelihood(votes, label, accuracies):
        return math.prod(
            (
                1 - coverage
                if vote == ABSTAIN
                else coverage * (accuracy if vote == label else 1 - accuracy)
            )
            for vote, accuracy in zip(votes, accuracies)
        )

    histogram = {
        votes: round(
            1e7
            * (
                0.8 * likelihood(votes, GOOD, accuracy_on_good)
                + 0.2 * likelihood(votes, BAD, accuracy_on_bad)
            )
        )
        for votes in product((GOOD, ABSTAIN, BAD), repeat=4)
    }
    model = label_model.fit(histogram, 4)
    assert model.good_share == pytest.approx(0.8, abs=0.005)
    assert model.accuracy_on_good == pytest.approx(accuracy_on_good, abs=0.005)
    assert model.accuracy_on_bad == pytest.approx(accuracy_on_bad, abs=0.005)


def test_keeps_documents_with_one_bad_vote_and_drops_those_with_several(spark):
    # Synthetic low-quality text: every word has a symbol suffix.
    low_quality = [
        " ".join(f"{word}$$$" for word in words(seed, 60)) for seed in range(8)
    ]
    unpunctuated = prose(99).replace(".", "")
    docs = make_documents_df(
        spark, [unpunctuated, *map(prose, range(40)), *low_quality]
    )
    scored = score_quality(docs).orderBy("doc_id").collect()
    assert BAD in scored[0].votes
    assert [row.kept for row in scored] == [True] * 41 + [False] * 8


def test_drops_only_null_and_empty_texts_from_clean_corpus(spark):
    valid_rows = [
        (None, prose(1)),
        (2, prose(2)),
        (2, prose(2)),
        (3, prose(3).replace(".", "")),
    ]
    assert (
        collect_sorted_rows(
            drop_low_quality(
                make_documents_df(spark, [*valid_rows, (4, None), (5, "")])
            )
        )
        == valid_rows
    )
