"""Tests for PII detection. All names, numbers and addresses are fictitious."""

import re
from hashlib import sha256
from itertools import product

import numpy as np
import pytest

from reelmill.llm import pii, queries
from reelmill.llm.pii import crf
from tests.comparison import collect_sorted_rows
from tests.llm.made_up import make_documents_df, read_texts

EDGE_CASE_PII_TEXTS = (
    "😀 a@b.c_d@e.f x@y x@@y.z a.b+c@d-e.f.g. q@w@e.rt",
    "1.2.3.4.5.6.7.8 256.1.1.1.1 0001.2.3.255 1.2.3 1.2..3.4.5.6",
    "4111 1111 1111 1111, 4111-1111-1111-1112, 1 4111111111111111, 4111  1111 1111 1111",
    "+1 (555) 010-0199. +12345678 +1234567890123456 +44 20 7946 0000 +1+123456789",
    "9" * 50_000 + " " + "a" * 50_000 + "@ " + "0" * 5_000 + "7.1.1.1",
)
UNSEEN_EXAMPLES = {
    "Ask Dr. Élodie Marchand about it.": [("name", "Élodie Marchand")],
    "😀 She moved to 221 Quarry Road, near the mill.": [("address", "221 Quarry Road")],
    "His number is 078-05-1120 and he was born 12/03/1980.": [
        ("birth_date", "12/03/1980"),
        ("national_id", "078-05-1120"),
    ],
    "First line\nReach us on (555) 010-4477 today": [("local_phone", "(555) 010-4477")],
    "write to kim [at] example [dot] org": [
        ("spelled_email", "kim [at] example [dot] org")
    ],
    "The Annual Report Of The Board came out on 12/03/1980 and cost $15.": [],
}


def find_reference_spans(text):
    def extract_digits(match):
        return [int(digit) for digit in re.findall("[0-9]", match)]

    def passes_luhn(match):
        doubled = (
            str(digit * (1 + index % 2))
            for index, digit in enumerate(extract_digits(match)[::-1])
        )
        return sum(map(int, "".join(doubled))) % 10 == 0

    detectors = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (r"[0-9]+(\.[0-9]+){3}", lambda m: max(map(float, m.split("."))) <= 255),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda m: 13 <= len(extract_digits(m)) <= 19 and passes_luhn(m),
        ),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda m: 9 <= len(extract_digits(m)) <= 15,
        ),
    }
    # Mask long character runs, where the reference patterns take quadratic time and match nothing.
    text = re.sub(r"([9ax])\1{1000,}", lambda run: "!" * len(run[0]), text)
    return [
        [
            f"{kind}:{m.start()}:{m.end()}"
            for m in re.finditer(pattern, text)
            if is_valid(m[0])
        ]
        for kind, (pattern, is_valid) in detectors.items()
    ]


@pytest.fixture(scope="module")
def tagger(spark):
    return pii.fit_tagger(pii.seed_examples(spark))


def test_query_matches_reference_patterns_with_no_extra_spans_in_ordinary_text(
    spark, corpus_with
):
    data_dir = corpus_with(*EDGE_CASE_PII_TEXTS)
    actual = collect_sorted_rows(queries.personal_data_spans(spark, data_dir))
    for (doc_id, text), (*summary, spans) in zip(
        read_texts(data_dir).items(), actual, strict=True
    ):
        spans_by_kind = find_reference_spans(text)
        reference_spans = ",".join(
            span for kind_spans in spans_by_kind for span in kind_spans
        )
        assert summary == [
            doc_id,
            *map(len, spans_by_kind),
            sha256(reference_spans.encode()).hexdigest(),
        ]
        assert (
            spans.startswith(reference_spans)
            if text in EDGE_CASE_PII_TEXTS
            else spans == reference_spans
        )


def test_tagger_detects_pii_not_covered_by_patterns(spark, tagger):
    tagged = pii.find_personal_data(
        make_documents_df(spark, [None, *UNSEEN_EXAMPLES, *UNSEEN_EXAMPLES]), tagger
    ).collect()
    for row in tagged:
        spans = [
            (span.kind, row.text[span.start : span.end]) for span in row.personal_data
        ]
        assert spans == UNSEEN_EXAMPLES.get(row.text, [])


def test_tagger_has_high_exact_match_accuracy_on_held_out_examples(spark, tagger):
    examples = pii.seed_examples(spark, seed=1).collect()
    predictions = tagger.spans([example.text for example in examples])
    exact_matches = [
        spans == list(map(tuple, row.spans))
        for spans, row in zip(predictions, examples)
    ]
    assert np.mean(exact_matches) > 0.98


def test_tagger_trained_on_empty_data_returns_no_spans(spark):
    assert pii.fit_tagger(pii.seed_examples(spark).limit(0)).spans(
        ["Dr. Ann Lee", ""]
    ) == [[], []]


def test_viterbi_and_gradient_match_brute_force_reference():
    rng = np.random.default_rng(0)
    lines = [range(0, 1), range(1, 6), range(6, 9)]
    batch = crf.SequenceBatch(
        np.array([0, 1, 6]), rng.integers(4, size=(2, 9)), np.eye(4)
    )
    weights = crf.Weights(rng.normal(size=(2, 3, 4)), rng.normal(size=(3, 3)))
    true_tags = rng.integers(3, size=9)

    def score_all_paths(weights, line):
        emissions = batch.scores(weights)
        return {
            tags: emissions[tags, line].sum()
            + weights.transitions[tags[:-1], tags[1:]].sum()
            for tags in product(range(3), repeat=len(line))
        }

    def log_likelihood(weights):
        scored_lines = [
            (score_all_paths(weights, line), tuple(true_tags[line])) for line in lines
        ]
        return sum(
            scores[tags] - np.logaddexp.reduce(list(scores.values()))
            for scores, tags in scored_lines
        )

    best_paths = [
        max(scores, key=scores.get)
        for scores in (score_all_paths(weights, line) for line in lines)
    ]
    assert crf.viterbi(batch, weights).tolist() == [
        tag for tags in best_paths for tag in tags
    ]
    perturbations = [1e-6 * rng.normal(size=values.shape) for values in weights]
    finite_difference = log_likelihood(
        crf.Weights(*map(np.add, weights, perturbations))
    ) - log_likelihood(weights)
    gradients = crf.gradient(batch, true_tags, weights)
    assert finite_difference == pytest.approx(
        sum(map(np.vdot, gradients, perturbations)), rel=1e-3
    )
