"""Estimate each rule's accuracy from inter-rule agreement, without ground-truth labels.

This is the model of Dawid and Skene (1979): a text is good or bad, and each rule has a separate
accuracy for each class when it does not abstain. Texts with the same votes are interchangeable,
so the counts per vote pattern are a sufficient statistic for the whole corpus.
"""

import math
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from reelmill.llm.quality.rules import ABSTAIN, BAD, GOOD

Votes = tuple[int, ...]

MAX_ITERATIONS = 200
_CONVERGENCE_TOLERANCE = 1e-7
# Pseudocounts of (correct, incorrect) votes stabilize estimates for a class with few or no texts.
_PRIOR_ON_GOOD = (19, 1)
_PRIOR_ON_BAD = (2, 2)


@dataclass(frozen=True)
class LabelModel:
    """The prior probability of a good text, and each rule's accuracy on good and bad texts."""

    good_share: float
    accuracy_on_good: tuple[float, ...]
    accuracy_on_bad: tuple[float, ...]

    def evidence(self, rule: int, vote: int) -> float:
        """Return a vote's good-to-bad log-likelihood ratio, or 0 for a rule worse than chance."""
        sensitivity = self.accuracy_on_good[rule]
        specificity = self.accuracy_on_bad[rule]
        if vote == ABSTAIN or sensitivity + specificity <= 1:
            return 0.0
        return math.log(
            sensitivity / (1 - specificity)
            if vote == GOOD
            else (1 - sensitivity) / specificity
        )

    def probability(self, votes: Votes) -> float:
        """Return the posterior probability that a text with these votes is good."""
        log_likelihood_ratio = sum(
            self.evidence(rule, vote) for rule, vote in enumerate(votes)
        )
        return 1 / (1 + (1 / self.good_share - 1) * math.exp(-log_likelihood_ratio))

    def probability_column(self, votes: Column) -> Column:
        """Compute ``probability`` for a column of vote arrays."""
        log_likelihood_ratio = sum(
            F.lit([self.evidence(rule, vote) for vote in (BAD, ABSTAIN, GOOD)])[
                votes[rule] - BAD
            ]
            for rule in range(len(self.accuracy_on_good))
        )
        return 1 / (1 + (1 / self.good_share - 1) * F.exp(-log_likelihood_ratio))


def fit(histogram: Mapping[Votes, int], n_rules: int) -> LabelModel:
    """Fit by expectation-maximization. Initially, each bad vote halves a text's P(good)."""
    posterior = {votes: 0.5 ** votes.count(BAD) for votes in sorted(histogram)}
    for _ in range(MAX_ITERATIONS):
        good_counts = {
            votes: histogram[votes] * p_good for votes, p_good in posterior.items()
        }
        bad_counts = {
            votes: histogram[votes] * (1 - p_good)
            for votes, p_good in posterior.items()
        }
        model = LabelModel(
            (sum(good_counts.values()) + 1) / (sum(histogram.values()) + 2),
            tuple(
                _estimate_accuracy(good_counts, rule, GOOD, _PRIOR_ON_GOOD)
                for rule in range(n_rules)
            ),
            tuple(
                _estimate_accuracy(bad_counts, rule, BAD, _PRIOR_ON_BAD)
                for rule in range(n_rules)
            ),
        )
        previous, posterior = posterior, {
            votes: model.probability(votes) for votes in posterior
        }
        if all(
            abs(posterior[votes] - previous[votes]) < _CONVERGENCE_TOLERANCE
            for votes in posterior
        ):
            break
    return model


def _estimate_accuracy(
    counts: Mapping[Votes, float], rule: int, label: int, prior: tuple[int, int]
) -> float:
    n_correct = prior[0] + sum(n for votes, n in counts.items() if votes[rule] == label)
    n_incorrect = prior[1] + sum(
        n for votes, n in counts.items() if votes[rule] == -label
    )
    return n_correct / (n_correct + n_incorrect)
