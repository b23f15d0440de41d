"""A linear-chain conditional random field (Lafferty, McCallum and Pereira, 2001).

Sequences are concatenated into a batch, and each vectorized NumPy step advances all of them by one
word. Score matrices have a row per tag and a column per word.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

_ITERATIONS = 80
_LEARNING_RATE = 0.5
_L2_PENALTY = 0.05


class Weights(NamedTuple):
    """Feature weights by (context offset, tag, feature) and transitions by (tag, next tag)."""

    features: np.ndarray
    transitions: np.ndarray


class SequenceBatch(NamedTuple):
    """Concatenated sequences: start indices, each word's context types, and features per type."""

    starts: np.ndarray
    types: np.ndarray
    incidence: np.ndarray

    def steps(self, backward: bool = False) -> Iterator[np.ndarray]:
        """Yield the word indices of all sequences at each time step, from the second word on.

        If ``backward`` is set, the steps are yielded in reverse order.
        """
        lengths = np.diff(self.starts, append=self.types.shape[1])
        sorted_starts = self.starts[np.argsort(-lengths, kind="stable")]
        n_active = len(lengths) - np.cumsum(np.bincount(lengths))
        positions = range(1, lengths.max(initial=0))
        for position in reversed(positions) if backward else positions:
            yield sorted_starts[: n_active[position]] + position

    def scores(self, weights: Weights) -> np.ndarray:
        """Return the emission score of each tag for each word."""
        type_scores = weights.features @ self.incidence.T
        return sum(
            table.take(types, axis=1) for table, types in zip(type_scores, self.types)
        )


def viterbi(batch: SequenceBatch, weights: Weights) -> np.ndarray:
    """Decode the highest-scoring tag path of each sequence. Ties go to the smaller tag id."""
    path_scores = batch.scores(weights)
    transitions = weights.transitions
    for indices in batch.steps():
        prev_scores = path_scores.take(indices - 1, axis=1)
        path_scores[:, indices] += (prev_scores[:, None] + transitions[:, :, None]).max(
            axis=0
        )
    tags = path_scores.argmax(axis=0)
    for indices in batch.steps(backward=True):
        prev_scores = path_scores.take(indices - 1, axis=1)
        tags[indices - 1] = (prev_scores + transitions[:, tags[indices]]).argmax(axis=0)
    return tags


def fit(batch: SequenceBatch, tags: np.ndarray, n_tags: int) -> Weights:
    """Fit weights with RMSProp, maximizing the L2-regularized log-likelihood of the true tags."""
    shapes = ((len(batch.types), n_tags, batch.incidence.shape[1]), (n_tags, n_tags))
    weights = Weights(*map(np.zeros, shapes))
    squared_grad_sums = [np.full(shape, 1e-8) for shape in shapes]
    for _ in range(_ITERATIONS):
        for param, grad, squared_grad_sum in zip(
            weights, gradient(batch, tags, weights), squared_grad_sums
        ):
            grad -= _L2_PENALTY * param
            squared_grad_sum *= 0.9
            squared_grad_sum += grad**2
            param += _LEARNING_RATE * grad / np.sqrt(squared_grad_sum)
    return Weights(*(param.astype(np.float32) for param in weights))


def gradient(batch: SequenceBatch, tags: np.ndarray, weights: Weights) -> Weights:
    """Compute the log-likelihood gradient (observed minus expected counts) by forward-backward."""
    scores = batch.scores(weights)
    exp_transitions = np.exp(weights.transitions)
    emissions = np.exp(scores - scores.max(axis=0))
    forward = _normalize_columns(emissions)
    backward = np.ones_like(emissions)
    for indices in batch.steps():
        forward[:, indices] = _normalize_columns(
            exp_transitions.T @ forward[:, indices - 1] * emissions[:, indices]
        )
    transition_grad = np.zeros_like(exp_transitions)
    for indices in batch.steps(backward=True):
        prev_forward = forward[:, indices - 1]
        weighted_backward = emissions[:, indices] * backward[:, indices]
        prev_backward = exp_transitions @ weighted_backward
        backward[:, indices - 1] = _normalize_columns(prev_backward)
        transition_grad -= exp_transitions * (
            prev_forward
            / (prev_forward * prev_backward).sum(axis=0)
            @ weighted_backward.T
        )
        np.add.at(transition_grad, (tags[indices - 1], tags[indices]), 1)
    residuals = np.eye(len(exp_transitions))[:, tags] - _normalize_columns(
        forward * backward
    )
    n_types = len(batch.incidence)
    type_residuals = [
        [np.bincount(types, row, n_types) for row in residuals] for types in batch.types
    ]
    return Weights(np.array(type_residuals) @ batch.incidence, transition_grad)


def _normalize_columns(matrix: np.ndarray) -> np.ndarray:
    return matrix / matrix.sum(axis=0)
