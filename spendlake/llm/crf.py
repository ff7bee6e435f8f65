"""A batched linear-chain conditional random field (Lafferty, McCallum and Pereira 2001).

Each token has a fixed number of feature IDs. Label 0 means "outside" and also serves as the start and end state of
every sequence. Sequences are packed in time-major order, longest first, so that each step of a recurrence is one
vectorised operation.
"""

from dataclasses import dataclass
from itertools import pairwise
from typing import Self

import numpy as np

from spendlake.llm.arrays import counts_to_offsets, ragged_range
from spendlake.llm.network import Adam

OUTSIDE_LABEL = 0

_TRAINING_STEPS = 400
_BATCH_SIZE = 64
_LEARNING_RATE = 0.15
_WEIGHT_DECAY = 1e-4


@dataclass(frozen=True)
class _TimeMajorLayout:
    """``tokens[steps[t]]`` indexes the t-th token of every sequence that is long enough, longest sequence first."""

    tokens: np.ndarray
    steps: list[slice]

    @classmethod
    def of(cls, starts: np.ndarray, lengths: np.ndarray) -> Self:
        active_counts = len(lengths) - np.cumsum(np.bincount(lengths))[:-1]
        step, rank = ragged_range(active_counts)
        tokens = starts[np.argsort(-lengths, kind="stable")][rank] + step
        return cls(
            tokens,
            [
                slice(*bounds)
                for bounds in pairwise(counts_to_offsets(active_counts).tolist())
            ],
        )


@dataclass(frozen=True)
class LinearChainCRF:
    """Scores a label sequence as the sum of its ``weights[feature, label]`` and ``transitions[label, next label]``."""

    weights: np.ndarray
    transitions: np.ndarray

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        labels: np.ndarray,
        lengths: np.ndarray,
        shape: tuple[int, int],
    ) -> Self:
        """Fit the model to concatenated sequences by maximising the L2-regularised log likelihood.

        ``features`` has one row per feature slot and one column per token; ``shape`` is the shape of the weights.
        """
        model = cls(np.zeros(shape), np.zeros((shape[1], shape[1])))
        optimiser = Adam([model.weights, model.transitions], _LEARNING_RATE)
        rng = np.random.default_rng(0)
        starts = counts_to_offsets(lengths)[:-1]
        for step in range(_TRAINING_STEPS if len(lengths) else 0):
            optimiser.learning_rate = _LEARNING_RATE * (1 - step / _TRAINING_STEPS)
            batch = rng.integers(len(lengths), size=_BATCH_SIZE)
            gradients = zip(
                model.gradients(features, labels, starts[batch], lengths[batch]),
                optimiser.parameters,
            )
            optimiser.descend(
                [
                    gradient / _BATCH_SIZE + _WEIGHT_DECAY * param
                    for gradient, param in gradients
                ]
            )
        return cls(
            model.weights.astype(np.float32), model.transitions.astype(np.float32)
        )

    def decode(self, features: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return the highest-scoring labels for concatenated sequences, using the Viterbi algorithm."""
        layout = _TimeMajorLayout.of(counts_to_offsets(lengths)[:-1], lengths)
        scores = self._emissions(features).take(layout.tokens, axis=0).T.copy()
        scores[:, : np.count_nonzero(lengths)] += self.transitions[OUTSIDE_LABEL][
            :, None
        ]
        for prev, curr in pairwise(layout.steps):
            prev_scores = scores[:, prev][:, None, : curr.stop - curr.start]
            scores[:, curr] += (prev_scores + self.transitions[:, :, None]).max(axis=0)
        labels = np.empty(len(layout.tokens), np.intp)
        next_labels = np.full(len(lengths), OUTSIDE_LABEL)
        for curr in reversed(layout.steps):
            step_labels = next_labels[: curr.stop - curr.start]
            step_labels[:] = (
                scores[:, curr].T + self.transitions.T.take(step_labels, axis=0)
            ).argmax(axis=1)
            labels[layout.tokens[curr]] = step_labels
        return labels

    def gradients(
        self,
        features: np.ndarray,
        labels: np.ndarray,
        starts: np.ndarray,
        lengths: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the negative log likelihood gradients (expected minus observed counts), using forward-backward."""
        layout = _TimeMajorLayout.of(starts, lengths)
        features, targets = (
            features[:, layout.tokens],
            np.eye(len(self.transitions))[labels[layout.tokens]],
        )
        scores = self._emissions(features)
        emissions = np.exp(scores - scores.max(axis=1, keepdims=True))
        transitions = np.exp(self.transitions)

        # ``prev_forward`` is the forward distribution over each token's previous label, ``prev_targets`` the true one.
        prev_forward = np.zeros_like(emissions)
        prev_targets = np.zeros_like(emissions)
        prev_forward[layout.steps[0], OUTSIDE_LABEL] = prev_targets[
            layout.steps[0], OUTSIDE_LABEL
        ] = 1
        backward = np.tile(transitions[:, OUTSIDE_LABEL], (len(emissions), 1))
        is_last = np.ones(len(emissions), bool)
        pairs = [
            (slice(prev.start, prev.start + curr.stop - curr.start), curr)
            for prev, curr in pairwise(layout.steps)
        ]
        for prev, curr in pairs:
            prev_forward[curr] = _normalise_rows(
                prev_forward[prev] @ transitions * emissions[prev]
            )
            prev_targets[curr], is_last[prev] = targets[prev], False
        for prev, curr in reversed(pairs):
            backward[prev] = _normalise_rows(
                (emissions[curr] * backward[curr]) @ transitions.T
            )

        incoming = prev_forward @ transitions
        outgoing = emissions * backward
        outgoing /= (incoming * outgoing).sum(axis=1, keepdims=True)
        errors = incoming * outgoing - targets
        transition_grad = (
            prev_forward.T @ outgoing * transitions - prev_targets.T @ targets
        )
        transition_grad[:, OUTSIDE_LABEL] += errors[is_last].sum(axis=0)
        label_grads = [
            np.bincount(
                features.ravel(), np.tile(err, len(features)), len(self.weights)
            )
            for err in errors.T
        ]
        return np.column_stack(label_grads), transition_grad

    def _emissions(self, features: np.ndarray) -> np.ndarray:
        scores = self.weights.take(features[0], axis=0)
        for slot in features[1:]:
            scores += self.weights.take(slot, axis=0)
        return scores


def _normalise_rows(matrix: np.ndarray) -> np.ndarray:
    return matrix / matrix.sum(axis=1, keepdims=True)
