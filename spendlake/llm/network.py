"""A two-layer neural network for binary classification, calibrated by temperature scaling (Guo et al. 2017)."""

from dataclasses import dataclass, replace
from typing import Self

import numpy as np

_HIDDEN_UNITS = 32
_TRAINING_STEPS = 1500
_BATCH_SIZE = 128
_LEARNING_RATE = 0.003
_WEIGHT_DECAY = 1e-3
_INPUT_NOISE = 0.3
_CALIBRATION_STRIDE = 5
_TEMPERATURE_GRID = np.geomspace(0.2, 20, 401)


class Adam:
    """The Adam optimiser (Kingma and Ba 2015). Updates the parameter arrays in place."""

    def __init__(self, parameters: list[np.ndarray], learning_rate: float) -> None:
        self.parameters = parameters
        self._state = [
            (param, np.zeros_like(param), np.zeros_like(param)) for param in parameters
        ]
        self.learning_rate = learning_rate
        self._steps = 0

    def descend(self, gradients: list[np.ndarray]) -> None:
        self._steps += 1
        step_size = (
            self.learning_rate
            * (1 - 0.999**self._steps) ** 0.5
            / (1 - 0.9**self._steps)
        )
        for (param, first_moment, second_moment), gradient in zip(
            self._state, gradients, strict=True
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.001 * (gradient**2 - second_moment)
            param -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)


@dataclass(frozen=True)
class MLPClassifier:
    """A binary classifier with standardised inputs, one ReLU hidden layer and one logit divided by ``temperature``."""

    centre: np.ndarray
    scale: np.ndarray
    hidden_weights: np.ndarray
    hidden_bias: np.ndarray
    output_weights: np.ndarray
    output_bias: np.ndarray
    temperature: float = 1.0

    @classmethod
    def fit(cls, features: np.ndarray, labels: np.ndarray, seed: int = 0) -> Self:
        """Train on 80% of each class and calibrate the temperature on the held-out rest.

        If either class has no examples, the model always predicts the smoothed positive rate (0.5 for empty input).
        """
        rng = np.random.default_rng(seed)
        num_features = features.shape[1]
        positives = int(labels.sum())
        prior = cls(
            centre=np.zeros(num_features),
            scale=np.ones(num_features),
            hidden_weights=rng.normal(
                0, num_features**-0.5, (num_features, _HIDDEN_UNITS)
            ),
            hidden_bias=np.zeros(_HIDDEN_UNITS),
            output_weights=np.zeros(_HIDDEN_UNITS),
            output_bias=np.log([(positives + 1) / (len(labels) - positives + 1)]),
        )
        if positives in (0, len(labels)):
            return prior
        holdout = np.zeros(len(labels), bool)
        for label in (0, 1):
            holdout[
                np.flatnonzero(labels == label)[
                    _CALIBRATION_STRIDE - 1 :: _CALIBRATION_STRIDE
                ]
            ] = True
        model = replace(
            prior, centre=features.mean(axis=0), scale=features.std(axis=0) + 1e-3
        )
        model._train(features[~holdout], labels[~holdout], rng)
        return replace(
            model,
            temperature=fit_temperature(
                model.logits(features[holdout]), labels[holdout]
            ),
        )

    def logits(self, features: np.ndarray) -> np.ndarray:
        return (
            self._hidden((features - self.centre) / self.scale) @ self.output_weights
            + self.output_bias
        )

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        return _sigmoid(self.logits(features) / self.temperature)

    def _hidden(self, inputs: np.ndarray) -> np.ndarray:
        return np.maximum(inputs @ self.hidden_weights + self.hidden_bias, 0)

    def _train(
        self, features: np.ndarray, labels: np.ndarray, rng: np.random.Generator
    ) -> None:
        optimiser = Adam(
            [
                self.hidden_weights,
                self.hidden_bias,
                self.output_weights,
                self.output_bias,
            ],
            _LEARNING_RATE,
        )
        for _ in range(_TRAINING_STEPS):
            batch = rng.integers(len(labels), size=_BATCH_SIZE)
            inputs = rng.normal(
                (features[batch] - self.centre) / self.scale, _INPUT_NOISE
            )
            hidden = self._hidden(inputs)
            error = (
                _sigmoid(hidden @ self.output_weights + self.output_bias)
                - labels[batch]
            ) / _BATCH_SIZE
            hidden_error = np.outer(error, self.output_weights) * (hidden > 0)
            optimiser.descend(
                [
                    inputs.T @ hidden_error + _WEIGHT_DECAY * self.hidden_weights,
                    hidden_error.sum(axis=0),
                    hidden.T @ error + _WEIGHT_DECAY * self.output_weights,
                    error.sum(keepdims=True),
                ]
            )


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Return the temperature that minimises log loss, or 1 for empty input.

    Labels are smoothed as in Platt (1999); otherwise a perfectly separable sample would push probabilities to 0 or 1.
    """
    if not len(labels):
        return 1.0
    positives = labels.sum()
    targets = np.where(
        labels == 1,
        (positives + 1) / (positives + 2),
        1 / (len(labels) - positives + 2),
    )
    scaled = logits / _TEMPERATURE_GRID[:, None]
    return float(
        _TEMPERATURE_GRID[
            (np.logaddexp(0, scaled) - targets * scaled).sum(axis=1).argmin()
        ]
    )


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))
