"""A two-layer MLP for binary classification, calibrated with temperature scaling.

The calibration is from Guo, Pleiss, Sun and Weinberger, "On Calibration of Modern Neural Networks"
(2017).
"""

from typing import NamedTuple

import numpy as np

_STEPS = 3000
_BATCH_SIZE = 128
_LEARNING_RATE = 0.005
_WEIGHT_DECAY = 1e-3
_MOMENTUM, _SQUARE_MOMENTUM = 0.9, 0.999
# Clip inputs at this many standard deviations so that no single feature dominates.
_MAX_Z_SCORE = 6
_TEMPERATURES = np.geomspace(0.1, 10, 201)


class MLPClassifier(NamedTuple):
    """An MLP with standardised inputs, one ReLU hidden layer and a sigmoid output."""

    centre: np.ndarray
    spread: np.ndarray
    hidden_weights: np.ndarray
    hidden_bias: np.ndarray
    output_weights: np.ndarray
    output_bias: np.ndarray
    temperature: float = 1.0

    def standardised(self, features: np.ndarray) -> np.ndarray:
        """Convert features to clipped z-scores for the first layer."""
        return np.clip(
            (features - self.centre) / self.spread, -_MAX_Z_SCORE, _MAX_Z_SCORE
        )

    def logits(self, features: np.ndarray) -> np.ndarray:
        """Return the uncalibrated log odds of the positive class."""
        hidden = self.standardised(features) @ self.hidden_weights + self.hidden_bias
        return np.maximum(hidden, 0) @ self.output_weights + self.output_bias

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Return the calibrated probability of the positive class for each row."""
        return _sigmoid(self.logits(features) / self.temperature)


def train_network(
    features: np.ndarray, labels: np.ndarray, hidden_units: int
) -> MLPClassifier:
    """Minimise cross-entropy with Adam. Deterministic for the same rows in the same order.

    If either class is missing, the model predicts the smoothed class prior for every input.
    """
    num_features = features.shape[1]
    rng = np.random.default_rng(0)
    prior_logit = np.log([(labels.sum() + 1) / (len(labels) - labels.sum() + 1)])
    hidden_weights = rng.normal(0, num_features**-0.5, (num_features, hidden_units))
    weights = [
        hidden_weights,
        np.zeros(hidden_units),
        np.zeros(hidden_units),
        prior_logit,
    ]
    if len(set(labels)) < 2:
        return MLPClassifier(np.zeros(num_features), np.ones(num_features), *weights)

    network = MLPClassifier(
        features.mean(axis=0), features.std(axis=0) + 1e-6, *weights
    )
    inputs = network.standardised(features)
    first_moments, second_moments = (
        [np.zeros_like(weight) for weight in weights] for _ in range(2)
    )
    for step in range(1, _STEPS + 1):
        batch_indices = rng.integers(len(labels), size=_BATCH_SIZE)
        step_size = _LEARNING_RATE * (1 - step / _STEPS) / (1 - _MOMENTUM**step)
        grads = _gradients(weights, inputs[batch_indices], labels[batch_indices])
        for weight, grad, m, v in zip(
            weights, grads, first_moments, second_moments, strict=True
        ):
            m += (1 - _MOMENTUM) * (grad - m)
            v += (1 - _SQUARE_MOMENTUM) * (grad**2 - v)
            weight -= step_size * m / (np.sqrt(v / (1 - _SQUARE_MOMENTUM**step)) + 1e-8)
    return network


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Return the temperature that minimises cross-entropy on held-out logits.

    As in Platt scaling, labels are smoothed with a pseudocount, so a small sample with no errors
    does not make the network overconfident. Returns 1 if either class is missing.
    """
    n_pos = labels.sum()
    if n_pos in (0, len(labels)):
        return 1.0
    targets = np.where(labels, (n_pos + 1) / (n_pos + 2), 1 / (len(labels) - n_pos + 2))

    def cross_entropy(temperature: float) -> float:
        return np.sum(
            np.logaddexp(0, logits / temperature) - targets * logits / temperature
        )

    return float(min(_TEMPERATURES, key=cross_entropy))


def _gradients(
    weights: list, inputs: np.ndarray, labels: np.ndarray
) -> list[np.ndarray]:
    hidden_weights, hidden_bias, output_weights, output_bias = weights
    hidden = np.maximum(inputs @ hidden_weights + hidden_bias, 0)
    errors = (_sigmoid(hidden @ output_weights + output_bias) - labels) / len(labels)
    hidden_errors = np.outer(errors, output_weights) * (hidden > 0)
    return [
        inputs.T @ hidden_errors + _WEIGHT_DECAY * hidden_weights,
        hidden_errors.sum(axis=0),
        hidden.T @ errors + _WEIGHT_DECAY * output_weights,
        errors.sum(keepdims=True),
    ]


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)
