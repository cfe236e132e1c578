"""A two-layer MLP for binary classification, calibrated with temperature scaling."""

from typing import NamedTuple

import numpy as np

_BATCH_ROWS = 256
_LEARNING_RATE, _WEIGHT_DECAY = 0.01, 0.001
_MOMENT_DECAY, _VARIANCE_DECAY = 0.9, 0.999
_CALIBRATION_STRIDE = 5
_TEMPERATURES = np.geomspace(0.25, 16, 121)


class MlpClassifier(NamedTuple):
    """An MLP with standardized inputs, one ReLU hidden layer and a temperature-scaled logit."""

    centre: np.ndarray
    spread: np.ndarray
    hidden_weights: np.ndarray
    hidden_bias: np.ndarray
    output_weights: np.ndarray
    output_bias: np.ndarray
    temperature: float = 1.0

    def logits(self, features: np.ndarray) -> np.ndarray:
        inputs = (features - self.centre) / self.spread
        hidden = np.maximum(inputs @ self.hidden_weights + self.hidden_bias, 0)
        return hidden @ self.output_weights + self.output_bias

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        return _sigmoid(self.logits(features) / self.temperature)


def fit_mlp(
    features: np.ndarray, labels: np.ndarray, n_hidden: int = 32, n_steps: int = 2000
) -> MlpClassifier:
    """Fit the weights on 80% of each class and calibrate the temperature on the remaining 20%.

    If either class is missing, the model always predicts the Laplace-smoothed positive rate.
    """
    n_positive = np.count_nonzero(labels)
    n_features = features.shape[1]
    if n_positive in (0, len(labels)):
        prior = np.log([(n_positive + 1) / (len(labels) - n_positive + 1)])
        zeros = np.zeros((n_features, 1))
        return MlpClassifier(
            zeros[:, 0], np.ones(n_features), zeros, zeros[0], zeros[0], prior
        )
    is_held_out = np.zeros(len(labels), bool)
    for label in (0, 1):
        class_indices = np.flatnonzero(labels == label)
        is_held_out[class_indices[_CALIBRATION_STRIDE - 1 :: _CALIBRATION_STRIDE]] = (
            True
        )
    model = _train_with_adam(
        features[~is_held_out], labels[~is_held_out], n_hidden, n_steps
    )
    logits = model.logits(features[is_held_out])
    return model._replace(temperature=fit_temperature(logits, labels[is_held_out]))


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Grid search for the temperature that minimizes log loss. Return 1 for empty input.

    Labels are smoothed as in Platt scaling to avoid overconfidence on a perfectly separated sample.
    """
    if not len(labels):
        return 1.0
    n_pos = np.count_nonzero(labels)
    targets = np.where(labels, (n_pos + 1) / (n_pos + 2), 1 / (len(labels) - n_pos + 2))
    scaled = logits / _TEMPERATURES[:, None]
    return float(
        _TEMPERATURES[(np.logaddexp(0, scaled) - targets * scaled).sum(axis=1).argmin()]
    )


def _train_with_adam(
    features: np.ndarray, labels: np.ndarray, n_hidden: int, n_steps: int
) -> MlpClassifier:
    """Minimize log loss with Adam on random mini-batches, using a fixed seed."""
    rng = np.random.default_rng(0)
    mean = features.mean(axis=0)
    std = np.maximum(features.std(axis=0), 1e-3)
    inputs = (features - mean) / std
    params = [
        rng.normal(0, inputs.shape[1] ** -0.5, (inputs.shape[1], n_hidden)),
        np.zeros(n_hidden),
        rng.normal(0, n_hidden**-0.5, n_hidden),
        np.zeros(1),
    ]
    hidden_weights, hidden_bias, output_weights, output_bias = params
    moments, variances = ([np.zeros_like(param) for param in params] for _ in range(2))
    for step in range(1, n_steps + 1):
        batch = rng.integers(len(labels), size=_BATCH_ROWS)
        hidden = np.maximum(inputs[batch] @ hidden_weights + hidden_bias, 0)
        errors = (
            _sigmoid(hidden @ output_weights + output_bias) - labels[batch]
        ) / _BATCH_ROWS
        hidden_gradient = np.outer(errors, output_weights) * (hidden > 0)
        gradients = (
            inputs[batch].T @ hidden_gradient + _WEIGHT_DECAY * hidden_weights,
            hidden_gradient.sum(axis=0),
            hidden.T @ errors + _WEIGHT_DECAY * output_weights,
            errors.sum(),
        )
        learning_rate = _LEARNING_RATE * (1 - step / n_steps)
        learning_rate *= np.sqrt(1 - _VARIANCE_DECAY**step) / (1 - _MOMENT_DECAY**step)
        for param, gradient, moment, variance in zip(
            params, gradients, moments, variances
        ):
            moment += (1 - _MOMENT_DECAY) * (gradient - moment)
            variance += (1 - _VARIANCE_DECAY) * (gradient**2 - variance)
            param -= learning_rate * moment / (np.sqrt(variance) + 1e-8)
    return MlpClassifier(mean, std, *params)


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))
