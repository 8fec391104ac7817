"""A two-layer neural network for binary classification, calibrated by temperature scaling (Guo et al., 2017)."""

from dataclasses import dataclass, replace

import numpy as np

HIDDEN_UNITS = 32

_STEPS = 600
_BATCH_SIZE = 256
_LEARNING_RATE = 0.01
# The L2 penalty corresponds to a fixed prior, so it weakens as the training set grows.
_PRIOR_PRECISION = 20.0
_FOLDS = 4
_TEMPERATURES = np.geomspace(0.2, 10, 200)


@dataclass(frozen=True)
class Network:
    """A binary classifier with standardised inputs, one ReLU hidden layer and a temperature-scaled output."""

    centre: np.ndarray
    scale: np.ndarray
    weights: list[np.ndarray]
    temperature: float = 1.0

    def logits(self, features: np.ndarray) -> np.ndarray:
        """Return the uncalibrated logit for each row."""
        return _forward(self.weights, (features - self.centre) / self.scale)[1]

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Return the calibrated probability of label 1 for each row."""
        return _sigmoid(self.logits(features) / self.temperature)


def fit_network(features: np.ndarray, labels: np.ndarray, seed: int = 0) -> Network:
    """Train on all rows and fit the temperature on out-of-fold logits.

    If either class is missing, the model always predicts the smoothed positive rate.
    """
    if len(np.unique(labels)) < 2:
        n_features = features.shape[1]
        odds = (labels.sum() + 1) / (len(labels) - labels.sum() + 1)
        weights = [np.zeros((n_features, 1)), np.zeros(1), np.zeros(1), np.log([odds])]
        return Network(np.zeros(n_features), np.ones(n_features), weights)
    folds = np.arange(len(labels)) % _FOLDS
    logits = np.zeros(len(labels))
    for fold in np.unique(folds):
        val_mask = folds == fold
        logits[val_mask] = _train(
            features, labels, np.flatnonzero(~val_mask), seed
        ).logits(features[val_mask])
    return replace(
        _train(features, labels, np.arange(len(labels)), seed),
        temperature=fit_temperature(logits, labels),
    )


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Return the temperature minimising log loss. Labels are smoothed, as a small sample may be separable by chance."""
    n_positive = labels.sum()
    targets = np.where(
        labels == 1,
        (n_positive + 1) / (n_positive + 2),
        1 / (len(labels) - n_positive + 2),
    )
    losses = [
        np.mean(np.logaddexp(0, logits / t) - targets * logits / t)
        for t in _TEMPERATURES
    ]
    return float(_TEMPERATURES[np.argmin(losses)])


def _train(
    features: np.ndarray, labels: np.ndarray, train_indices: np.ndarray, seed: int
) -> Network:
    """Minimise L2-regularised log loss on `train_indices` with Adam, decaying the learning rate linearly to zero."""
    rng = np.random.default_rng(seed)
    centre = features.mean(axis=0, dtype=float)
    n_features = features.shape[1]
    scale = np.maximum([column.std(dtype=float) for column in features.T], 1e-4)
    hidden_weights = rng.normal(0, n_features**-0.5, (n_features, HIDDEN_UNITS))
    output_weights = rng.normal(0, 0.1, HIDDEN_UNITS)
    weights = [hidden_weights, np.zeros(HIDDEN_UNITS), output_weights, np.zeros(1)]
    first_moments = [np.zeros_like(w) for w in weights]
    second_moments = [np.zeros_like(w) for w in weights]
    l2_penalty = min(_PRIOR_PRECISION / len(train_indices), 0.1)

    for step in range(1, _STEPS + 1):
        batch_indices = train_indices[
            rng.integers(len(train_indices), size=_BATCH_SIZE)
        ]
        batch = (features[batch_indices] - centre) / scale
        hidden, logits = _forward(weights, batch)
        logit_grad = (_sigmoid(logits) - labels[batch_indices]) / _BATCH_SIZE
        hidden_grad = np.outer(logit_grad, output_weights) * (hidden > 0)
        gradients = (
            batch.T @ hidden_grad + l2_penalty * hidden_weights,
            hidden_grad.sum(axis=0),
            logit_grad @ hidden + l2_penalty * output_weights,
            logit_grad.sum(keepdims=True),
        )
        step_size = (
            _LEARNING_RATE
            * (1 - step / _STEPS)
            * np.sqrt(1 - 0.999**step)
            / (1 - 0.9**step)
        )
        for weight, first_moment, second_moment, gradient in zip(
            weights, first_moments, second_moments, gradients
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.001 * (gradient * gradient - second_moment)
            weight -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)
    return Network(centre, scale, weights)


def _forward(
    weights: list[np.ndarray], inputs: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    hidden_weights, hidden_bias, output_weights, output_bias = weights
    hidden = np.maximum(inputs @ hidden_weights + hidden_bias, 0)
    return hidden, hidden @ output_weights + output_bias


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(logits / 2))
