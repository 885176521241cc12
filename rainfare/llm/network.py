"""A two-layer neural network for binary classification, calibrated with temperature scaling."""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np

HIDDEN_UNITS = 32

_STEPS = 800
_BATCH_ROWS = 128
_LEARNING_RATE = 0.004
_WEIGHT_DECAY = 0.002
# Adam's beta1 and beta2: decay rates for the moving averages of the gradient and its square.
_MOMENTUM, _MEMORY = 0.9, 0.99
_FOLDS = 4
_TEMPERATURES = np.geomspace(0.1, 20, 200)


@dataclass(frozen=True)
class Network:
    """A multilayer perceptron with standardised inputs, one ReLU layer and one output logit."""

    centre: np.ndarray
    scale: np.ndarray
    layers: tuple[np.ndarray, ...]
    temperature: float = 1.0

    @classmethod
    def fit(cls, inputs: np.ndarray, labels: np.ndarray, seed: int = 0) -> Network:
        """Train on all rows and calibrate the temperature on out-of-fold logits.

        Labels range from 0 to 1. With fewer than two distinct labels, the network always predicts
        the smoothed positive rate, which is 0.5 if there are no rows.
        """
        network = cls._trained(inputs, labels, seed)
        if len(np.unique(labels)) < 2:
            return network
        folds = np.argsort(np.argsort(labels, kind="stable")) % _FOLDS
        oof_logits = np.zeros(len(labels))
        for fold in range(_FOLDS):
            fold_network = cls._trained(
                inputs[folds != fold], labels[folds != fold], seed
            )
            oof_logits[folds == fold] = fold_network.logits(inputs[folds == fold])
        return replace(network, temperature=best_temperature(oof_logits, labels))

    def logits(self, inputs: np.ndarray) -> np.ndarray:
        """Return the uncalibrated logits."""
        return _forward(self.layers, (inputs - self.centre) / self.scale)[1]

    def probabilities(self, inputs: np.ndarray) -> np.ndarray:
        """Return the calibrated probability of the positive class for each row."""
        return _sigmoid(self.logits(inputs) / self.temperature)

    @classmethod
    def _trained(cls, inputs: np.ndarray, labels: np.ndarray, seed: int) -> Network:
        rng, (n_samples, n_features) = np.random.default_rng(seed), inputs.shape
        layers = (
            rng.normal(0, n_features**-0.5, (n_features, HIDDEN_UNITS)),
            np.zeros(HIDDEN_UNITS),
            np.zeros(HIDDEN_UNITS),
            np.log([(labels.sum() + 1) / (n_samples - labels.sum() + 1)]),
        )
        if len(np.unique(labels)) < 2:
            return cls(np.zeros(n_features), np.ones(n_features), layers)

        centre = inputs.mean(axis=0, dtype=float)
        scale = inputs.std(axis=0, dtype=float) + 1e-3
        exp_avgs, exp_avg_sqs = (
            [np.zeros_like(param) for param in layers] for _ in range(2)
        )
        for step in range(1, _STEPS + 1):
            batch_idx = rng.integers(n_samples, size=_BATCH_ROWS)
            grads = _gradients(
                layers, (inputs[batch_idx] - centre) / scale, labels[batch_idx]
            )
            step_size = _LEARNING_RATE * (1 - step / _STEPS) / (1 - _MOMENTUM**step)
            for param, grad, exp_avg, exp_avg_sq in zip(
                layers, grads, exp_avgs, exp_avg_sqs
            ):
                exp_avg += (1 - _MOMENTUM) * (grad - exp_avg)
                exp_avg_sq += (1 - _MEMORY) * (grad**2 - exp_avg_sq)
                param -= (
                    step_size
                    * exp_avg
                    / (np.sqrt(exp_avg_sq / (1 - _MEMORY**step)) + 1e-8)
                )
        return cls(centre, scale, layers)


def best_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Grid-search for the temperature that minimises the cross-entropy of the scaled logits.

    Labels are smoothed as in Platt (1999) to avoid overconfidence on perfectly separable data.
    """
    n_positive = labels.sum()
    n_negative = (1 - labels).sum()
    targets = labels * (n_positive + 1) / (n_positive + 2) + (1 - labels) / (
        n_negative + 2
    )

    def loss(temperature: float) -> float:
        return np.mean(
            np.logaddexp(0, logits / temperature) - targets * logits / temperature
        )

    return float(min(_TEMPERATURES, key=loss))


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def _forward(
    layers: tuple[np.ndarray, ...], inputs: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    weights, biases, output_weights, output_bias = layers
    hidden = np.maximum(inputs @ weights + biases, 0)
    return hidden, hidden @ output_weights + output_bias


def _gradients(
    layers: tuple[np.ndarray, ...], inputs: np.ndarray, labels: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the gradient of the mean cross-entropy plus weight decay for each of ``layers``."""
    weights, _, output_weights, _ = layers
    hidden, logits = _forward(layers, inputs)
    logit_grads = (_sigmoid(logits) - labels) / len(labels)
    hidden_grads = np.outer(logit_grads, output_weights) * (hidden > 0)
    return (
        inputs.T @ hidden_grads + _WEIGHT_DECAY * weights,
        hidden_grads.sum(axis=0),
        logit_grads @ hidden + _WEIGHT_DECAY * output_weights,
        logit_grads.sum(keepdims=True),
    )
