"""A two-layer MLP binary classifier, calibrated with temperature scaling."""

from dataclasses import dataclass, replace

import numpy as np

_STEPS = 1200
_BATCH_ROWS = 256
_LEARNING_RATE = 0.01
_WEIGHT_DECAY = 1e-3
_NUM_FOLDS = 4
_TEMPERATURE_GRID = np.geomspace(0.5, 8, 41)

# Clip z-scores so a feature with near-zero training variance cannot dominate at inference.
_MAX_Z_SCORE = 8


@dataclass(frozen=True)
class MLPClassifier:
    """An MLP with standardized inputs, one ReLU hidden layer and a single output logit."""

    centre: np.ndarray
    scale: np.ndarray
    weights: tuple[np.ndarray, ...]
    temperature: float = 1.0

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Return the calibrated probability of class 1 for each row."""
        return _sigmoid(self.logits(features) / self.temperature)

    def logits(self, features: np.ndarray) -> np.ndarray:
        """Return the uncalibrated log odds of class 1 for each row."""
        return self.activations(features)[-1]

    def activations(self, features: np.ndarray) -> tuple[np.ndarray, ...]:
        """Run a forward pass and return the input, hidden and output layer activations."""
        hidden_weights, hidden_bias, output_weights, output_bias = self.weights
        inputs = np.clip(
            (features - self.centre) / self.scale, -_MAX_Z_SCORE, _MAX_Z_SCORE
        )
        hidden = np.maximum(inputs @ hidden_weights + hidden_bias, 0)
        return inputs, hidden, hidden @ output_weights + output_bias


def fit_mlp(
    features: np.ndarray, labels: np.ndarray, hidden_units: int, seed: int
) -> MLPClassifier:
    """Train on all rows, choosing the temperature that minimizes out-of-fold log loss.

    If either class has fewer than two rows, training is skipped and the model always predicts the
    Laplace-smoothed prior of class 1.
    """
    num_positive = labels.sum()
    num_negative = len(labels) - labels.sum()
    if min(num_positive, num_negative) < 2:
        num_features = features.shape[1]
        prior_odds = np.array([(num_positive + 1) / (num_negative + 1)])
        weights = (
            np.zeros((num_features, 1)),
            np.zeros(1),
            np.zeros(1),
            np.log(prior_odds),
        )
        return MLPClassifier(np.zeros(num_features), np.ones(num_features), weights)

    rng = np.random.default_rng(seed)
    folds = labels.argsort(kind="stable").argsort() % _NUM_FOLDS
    logits = np.empty(len(labels))
    for fold in range(_NUM_FOLDS):
        is_held_out = folds == fold
        model = _train_with_adam(
            features[~is_held_out], labels[~is_held_out], hidden_units, rng
        )
        logits[is_held_out] = model.logits(features[is_held_out])
    margins = np.where(labels == 1, logits, -logits)
    losses = np.logaddexp(0, -margins / _TEMPERATURE_GRID[:, None]).mean(axis=1)
    model = _train_with_adam(features, labels, hidden_units, rng)
    return replace(model, temperature=float(_TEMPERATURE_GRID[losses.argmin()]))


def _train_with_adam(
    features: np.ndarray,
    labels: np.ndarray,
    hidden_units: int,
    rng: np.random.Generator,
) -> MLPClassifier:
    """Minimize cross-entropy with Adam, decaying the learning rate linearly to zero."""
    num_features = features.shape[1]
    weights = (
        rng.normal(0, num_features**-0.5, (num_features, hidden_units)),
        np.zeros(hidden_units),
        rng.normal(0, hidden_units**-0.5, hidden_units),
        np.zeros(1),
    )
    model = MLPClassifier(features.mean(axis=0), features.std(axis=0) + 1e-4, weights)
    moments = [np.zeros((2, *weight.shape)) for weight in weights]
    for step in range(1, _STEPS + 1):
        batch_indices = rng.integers(len(labels), size=min(_BATCH_ROWS, len(labels)))
        step_size = (
            _LEARNING_RATE
            * (1 - step / _STEPS)
            * np.sqrt(1 - 0.999**step)
            / (1 - 0.9**step)
        )
        grads = _compute_gradients(
            model, features[batch_indices], labels[batch_indices]
        )
        for weight, grad, (first_moment, second_moment) in zip(weights, grads, moments):
            first_moment += 0.1 * (grad - first_moment)
            second_moment += 0.001 * (grad * grad - second_moment)
            weight -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)
    return model


def _compute_gradients(
    model: MLPClassifier, features: np.ndarray, labels: np.ndarray
) -> list[np.ndarray]:
    hidden_weights, _, output_weights, _ = model.weights
    inputs, hidden, logits = model.activations(features)
    output_errors = (_sigmoid(logits) - labels) / len(labels)
    hidden_errors = np.outer(output_errors, output_weights) * (hidden > 0)
    return [
        inputs.T @ hidden_errors + _WEIGHT_DECAY * hidden_weights,
        hidden_errors.sum(axis=0),
        hidden.T @ output_errors + _WEIGHT_DECAY * output_weights,
        output_errors.sum(keepdims=True),
    ]


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))
