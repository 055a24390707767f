"""A support vector machine with naive Bayes features (NBSVM).

Binary features are scaled by their log-count ratios (Wang and Manning, "Baselines and Bigrams",
2012) and L2-normalised. The hinge loss is minimised in the dual (Hsieh et al., "A Dual Coordinate
Descent Method for Large-scale Linear SVM", 2008).
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace

import numpy as np

MAX_PASSES = 50
TOLERANCE = 0.1

# Hold out every fifth example to calibrate probabilities on unseen texts.
CALIBRATION_EVERY = 5
MIN_CALIBRATION_EXAMPLES = 10

# Without calibration, a margin of 1 maps to a probability of 0.95.
DEFAULT_SLOPE = 3.0


@dataclass(frozen=True)
class NbSvm:
    """A fitted NBSVM model. Each example is an array of distinct feature indices."""

    ratios: np.ndarray
    weights: np.ndarray
    bias: float
    slope: float = DEFAULT_SLOPE
    offset: float = 0.0

    def to_arrays(self) -> dict[str, np.ndarray]:
        """Serialise the model to arrays that `from_arrays` can load."""
        return {name: np.asarray(value) for name, value in vars(self).items()}

    @classmethod
    def from_arrays(cls, arrays: dict[str, np.ndarray]) -> "NbSvm":
        """Rebuild a model from the output of `to_arrays`."""
        return cls(**{name: array[()] for name, array in arrays.items()})

    def margin(self, example: np.ndarray) -> float:
        """Return the signed margin; positive values indicate class 1."""
        return (
            float(self.weights[example] @ _scale_features(self.ratios, example))
            + self.bias
        )

    def probability(self, example: np.ndarray) -> float:
        """Return the probability of class 1."""
        return float(_sigmoid(self.slope * self.margin(example) + self.offset))


def fit(
    examples: Sequence[np.ndarray],
    labels: np.ndarray,
    num_features: int,
    cost: float = 1.0,
) -> NbSvm:
    """Fit a model to boolean labels. A higher `cost` penalises margin violations more.

    With no examples, every probability is 0.5. With only one class, that class is predicted.
    """
    model = _fit_uncalibrated(examples, labels, num_features, cost)
    holdout_mask = np.arange(len(labels)) % CALIBRATION_EVERY == 0
    if np.bincount(labels[holdout_mask], minlength=2).min() < MIN_CALIBRATION_EXAMPLES:
        return model
    train_examples = [examples[i] for i in np.flatnonzero(~holdout_mask)]
    calibration_model = _fit_uncalibrated(
        train_examples, labels[~holdout_mask], num_features, cost
    )
    margins = np.array(
        [calibration_model.margin(example) for example in examples[::CALIBRATION_EVERY]]
    )
    slope, offset = _fit_platt_scaling(margins, labels[holdout_mask])
    return replace(model, slope=slope, offset=offset)


def log_count_ratios(
    examples: Sequence[np.ndarray], labels: np.ndarray, num_features: int
) -> np.ndarray:
    """Return each feature's smoothed log-count ratio of class 1 to class 0, or 0 if unseen."""
    counts = np.zeros((2, num_features), np.int32)
    for example, label in zip(examples, labels, strict=True):
        counts[int(label)][example] += 1
    seen_mask = counts.any(axis=0)
    smoothed = counts[:, seen_mask] + 1.0
    frequencies = smoothed / smoothed.sum(axis=1, keepdims=True)
    ratios = np.zeros(num_features, np.float32)
    ratios[seen_mask] = np.log(frequencies[1] / frequencies[0])
    return ratios


def _scale_features(ratios: np.ndarray, example: np.ndarray) -> np.ndarray:
    scaled = ratios[example]
    return scaled / max(float(scaled @ scaled) ** 0.5, 1e-12)


def _fit_uncalibrated(
    examples: Sequence[np.ndarray], labels: np.ndarray, num_features: int, cost: float
) -> NbSvm:
    """Fit by dual coordinate descent, using shrinking to skip confidently correct examples."""
    ratios = log_count_ratios(examples, labels, num_features)
    signs = np.where(labels, 1.0, -1.0).tolist()
    weights = np.zeros(num_features, np.float32)
    bias = 0.0
    alphas = [0.0] * len(signs)
    rng = np.random.default_rng(0)
    all_indices = active = list(range(len(signs)))
    for _ in range(MAX_PASSES):
        max_violation, next_active = 0.0, []
        for i in rng.permutation(active).tolist():
            example = examples[i].astype(np.intp)
            vector = _scale_features(ratios, example)
            sign = signs[i]
            old_alpha = alphas[i]
            gradient = sign * (float(weights[example] @ vector) + bias) - 1
            # The bias is the weight of an extra feature that is always 1.
            new_alpha = min(
                max(old_alpha - gradient / (float(vector @ vector) + 1), 0.0), cost
            )
            if new_alpha != old_alpha:
                weights[example] += (new_alpha - old_alpha) * sign * vector
                bias += (new_alpha - old_alpha) * sign
                alphas[i], max_violation = new_alpha, max(max_violation, abs(gradient))
            if new_alpha > 0 or gradient < TOLERANCE:
                next_active.append(i)
        if max_violation < TOLERANCE and active is all_indices:
            break
        active = all_indices if max_violation < TOLERANCE else next_active
    return NbSvm(ratios, weights, bias)


def _fit_platt_scaling(margins: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit a sigmoid to smoothed labels by Newton's method and return its slope and offset."""
    num_pos, num_neg = labels.sum(), (~labels).sum()
    targets = np.where(labels, (num_pos + 1) / (num_pos + 2), 1 / (num_neg + 2))
    inputs = np.stack([margins, np.ones_like(margins)], axis=1)
    coefficients = np.zeros(2)
    for _ in range(25):
        probs = _sigmoid(inputs @ coefficients)
        hessian = (inputs.T * (probs * (1 - probs))) @ inputs + 1e-6 * np.eye(2)
        coefficients -= np.linalg.solve(hessian, inputs.T @ (probs - targets))
    return float(coefficients[0]), float(coefficients[1])


def _sigmoid(value):
    return 0.5 + 0.5 * np.tanh(0.5 * value)
