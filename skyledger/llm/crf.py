"""A linear-chain conditional random field (CRF) with binary labels.

An item is a set of feature names. Its emission score is the sum of their weights for label 1 and
zero for label 0. Each pair of adjacent labels has a transition weight (Lafferty, McCallum and
Pereira, "Conditional Random Fields", 2001).
"""

from collections.abc import Collection, Iterable, Sequence
from dataclasses import dataclass
from itertools import repeat

import numpy as np

from skyledger.llm.adam import Adam

Item = Collection[str]

# Longer training sequences are split into chains of this length and processed as one batch.
CHAIN_ITEMS = 32


@dataclass(frozen=True)
class ChainModel:
    """CRF parameters: feature weights keyed by name and a label transition matrix."""

    weights: dict[str, float]
    transitions: list[list[float]]

    def to_arrays(self) -> dict[str, np.ndarray]:
        """Serialize the model to NumPy arrays for `from_arrays`."""
        names = np.array(list(self.weights), str)
        weights = np.array(list(self.weights.values()))
        return {
            "names": names,
            "weights": weights,
            "transitions": np.array(self.transitions),
        }

    @classmethod
    def from_arrays(cls, arrays: dict[str, np.ndarray]) -> "ChainModel":
        """Deserialize a model from the output of `to_arrays`."""
        weights = zip(arrays["names"].tolist(), arrays["weights"].tolist(), strict=True)
        return cls(dict(weights), arrays["transitions"].tolist())

    def score(self, item: Item) -> float:
        """Return the emission score for label 1, ignoring unknown features."""
        return sum(map(self.weights.get, item, repeat(0.0)))

    def decode(self, items: Iterable[Item]) -> list[bool]:
        """Return the most likely label sequence using Viterbi decoding. Ties go to label 0."""
        emissions = [self.score(item) for item in items]
        if not emissions:
            return []
        (trans_00, trans_01), (trans_10, trans_11) = self.transitions
        best_0 = 0.0
        best_1 = emissions[0]
        backpointers = []
        for emission in emissions[1:]:
            to_0 = (best_0 + trans_00, best_1 + trans_10)
            to_1 = (best_0 + trans_01, best_1 + trans_11)
            backpointers.append((to_0[1] > to_0[0], to_1[1] > to_1[0]))
            best_0, best_1 = max(to_0), max(to_1) + emission
        labels = [best_1 > best_0]
        for prev_labels in reversed(backpointers):
            labels.append(prev_labels[labels[-1]])
        return labels[::-1]


def fit(
    sequences: Iterable[tuple[Sequence[Item], Sequence[bool]]],
    penalty: float = 0.3,
    steps: int = 150,
) -> ChainModel:
    """Fit a CRF by maximum likelihood with an L2 `penalty` on all weights."""
    data = TrainingSet(sequences)
    weights = np.zeros(len(data.names))
    transitions = np.zeros((2, 2))
    optimizer = Adam([weights, transitions], rate=0.3, steps=steps)
    for _ in range(steps if data.names else 0):
        weight_grad, transition_grad = data.gradients(weights, transitions)
        optimizer.step(
            [weight_grad + penalty * weights, transition_grad + penalty * transitions]
        )
    return ChainModel(
        dict(zip(data.names, weights.tolist(), strict=True)), transitions.tolist()
    )


class TrainingSet:
    """Labelled chains stored as padded arrays indexed by (position, chain)."""

    def __init__(self, sequences: Iterable[tuple[Sequence[Item], Sequence[bool]]]):
        chains = [
            (items[start : start + CHAIN_ITEMS], labels[start : start + CHAIN_ITEMS])
            for items, labels in sequences
            for start in range(0, len(items), CHAIN_ITEMS)
        ]
        self._labels = np.zeros((CHAIN_ITEMS, len(chains)), np.int64)
        self._real = np.zeros(self._labels.shape, bool)
        vocabulary: dict[str, int] = {}
        flat_indices, feature_ids = [], []
        for chain, (items, labels) in enumerate(chains):
            self._labels[: len(items), chain], self._real[: len(items), chain] = (
                labels,
                True,
            )
            for position, item in enumerate(items):
                flat_indices += [position * len(chains) + chain] * len(item)
                feature_ids += [
                    vocabulary.setdefault(name, len(vocabulary)) for name in item
                ]
        self.names = list(vocabulary)
        self._cells = np.array(flat_indices, np.int64)
        self._features = np.array(feature_ids, np.int64)
        transition_ids = (2 * self._labels[:-1] + self._labels[1:])[self._real[1:]]
        self._pair_counts = np.bincount(transition_ids, minlength=4).reshape(2, 2)

    def gradients(
        self, weights: np.ndarray, transitions: np.ndarray
    ) -> list[np.ndarray]:
        """Compute the negative log-likelihood gradients as expected minus observed counts."""
        scores = np.bincount(self._cells, weights[self._features], self._labels.size)
        prob_1 = 0.5 + 0.5 * np.tanh(0.5 * np.clip(scores, -30, 30)).reshape(
            self._labels.shape
        )
        emissions = np.stack([1 - prob_1, prob_1], axis=1)
        exp_trans = np.exp(transitions)

        alpha = emissions.copy()
        beta = np.ones_like(emissions)
        for position in range(1, CHAIN_ITEMS):
            alpha[position] *= exp_trans.T @ alpha[position - 1]
            alpha[position] /= alpha[position].sum(axis=0)
        expected_counts = np.zeros((2, 2))
        for position in range(CHAIN_ITEMS - 1, 0, -1):
            weighted_beta = emissions[position] * beta[position]
            mask = self._real[position]
            prev_beta = exp_trans @ weighted_beta
            norm = (alpha[position - 1] * prev_beta).sum(axis=0)
            expected_counts += exp_trans * (
                alpha[position - 1] @ (weighted_beta * mask / norm).T
            )
            beta[position - 1] = np.where(mask, prev_beta / norm, 1)

        residuals = (alpha[:, 1] * beta[:, 1] - self._labels).ravel()
        weight_grad = np.bincount(self._features, residuals[self._cells], len(weights))
        return [weight_grad, expected_counts - self._pair_counts]
