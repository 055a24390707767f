"""A bidirectional GRU for byte-level sequence labelling.

Batches are integer arrays of shape (time, sequence), padded with `PADDING`. The design follows
Kocmi and Bojar, "LanideNN: Multilingual Language Identification on Character Window" (2017).
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

PADDING = 256

# Update gate input for padding. It saturates the gate at exactly 1, leaving the state unchanged.
_KEEP_STATE_BIAS = 1e4

_UPDATE, _RESET, _CANDIDATE = range(3)


class _StepCache(NamedTuple):
    """Activations of one time step, cached for backpropagation."""

    previous: np.ndarray
    gates: np.ndarray
    recalled: np.ndarray
    state: np.ndarray


@dataclass(frozen=True)
class _DirectionalGru:
    """One direction of the GRU, with its output layer weights."""

    inputs: np.ndarray
    recurrent: np.ndarray
    outputs: np.ndarray

    def steps(self, batch: np.ndarray) -> Iterator[_StepCache]:
        state = np.zeros(
            (batch.shape[1], self.recurrent.shape[1]), self.recurrent.dtype
        )
        for tokens in batch:
            gates = self.inputs.take(tokens, axis=1)
            hidden_proj = state @ self.recurrent
            # Compute the sigmoid via tanh, which is the fastest option in numpy.
            sigmoid_gates = gates[:_CANDIDATE]
            sigmoid_gates += hidden_proj[:_CANDIDATE]
            np.tanh(sigmoid_gates, out=sigmoid_gates)
            sigmoid_gates *= 0.5
            sigmoid_gates += 0.5
            update, reset, candidate = gates
            candidate += reset * hidden_proj[_CANDIDATE]
            np.tanh(candidate, out=candidate)
            prev_state, state = state, state - candidate
            state *= update
            state += candidate
            yield _StepCache(prev_state, gates, hidden_proj[_CANDIDATE], state)

    def gradients(
        self, batch: np.ndarray, steps: list[_StepCache], grad_logits: np.ndarray
    ) -> list[np.ndarray]:
        """Backpropagate through time, given the loss gradient for each position's logits."""
        grad_input = np.empty((len(batch), *steps[0].gates.shape), grad_logits.dtype)
        grad_recurrent = np.zeros_like(self.recurrent)
        grad_output = np.zeros_like(self.outputs)
        recurrent_transposed = np.ascontiguousarray(self.recurrent.transpose(0, 2, 1))
        grad_state = np.zeros_like(steps[0].state)
        for t in reversed(range(len(batch))):
            prev_state, (update, reset, candidate), hidden_proj, state = steps[t]
            grad_output += grad_logits[t] @ state
            grad_state += grad_logits[t].T @ self.outputs
            grad_gates = grad_input[t]
            grad_gates[_CANDIDATE] = grad_state * (1 - update) * (1 - candidate**2)
            grad_gates[_UPDATE] = (
                grad_state * (prev_state - candidate) * 2 * update * (1 - update)
            )
            grad_gates[_RESET] = (
                grad_gates[_CANDIDATE] * hidden_proj * 2 * reset * (1 - reset)
            )
            grad_hidden_proj = grad_gates.copy()
            grad_hidden_proj[_CANDIDATE] *= reset
            grad_recurrent += prev_state.T @ grad_hidden_proj
            grad_state = grad_state * update + (
                grad_hidden_proj @ recurrent_transposed
            ).sum(axis=0)

        num_gates, vocab_size, width = self.inputs.shape
        rows = np.arange(num_gates)[:, None] * vocab_size + batch[:, None, :]
        flat_indices = rows[..., None] * width + np.arange(width)
        grad_embedding = np.bincount(
            flat_indices.ravel(), grad_input.ravel(), self.inputs.size
        )
        return [grad_embedding.reshape(self.inputs.shape), grad_recurrent, grad_output]


class BidirectionalGru:
    """Runs a forward and a backward GRU and sums their class logits at each position."""

    def __init__(
        self, classes: int, width: int, rng: np.random.Generator, dtype=np.float32
    ):
        def init_direction() -> _DirectionalGru:
            shapes = (3, PADDING + 1, width), (3, width, width), (classes, width)
            inputs, recurrent, outputs = (
                rng.normal(0, width**-0.5, shape).astype(dtype) for shape in shapes
            )
            inputs[_UPDATE, PADDING] = _KEEP_STATE_BIAS
            return _DirectionalGru(inputs, recurrent, outputs)

        self._directions = [
            (init_direction(), slice(None)),
            (init_direction(), slice(None, None, -1)),
        ]
        self._bias = np.zeros((classes, 1), dtype)

    @property
    def parameters(self) -> list[np.ndarray]:
        """The trainable parameters, in the same order as `gradients`."""
        weights = [
            (gru.inputs, gru.recurrent, gru.outputs) for gru, _ in self._directions
        ]
        return [*weights[0], *weights[1], self._bias]

    def probabilities(self, batch: np.ndarray) -> np.ndarray:
        """Return probabilities of shape (time, class, sequence), all 0 at padded positions."""
        return self._labelled(
            batch, (gru.steps(batch[order]) for gru, order in self._directions)
        )

    def gradients(self, batch: np.ndarray, classes: np.ndarray) -> list[np.ndarray]:
        """Return gradients of the mean per-byte cross-entropy, given one true class per sequence."""
        caches = [list(gru.steps(batch[order])) for gru, order in self._directions]
        grad_logits = self._labelled(batch, caches)
        token_mask = batch != PADDING
        grad_logits[:, classes, np.arange(len(classes))] -= token_mask
        grad_logits /= token_mask.sum()
        grads = []
        for (gru, order), steps in zip(self._directions, caches, strict=True):
            grads += gru.gradients(batch[order], steps, grad_logits[order])
        return [*grads, grad_logits.sum(axis=(0, 2))[:, None]]

    def _labelled(self, batch: np.ndarray, caches) -> np.ndarray:
        scores = np.tile(self._bias, (len(batch), 1, batch.shape[1]))
        for (gru, order), steps in zip(self._directions, caches, strict=True):
            for step_scores, step in zip(scores[order], steps, strict=True):
                step_scores += gru.outputs @ step.state.T
        scores -= scores.max(axis=1, keepdims=True)
        np.exp(scores, out=scores)
        scores *= (batch != PADDING)[:, None] / scores.sum(axis=1, keepdims=True)
        return scores
