"""A bidirectional LSTM for batched binary sequence labelling.

Sequences are concatenated without padding and delimited by ``offsets``. Arrays with a leading axis
of size two hold the forward and backward directions.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

_DIRECTIONS = np.arange(2)[:, None]


class _StepCache(NamedTuple):
    """Activations of the active sequences at one time step, cached for backpropagation."""

    rows: np.ndarray
    inputs: np.ndarray
    gates: np.ndarray
    proposal: np.ndarray
    earlier_cell: np.ndarray
    squashed_cell: np.ndarray
    state: np.ndarray


class BiLstm(NamedTuple):
    """Weights: ``embedding`` projects features; ``cell`` gives the three gates and the candidate."""

    embedding: np.ndarray
    cell: np.ndarray
    cell_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    @classmethod
    def initial(
        cls, num_features: int, embedding_dim: int, units: int, seed: int = 0
    ) -> BiLstm:
        rng = np.random.default_rng(seed)
        parameters = (
            rng.normal(0, 0.05, (num_features, embedding_dim)),
            rng.normal(
                0,
                (embedding_dim + units) ** -0.5,
                (2, embedding_dim + units, 4 * units),
            ),
            np.zeros((2, 1, 4 * units)),
            rng.normal(0, units**-0.5, (2, units, 1)),
            np.zeros(1),
        )
        return cls(*(param.astype(np.float32) for param in parameters))

    def logits(self, embeddings: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the positive-class logit of each embedded element, given its whole sequence."""
        return self._read_out(self._steps(embeddings, offsets), len(embeddings))

    def gradient(
        self, features: np.ndarray, offsets: np.ndarray, labels: np.ndarray
    ) -> BiLstm:
        """Compute the gradient of the mean cross-entropy loss by backpropagation through time."""
        embeddings = features @ self.embedding
        embedding_dim = self.embedding.shape[1]
        steps = list(self._steps(embeddings, offsets))
        d_logits = (
            _sigmoid(self._read_out(iter(steps), len(embeddings))) - labels
        ) / len(labels)
        grads = BiLstm(*map(np.zeros_like, self))
        d_embeddings = np.zeros((2, *embeddings.shape), embeddings.dtype)
        d_hidden_next, d_cell_next = np.zeros(
            (2, *steps[0].state.shape), embeddings.dtype
        )
        for step in reversed(steps):
            num_active = step.rows.shape[1]
            d_step_logits = d_logits[step.rows, None]
            input_gate, forget_gate, output_gate = np.split(step.gates, 3, axis=2)
            d_hidden = d_hidden_next[:, :num_active] + d_step_logits * self.output.mT
            d_cell = d_cell_next[:, :num_active] + d_hidden * output_gate * (
                1 - step.squashed_cell**2
            )
            d_gates = [
                d_cell * step.proposal,
                d_cell * step.earlier_cell,
                d_hidden * step.squashed_cell,
            ]
            d_gates = np.concatenate(d_gates, axis=2) * step.gates * (1 - step.gates)
            d_preactivations = np.concatenate(
                [d_gates, d_cell * input_gate * (1 - step.proposal**2)], axis=2
            )
            grads.output[:] += step.state.mT @ d_step_logits
            grads.cell[:] += step.inputs.mT @ d_preactivations
            grads.cell_bias[:] += d_preactivations.sum(axis=1, keepdims=True)
            d_inputs = d_preactivations @ self.cell.mT
            d_embeddings[_DIRECTIONS, step.rows] = d_inputs[..., :embedding_dim]
            d_hidden_next[:, :num_active], d_cell_next[:, :num_active] = (
                d_inputs[..., embedding_dim:],
                d_cell * forget_gate,
            )
        grads.embedding[:], grads.output_bias[:] = (
            features.T @ d_embeddings.sum(axis=0),
            d_logits.sum(),
        )
        return grads

    def _read_out(self, steps: Iterator[_StepCache], num_elements: int) -> np.ndarray:
        direction_logits = np.zeros((2, num_elements, 1), self.output.dtype)
        for step in steps:
            direction_logits[_DIRECTIONS, step.rows] = step.state @ self.output
        return direction_logits.sum(axis=(0, 2)) + self.output_bias

    def _steps(
        self, embeddings: np.ndarray, offsets: np.ndarray
    ) -> Iterator[_StepCache]:
        """Run the forward pass, sorting sequences longest first so active ones form a prefix."""
        longest_first = np.argsort(-np.diff(offsets), kind="stable")
        units = self.output.shape[1]
        rows = np.stack([offsets[longest_first], offsets[longest_first + 1] - 1])
        lengths = rows[1] - rows[0] + 1
        hidden = cell = np.zeros((2, len(lengths), units), embeddings.dtype)
        for num_active in np.searchsorted(-lengths, -np.arange(lengths.max(initial=0))):
            rows = rows[:, :num_active]
            prev_cell = cell[:, :num_active]
            inputs = np.concatenate([embeddings[rows], hidden[:, :num_active]], axis=2)
            preactivations = inputs @ self.cell + self.cell_bias
            gates = _sigmoid(preactivations[..., :-units])
            candidate = np.tanh(preactivations[..., -units:])
            cell = gates[..., :units] * candidate + gates[..., units:-units] * prev_cell
            tanh_cell = np.tanh(cell)
            hidden = gates[..., -units:] * tanh_cell
            yield _StepCache(
                rows, inputs, gates, candidate, prev_cell, tanh_cell, hidden
            )
            rows = rows + 1 - 2 * _DIRECTIONS


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)
