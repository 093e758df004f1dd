"""NumPy operations for the single-hidden-layer network, run by Spark tasks on their partitions.

A batch of texts is represented as bags of words (``bags``): an Arrow list array holding each text's
sorted vocabulary indices (``slots``). The dense input matrix is never materialized at full width.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Texts are scored in blocks of this many rows. The last block is padded, so that every text goes
# through the same matrix kernel and equal word sets get bit-identical scores.
BLOCK_ROWS = 128


class Weights(NamedTuple):
    """Network parameters, shaped (inputs, units), (units,), (units, classes) and (classes,)."""

    hidden: np.ndarray
    hidden_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    @classmethod
    def initial(
        cls, num_inputs: int, num_units: int, num_classes: int, seed: int
    ) -> Weights:
        """Initialize with Glorot-uniform weight matrices and zero biases."""
        rng = np.random.default_rng(seed)

        def glorot_uniform(fan_in: int, fan_out: int) -> np.ndarray:
            return rng.uniform(-1, 1, (fan_in, fan_out)) * np.sqrt(
                6 / (fan_in + fan_out)
            )

        hidden = glorot_uniform(num_inputs, num_units)
        output = glorot_uniform(num_units, num_classes)
        return cls(hidden, np.zeros(num_units), output, np.zeros(num_classes)).astype(
            np.float32
        )

    def astype(self, dtype: type) -> Weights:
        return Weights(*(param.astype(dtype, copy=False) for param in self))

    def flatten(self) -> np.ndarray:
        return np.concatenate([param.ravel() for param in self])

    def unflatten(self, vector: np.ndarray) -> Weights:
        """Split a flat vector into arrays with the same shapes as these weights."""
        chunks = np.split(vector, np.cumsum([param.size for param in self])[:-1])
        return Weights(
            *(chunk.reshape(param.shape) for chunk, param in zip(chunks, self))
        )


def to_bags(tokens: pa.ListArray, vocabulary: pa.Array) -> pa.ListArray:
    """Encode each token list as sorted, distinct slots; ``vocabulary[i]`` maps to slot ``i + 1``."""
    width = len(vocabulary) + 1
    slots = (
        pc.index_in(tokens.flatten(), value_set=vocabulary).fill_null(-1).to_numpy() + 1
    )
    row_indices = np.repeat(
        np.arange(len(tokens)), tokens.value_lengths().fill_null(0).to_numpy()
    )
    flat_indices = np.sort((row_indices * width + slots)[slots > 0])
    flat_indices = flat_indices[np.diff(flat_indices, prepend=-1) > 0]
    offsets = np.searchsorted(flat_indices, np.arange(len(tokens) + 1) * width)
    return pa.ListArray.from_arrays(
        offsets.astype(np.int32), (flat_indices % width).astype(np.int32)
    )


def class_scores(weights: Weights, bags: pa.ListArray) -> np.ndarray:
    """Run the forward pass and return one row of class scores (logits) per bag."""
    scores = np.empty((len(bags), len(weights.output_bias)))
    for row_indices, _, preactivations in _iter_hidden_sums(weights, bags):
        scores[row_indices] = _output_layer(weights, preactivations)[: len(row_indices)]
    return scores


def softmax(scores: np.ndarray) -> np.ndarray:
    exp_scores = np.exp(scores - scores.max(axis=1, keepdims=True))
    return exp_scores / exp_scores.sum(axis=1, keepdims=True)


def find_most_influential_slots(
    weights: Weights, bags: pa.ListArray
) -> tuple[np.ndarray, ...]:
    """Use leave-one-out ablation to find the slot that most supports each bag's predicted class.

    Returns the predicted class, that slot (0 for an empty bag, the lowest on a tie), the drop in
    score when the slot is removed, and the class predicted without it.
    """
    predicted, top_slot, ablated_class = np.zeros((3, len(bags)), dtype=np.int64)
    max_drop = np.full(len(bags), -np.inf)
    for rows, slots_by_position, preactivations in _iter_hidden_sums(weights, bags):
        predicted[rows] = _output_layer(weights, preactivations)[: len(rows)].argmax(
            axis=1
        )
        output_weights = weights.output.T[predicted[rows]]
        activations = np.maximum(preactivations, 0)
        for slots in slots_by_position:
            num_rows = len(slots)
            delta = activations[:num_rows] - np.maximum(
                preactivations[:num_rows] - weights.hidden[slots], 0
            )
            drop = (delta * output_weights[:num_rows]).sum(axis=1)
            improved = np.flatnonzero(drop > max_drop[rows[:num_rows]])
            max_drop[rows[improved]], top_slot[rows[improved]] = (
                drop[improved],
                slots[improved],
            )
        non_empty = np.flatnonzero(top_slot[rows])
        preactivations[non_empty] -= weights.hidden[top_slot[rows[non_empty]]]
        ablated_class[rows] = _output_layer(weights, preactivations)[
            : len(rows)
        ].argmax(axis=1)
    return predicted, top_slot, max_drop, ablated_class


def _iter_hidden_sums(
    weights: Weights, bags: pa.ListArray
) -> Iterator[tuple[np.ndarray, list[np.ndarray], np.ndarray]]:
    """Yield each block's row indices, slots by position and hidden-layer pre-activations.

    Rows are sorted by descending length, so those with a j-th slot always form a prefix of the block.
    """
    slots = bags.flatten().to_numpy()
    lengths = bags.value_lengths().to_numpy()
    starts = np.cumsum(lengths) - lengths
    longest_first = np.argsort(-lengths, kind="stable")
    for block_start in range(0, len(bags), BLOCK_ROWS):
        row_indices = longest_first[block_start : block_start + BLOCK_ROWS]
        row_starts, row_lengths = starts[row_indices], lengths[row_indices]
        slots_by_position = [
            slots[row_starts[row_lengths > j] + j] for j in range(row_lengths[0])
        ]
        preactivations = np.tile(weights.hidden_bias, (BLOCK_ROWS, 1))
        for position_slots in slots_by_position:
            preactivations[: len(position_slots)] += weights.hidden[position_slots]
        yield row_indices, slots_by_position, preactivations


def _output_layer(weights: Weights, preactivations: np.ndarray) -> np.ndarray:
    return np.maximum(preactivations, 0) @ weights.output + weights.output_bias
