"""Gradient computation and Adam updates for the examples in a single Spark task."""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa

from labelmend.model.network import Weights, softmax

# Standard Adam decay rates for the two moments, and the epsilon that prevents division by zero.
BETA_1 = 0.9
BETA_2 = 0.999
EPSILON = 1e-7

# Added to every gradient so that decaying moments never become subnormal floats, which are slow.
_GRADIENT_FLOOR = 1e-18
_GRADIENT_BLOCK_ROWS = 128
# The input weight matrix is updated in chunks of this many weights, which fit in the CPU cache.
_WEIGHT_CHUNK_SIZE = 1 << 15
# After this many steps without a gradient, a row's momentum update is below float64 precision.
_MAX_MOMENTUM_STEPS = 512


def compute_gradient_sum(
    weights: Weights, bags: pa.ListArray, labels: np.ndarray
) -> Weights:
    """Return the gradient of the cross-entropy loss summed over the examples."""
    total = Weights(*map(np.zeros_like, weights))
    for slots, inputs, targets in _iter_mini_batches(
        bags, labels, _GRADIENT_BLOCK_ROWS
    ):
        batch_weights = weights._replace(hidden=weights.hidden[slots])
        hidden_delta, gradients = _backpropagate(batch_weights, inputs, targets)
        total.hidden[slots] += inputs.T @ hidden_delta
        for acc, gradient in zip(total[1:], gradients):
            acc += gradient
    return total


def adam_pass(
    weights: Weights,
    bags: pa.ListArray,
    labels: np.ndarray,
    *,
    batch_size: int,
    learning_rate: float,
    dropout: float,
    random: np.random.Generator,
) -> Weights:
    """Run one epoch of Adam over shuffled mini-batches and return the updated weights."""
    order = random.permutation(len(labels))
    bags, labels = bags.take(order), labels[order]
    gaps = _steps_to_next_use(bags, batch_size, len(weights.hidden))
    steps = range(1, len(gaps) + 1)
    step_sizes = [
        learning_rate * (1 - BETA_2**step) ** 0.5 / (1 - BETA_1**step) for step in steps
    ]
    sparse_opt = _SparseAdam(weights.hidden, step_sizes, gaps)
    dense_opts = [_Adam(param) for param in weights[1:]]
    for step, (slots, inputs, targets) in enumerate(
        _iter_mini_batches(bags, labels, batch_size)
    ):
        dropout_mask = 1
        if dropout:
            draws = random.random(
                (len(targets), len(weights.hidden_bias)), dtype=np.float32
            )
            dropout_mask = (draws >= dropout).astype(np.float32) / np.float32(
                1 - dropout
            )
        batch_weights = Weights(
            sparse_opt.values.take(slots, axis=0), *(opt.values for opt in dense_opts)
        )
        hidden_delta, gradients = _backpropagate(
            batch_weights, inputs, targets, dropout_mask, 1 / len(targets)
        )
        sparse_opt.step(step, slots, batch_weights.hidden, inputs, hidden_delta)
        for opt, gradient in zip(dense_opts, gradients):
            opt.step(gradient, step_sizes[step])
    return Weights(sparse_opt.values, *(opt.values for opt in dense_opts))


def _batch_slots(bags: pa.ListArray, batch_size: int) -> list[np.ndarray]:
    """Return a zero-copy view of the flattened slots of each mini-batch."""
    all_slots = bags.flatten().to_numpy()
    offsets = np.concatenate([[0], np.cumsum(bags.value_lengths().to_numpy())])
    return [
        all_slots[start:stop]
        for start, stop in pairwise([*offsets[:-1:batch_size], offsets[-1]])
    ]


def _distinct(slots: np.ndarray) -> np.ndarray:
    return (np.bincount(slots) > 0).nonzero()[0]


def _iter_mini_batches(
    bags: pa.ListArray, labels: np.ndarray, batch_size: int
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield each batch's distinct slots, multi-hot matrix over only those slots, and labels."""
    lengths = bags.value_lengths().to_numpy()
    for start, flat_slots in zip(
        range(0, len(labels), batch_size), _batch_slots(bags, batch_size)
    ):
        slots = _distinct(flat_slots)
        bag_lengths = lengths[start : start + batch_size]
        inputs = np.zeros((len(bag_lengths), len(slots)), dtype=np.float32)
        inputs[
            np.arange(len(bag_lengths)).repeat(bag_lengths),
            slots.searchsorted(flat_slots),
        ] = 1
        yield slots, inputs, labels[start : start + batch_size]


def _steps_to_next_use(
    bags: pa.ListArray, batch_size: int, num_inputs: int
) -> list[np.ndarray]:
    """For each batch's sorted slots, count the steps until their next use or the end of the epoch."""
    batches = _batch_slots(bags, batch_size)
    next_use = np.full(num_inputs, len(batches), np.int32)
    gaps = []
    for step in reversed(range(len(batches))):
        slots = _distinct(batches[step])
        gaps.append(next_use[slots] - step)
        next_use[slots] = step
    return gaps[::-1]


def _backpropagate(
    weights: Weights,
    inputs: np.ndarray,
    labels: np.ndarray,
    dropout_mask: np.ndarray | int = 1,
    scale: float = 1.0,
) -> tuple[np.ndarray, tuple[np.ndarray, ...]]:
    """Compute the gradients of ``scale`` times the summed cross-entropy.

    Returns the gradient of each example's hidden pre-activations, followed by the gradients of all
    parameters except the input weight matrix.
    """
    pre_activations = inputs @ weights.hidden + weights.hidden_bias
    mask = (pre_activations > 0).astype(pre_activations.dtype) * dropout_mask
    activations = pre_activations * mask
    output_delta = softmax(activations @ weights.output + weights.output_bias)
    output_delta[np.arange(len(labels)), labels] -= 1
    output_delta *= scale
    hidden_delta = (output_delta @ weights.output.T) * mask
    return hidden_delta, (
        hidden_delta.sum(axis=0),
        activations.T @ output_delta,
        output_delta.sum(axis=0),
    )


def _compute_adam_direction(
    first_moment: np.ndarray, second_moment: np.ndarray, gradient: np.ndarray
) -> np.ndarray:
    """Add ``gradient`` to the decayed moment sums, then overwrite it with the Adam direction."""
    gradient += _GRADIENT_FLOOR
    first_moment += gradient
    second_moment += np.square(gradient, out=gradient)
    denominator = np.sqrt(second_moment, out=gradient)
    denominator *= (1 - BETA_2) ** 0.5 / (1 - BETA_1)
    denominator += EPSILON / (1 - BETA_1)
    return np.divide(first_moment, denominator, out=denominator)


class _Adam:
    """Dense Adam, for a parameter array that is fully updated at every step."""

    def __init__(self, values: np.ndarray) -> None:
        self.values = values.copy()
        self.first = np.zeros_like(values)
        self.second = np.zeros_like(values)

    def step(self, gradient: np.ndarray, step_size: float) -> None:
        self.first *= BETA_1
        self.second *= BETA_2
        update = _compute_adam_direction(self.first, self.second, gradient)
        update *= step_size
        self.values -= update


class _SparseAdam:
    """Sparse Adam for the input weight matrix, where a mini-batch updates only its words' rows.

    In dense Adam, a row without a gradient still gets geometrically decaying momentum updates. The
    batches are known in advance, so each step applies all of a row's updates up to its next use.
    Cost scales with the batch's rows, and results match dense Adam up to the effect of ``EPSILON``.
    """

    def __init__(
        self, values: np.ndarray, step_sizes: list[float], gaps: list[np.ndarray]
    ) -> None:
        self.values = values.copy()
        self.first, self.second = np.zeros((2, *values.shape), values.dtype)
        self.rates = np.array(step_sizes, values.dtype)
        self.waits = gaps
        decay_factors = [1, *[BETA_1 / BETA_2**0.5] * (_MAX_MOMENTUM_STEPS - 1)]
        self.speeds = np.array(decay_factors, values.dtype).cumprod()
        self.block_rows = math.ceil(_WEIGHT_CHUNK_SIZE / values.shape[1])

    def step(
        self,
        step: int,
        slots: np.ndarray,
        rows: np.ndarray,
        inputs: np.ndarray,
        hidden_delta: np.ndarray,
    ) -> None:
        """Apply the gradient ``inputs.T @ hidden_delta`` to ``slots``, given their current ``rows``."""
        step_sizes = self.rates[step : step + _MAX_MOMENTUM_STEPS]
        gaps = self.waits[step][:, None]
        total_step_size = (
            (step_sizes * self.speeds[: len(step_sizes)])
            .cumsum()
            .take(gaps - 1, mode="clip")
        )
        decay_steps = gaps.astype(step_sizes.dtype)
        first_decay = BETA_1**decay_steps
        second_decay = BETA_2**decay_steps
        num_blocks = math.ceil(len(slots) / self.block_rows)
        for i in range(num_blocks):
            block = slice(
                len(slots) * i // num_blocks, len(slots) * (i + 1) // num_blocks
            )
            block_slots = slots[block]
            first_moment = self.first.take(block_slots, axis=0)
            second_moment = self.second.take(block_slots, axis=0)
            update = _compute_adam_direction(
                first_moment, second_moment, inputs.T[block] @ hidden_delta
            )
            update *= total_step_size[block]
            first_moment *= first_decay[block]
            second_moment *= second_decay[block]
            self.first[block_slots], self.second[block_slots] = (
                first_moment,
                second_moment,
            )
            self.values[block_slots] = np.subtract(rows[block], update, out=update)
