"""The sparse arithmetic inside tasks against dense textbook formulas."""

import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from labelmend.model.descent import adam_pass, compute_gradient_sum
from labelmend.model.network import Weights, class_scores, softmax, to_bags
from tests import brute_force

INPUTS, UNITS, CLASSES, ROWS = 60, 16, 4, 300


@pytest.fixture
def weights():
    return Weights.initial(INPUTS, UNITS, CLASSES, seed=1).astype(np.float64)


@pytest.fixture
def examples():
    random = np.random.default_rng(2)
    matrix = (random.random((ROWS, INPUTS)) < 0.05).astype(float)
    bags = pa.array([np.flatnonzero(row) for row in matrix], pa.list_(pa.int32()))
    return matrix, bags, random.integers(CLASSES, size=ROWS)


def test_bags_hold_each_known_slot_once_in_order():
    lists = pa.array([["skipped"], ["b", "x", "a", "b"], [], None, ["x"], ["c"]])[1:]
    assert to_bags(lists, pa.array(["a", "b", "c"])).to_pylist() == [
        [1, 2],
        [],
        [],
        [],
        [3],
    ]


def test_scores_equal_the_dense_network(weights, examples):
    matrix, bags, _ = examples
    found = softmax(class_scores(weights, bags[7:]))
    np.testing.assert_allclose(
        found, brute_force.predict_probabilities(weights, matrix[7:]), rtol=1e-12
    )


def test_a_bag_scores_the_same_to_the_bit_in_any_batch(examples):
    _, bags, _ = examples
    weights = Weights.initial(INPUTS, 512, 41, seed=1).astype(np.float64)
    alone = np.concatenate(
        [class_scores(weights, bags[row : row + 1]) for row in range(ROWS)]
    )
    assert np.array_equal(alone, class_scores(weights, bags))


def test_softmax_survives_huge_scores():
    assert softmax(np.array([[1e4, 1e4, -1e4]])).tolist() == [[0.5, 0.5, 0.0]]


def test_gradient_equals_finite_differences(weights, examples):
    matrix, bags, labels = examples
    weights = weights._replace(hidden_bias=weights.hidden_bias + 0.01)

    def loss(vector):
        shares = brute_force.predict_probabilities(weights.unflatten(vector), matrix)
        return -np.log(shares[np.arange(ROWS), labels]).sum()

    flat = weights.flatten()
    slopes = [
        (loss(flat + step) - loss(flat - step)) / 2e-7
        for step in np.eye(len(flat)) * 1e-7
    ]
    np.testing.assert_allclose(
        compute_gradient_sum(weights, bags, labels).flatten(), slopes, atol=1e-5
    )


def test_a_unit_at_exactly_zero_passes_no_gradient(weights):
    no_words = pa.array([[]], pa.list_(pa.int32()))
    assert not compute_gradient_sum(weights, no_words, np.array([1])).hidden_bias.any()


def test_sparse_adam_follows_dense_adam(weights, examples):
    matrix, bags, labels = examples
    order = np.random.default_rng(3).permutation(ROWS)
    flat, first, second = weights.flatten(), 0, 0
    for step, start in enumerate(range(0, ROWS, 8), start=1):
        rows = order[start : start + 8]
        parts = brute_force.compute_mean_gradient(
            weights.unflatten(flat), matrix[rows], labels[rows]
        )
        gradient = Weights(*parts).flatten()
        first = 0.9 * first + 0.1 * gradient
        second = 0.999 * second + 0.001 * gradient**2
        rate = 0.001 * np.sqrt(1 - 0.999**step) / (1 - 0.9**step)
        flat = flat - rate * first / (np.sqrt(second) + 1e-7)

    options = {"batch_size": 8, "learning_rate": 0.001, "dropout": 0}
    found = adam_pass(
        weights, bags, labels, **options, random=np.random.default_rng(3)
    ).flatten()
    assert np.linalg.norm(found - flat) < 1e-3 * np.linalg.norm(
        flat - weights.flatten()
    )


def test_dropout_silences_its_share_of_the_units():
    weights = Weights.initial(2, 4000, 2, seed=1)._replace(
        hidden_bias=np.ones(4000, np.float32)
    )
    options = {
        "batch_size": 1,
        "learning_rate": 0.001,
        "random": np.random.default_rng(0),
    }
    trained = adam_pass(weights, pa.array([[1]]), np.array([0]), dropout=0.4, **options)
    assert np.mean(trained.hidden_bias == 1) == pytest.approx(0.4, abs=0.03)


def test_a_word_that_is_absent_for_long_still_follows_dense_adam(weights):
    steps = 700
    order = np.random.default_rng(3).permutation(steps)
    matrix = np.zeros((steps, INPUTS))
    labels = np.arange(steps) % CLASSES
    matrix[order[[0, 650]], 1] = matrix[order[[2, steps - 1]], 2] = matrix[
        order[5], 3
    ] = 1
    flat, first, second = weights.flatten(), 0, 0
    for step, rows in enumerate(order[:, None], start=1):
        parts = brute_force.compute_mean_gradient(
            weights.unflatten(flat), matrix[rows], labels[rows]
        )
        gradient = Weights(*parts).flatten()
        first = 0.9 * first + 0.1 * gradient
        second = 0.999 * second + 0.001 * gradient**2
        rate = 0.001 * np.sqrt(1 - 0.999**step) / (1 - 0.9**step)
        flat = flat - rate * first / (np.sqrt(second) + 1e-7)

    bags = pa.array([np.flatnonzero(row) for row in matrix], pa.list_(pa.int32()))
    options = {"batch_size": 1, "learning_rate": 0.001, "dropout": 0}
    found = adam_pass(
        weights, bags, labels, **options, random=np.random.default_rng(3)
    ).hidden
    expected = weights.unflatten(flat).hidden
    assert np.linalg.norm(found - expected) < 1e-3 * np.linalg.norm(
        expected - weights.hidden
    )


def test_a_pass_holds_little_more_than_the_input_matrix_and_its_two_moments(examples):
    _, bags, labels = examples
    weights = Weights.initial(4000, 512, CLASSES, seed=1)
    options = {"batch_size": 32, "learning_rate": 0.001, "dropout": 0}
    tracemalloc.start()
    try:
        adam_pass(weights, bags, labels, **options, random=np.random.default_rng(0))
        _, peak = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak < 3.5 * weights.hidden.nbytes
