"""Tests for training queries: exact invariants on all datasets, accuracy on the provided one."""

import math
from collections import defaultdict
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import cache
from itertools import pairwise, product

import numpy as np
import pytest
from labelmend.queries import inputs
from labelmend.queries import training as queries
from tests import brute_force
from tests.comparison import assert_rows_equal

MIN_ACCURACY = 0.75
MIN_FIT_ROWS_FOR_ACCURACY = 2000


@dataclass
class Expected:
    """Expected fit/validation/test split of trusted rows and the labels derived from it."""

    fit: list[dict]
    validation: list[dict]
    test: list[dict]
    column: str = "category"

    def label(self, row):
        return str(row[self.column]).lower()

    @property
    def sizes(self):
        return len(self.fit), len(self.validation), len(self.test)

    @property
    def classes(self):
        return {"Unknown", *map(self.label, self.fit + self.validation)}

    @property
    def test_labels(self):
        return {row["row_id"]: self.label(row) for row in self.test}

    @property
    def actuals(self):
        classes = self.classes
        return {
            row_id: label if label in classes else "Unknown"
            for row_id, label in self.test_labels.items()
        }

    def check_accuracy(self, accuracy):
        assert len(self.fit) < MIN_FIT_ROWS_FOR_ACCURACY or accuracy >= MIN_ACCURACY

    def check_answers(self, predictions):
        """Check coverage, classes and accuracy of ``predictions`` (test row ID to class)."""
        labels = self.test_labels
        assert (
            predictions.keys() == labels.keys()
            and set(predictions.values()) <= self.classes
        )
        self.check_accuracy(
            len(predictions.items() & labels.items()) / max(len(labels), 1)
        )


@pytest.fixture(scope="module")
def results(spark, tables, odd_tables, empty_tables):
    """Collect and cache a query's rows per dataset. The three runs are small, so run concurrently."""
    data_dirs = (tables, odd_tables, empty_tables)

    @cache
    def collect_results(query):
        with ThreadPoolExecutor() as pool:
            return dict(
                zip(
                    data_dirs,
                    pool.map(lambda path: query(spark, path).collect(), data_dirs),
                )
            )

    return collect_results


@pytest.fixture
def run(results, folder):
    return lambda query: results(query)[folder]


@pytest.fixture
def listings(folder):
    return brute_force.table(folder, "listings")


@pytest.fixture
def trusted(listings):
    return [row for row in listings if not brute_force.is_candidate(row)]


@pytest.fixture
def expected(trusted):
    return Expected(*brute_force.split(trusted))


def test_train_and_store_model(run, expected):
    rows_by_id = {row.row_id: row for row in run(queries.train_and_store_model)}
    assert {
        row_id: row.actual for row_id, row in rows_by_id.items()
    } == expected.actuals
    expected.check_answers(
        {row_id: row.predicted for row_id, row in rows_by_id.items()}
    )
    predictions_by_word_set = defaultdict(set)
    for row in expected.test:
        word_set = frozenset(brute_force.words(brute_force.text_of(row)))
        predictions_by_word_set[word_set].add(rows_by_id[row["row_id"]].predicted)
    assert all(len(classes) == 1 for classes in predictions_by_word_set.values())


def test_train_classifier(run, expected):
    rows = run(queries.train_classifier)
    expected.check_answers({row.row_id: row.predicted for row in rows})


def test_train_scoped_model(run, listings, trusted):
    segments = ("north", "south", "east", "islands")
    expected = Expected(
        *brute_force.split([row for row in trusted if row["segment"] in segments])
    )
    rows = run(queries.train_scoped_model)
    expected.check_answers(
        {row.row_id: row.predicted for row in rows if row.role == "test"}
    )
    candidates = filter(brute_force.is_candidate, listings)
    candidate_actuals = {
        row["row_id"]: None for row in candidates if row["segment"] == "islands"
    }
    assert {
        row.row_id: row.actual for row in rows
    } == expected.actuals | candidate_actuals
    assert {row.predicted for row in rows} <= expected.classes


def test_fill_tax_codes(run, listings):
    labelled_rows = [row for row in listings if row["tax_code"] is not None]
    expected = Expected(*brute_force.split(labelled_rows), column="tax_code")
    roles = {row["row_id"]: "training" for row in labelled_rows}
    roles |= dict.fromkeys(expected.test_labels, "test")
    rows = run(queries.fill_tax_codes)
    expected_rows = [
        (r["row_id"], roles.get(r["row_id"], "candidate"), r["tax_code"])
        for r in listings
    ]
    assert_rows_equal([row[:3] for row in rows], expected_rows)
    assert all((row.prediction is None) == (row.role == "training") for row in rows)
    expected.check_answers(
        {row.row_id: row.prediction for row in rows if row.role == "test"}
    )


def test_repair_labels_end_to_end(run, listings, expected):
    rows = run(queries.repair_labels_end_to_end)
    source_rows = [
        (row["row_id"], brute_force.key_of(row), row["category"]) for row in listings
    ]
    assert_rows_equal([row[:3] for row in rows], source_rows)
    class_by_uppercase = {name.upper(): name for name in sorted(expected.classes)}
    test_rows = [row for row in rows if row.test_prediction is not None]
    expected.check_answers(
        {row.row_id: class_by_uppercase[row.test_prediction] for row in test_rows}
    )
    texts_by_key = defaultdict(set)
    for row in filter(brute_force.is_candidate, listings):
        texts_by_key[brute_force.key_of(row)].add(brute_force.text_of(row))
    for row in rows:
        if row.pk is None or not texts_by_key[row.pk]:
            assert row.prediction is None
        elif len(texts_by_key[row.pk]) == 1:
            assert row.prediction in class_by_uppercase
        both_present = None not in (row.category, row.prediction)
        assert row.discrepancy == (both_present and row.category != row.prediction)


def test_training_history(run, expected):
    rows = run(queries.training_history)
    sizes = (len(expected.fit), len(expected.validation))
    assert [row[:3] for row in rows] == [(epoch, *sizes) for epoch in range(4)]
    if expected.fit:
        assert all(curr.fit_loss < prev.fit_loss for prev, curr in pairwise(rows))
        correct_counts = [row.fit_accuracy * row.fit_rows for row in rows]
        assert correct_counts == pytest.approx(
            [round(count) for count in correct_counts]
        )
    else:
        assert {row[3:] for row in rows} == {(None,) * 4}
    expected.check_accuracy(rows[-1].validation_accuracy)


def test_train_minibatch(run, expected):
    rows = run(queries.train_minibatch)
    assert [row.row_count for row in rows] == list(expected.sizes)
    expected.check_accuracy(rows[-1].accuracy)


def test_dropout_experiment_matches_summary(run, expected):
    rows = run(queries.dropout_experiment)
    expected.check_answers({row.row_id: row.predicted for row in rows})
    correct_rows = [row for row in rows if row.predicted == row.actual]
    assert all(
        row.row_loss == pytest.approx(-math.log(row.confidence)) for row in correct_rows
    )
    totals = (sum(row.row_loss for row in rows), len(correct_rows))
    means = [total / len(rows) if rows else None for total in totals]
    assert_rows_equal(run(queries.run_experiment), [(16, 4, 0.4, *means)])


def test_grid_search(run, expected):
    rows = run(queries.grid_search)
    param_grid = product([10, 20, 30], [3, 8, 13], [10, 30, 50])
    assert_rows_equal(
        [row[:6] for row in rows], [params + expected.sizes for params in param_grid]
    )
    best = min(
        rows,
        key=lambda r: (r.validation_loss or 0, r.epochs, r.batch_size, r.dropout_pct),
    )
    assert [row for row in rows if row.chosen] == [best]
    expected.check_accuracy(best.test_accuracy)


def test_early_stopping(run, expected):
    rows = run(queries.early_stopping)
    assert [row[:2] for row in rows] == [
        (n + 1, expected.sizes[1]) for n in range(len(rows))
    ]
    loss_decreased = [
        curr.validation_loss < prev.validation_loss for prev, curr in pairwise(rows)
    ]
    if expected.validation:
        assert all(loss_decreased[:-1]) and (len(rows) == 13 or not loss_decreased[-1])
    else:
        assert len(rows) == 1
    best = min(rows, key=lambda row: row.validation_loss)
    assert [row for row in rows if row.kept] == [best]
    expected.check_accuracy(best.validation_accuracy)


def test_resume_training(run, expected):
    rows = run(queries.resume_training)
    expected.check_answers({row.row_id: row.resumed_class for row in rows})
    for row in rows:
        assert row.straight_class == row.resumed_class
        assert row.straight_probability == row.resumed_probability
        assert row.epochs_after_restart == 2


def test_retrain_and_promote(spark, folder, run, expected):
    rows = sorted(run(queries.retrain_and_promote))
    expected.check_answers({row.row_id: row.new_class for row in rows})
    texts = [brute_force.text_of(row) for row in expected.test]
    old_predictions = brute_force.predictions(inputs.model(spark, folder), texts)
    assert [row.old_class.upper() for row in rows] == old_predictions
    promoted = (
        sum((row.new_class == row.label) - (row.old_class == row.label) for row in rows)
        > 0
    )
    assert all(
        row.served_class == (row.new_class if promoted else row.old_class)
        for row in rows
    )


def test_fine_tuning_matches_dense_gradient_descent(spark, folder, run):
    model = inputs.model(spark, folder)
    revisions_by_id = {
        row["revision_id"]: row
        for row in brute_force.table(folder, "listing_revisions")
    }
    rows = [
        row
        for row in revisions_by_id.values()
        if not (row["withdrawn"] or brute_force.is_candidate(row))
    ]
    features = brute_force.inputs(model, [brute_force.text_of(row) for row in rows])
    class_ids = {name: class_id for class_id, name in enumerate(model.classes)}
    targets = [
        class_ids.get(row["category"].lower(), class_ids["Unknown"]) for row in rows
    ]
    weights, expected = model.weights.astype(np.float64), []
    for step in range(6 if rows else 0):
        label_probs = brute_force.predict_probabilities(weights, features)[
            np.arange(len(rows)), targets
        ]
        expected.append(
            (
                step,
                len(rows),
                -np.log(np.maximum(label_probs, 1e-7)).mean(),
                label_probs.mean(),
            )
        )
        gradient = brute_force.compute_mean_gradient(weights, features, targets)
        weights = [param - 0.1 * grad for param, grad in zip(weights, gradient)]
    expected_if_empty = [(step, 0, None, None) for step in range(6)]
    assert_rows_equal(run(queries.fine_tune_model), expected or expected_if_empty)


def test_calibrate_confidence(spark, folder, run, listings, expected):
    model = inputs.model(spark, folder)
    rows = run(queries.calibrate_confidence)
    roles = {
        row["row_id"]: "candidate" for row in listings if brute_force.is_candidate(row)
    }
    roles |= dict.fromkeys(expected.test_labels, "test")
    assert sorted((row.row_id, row.role) for row in rows) == sorted(roles.items())
    if not rows:
        return
    (fitted_temperature,) = {row.temperature for row in rows}

    def predict_scaled_probs(records, temperature):
        features = brute_force.inputs(model, list(map(brute_force.text_of, records)))
        unnormalized = brute_force.predict_probabilities(model.weights, features) ** (
            1 / temperature
        )
        return unnormalized / unnormalized.sum(axis=1, keepdims=True)

    def compute_loss(temperature):
        labels = map(expected.label, expected.validation)
        label_ids = [
            model.classes.index(label if label in model.classes else "Unknown")
            for label in labels
        ]
        return -np.log(
            predict_scaled_probs(expected.validation, temperature)[
                range(len(label_ids)), label_ids
            ]
        ).mean()

    nearby_temperatures = np.clip(
        [fitted_temperature * 0.9999, fitted_temperature * 1.0001], 0.1, 10
    )
    assert compute_loss(fitted_temperature) <= min(
        map(compute_loss, nearby_temperatures)
    )
    listings_by_id = {row["row_id"]: row for row in listings}
    calibrated_probs = predict_scaled_probs(
        [listings_by_id[row.row_id] for row in rows], fitted_temperature
    )
    assert [row.calibrated_confidence for row in rows] == pytest.approx(
        calibrated_probs.max(axis=1)
    )
    expected_predictions = [
        model.classes[class_id].upper() for class_id in calibrated_probs.argmax(axis=1)
    ]
    assert [row.prediction for row in rows] == expected_predictions


def test_cross_validate_model(run, trusted):
    rows_by_id = {row.row_id: row for row in run(queries.cross_validate_model)}
    assert {row_id: row.label for row_id, row in rows_by_id.items()} == Expected(
        [], [], trusted
    ).test_labels
    folds_by_text = defaultdict(set)
    folds_by_label = defaultdict(set)
    for listing in trusted:
        row, text = rows_by_id[listing["row_id"]], brute_force.text_of(listing)
        folds_by_text[text and text.lower()].add(row.fold)
        folds_by_label[row.label].add(row.fold)
    assert all(len(folds) == 1 for folds in folds_by_text.values())
    for row in rows_by_id.values():
        assert (row.label_probability is None) == (
            folds_by_label[row.label] == {row.fold}
        )
    if len(rows_by_id) >= 7000:
        fold_fractions = np.bincount([row.fold for row in rows_by_id.values()])[
            1:
        ] / len(rows_by_id)
        assert (
            len(fold_fractions) == 5
            and 0.1 <= fold_fractions.min() <= fold_fractions.max() <= 0.3
        )
        assert (
            np.mean([row.predicted == row.label for row in rows_by_id.values()])
            >= MIN_ACCURACY
        )
