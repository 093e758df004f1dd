"""Tests of reports on small synthetic datasets against hand-computed results."""

import pytest

from labelmend.core.frames import create_small_df
from labelmend.queries.evaluation import evaluate_model
from labelmend.reports import drift, evaluation, profiling, runs
from tests import samples
from tests.comparison import assert_rows_equal
from tests.samples import HOUR, NOON, make_listing, revision


@pytest.fixture
def assessed(spark):
    rows = [
        (False, "food", "food", 0.9),
        (False, "food", "food", 0.5),
        (False, "food", "toys", 0.4),
        (False, "Unknown", "food", 0.7),
        (True, "Unknown", "food", 0.5),
        (True, "food", "food", 0.2),
    ]
    schema = "is_candidate boolean, actual string, predicted string, confidence double"
    return create_small_df(spark, rows, schema)


@pytest.fixture
def audited(spark):
    rows = [
        ("A", "north", "Food", 1, "FOOD", 1),
        ("A", "north", "FOOD", 1, "TOYS", 1),
        ("A", None, None, None, "FOOD", 0),
        ("B", "north", "food", 0, "FOOD", 1),
        (None, "north", "FOOD", 2, "FOOD", 0),
        ("B", "north", None, 0, None, 0),
    ]
    schema = "shop string, segment string, category string, flagged int"
    return create_small_df(spark, rows, f"{schema}, prediction string, discrepancy int")


@pytest.fixture
def filed(spark):
    rows = [
        *[("north", "A_1", "FOOD")] * 2,
        ("north", "A_2", "FOOD"),
        ("south", "A_2", "TOYS"),
        ("south", "A_3", None),
        ("south", "A_5", "FOOD"),
        (None, "A_9", "TOYS"),
        (None, None, "TOYS"),
    ]
    return create_small_df(spark, rows, "segment string, pk string, prediction string")


def test_classification_report(assessed):
    classes = ["Unknown", "food", "toys", "unused"]
    assert_rows_equal(
        evaluation.class_report(assessed.filter("NOT is_candidate"), classes),
        [
            ("Unknown", 1, 0, 0, None, 0.0, 0.0),
            ("food", 3, 3, 2, 2 / 3, 2 / 3, 2 / 3),
            ("toys", 0, 1, 0, 0.0, None, 0.0),
            ("unused", 0, 0, 0, None, None, None),
        ],
    )


def test_confidence_thresholds(assessed):
    assert_rows_equal(
        evaluation.evaluate_confidence_thresholds(assessed, [0, 50, 90, 95]),
        [
            (0, 4, 2, 0.5, 0.625, 2),
            (50, 3, 2, 2 / 3, 0.7, 1),
            (90, 1, 1, 1.0, 0.9, 0),
            (95, 0, 0, None, None, 0),
        ],
    )


def test_discrepancy_summary(audited):
    assert_rows_equal(
        runs.summarize_discrepancies(audited, "shop"),
        [
            ("shop_segment", "A", "north", 2, 0, 2, 2, 0, 2, 1),
            ("shop_segment", "A", None, 1, 1, 0, 1, 1, 0, 0),
            ("shop_segment", "B", "north", 2, 1, 0, 1, 0, 1, 1),
            ("shop_segment", None, "north", 1, 0, 0, 1, 0, 0, 0),
            ("shop", "A", None, 3, 1, 2, 3, 1, 2, 1),
            ("shop", "B", None, 2, 1, 0, 1, 0, 1, 1),
            ("shop", None, None, 1, 0, 0, 1, 0, 0, 0),
            ("segment", None, "north", 5, 1, 2, 4, 0, 3, 2),
            ("segment", None, None, 1, 1, 0, 1, 1, 0, 0),
            ("total", None, None, 6, 2, 2, 5, 1, 3, 2),
        ],
    )


def test_label_transitions(audited):
    assert_rows_equal(
        runs.count_label_transitions(audited, "shop"),
        [
            ("FOOD", "FOOD", 3, 2, 0.75),
            ("FOOD", "TOYS", 1, 1, 0.25),
            (None, "FOOD", 1, 1, 1.0),
        ],
    )


def test_prediction_coverage(spark, filed):
    rows = [make_listing(row_id, category=None) for row_id in (1, 2, 3)]
    rows += [
        make_listing(4, item=None, flagged=1),
        make_listing(5),
        make_listing(6, flagged=1, segment="east"),
    ]
    assert_rows_equal(
        runs.compute_prediction_coverage(
            samples.create_listings_df(spark, rows), filed
        ),
        [
            ("north", 4, 1, 1, 1, 1, 3, 0),
            ("east", 1, 0, 1, 0, 0, 0, 0),
            ("south", 0, 0, 0, 0, 0, 3, 0),
            (None, 0, 0, 0, 0, 0, 2, 2),
        ],
    )


def test_prediction_hit_rate(spark, filed):
    revisions = [
        revision(1, "1", category="TOYS", flagged=1, received_at=NOON),
        revision(2, "1", category="TOYS", withdrawn=True, received_at=NOON),
        revision(3, "1", category="TOYS", received_at=NOON + 2 * HOUR),
        *[revision(4, "1", category="Food")] * 2,
        revision(5, "5", category="FOOD "),
        revision(6, "5", category="FOOD"),
        revision(7, "2", category="FOOD"),
    ]
    assert_rows_equal(
        runs.compute_hit_rate(filed, samples.create_revisions_df(spark, revisions)),
        [("FOOD", 2, 2, 1, 0.5), ("TOYS", 1, 0, 0, None)],
    )


def test_find_invalid_keys(spark):
    rows = [
        make_listing(1),
        *(make_listing(row_id, item="same", price=float(row_id)) for row_id in (2, 3)),
        *(
            make_listing(row_id, item="differs", note=note)
            for row_id, note in ((4, None), (5, ""))
        ),
        make_listing(6, shop="a_b", item="c"),
        make_listing(7, shop="a", item="b_c"),
        make_listing(8, item=None),
    ]
    assert_rows_equal(
        profiling.key_audit(samples.create_listings_df(spark, rows)),
        [
            ("A_same", 2, 2, 1, 1, "repeat"),
            ("A_differs", 2, 4, 1, 2, "conflict"),
            ("a_b_c", 2, 6, 2, 1, "collision"),
            (None, 1, 8, 1, 1, "missing"),
        ],
    )


def test_dictionary_drift(spark):
    rows = [(1, "steel tea Steel", "food"), (2, "wool nut", "toys")]
    training_df = create_small_df(
        spark, rows, "row_id bigint, text string, label string"
    )
    assert_rows_equal(
        drift.compute_dictionary_drift(
            training_df, samples.make_keyword_model(["steel"])
        ),
        [
            ("word", "steel", 1, 1, "same"),
            ("word", "tea", 2, 2, "same"),
            ("word", "green", 3, None, "dropped"),
            ("word", "baker's", 4, None, "dropped"),
            ("word", "wool", None, 3, "added"),
            ("word", "nut", None, 4, "added"),
            ("label", "OTHER", 0, None, "dropped"),
            ("label", "Unknown", 1, 0, "moved"),
            ("label", "food", 2, 1, "moved"),
            ("label", "hardware", 3, None, "dropped"),
            ("label", "other", 4, None, "dropped"),
            ("label", "toys", None, 2, "added"),
        ],
    )


def test_evaluation_is_independent_of_model_batch_size(spark, odd_tables, monkeypatch):
    expected_df = evaluate_model(spark, odd_tables)
    monkeypatch.setattr("labelmend.model.store.MODELS_AT_ONCE", 2)
    assert_rows_equal(evaluate_model(spark, odd_tables), expected_df)
