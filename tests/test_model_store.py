"""Tests for saving and loading models."""

import shutil
from dataclasses import replace

import numpy as np
import pytest

from labelmend.model import classifier
from labelmend.model.store import ModelStore
from labelmend.queries import inputs
from tests import samples

OLD = samples.MODELS["v1"]
NEW = samples.MODELS["v2"]


@pytest.fixture
def store(spark, tmp_path):
    return ModelStore(spark, str(tmp_path))


def assert_models_equal(loaded, saved):
    assert (loaded.words, loaded.classes) == (saved.words, saved.classes)
    for actual, expected in zip(loaded.weights, saved.weights):
        np.testing.assert_array_equal(actual, expected, strict=True)


@pytest.mark.parametrize("precision", [np.float32, np.float64])
def test_model_round_trips_exactly(store, precision):
    model = replace(NEW, words=["é\r", "NA"], weights=NEW.weights.astype(precision))
    store.publish(model, "one")
    assert_models_equal(store.load(), model)
    assert store.table("words").collect() == [("é\r", 1), ("NA", 2)]


def test_previous_versions_are_retained_for_rollback(store):
    store.publish(OLD, "one")
    store.publish(NEW, "two")
    assert_models_equal(store.load("one"), OLD)
    assert_models_equal(store.load(), NEW)
    store.promote("one")
    assert_models_equal(store.load(), OLD)


def test_interrupted_save_is_not_visible_and_can_be_retried(store):
    store.publish(OLD, "one")
    draft = store.begin("two")
    draft.write_dictionaries(NEW)
    with pytest.raises(ValueError, match="lacks its weights"):
        draft.commit()
    assert store.names() == ["latest", "one"]
    assert_models_equal(store.load(), OLD)
    store.publish(NEW, "two")
    assert_models_equal(store.load(), NEW)


def test_load_rejects_artifacts_from_different_versions(store, tmp_path):
    store.publish(OLD, "one")
    store.publish(NEW, "two")
    shutil.copy(*sorted(tmp_path.glob("category/bundles/*/words.parquet")))
    with pytest.raises(ValueError, match="words of version 'two'"):
        store.load()


def test_models_are_isolated_by_name(spark, store, tmp_path):
    store.publish(OLD, "one")
    ModelStore(spark, str(tmp_path), "tax_code").publish(NEW, "one")
    assert_models_equal(store.load(), OLD)


def test_validates_version_names(store):
    store.publish(OLD, "one")
    for existing_name in ("one", "latest"):
        with pytest.raises(FileExistsError):
            store.save(NEW, existing_name)
    with pytest.raises(ValueError, match="not a valid name"):
        store.save(NEW, "../outside")
    with pytest.raises(FileNotFoundError):
        store.promote("never-saved")


@pytest.mark.parametrize(
    "changes",
    [
        {"classes": ["Unknown"]},
        {"words": [str(number) for number in range(1000)]},
        {"words": ["twice", "twice"]},
        {"classes": list("abcde")},
    ],
)
def test_rejects_dictionaries_inconsistent_with_weights(changes):
    with pytest.raises(ValueError):
        replace(NEW, **changes)


def test_rejects_model_too_large_to_broadcast(monkeypatch):
    monkeypatch.setattr(classifier, "MAX_PARAMETERS", 1000)
    with pytest.raises(ValueError, match="exceed"):
        samples.make_keyword_model()


def test_lookup_error_includes_missing_model_version(spark, odd_tables):
    with pytest.raises(LookupError, match="v9"):
        inputs.model(spark, odd_tables, "v9")
