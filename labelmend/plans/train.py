"""Stage 2: jobs that train a model and save it to a model store.

Each job takes a training set of ``(row_id, text, category)`` rows. The store is written only after
training and evaluation succeed, so a failed run leaves the serving model unchanged.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import asdict, dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labelmend.model.classifier import Classifier
from labelmend.model.examples import (
    EncodedExamples,
    prepare_examples_for_model,
    prepare_examples,
)
from labelmend.model.metrics import Metrics, measure
from labelmend.model.scoring import best_class
from labelmend.model.settings import DEFAULT_SETTINGS, Settings
from labelmend.model.store import ModelStore, generate_version_name
from labelmend.model.training import ResumableTraining, apply_gradient_step, train
from labelmend.model.tuning import stop_early
from labelmend.operators.prepare import filter_training_scope
from labelmend.operators.splits import FIT, TEST, VALIDATION, Split, fit_only_split
from labelmend.reports.evaluation import held_out

logger = logging.getLogger(__name__)

EARLY_STOPPING_SETTINGS = Settings(epochs=13)
TUNING_STEPS = 5
TUNING_RATE = 0.1


@dataclass(frozen=True)
class TrainingReport:
    """The saved version and metrics of a training run. ``split`` identifies the held-out rows."""

    version: str
    split: Split
    epochs_run: int
    validation: Metrics
    test: Metrics


class PromotionResult(NamedTuple):
    """The result of comparing a retrained model with the serving model."""

    version: str
    split: Split
    old_accuracy: float | None
    new_accuracy: float | None
    promoted: bool


def train_and_store(
    training_df: DataFrame,
    store: ModelStore,
    settings: Settings = DEFAULT_SETTINGS,
    *,
    version: str | None = None,
    split: Split | None = None,
    states: ModelStore | None = None,
) -> TrainingReport:
    """Train, evaluate, and publish the model under a version and the store's serving alias.

    If ``states`` is given, each epoch is checkpointed there so that a restarted run can resume.
    """
    version = version or generate_version_name()
    store.require_free(version)
    with prepare_examples(training_df, split, settings) as examples:
        if states is None:
            model, epochs_run = train(examples, settings), settings.epochs
        else:
            trainer = ResumableTraining(examples, settings, states)
            model, epochs_run = trainer.run(), trainer.epochs_run
        return _evaluate_and_publish(
            examples, model, store, version, settings, epochs_run
        )


def train_for_segments(
    training_df: DataFrame,
    store: ModelStore,
    targets: Sequence[str],
    reference_segments: Sequence[str] = (),
    all_data: bool = False,
    settings: Settings = DEFAULT_SETTINGS,
) -> TrainingReport:
    """Train only on the target and reference segments, unless ``all_data`` is set."""
    scoped_df = filter_training_scope(
        training_df, targets, reference_segments, all_data
    )
    return train_and_store(scoped_df, store, settings)


def train_with_early_stopping(
    training_df: DataFrame,
    store: ModelStore,
    settings: Settings = EARLY_STOPPING_SETTINGS,
) -> tuple[int, list[Metrics]]:
    """Publish the model with the lowest validation loss; return its epoch and the history."""
    with prepare_examples(training_df, settings=settings) as examples:
        best_epoch, history = stop_early(examples, settings)
        _evaluate_and_publish(
            examples,
            best_epoch.model,
            store,
            generate_version_name(),
            settings,
            len(history),
        )
    return best_epoch.number, history


def retrain_and_promote(
    training_df: DataFrame, store: ModelStore, settings: Settings = DEFAULT_SETTINGS
) -> PromotionResult:
    """Train and save a new version, and promote it only if it improves test accuracy.

    Both models are evaluated against the true label, so predicting ``Unknown`` counts as an error.
    """
    serving_model = store.load()
    with prepare_examples(training_df, settings=settings) as examples:
        retrained_model = train(examples, settings)
    correctness_df = held_out(training_df, examples.split).select(
        (best_class(serving_model)["predicted"] == F.col("label"))
        .cast("int")
        .alias("old"),
        (best_class(retrained_model)["predicted"] == F.col("label"))
        .cast("int")
        .alias("new"),
    )
    old_acc, new_acc = correctness_df.agg(F.avg("old"), F.avg("new")).first()
    decision = {
        "old_accuracy": old_acc,
        "new_accuracy": new_acc,
        "promoted": old_acc is not None and new_acc > old_acc,
    }
    version = generate_version_name()
    store.save(retrained_model, version, {"settings": asdict(settings), **decision})
    if decision["promoted"]:
        store.promote(version)
    logger.info("Version %s: %s", version, decision)
    return PromotionResult(version, examples.split, **decision)


def fine_tune(
    training_df: DataFrame,
    store: ModelStore,
    version: str,
    steps: int = TUNING_STEPS,
    rate: float = TUNING_RATE,
) -> list[Metrics]:
    """Fine-tune the serving model with full-batch gradient steps and save it as a new version.

    The vocabulary, classes and serving alias are unchanged. Returns the metrics on the given rows
    before the first step and after each step.
    """
    store.require_free(version)
    serving_version = store.describe()["version"]
    model = store.load(serving_version)
    with prepare_examples_for_model(
        model, training_df, fit_only_split(training_df)
    ) as examples:
        history = measure(examples, [model], FIT)
        for _ in range(steps):
            model = apply_gradient_step(examples, model, rate)
            history += measure(examples, [model], FIT)
    store.save(model, version, {"tuned_from": serving_version, "steps": steps})
    return [metrics[FIT] for metrics in history]


def _evaluate_and_publish(
    examples: EncodedExamples,
    model: Classifier,
    store: ModelStore,
    version: str,
    settings: Settings,
    epochs_run: int,
) -> TrainingReport:
    (metrics,) = measure(examples, [model], VALIDATION, TEST)
    metadata = {"settings": asdict(settings), "sizes": examples.sizes}
    logger.info("Version %s: split sizes %s", version, examples.sizes)
    for split_name, split_metrics in metrics.items():
        metadata[split_name] = split_metrics._asdict()
        logger.info(
            "%s loss %s, accuracy %s",
            split_name,
            split_metrics.loss,
            split_metrics.accuracy,
        )
    store.publish(model, version, metadata)
    return TrainingReport(
        version, examples.split, epochs_run, metrics[VALIDATION], metrics[TEST]
    )
