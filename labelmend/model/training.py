"""Data-parallel training of the network.

Each epoch is one Spark job. Every shard starts from the same weights and runs mini-batch Adam over
its own rows; the results are averaged, weighted by row count. This is iterative parameter mixing
(McDonald, Hall and Mann, 2010; McMahan et al., 2017). Adam's moments are reset every epoch, so the
weights and the epoch number make up the entire training state.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Iterator, Sequence
from dataclasses import asdict, replace
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from labelmend.model.classifier import Classifier
from labelmend.model.descent import adam_pass, compute_gradient_sum
from labelmend.model.examples import EncodedExamples
from labelmend.model.metrics import shared_weights
from labelmend.model.network import Weights
from labelmend.model.settings import DEFAULT_SETTINGS, Settings
from labelmend.model.store import ModelStore
from labelmend.model.summation import sum_over_shards, sum_over_shards_concurrently
from labelmend.operators.splits import FIT


class EpochResult(NamedTuple):
    """The model at the end of an epoch; epoch 0 is the initial model."""

    number: int
    model: Classifier


def initialize_model(examples: EncodedExamples, settings: Settings) -> Classifier:
    num_classes = len(examples.classes)
    weights = Weights.initial(
        examples.width, settings.hidden_units, num_classes, settings.seed
    )
    return Classifier(examples.words, examples.classes, weights)


def train(
    examples: EncodedExamples,
    settings: Settings = DEFAULT_SETTINGS,
    start: Classifier | None = None,
) -> Classifier:
    """Train a new network on the fit split, or warm-start from the weights of ``start``."""
    model = start or initialize_model(examples, settings)
    for epoch in run_epochs(examples, settings, EpochResult(0, model)):
        model = epoch.model
    return model


def run_epochs(
    examples: EncodedExamples, settings: Settings, start: EpochResult
) -> Iterator[EpochResult]:
    """Train from ``start``, yielding after each epoch so the caller can evaluate or stop early."""
    model = start.model
    for epoch in range(start.number + 1, settings.epochs + 1):
        (model,) = train_one_epoch(examples, [model], [settings], epoch)
        yield EpochResult(epoch, model)


def train_one_epoch(
    examples: EncodedExamples,
    models: Sequence[Classifier],
    settings: Sequence[Settings],
    epoch: int,
) -> list[Classifier]:
    """Train each model for one epoch with its own settings, using one task per model and shard."""
    num_fit_rows = examples.sizes[FIT]
    if not num_fit_rows:
        return list(models)
    with shared_weights(examples, models) as broadcast_weights:

        def compute_weighted_delta(
            index: int, shard: int, bags: pa.ListArray, labels: np.ndarray
        ) -> Iterator[np.ndarray]:
            weights = Weights(*broadcast_weights.value[index]).astype(np.float32)
            model_settings = settings[index]
            updated_weights = adam_pass(
                weights,
                bags,
                labels,
                batch_size=model_settings.batch_size,
                learning_rate=model_settings.learning_rate,
                dropout=model_settings.dropout,
                random=np.random.default_rng([model_settings.seed, epoch, shard]),
            )
            yield (updated_weights.flatten() - weights.flatten()) * (
                len(labels) / num_fit_rows
            )

        shard_fns = [
            partial(compute_weighted_delta, index) for index in range(len(models))
        ]
        deltas = sum_over_shards_concurrently(examples, shard_fns, np.float32)
    return [_apply_weight_delta(model, delta) for model, delta in zip(models, deltas)]


def apply_gradient_step(
    examples: EncodedExamples, model: Classifier, learning_rate: float
) -> Classifier:
    """Take one full-batch gradient step on the fit split's mean cross-entropy, in float64."""
    num_fit_rows = examples.sizes[FIT]
    if not num_fit_rows:
        return model
    with shared_weights(examples, [model]) as broadcast_weights:

        def compute_shard_gradient(
            _: int, bags: pa.ListArray, labels: np.ndarray
        ) -> Iterator[np.ndarray]:
            yield compute_gradient_sum(
                Weights(*broadcast_weights.value[0]).astype(np.float64), bags, labels
            ).flatten()

        (gradient,) = sum_over_shards(examples, compute_shard_gradient, 1, np.float64)
    return _apply_weight_delta(model, -learning_rate * gradient / num_fit_rows)


def _apply_weight_delta(model: Classifier, delta: np.ndarray) -> Classifier:
    return replace(
        model, weights=model.weights.unflatten(model.weights.flatten() + delta)
    )


class ResumableTraining:
    """A training run that checkpoints every epoch and resumes from the last complete checkpoint.

    Checkpoint names include a fingerprint of the examples and settings, so a run never resumes from
    a checkpoint trained on different data or hyperparameters.
    """

    def __init__(
        self, examples: EncodedExamples, settings: Settings, states: ModelStore
    ) -> None:
        self.examples = examples
        self.settings = settings
        self.states = states
        self.epochs_run = 0
        self._prefix = f"{_compute_fingerprint(examples, settings)}-epoch-"
        self.last = self._restore()

    def run(self, until: int | None = None) -> Classifier:
        """Train through epoch ``until`` (the final epoch by default) and return the latest model."""
        settings = replace(self.settings, epochs=until or self.settings.epochs)
        for epoch in run_epochs(self.examples, settings, self.last):
            self.states.save(epoch.model, f"{self._prefix}{epoch.number}")
            self.last = epoch
            self.epochs_run += 1
        return self.last.model

    def _restore(self) -> EpochResult:
        for epoch in range(self.settings.epochs, 0, -1):
            if self.states.has(f"{self._prefix}{epoch}"):
                return EpochResult(epoch, self.states.load(f"{self._prefix}{epoch}"))
        return EpochResult(0, initialize_model(self.examples, self.settings))


def _compute_fingerprint(examples: EncodedExamples, settings: Settings) -> str:
    (data_hash,) = (
        examples.of(FIT)
        .agg(F.bit_xor(F.xxhash64("row_id", "label_id", "slots")))
        .first()
    )
    hyperparameters = asdict(settings) | {"epochs": None, "width": examples.width}
    payload = [
        data_hash,
        examples.sizes[FIT],
        examples.words,
        examples.classes,
        hyperparameters,
    ]
    return hashlib.sha256(json.dumps(payload).encode()).hexdigest()[:16]
