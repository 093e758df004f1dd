"""Loss and accuracy metrics for models evaluated on encoded examples."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import functions as F

from labelmend.functions.measures import cross_entropy
from labelmend.model.classifier import Classifier
from labelmend.model.examples import EncodedExamples
from labelmend.model.network import Weights, class_scores, softmax
from labelmend.model.scoring import iter_score_slices


class Metrics(NamedTuple):
    """Evaluation metrics for one split. The averages are None if the split is empty."""

    rows: int = 0
    loss: float | None = None
    accuracy: float | None = None
    mean_probability: float | None = None


@contextmanager
def shared_weights(
    examples: EncodedExamples, models: Sequence[Classifier]
) -> Iterator[Broadcast]:
    """Broadcast the models' weights as plain tuples of arrays; destroy the broadcast on exit."""
    sc = examples.rows.sparkSession.sparkContext
    broadcast_weights = sc.broadcast([tuple(model.weights) for model in models])
    try:
        yield broadcast_weights
    finally:
        broadcast_weights.destroy()


def measure(
    examples: EncodedExamples, models: Sequence[Classifier], *splits: str
) -> list[dict[str, Metrics]]:
    """Compute the metrics of each model on each split in a single pass over the data."""
    num_classes = len(examples.classes)
    with shared_weights(examples, models) as broadcast_weights:

        def evaluate_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            model_weights = [
                Weights(*arrays).astype(np.float64)
                for arrays in broadcast_weights.value
            ]
            for batch in batches:
                for row_slice in iter_score_slices(len(batch), num_classes):
                    for model_index, weights in enumerate(model_weights):
                        yield _compute_row_metrics(
                            model_index, weights, batch[row_slice]
                        )

        schema = "model bigint, split string, hit boolean, probability double"
        metric_rows = (
            examples.of(*splits)
            .mapInArrow(evaluate_partition, schema)
            .groupBy("model", "split")
            .agg(
                F.count("*"),
                F.avg(cross_entropy("probability")),
                F.count_if("hit") / F.count("*"),
                F.avg("probability"),
            )
            .collect()
        )
    metrics_by_model = [dict.fromkeys(splits, Metrics()) for _ in models]
    for model_index, split, *values in metric_rows:
        metrics_by_model[model_index][split] = Metrics(*values)
    return metrics_by_model


def _compute_row_metrics(
    model_index: int, weights: Weights, batch: pa.RecordBatch
) -> pa.RecordBatch:
    scores = class_scores(weights, batch["slots"])
    labels = batch["label_id"].to_numpy()
    return pa.record_batch(
        {
            "model": np.full(len(batch), model_index),
            "split": batch["split"],
            "hit": scores.argmax(axis=1) == labels,
            "probability": softmax(scores)[np.arange(len(batch)), labels],
        }
    )
