"""Temperature scaling (Guo et al., 2017): divides all logits by a scalar fitted on held-out data."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import replace

import numpy as np
import pyarrow as pa

from labelmend.model.classifier import Classifier
from labelmend.model.examples import EncodedExamples
from labelmend.model.metrics import shared_weights
from labelmend.model.network import Weights, class_scores, softmax
from labelmend.model.scoring import iter_score_slices

MIN_TEMPERATURE = 0.1
MAX_TEMPERATURE = 10.0

_SEARCH_PASSES = 4
_TRIALS_PER_PASS = 33


def fit_temperature(examples: EncodedExamples, model: Classifier) -> float:
    """Return the temperature that minimises cross-entropy on all examples, or 1 if the loss is flat.

    The loss is convex in the inverse temperature, so its derivative changes sign at most once. Each
    pass over the data evaluates the derivative on a grid and narrows the range to the sign change.
    """
    low, high = MIN_TEMPERATURE, MAX_TEMPERATURE
    for _ in range(_SEARCH_PASSES):
        grid = np.geomspace(low, high, _TRIALS_PER_PASS)
        derivatives = _compute_loss_derivatives(examples, model, grid)
        if not derivatives.any():
            return 1.0
        if derivatives[0] >= 0 or derivatives[-1] <= 0:
            return float(low if derivatives[0] >= 0 else high)
        first_positive = np.argmax(derivatives > 0)
        low, high = grid[first_positive - 1 : first_positive + 1]
    return float(
        np.interp(0, derivatives[first_positive - 1 : first_positive + 1], [low, high])
    )


def with_temperature(model: Classifier, temperature: float) -> Classifier:
    """Return a copy of ``model`` whose logits are divided by ``temperature``."""
    hidden, hidden_bias, output, output_bias = model.weights.astype(np.float64)
    scaled = Weights(
        hidden, hidden_bias, output / temperature, output_bias / temperature
    )
    return replace(model, weights=scaled)


def _compute_loss_derivatives(
    examples: EncodedExamples, model: Classifier, temperatures: np.ndarray
) -> np.ndarray:
    """Return the derivative of the total loss at each temperature, times that temperature squared."""
    num_classes = len(model.classes)
    with shared_weights(examples, [model]) as broadcast_weights:

        def sum_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            weights = Weights(*broadcast_weights.value[0]).astype(np.float64)
            sums = np.zeros_like(temperatures)
            for rows in (
                batch[span]
                for batch in batches
                for span in iter_score_slices(len(batch), num_classes)
            ):
                logits = class_scores(weights, rows["slots"])
                margins = (
                    logits[np.arange(len(rows)), rows["label_id"].to_numpy(), None]
                    - logits
                )
                sums += [(softmax(logits / t) * margins).sum() for t in temperatures]
            yield pa.record_batch({"trial": np.arange(len(sums)), "slope": sums})

        partial_sums = examples.rows.mapInArrow(
            sum_partition, "trial bigint, slope double"
        )
        totals = dict(partial_sums.groupBy("trial").sum("slope").collect())
    return np.array([totals.get(trial, 0.0) for trial in range(len(temperatures))])
