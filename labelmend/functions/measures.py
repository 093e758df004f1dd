"""Column expressions for model evaluation metrics."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Probabilities are clipped to this minimum before taking the log, capping per-row loss at 16.12.
MIN_PROBABILITY = 1e-7


def cross_entropy(probability_col: str) -> Column:
    """Compute per-row loss from the predicted probability of the true label. Nulls propagate."""
    probability = F.col(probability_col)
    return -F.log(
        F.when(probability < MIN_PROBABILITY, MIN_PROBABILITY).otherwise(probability)
    )


def total(count: Column | str) -> Column:
    """Sum a count column, returning 0 instead of null for empty input."""
    return F.coalesce(F.sum(count), F.lit(0))
