"""Column expressions for normalizing, encoding and comparing labels."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from labelmend.functions.columns import array_literal

# Sentinels for a missing label and for a label not seen in training. Real labels are lowercased,
# so they cannot collide with either sentinel.
MISSING_LABEL = "OTHER"
UNKNOWN_LABEL = "Unknown"


def normalize_label(category: Column | str) -> Column:
    """Convert a category to a training label: lowercased, not trimmed and never null."""
    return F.coalesce(F.lower(category), F.lit(MISSING_LABEL))


def format_prediction(label: Column | str) -> Column:
    """Uppercase a predicted label for output."""
    return F.upper(label)


def discrepancy(
    category: Column, prediction: Column, ignore_case: bool = False
) -> Column:
    """Return 1 if both values are non-null and differ, else 0. Imputing a null does not count."""
    category = category.cast("string")
    prediction = prediction.cast("string")
    if ignore_case:
        category = F.upper(category)
        prediction = F.upper(prediction)
    return F.when(category != prediction, 1).otherwise(0)


def argmax(scores: Column | str) -> Column:
    """Return the zero-based index of an array's maximum. Ties resolve to the lowest index."""
    return (F.array_position(scores, F.array_max(scores)) - 1).cast("int")


def decoded_label(label_id: Column | str, classes: Sequence[str]) -> Column:
    """Return the class name for a label ID, or null if the ID is out of range."""
    return F.get(array_literal(classes, "string"), label_id)


def one_hot(label_id: Column, num_classes: int) -> Column:
    """One-hot encode ``label_id`` as an integer array of length ``num_classes``."""
    zero = F.lit(0)
    return F.concat(
        F.array_repeat(zero, label_id),
        F.array(F.lit(1)),
        F.array_repeat(zero, num_classes - 1 - label_id),
    )
