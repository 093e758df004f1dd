"""Prediction and label repair for candidate rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labelmend.functions.labels import format_prediction
from labelmend.functions.text import stringify
from labelmend.model.classifier import Classifier
from labelmend.model.scoring import best_class, predict
from labelmend.operators.prepare import (
    filter_candidate_rows,
    filter_segments,
    filter_trusted_rows,
)
from labelmend.operators.reconcile import with_segment
from labelmend.roles import LISTING_ROLES, Roles
from labelmend.schemas import PREDICTION_COLUMNS

REPAIR_THRESHOLD = 0.8


def predict_with_keys(candidates_df: DataFrame, model: Classifier) -> DataFrame:
    """``(text, prediction, segment, pk)`` without repeats; rows keep their own key and segment."""
    distinct_df = candidates_df.select("text", "segment", "pk").distinct()
    return predict(distinct_df, model).select(*PREDICTION_COLUMNS)


def write_back_labels(candidates_df: DataFrame, model: Classifier) -> DataFrame:
    """Overwrite ``category`` with the predicted class.

    Identical texts get identical labels, so no join is needed.
    """
    return candidates_df.withColumn("category", best_class(model)["predicted"])


def predict_segment_texts(
    candidates_df: DataFrame, model: Classifier, segment: str
) -> DataFrame:
    """Return ``(text, prediction, segment)`` for each distinct text in a segment.

    Null text becomes the string ``nan``.
    """
    texts_df = filter_segments(candidates_df, [segment]).select(
        stringify(F.col("text")).alias("text")
    )
    return with_segment(predict(texts_df.distinct(), model).drop("confidence"), segment)


def repair_labels(
    source_df: DataFrame,
    model: Classifier,
    roles: Roles = LISTING_ROLES,
    threshold: float = REPAIR_THRESHOLD,
) -> DataFrame:
    """Add ``repaired_category``, ``outcome`` and ``confidence`` columns to the source rows.

    Trusted rows have outcome ``kept``. Candidates below the confidence threshold keep their label
    and are marked for ``review``. All other candidates take the predicted label and are marked
    ``filled``, ``confirmed`` or ``replaced``.
    """
    prediction = format_prediction("_best.predicted")
    confidence = F.col("_best.confidence")
    is_low_confidence = confidence < threshold
    outcome = (
        F.when(is_low_confidence, "review")
        .when(roles.category.isNull(), "filled")
        .when(F.upper(roles.category) == prediction, "confirmed")
        .otherwise("replaced")
    )
    scored_df = filter_candidate_rows(source_df, roles).withColumn(
        "_best", best_class(model, roles.text)
    )
    repaired_df = scored_df.withColumns(
        {
            "repaired_category": F.when(is_low_confidence, roles.category).otherwise(
                prediction
            ),
            "outcome": outcome,
            "confidence": confidence,
        }
    )
    trusted_df = filter_trusted_rows(source_df, roles).withColumns(
        {"repaired_category": roles.category, "outcome": F.lit("kept")}
    )
    return trusted_df.unionByName(repaired_df.drop("_best"), allowMissingColumns=True)
