"""Reports for manual review: prediction explanations, suspect labels and review queues."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labelmend.core.ranking import top_n_per_group
from labelmend.functions.labels import format_prediction, decoded_label
from labelmend.model.classifier import Classifier
from labelmend.model.scoring import (
    score_labeled_rows,
    predict_distribution,
    explain_prediction,
    predict_top_k,
    with_struct_fields,
)
from labelmend.operators.prepare import with_label

SUSPECT_LABEL_THRESHOLD = 0.9


def score_texts(df: DataFrame, model: Classifier) -> DataFrame:
    """Return the predicted class and all class probabilities for each distinct text."""
    scored_df = with_struct_fields(
        df.select("text").distinct(), predict_distribution(model)
    )
    predicted_class = decoded_label("class_id", model.classes).alias("best_class")
    return scored_df.select("text", "class_id", predicted_class, "probabilities")


def find_most_influential_words(df: DataFrame, model: Classifier) -> DataFrame:
    """Return the word that contributes most to the predicted class of each distinct text.

    Texts with no in-vocabulary word are dropped.
    """
    explained_df = with_struct_fields(
        df.select("text").distinct(), explain_prediction(model)
    )
    return explained_df.filter(F.col("word").isNotNull())


def find_suspect_labels(
    trusted_df: DataFrame, model: Classifier, threshold: float = SUSPECT_LABEL_THRESHOLD
) -> DataFrame:
    """Return rows whose label disagrees with a high-confidence prediction.

    Requires ``text`` and ``category``. Adds ``prediction``, ``confidence`` and the
    ``label_probability`` of the row's current label, which is null if the model has no such class.
    """
    prediction = format_prediction("predicted")
    is_suspect = (F.col("confidence") >= threshold) & (
        F.upper("category") != prediction
    )
    label_probability = F.when(
        F.col("actual") == F.col("label"), F.col("actual_probability")
    )
    return (
        score_labeled_rows(with_label(trusted_df), model)
        .filter(is_suspect)
        .select(
            *trusted_df.columns,
            prediction.alias("prediction"),
            "confidence",
            label_probability.alias("label_probability"),
        )
    )


def build_review_queue(
    candidates_df: DataFrame,
    model: Classifier,
    owner: str,
    length: int = 5,
    suggestions: int = 3,
) -> DataFrame:
    """Return each owner's candidates with the smallest margin between their top two classes."""
    scored_df = with_struct_fields(candidates_df, predict_top_k(model, suggestions))
    projected_df = scored_df.select("row_id", owner, "suggestions", "margin")
    queue_df = top_n_per_group(
        projected_df, [owner], ["margin", "row_id"], length, "queue_no"
    )
    return queue_df.select("row_id", owner, "queue_no", "suggestions", "margin")
