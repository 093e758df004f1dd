"""Queries that use the stored model's scores to repair labels or route rows to manual review."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from labelmend.core.scratch import new_scratch_path
from labelmend.functions import labels
from labelmend.model.scoring import (
    classify,
    predict_distribution,
    predict,
    with_struct_fields,
)
from labelmend.operators.prepare import standardize_columns, filter_trusted_rows
from labelmend.plans import audit
from labelmend.queries import inputs
from labelmend.queries.sql_terms import PREDICTED_CANDIDATES_CTES, BASE_CTES, scores
from labelmend.reports import review


def score(spark: SparkSession, tables: str) -> DataFrame:
    """Return each candidate's predicted class and its probability, with no confidence threshold."""
    scored_df = classify(
        inputs.candidates(spark, tables, "row_id"), inputs.model(spark, tables)
    )
    return scored_df.select("row_id", "predicted", "confidence")


SCORE_SQL = (
    f"{PREDICTED_CANDIDATES_CTES} SELECT row_id, predicted, confidence FROM predicted"
)


def upper_prediction(spark: SparkSession, tables: str) -> DataFrame:
    """Return each candidate's predicted class in the uppercase output format."""
    scored_df = predict(
        inputs.candidates(spark, tables, "row_id"), inputs.model(spark, tables)
    )
    return scored_df.select("row_id", "prediction")


UPPER_PREDICTION_SQL = (
    f"{PREDICTED_CANDIDATES_CTES} SELECT row_id, prediction FROM predicted"
)


def argmax(spark: SparkSession, tables: str) -> DataFrame:
    """Return the index of each candidate's highest class probability."""
    distribution = predict_distribution(inputs.model(spark, tables))
    scored_df = with_struct_fields(
        inputs.candidates(spark, tables, "row_id"), distribution
    )
    return scored_df.select("row_id", labels.argmax("probabilities").alias("class_id"))


ARGMAX_SQL = f"{PREDICTED_CANDIDATES_CTES} SELECT row_id, class_id FROM predicted"


def decode_label(spark: SparkSession, tables: str) -> DataFrame:
    """Return each candidate's predicted class ID and its decoded label."""
    model = inputs.model(spark, tables)
    scored_df = with_struct_fields(
        inputs.candidates(spark, tables, "row_id"), predict_distribution(model)
    )
    label = labels.decoded_label("class_id", model.classes)
    return scored_df.select("row_id", "class_id", label.alias("label"))


DECODE_LABEL_SQL = f"""{PREDICTED_CANDIDATES_CTES}
SELECT row_id, class_id, predicted AS label FROM predicted"""


def score_texts(spark: SparkSession, tables: str) -> DataFrame:
    """Return the class probabilities and predicted class for each distinct candidate text."""
    return review.score_texts(
        inputs.candidates(spark, tables), inputs.model(spark, tables)
    )


SCORE_TEXTS_SQL = f"""{PREDICTED_CANDIDATES_CTES}
SELECT scored_text AS text, class_id, predicted AS best_class, probabilities FROM scored"""


def decisive_words(spark: SparkSession, tables: str) -> DataFrame:
    """Find each candidate text's most influential word and the class predicted without it."""
    return review.find_most_influential_words(
        inputs.candidates(spark, tables), inputs.model(spark, tables)
    )


DECISIVE_WORDS_SQL = f"""{PREDICTED_CANDIDATES_CTES},
left_out AS (
    SELECT id, slot, list(score ORDER BY class_no) AS rest
    FROM (SELECT id, slot, class_no, sum(active * factor) AS score
        FROM (SELECT id, slot, unit, total - weight AS active
            FROM scored_weights JOIN scored_sums USING (id, unit)
            WHERE active > 0 UNION ALL SELECT id, slot, -1, 1 FROM scored_slots)
        JOIN scored_outputs USING (unit) GROUP BY id, slot, class_no)
    GROUP BY id, slot)
SELECT scored_text AS text, predicted AS best_class, word,
    scores[class_id + 1] - rest[class_id + 1] AS score_drop,
    classes[list_position(rest, list_max(rest))] AS class_without
FROM scored JOIN left_out USING (id) JOIN scored_slots USING (id, slot)
QUALIFY row_number() OVER (PARTITION BY id ORDER BY score_drop DESC, slot) = 1"""


def apply_repairs(spark: SparkSession, tables: str) -> DataFrame:
    """Apply high-confidence predictions to the listings and mark other candidates for review."""
    source_df = inputs.listings(spark, tables)
    model = inputs.model(spark, tables)
    repaired_df = audit.apply_repairs(
        source_df, model, new_scratch_path(spark, "repairs")
    )
    return repaired_df.select(
        "row_id", "category", "repaired_category", "outcome", "confidence"
    )


APPLY_REPAIRS_SQL = f"""{PREDICTED_CANDIDATES_CTES}
SELECT row_id, category, if(confidence < 0.8, category, prediction) AS repaired_category,
    CASE WHEN confidence < 0.8 THEN 'review' WHEN category IS NULL THEN 'filled'
        WHEN upper(category) = prediction THEN 'confirmed' ELSE 'replaced' END AS outcome,
    confidence
FROM predicted
UNION ALL SELECT row_id, category, category, 'kept', NULL FROM trusted"""


def suspect_trusted_labels(spark: SparkSession, tables: str) -> DataFrame:
    """Find unflagged listings whose category differs from a prediction with confidence >= 0.9."""
    trusted_df = standardize_columns(
        filter_trusted_rows(inputs.listings(spark, tables)), keep=["row_id", "shop"]
    )
    return review.find_suspect_labels(trusted_df, inputs.model(spark, tables)).drop(
        "text", "segment", "pk"
    )


SUSPECT_TRUSTED_LABELS_SQL = f"""{BASE_CTES}, {scores("scored", "trusted")}
SELECT row_id, shop, category, upper(predicted) AS prediction, confidence,
    probabilities[list_position(classes, label)] AS label_probability
FROM scored_rows WHERE confidence >= 0.9 AND upper(category) <> upper(predicted)"""


def review_queue(spark: SparkSession, tables: str) -> DataFrame:
    """Return each shop's five lowest-margin candidates, with three suggested categories each."""
    candidates_df = inputs.candidates(spark, tables, "row_id", "shop")
    return review.build_review_queue(
        candidates_df, inputs.model(spark, tables), owner="shop"
    )


REVIEW_QUEUE_SQL = f"""{PREDICTED_CANDIDATES_CTES}
SELECT row_id, shop,
    CAST(row_number() OVER (PARTITION BY shop ORDER BY margin, row_id) AS INTEGER) AS queue_no,
    suggestions, margin
FROM (SELECT row_id, shop, list(name ORDER BY score DESC, class_no)[1:3] AS suggestions,
        max(score) - list(score ORDER BY score DESC)[2] AS margin
    FROM (SELECT row_id, shop, unnest(classes) AS name, unnest(scores) AS score,
        generate_subscripts(scores, 1) AS class_no FROM predicted)
    GROUP BY row_id, shop)
QUALIFY queue_no <= 5"""
