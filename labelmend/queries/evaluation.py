"""Queries that evaluate the stored models on the current listings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from labelmend.model.scoring import score_labeled_rows
from labelmend.model.store import load_models_from_table
from labelmend.operators.prepare import (
    standardize_columns,
    build_training_set,
    with_label,
)
from labelmend.operators.splits import ordered_split
from labelmend.queries import inputs
from labelmend.queries.sql_terms import (
    LOSS_SQL,
    BASE_CTES,
    WORDS_SQL,
    build_labeled_score_ctes,
    scores,
)
from labelmend.reports import drift, evaluation
from labelmend.roles import LISTING_ROLES

_TESTED = f"""{BASE_CTES}, {build_labeled_score_ctes("tested", "held_out")}"""
_MEASURES = f"""count(*) AS test_rows, count(*) FILTER (predicted = actual) AS correct,
    avg(CAST(predicted = actual AS INTEGER)) AS accuracy, avg({LOSS_SQL}) AS loss"""


def evaluate(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the loss and accuracy of the latest model on the test set."""
    return evaluation.evaluate(_score_test_set(spark, tables))


EVALUATE_SQL = f"{_TESTED} SELECT {_MEASURES} FROM tested"


def evaluate_model(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the loss and accuracy of every stored model on the test set."""
    models = load_models_from_table(inputs.stored_models(spark, tables))
    return evaluation.evaluate_models(
        evaluation.held_out(inputs.training(spark, tables)), models
    )


EVALUATE_MODEL_SQL = f"""{_TESTED},
{build_labeled_score_ctes("v1", "held_out", "v1")}, {build_labeled_score_ctes("v2", "held_out", "v2")}
SELECT 'latest' AS model_version, {_MEASURES} FROM tested
UNION ALL SELECT 'v1', {_MEASURES} FROM v1
UNION ALL SELECT 'v2', {_MEASURES} FROM v2"""


def confusion_matrix(spark: SparkSession, tables: str) -> DataFrame:
    """Build the confusion matrix of actual and predicted labels on the test set."""
    return evaluation.build_confusion_matrix(_score_test_set(spark, tables))


CONFUSION_MATRIX_SQL = f"""{_TESTED}
SELECT actual, predicted, count(*) AS test_rows,
    count(*) / sum(count(*)) OVER (PARTITION BY actual) AS share
FROM tested GROUP BY actual, predicted"""


def class_report(spark: SparkSession, tables: str) -> DataFrame:
    """Compute precision, recall and F1 per category to show which predictions are reliable."""
    model = inputs.model(spark, tables)
    scored_df = score_labeled_rows(
        evaluation.held_out(inputs.training(spark, tables)), model
    )
    return evaluation.class_report(scored_df, model.classes)


CLASS_REPORT_SQL = f"""{_TESTED}
SELECT *, correct / nullif(predicted_rows, 0) AS precision,
    correct / nullif(actual_rows, 0) AS recall,
    2 * correct / nullif(actual_rows + predicted_rows, 0) AS f1
FROM (SELECT class_name,
        (SELECT count(*) FROM tested WHERE actual = class_name) AS actual_rows,
        (SELECT count(*) FROM tested WHERE predicted = class_name) AS predicted_rows,
        (SELECT count(*) FROM tested WHERE actual = class_name AND predicted = actual) AS correct
    FROM (SELECT unnest(classes) AS class_name FROM tested_scores_model))"""


def spot_check(spark: SparkSession, tables: str) -> DataFrame:
    """Return the label and predicted class of the first 20 test rows for manual review."""
    test_df = evaluation.held_out(inputs.training(spark, tables))
    return evaluation.spot_check(test_df, inputs.model(spark, tables))


SPOT_CHECK_SQL = f"""{_TESTED}
SELECT row_id, CAST(row_no - m AS INTEGER) AS row_no, coalesce(lower(text), '') AS text, label,
    predicted
FROM tested ORDER BY row_id LIMIT 20"""


def segment_accuracy(spark: SparkSession, tables: str) -> DataFrame:
    """Compare the shared model's accuracy in each segment with a majority-class baseline."""
    trusted_df = with_label(inputs.training(spark, tables))
    return evaluation.compute_segment_accuracy(
        score_labeled_rows(trusted_df, inputs.model(spark, tables))
    )


SEGMENT_ACCURACY_SQL = f"""{BASE_CTES}, {build_labeled_score_ctes("assessed", "trusted")}
SELECT segment, count(*) AS trusted_rows, avg(CAST(predicted = actual AS INTEGER)) AS accuracy,
    avg({LOSS_SQL}) AS loss, max(alike) / count(*) AS baseline
FROM (SELECT *, count(*) OVER (PARTITION BY segment, actual) AS alike FROM assessed)
GROUP BY segment"""


def confidence_thresholds(spark: SparkSession, tables: str) -> DataFrame:
    """Report accepted-prediction accuracy and candidates repaired at thresholds from 0% to 90%."""
    source_df = inputs.listings(spark, tables)
    is_candidate = LISTING_ROLES.is_candidate
    to_score_df = source_df.filter(
        is_candidate | ordered_split(build_training_set(source_df)).is_test
    )
    labeled_df = with_label(
        standardize_columns(to_score_df, keep=[is_candidate.alias("is_candidate")])
    )
    return evaluation.evaluate_confidence_thresholds(
        score_labeled_rows(labeled_df, inputs.model(spark, tables))
    )


CONFIDENCE_THRESHOLDS_SQL = f"""{_TESTED}, {scores("scored", "candidates")}
SELECT threshold_pct, count(row_id) AS test_rows, count(*) FILTER (predicted = actual) AS correct,
    avg(CAST(predicted = actual AS INTEGER)) AS accuracy, avg(confidence) AS mean_confidence,
    (SELECT count(*) FROM scored_rows c WHERE c.confidence >= threshold_pct / 100) AS candidates
FROM (SELECT CAST(unnest(range(0, 100, 10)) AS INTEGER) AS threshold_pct)
LEFT JOIN tested ON confidence >= threshold_pct / 100
GROUP BY threshold_pct"""


def compare_model_versions(spark: SparkSession, tables: str) -> DataFrame:
    """Show how candidate predictions would change if model ``v2`` replaced ``v1``."""
    old_model = inputs.model(spark, tables, "v1")
    new_model = inputs.model(spark, tables, "v2")
    return evaluation.compare_models(
        inputs.candidates(spark, tables), old_model, new_model
    )


COMPARE_MODEL_VERSIONS_SQL = f"""{BASE_CTES},
{scores("v1", "candidates", "v1")}, {scores("v2", "candidates", "v2")}
SELECT upper(a.predicted) AS old_prediction, upper(b.predicted) AS new_prediction,
    count(*) AS candidates, avg(a.confidence) AS old_confidence, avg(b.confidence) AS new_confidence
FROM v1_rows a JOIN v2_rows b USING (row_id) GROUP BY 1, 2"""


def vocabulary_coverage(spark: SparkSession, tables: str) -> DataFrame:
    """Report each segment's candidate vocabulary coverage and top out-of-vocabulary word."""
    return drift.compute_vocabulary_coverage(
        inputs.candidates(spark, tables), inputs.model(spark, tables)
    )


VOCABULARY_COVERAGE_SQL = f"""{BASE_CTES},
uses AS (
    SELECT *, word IN (SELECT unnest(words) FROM stored_models WHERE model_version = 'latest')
        AS known, count(*) OVER (PARTITION BY segment, word) AS occurrences
    FROM (SELECT row_id, segment, unnest({WORDS_SQL}) AS word FROM candidates))
SELECT c.segment, count(DISTINCT row_id) AS candidates, count(word) AS word_total,
    count(*) FILTER (known) AS known_total, known_total / nullif(word_total, 0) AS coverage,
    count(DISTINCT row_id) - count(DISTINCT row_id) FILTER (known) AS blind_rows,
    first(word ORDER BY occurrences DESC, word) FILTER (NOT known) AS top_unknown
FROM candidates c LEFT JOIN uses USING (row_id) GROUP BY c.segment"""


def vocabulary_drift(spark: SparkSession, tables: str) -> DataFrame:
    """Compare the model's vocabulary and labels with current data to decide whether to retrain."""
    return drift.compute_dictionary_drift(
        inputs.load_training_rows(spark, tables), inputs.model(spark, tables)
    )


VOCABULARY_DRIFT_SQL = f"""{BASE_CTES},
served AS (SELECT * FROM stored_models WHERE model_version = 'latest')
SELECT kind, entry, CAST(old_no AS INTEGER) AS old_no, new_no,
    CASE WHEN old_no IS NULL THEN 'added' WHEN new_no IS NULL THEN 'dropped'
        WHEN old_no <> new_no THEN 'moved' ELSE 'same' END AS status
FROM (SELECT 'word' AS kind, unnest(words) AS entry, generate_subscripts(words, 1) AS old_no
        FROM served
    UNION ALL SELECT 'label', unnest(classes), generate_subscripts(classes, 1) - 1 FROM served)
FULL JOIN (SELECT 'word' AS kind, word AS entry, slot AS new_no FROM vocabulary
    UNION ALL SELECT 'label', label, label_id FROM label_dictionary) USING (kind, entry)"""


def _score_test_set(spark: SparkSession, tables: str) -> DataFrame:
    return score_labeled_rows(
        evaluation.held_out(inputs.training(spark, tables)), inputs.model(spark, tables)
    )
