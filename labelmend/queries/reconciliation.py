"""Queries that join predictions back to the listings and report on the prediction run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labelmend.core.scratch import new_scratch_path
from labelmend.functions.labels import discrepancy
from labelmend.operators.reconcile import (
    audit,
    enrich_with_predictions,
    resolve_predictions,
)
from labelmend.plans import reconcile as jobs
from labelmend.plans.audit import audit_source
from labelmend.queries import inputs
from labelmend.queries.sql_terms import (
    DISCREPANCY_SQL,
    PREDICTED_CANDIDATES_CTES,
    BASE_CTES,
)
from labelmend.reports import runs
from labelmend.sources.prediction_files import DEFAULT_FILE_NAME_FILTER, read_lines


def reconcile(spark: SparkSession, tables: str) -> DataFrame:
    """Return each listing with its resolved prediction and discrepancy flag. Writes no output."""
    resolved_df = resolve_predictions(inputs.load_stored_predictions(spark, tables))
    return audit(inputs.listings(spark, tables), resolved_df)


RECONCILE_SQL = f"""{BASE_CTES}
SELECT * EXCLUDE (text, label, is_candidate, answers) FROM audited"""


def reconcile_predictions(spark: SparkSession, tables: str) -> DataFrame:
    """Consolidate the prediction files, join them to the listings, and write the audited table."""
    lines_df = inputs.load_prediction_lines(spark, tables)
    output_path = new_scratch_path(spark, "reconciled")
    DEFAULT_FILE_NAME_FILTER.require_match(lines_df)
    predictions_df = jobs.consolidate_keyed_predictions(
        read_lines(lines_df), output_path
    )
    return jobs.reconcile(inputs.listings(spark, tables), predictions_df, output_path)


RECONCILE_PREDICTIONS_SQL = RECONCILE_SQL


def audit_with_stored_model(spark: SparkSession, tables: str) -> DataFrame:
    """Run the standard audit: score the candidates with the stored model and flag discrepancies."""
    source_df = inputs.listings(spark, tables)
    model = inputs.model(spark, tables)
    audited_df = audit_source(source_df, model, new_scratch_path(spark, "audit"))
    return audited_df.select(
        "row_id", "pk", "category", "segment", "prediction", "discrepancy"
    )


AUDIT_WITH_STORED_MODEL_SQL = f"""{PREDICTED_CANDIDATES_CTES}
SELECT row_id, pk, category, segment, prediction, {DISCREPANCY_SQL}
FROM source LEFT JOIN (SELECT pk, min(prediction) AS prediction FROM predicted GROUP BY pk
    HAVING count(DISTINCT predicted.prediction) = 1) USING (pk)"""


def discrepancy_flag(spark: SparkSession, tables: str) -> DataFrame:
    """Flag mismatches between category and prediction, both case-sensitive and case-insensitive."""
    differs_ignoring_case = discrepancy(
        F.col("category"), F.col("prediction"), ignore_case=True
    )
    return reconcile(spark, tables).select(
        "row_id",
        "category",
        "prediction",
        "discrepancy",
        differs_ignoring_case.alias("beyond_case"),
    )


DISCREPANCY_FLAG_SQL = f"""{BASE_CTES}
SELECT row_id, category, prediction, discrepancy,
    CAST(coalesce(upper(category) <> upper(prediction), false) AS INTEGER) AS beyond_case
FROM audited"""


def enrich_source(spark: SparkSession, tables: str) -> DataFrame:
    """Left join the listings to the stored predictions, keeping duplicates and conflicts."""
    enriched_df = enrich_with_predictions(
        inputs.listings(spark, tables), inputs.load_stored_predictions(spark, tables)
    )
    return enriched_df.select("row_id", "pk", "category", "prediction", "discrepancy")


ENRICH_SOURCE_SQL = f"""{BASE_CTES}
SELECT row_id, pk, category, prediction, {DISCREPANCY_SQL} FROM source LEFT JOIN filed USING (pk)"""


def discrepancy_summary(spark: SparkSession, tables: str) -> DataFrame:
    """Count missing, flagged, filled and mismatched labels over a cube of shop and segment."""
    return runs.summarize_discrepancies(reconcile(spark, tables), owner="shop")


DISCREPANCY_SUMMARY_SQL = f"""{BASE_CTES}
SELECT ['shop_segment', 'shop', 'segment', 'total'][grouping(shop, segment) + 1] AS level,
    shop, segment, count(*) AS listings, count(*) FILTER (category IS NULL) AS missing,
    count(*) FILTER (flagged = 1) AS flagged_rows, count(prediction) AS predicted,
    count(prediction) FILTER (category IS NULL) AS filled,
    count(*) FILTER (discrepancy = 1) AS discrepancies,
    count(*) FILTER (discrepancy = 1 AND upper(category) = upper(prediction)) AS case_only
FROM audited GROUP BY CUBE (shop, segment) HAVING count(*) > 0"""


def label_transitions(spark: SparkSession, tables: str) -> DataFrame:
    """Count the listings and shops for each transition from current to predicted category."""
    transitions_df = runs.count_label_transitions(
        reconcile(spark, tables), owner="shop"
    )
    return transitions_df.withColumnRenamed("owners", "shops")


LABEL_TRANSITIONS_SQL = f"""{BASE_CTES}
SELECT upper(category) AS from_category, prediction, count(*) AS listings,
    count(DISTINCT shop) AS shops,
    count(*) / sum(count(*)) OVER (PARTITION BY upper(category)) AS share
FROM audited WHERE prediction IS NOT NULL GROUP BY upper(category), prediction"""


def prediction_key_conflicts(spark: SparkSession, tables: str) -> DataFrame:
    """Find duplicate prediction keys, which can cause join fan-out or conflicting predictions."""
    return runs.find_duplicate_keys(
        inputs.listings(spark, tables), inputs.load_stored_predictions(spark, tables)
    )


PREDICTION_KEY_CONFLICTS_SQL = f"""{BASE_CTES}
SELECT *, listings * (records - 1) AS extra_rows
FROM (SELECT pk, count(*) AS records, count(DISTINCT file_name) AS files,
        list_sort(list_distinct(list(prediction))) AS predictions,
        count(DISTINCT prediction) > 1 AS conflicting,
        (SELECT count(*) FROM source WHERE source.pk = filed.pk) AS listings
    FROM filed WHERE pk IS NOT NULL GROUP BY pk HAVING count(*) > 1)"""


def prediction_coverage(spark: SparkSession, tables: str) -> DataFrame:
    """Count candidates by prediction status, and predictions matching no listing, per segment."""
    return runs.compute_prediction_coverage(
        inputs.listings(spark, tables), inputs.load_stored_predictions(spark, tables)
    )


PREDICTION_COVERAGE_SQL = f"""{BASE_CTES}
SELECT segment, count(*) FILTER (kind NOT IN ('orphan', 'held')) AS candidates,
    count(*) FILTER (kind = 'keyless') AS keyless,
    count(*) FILTER (kind = 'unanswered') AS unanswered,
    count(*) FILTER (kind = 'answered') AS answered,
    count(*) FILTER (kind = 'conflicting') AS conflicting,
    count(*) FILTER (kind IN ('orphan', 'held')) AS records,
    count(*) FILTER (kind = 'orphan') AS orphans
FROM (SELECT segment, CASE WHEN pk IS NULL THEN 'keyless' WHEN answers IS NULL THEN 'unanswered'
            WHEN answers = 1 THEN 'answered' ELSE 'conflicting' END AS kind
        FROM candidates LEFT JOIN settled USING (pk)
    UNION ALL
    SELECT segment, CASE WHEN pk IN (SELECT pk FROM source) THEN 'held' ELSE 'orphan' END
    FROM filed)
GROUP BY segment"""


def prediction_hit_rate(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the hit rate of stored predictions against the categories shops later supplied."""
    return runs.compute_hit_rate(
        inputs.load_stored_predictions(spark, tables), inputs.revisions(spark, tables)
    )


PREDICTION_HIT_RATE_SQL = f"""{BASE_CTES}
SELECT prediction, count(*) AS predicted_keys, count(verdict) AS judged,
    count(*) FILTER (upper(verdict) = prediction) AS hits, hits / nullif(judged, 0) AS hit_rate
FROM settled LEFT JOIN (
    SELECT pk, first(category ORDER BY received_at, revision_id) AS verdict
    FROM revisions WHERE is_live AND NOT is_candidate GROUP BY pk) USING (pk)
WHERE answers = 1 GROUP BY prediction"""
