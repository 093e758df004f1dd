"""Queries that run a streaming job until it has processed all available input."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from labelmend.core.scratch import new_scratch_path
from labelmend.queries import inputs
from labelmend.queries.sql_terms import DISCREPANCY_SQL, BASE_CTES, scores
from labelmend.sources.tables import table_path
from labelmend.streaming.audits import StreamingAudit, StreamingReconciliation
from labelmend.streaming.feeds import (
    read_csv_line_stream,
    read_revision_stream,
    read_parquet_stream,
)
from labelmend.streaming.monitoring import DailyDiscrepancyJob
from labelmend.streaming.predictions import CandidatePredictionJob, TextScoringJob
from labelmend.streaming.prepare import IncrementalPrepareJob

_PREDICTED_REVISIONS = f"""{BASE_CTES},
wanted AS (SELECT * FROM revisions WHERE is_live AND is_candidate), {scores("scored", "wanted")},
predicted AS (
    SELECT *, {DISCREPANCY_SQL} FROM revisions
    LEFT JOIN (SELECT revision_id, upper(predicted) AS prediction, confidence FROM scored_rows)
    USING (revision_id))"""


def stream_prepare_sets(spark: SparkSession, tables: str) -> DataFrame:
    """Append records from incoming export files to the training and candidate sets."""
    stream_df = read_parquet_stream(
        spark, table_path(tables, "export_files"), "file_name string, body binary"
    )
    return IncrementalPrepareJob(spark, new_scratch_path(spark, "sets")).catch_up(
        stream_df
    )


def stream_predict_candidates(spark: SparkSession, tables: str) -> DataFrame:
    """Score incoming revisions that are unlabeled or flagged, deduplicating repeated messages."""
    job = CandidatePredictionJob(
        spark, new_scratch_path(spark, "predictions"), inputs.model(spark, tables)
    )
    return job.catch_up(_read_revision_stream(spark, tables))


STREAM_PREDICT_CANDIDATES_SQL = f"""{_PREDICTED_REVISIONS}
SELECT revision_id, pk, segment, category, prediction, confidence, discrepancy
FROM predicted WHERE is_live AND is_candidate"""


def stream_new_texts(spark: SparkSession, tables: str) -> DataFrame:
    """Maintain a table of scored texts so that each distinct text is scored only once."""
    job = TextScoringJob(
        spark, new_scratch_path(spark, "texts"), inputs.model(spark, tables)
    )
    return job.catch_up(_read_revision_stream(spark, tables))


STREAM_NEW_TEXTS_SQL = f"""{_PREDICTED_REVISIONS}
SELECT text, prediction, count(*) AS revisions, min(received_at) AS first_received_at,
    max(received_at) AS last_received_at
FROM predicted WHERE is_live AND is_candidate GROUP BY text, prediction"""


def stream_audit_upsert(spark: SparkSession, tables: str) -> DataFrame:
    """Upsert each listing's latest state and prediction, handling out-of-order revisions."""
    job = StreamingAudit(
        spark, new_scratch_path(spark, "audit"), inputs.model(spark, tables)
    )
    return job.catch_up(_read_revision_stream(spark, tables))


STREAM_AUDIT_UPSERT_SQL = f"""{_PREDICTED_REVISIONS}
SELECT shop, item, revision_id, segment, category, prediction, discrepancy
FROM predicted WHERE pk IS NOT NULL
QUALIFY is_live AND 1 = row_number() OVER (
    PARTITION BY shop, item ORDER BY updated_at DESC NULLS LAST, revision_id DESC)"""


def stream_daily_discrepancies(spark: SparkSession, tables: str) -> DataFrame:
    """Count unlabeled, flagged and mismatched revisions per day and segment, excluding late data."""
    job = DailyDiscrepancyJob(
        spark, new_scratch_path(spark, "daily"), inputs.model(spark, tables)
    )
    return job.catch_up(_read_revision_stream(spark, tables))


STREAM_DAILY_DISCREPANCIES_SQL = f"""{_PREDICTED_REVISIONS}
SELECT CAST(make_timestamp(epoch_us(updated_at)) AS DATE) AS day, segment, count(*) AS revisions,
    count(*) FILTER (category IS NULL) AS missing, count(*) FILTER (flagged = 1) AS flagged_rows,
    count(*) FILTER (discrepancy = 1) AS discrepancies
FROM predicted
WHERE is_live AND epoch_us(received_at) - epoch_us(updated_at) BETWEEN 0 AND 48 * 3600000000
GROUP BY 1, 2"""


def stream_reconcile(spark: SparkSession, tables: str) -> DataFrame:
    """Update the audited listings as each prediction file arrives, before the run completes."""
    stream_df = read_csv_line_stream(spark, table_path(tables, "prediction_records"))
    job = StreamingReconciliation(
        spark, new_scratch_path(spark, "audit"), inputs.listings(spark, tables)
    )
    return job.catch_up(stream_df)


STREAM_RECONCILE_SQL = f"""{BASE_CTES}
SELECT row_id, pk, category, answers, prediction, discrepancy FROM audited WHERE answers > 0"""


def _read_revision_stream(spark: SparkSession, tables: str) -> DataFrame:
    return read_revision_stream(spark, table_path(tables, "listing_revisions"))
