"""Inference-only jobs that audit and repair labels with a saved model."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labelmend.core.scratch import working_table
from labelmend.model.classifier import Classifier
from labelmend.model.predictions import REPAIR_THRESHOLD, repair_labels
from labelmend.plans.predict import predict_segments
from labelmend.plans.prepare import write_candidates
from labelmend.plans.reconcile import reconcile
from labelmend.roles import LISTING_ROLES, Roles
from labelmend.schemas import LISTING_LAYOUT, FileLayout
from labelmend.sources.exports import accepted_records, check_files, rejects
from labelmend.sources.tables import quarantine, write_table

PREDICTIONS_OUTPUT = "predictions"


def audit_source(
    source: DataFrame,
    model: Classifier,
    output: str,
    roles: Roles = LISTING_ROLES,
    ignore_case: bool = False,
) -> DataFrame:
    """Write the candidates, per-segment predictions and audited table; return the audited table.

    A candidate with a null key cannot be joined back, so it is quarantined with its prediction.
    """
    roles.check(source, ordered=False)
    candidates = write_candidates(source, output, roles)
    predictions = predict_segments(candidates, model, f"{output}/{PREDICTIONS_OUTPUT}")
    quarantine(predictions.filter(F.col("pk").isNull()), output, "keyless_candidates")
    return reconcile(source, predictions, output, roles, ignore_case)


def audit_files(
    files: DataFrame,
    model: Classifier,
    output: str,
    roles: Roles = LISTING_ROLES,
    layout: FileLayout = LISTING_LAYOUT,
) -> DataFrame:
    """Audit the accepted records of raw ``(file_name, body)`` files and quarantine the rest."""
    with working_table(check_files(files, layout)) as validated:
        quarantine(rejects(validated), output, "rejects")
        return audit_source(accepted_records(validated), model, output, roles)


def apply_repairs(
    source: DataFrame,
    model: Classifier,
    output: str,
    roles: Roles = LISTING_ROLES,
    threshold: float = REPAIR_THRESHOLD,
) -> DataFrame:
    """Write the source with both original and repaired labels, plus the rows that need review."""
    roles.check(source, ordered=False)
    repaired = write_table(
        repair_labels(source, model, roles, threshold), output, "repaired"
    )
    write_table(repaired.filter(F.col("outcome") == "review"), output, "review")
    return repaired
