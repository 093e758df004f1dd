"""Stage 4: join predictions back to the source and write the audited table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labelmend.core.scratch import working_table
from labelmend.functions.columns import named
from labelmend.operators.reconcile import audit, find_conflicts, resolve_predictions
from labelmend.roles import LISTING_ROLES, Roles
from labelmend.schemas import DEFAULT_PREDICTION_COLUMN_NAMES, AnswerColumns
from labelmend.sources.delimited import write_csv
from labelmend.sources.prediction_files import rejection_reason
from labelmend.sources.raw_records import get_fields_by_name, is_file
from labelmend.sources.tables import quarantine, write_table

AUDITED_OUTPUT = "audited"


def reconcile(
    source: DataFrame,
    predictions: DataFrame,
    output: str,
    roles: Roles = LISTING_ROLES,
    ignore_case: bool = False,
) -> DataFrame:
    """Write every source row with its prediction and discrepancy flag as gzipped semicolon CSV.

    Keys with conflicting predictions get a null prediction and are quarantined. Returns the
    written table.
    """
    roles.check(source, ordered=False)
    with working_table(resolve_predictions(predictions)) as resolved:
        audited = audit(source, resolved, roles, ignore_case)
        # The count joins only the keys. Check it before writing so a failure keeps the last audit.
        actual_count = audited.count()
        expected_count = source.count()
        if actual_count != expected_count:
            raise RuntimeError(
                f"The join gives {actual_count} audited rows for {expected_count} source rows"
            )
        quarantine(find_conflicts(resolved), output, "conflicting_keys")
        return write_csv(audited, output, AUDITED_OUTPUT, gzip=True)


def consolidate_keyed_predictions(
    records: DataFrame,
    output: str,
    names: AnswerColumns = DEFAULT_PREDICTION_COLUMN_NAMES,
) -> DataFrame:
    """Return ``pk`` and ``prediction`` from files with the ``names`` columns; quarantine the rest."""
    return consolidate_predictions(records, output, names, required=names).toDF(
        "file_name", *DEFAULT_PREDICTION_COLUMN_NAMES
    )


def consolidate_predictions(
    records: DataFrame,
    output: str,
    columns: Sequence[str] = DEFAULT_PREDICTION_COLUMN_NAMES,
    required: Sequence[str] = (),
) -> DataFrame:
    """Write ``columns`` from all prediction files to the ``gathered`` table; return the valid rows.

    Files that are unreadable or lack a ``required`` column are quarantined, as are records with
    the wrong field count or no header.
    """
    # Only rejected records keep their raw fields, so the files are parsed once into narrow rows.
    is_rejected = F.col("reason").isNotNull()
    raw_columns = [
        F.when(is_rejected, F.col(name)).alias(name) for name in ("header", "fields")
    ]
    aligned = (
        records.withColumn("reason", rejection_reason(required))
        .filter(is_rejected | ~is_file())
        .select(
            "file_name",
            "record_no",
            "reason",
            *raw_columns,
            *get_fields_by_name(columns),
        )
    )
    consolidated = write_table(aligned, output, "gathered")
    quarantine(
        consolidated.filter(is_rejected).drop(*columns), output, "malformed_records"
    )
    return consolidated.filter(~is_rejected).select("file_name", *map(named, columns))
