"""Ingest raw files into a typed source table."""

from __future__ import annotations

from pyspark.sql import DataFrame

from labelmend.core.scratch import working_table
from labelmend.schemas import LISTING_LAYOUT, FileLayout
from labelmend.sources.batch_folder import BatchFolder
from labelmend.sources.exports import (
    accepted_records,
    check_files,
    rejects,
    validation_report,
)


def ingest_files(
    files: DataFrame, output: str, layout: FileLayout = LISTING_LAYOUT
) -> DataFrame:
    """Append the accepted records of new ``(file_name, body)`` files and return the full table.

    Invalid files and rejected records go to ``quarantine`` with a reason. The validation report in
    ``files`` is written last and marks each file name as ingested, so an interrupted load is
    retried in full and reruns are idempotent.
    """
    spark = files.sparkSession
    records_table, quarantine_table, ingest_log = (
        BatchFolder(spark, f"{output}/{name}")
        for name in ("records", "quarantine", "files")
    )
    batch_id = ingest_log.last_batch() + 1
    if batch_id > 0:
        files = files.join(ingest_log.read(), "file_name", "left_anti")
        if files.isEmpty():
            return records_table.read()
    with working_table(check_files(files, layout)) as validated:
        records_table.append(accepted_records(validated), batch_id)
        quarantine_table.append(rejects(validated), batch_id)
        ingest_log.append(validation_report(validated), batch_id)
    return records_table.read()
