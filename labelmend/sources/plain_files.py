"""Reader for CSV files whose rows are ordered only by their position in the file."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from labelmend.core.joins import lookup_join
from labelmend.core.scratch import materialize
from labelmend.sources.prediction_files import rejection_reason
from labelmend.sources.raw_records import (
    get_fields_by_name,
    is_file,
    read_files,
    parse_file_records,
)


def read_numbered_records(
    spark: SparkSession,
    path: str,
    required: Sequence[str],
    optional: Sequence[str] = (),
    separator: str = ";",
) -> DataFrame:
    """Read the given columns from a file, or part files in name order, with a sequential ``row_id``.

    Each file is parsed using its own header, and empty fields become null. ``row_id`` is the record
    number plus the record count of all preceding files, which avoids a global sort. A missing
    required column or malformed record raises, because skipping it would shift all later row IDs.
    """
    records_df = parse_file_records(read_files(spark, path), separator)
    reason = F.when(~F.array_size("header").eqNullSafe(0), rejection_reason(required))
    columns = get_fields_by_name([*required, *optional])
    parsed_df = records_df.select(
        "file_name", "record_no", reason.alias("reason"), *columns
    )
    materialized_df = materialize(parsed_df, "records")
    if (
        first_error := materialized_df.dropna(subset="reason")
        .orderBy("file_name", "record_no")
        .first()
    ):
        raise ValueError(
            f"{first_error.file_name}, record {first_error.record_no}: {first_error.reason}"
        )
    counts_df = materialized_df.groupBy("file_name").agg(
        F.max("record_no").alias("size")
    )
    offset = F.sum("size").over(Window.orderBy("file_name")) - F.col("size")
    offsets_df = materialize(
        counts_df.select("file_name", offset.alias("before")), "offsets"
    )
    joined_df = lookup_join(
        materialized_df.filter(~is_file()),
        offsets_df,
        "file_name",
        "inner",
        "record_no",
    )
    row_id = F.col("before") + F.col("record_no")
    return joined_df.select(row_id.alias("row_id"), *required, *optional)
