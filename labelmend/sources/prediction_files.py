"""Select prediction files from earlier runs by name and parse each using its own header."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from labelmend.core.storage import Folder
from labelmend.functions.columns import array_literal
from labelmend.schemas import PREDICTION_COLUMNS
from labelmend.sources.raw_records import (
    decode_path,
    get_fields_by_name,
    is_file,
    matches_header,
    parse_file_records,
    parse_line_records,
    with_file_contents,
)

SEPARATOR = ","


@dataclass(frozen=True)
class NameRule:
    """Selects a run's files by name prefix and length. Case-sensitive; accepts any extension."""

    prefix: str = "cat_pred"
    least_length: int = 16

    def accepts(self, file_name: Column) -> Column:
        """Return the filter condition. Nested files match by relative path, keeping a segment's parts together."""
        return file_name.startswith(self.prefix) & (
            F.length(file_name) >= self.least_length
        )

    def require_match(self, files_df: DataFrame) -> None:
        """Raise if no ``file_name`` matches, so that a wrong prefix does not fail silently."""
        if files_df.filter(self.accepts(F.col("file_name"))).isEmpty():
            raise FileNotFoundError(
                f"No prediction file starts with {self.prefix!r} "
                f"and has a name of at least {self.least_length} characters"
            )


DEFAULT_FILE_NAME_FILTER = NameRule()


def select_files(
    binary_files_df: DataFrame, root: str, name_filter: NameRule
) -> DataFrame:
    """Filter ``binaryFile`` rows by their path relative to the absolute path ``root``."""
    path = F.regexp_replace(decode_path("_metadata.file_path"), "^[^/]*:(//[^/]*)?", "")
    files_df = with_file_contents(binary_files_df, F.substr(path, F.lit(len(root) + 2)))
    return files_df.filter(name_filter.accepts(F.col("file_name")))


def discover_files(
    spark: SparkSession, folder: str, name_filter: NameRule = DEFAULT_FILE_NAME_FILTER
) -> DataFrame:
    """Return matching files as ``(file_name, body, uri)``. Contents are read only if selected."""
    binary_files_df = spark.read.load(
        folder, format="binaryFile", recursiveFileLookup=True
    )
    return select_files(
        binary_files_df, Folder(spark, folder).absolute_path(), name_filter
    )


def read_folder(
    spark: SparkSession, folder: str, name_filter: NameRule = DEFAULT_FILE_NAME_FILTER
) -> DataFrame:
    """Parse the matching files in a folder into records, raising if no file matches."""
    files_df = discover_files(spark, folder, name_filter)
    name_filter.require_match(files_df)
    return parse_file_records(files_df, SEPARATOR)


def read_lines(
    lines_df: DataFrame, name_filter: NameRule = DEFAULT_FILE_NAME_FILTER
) -> DataFrame:
    """Parse the matching files in a ``(file_name, record_no, raw_record)`` table into records."""
    return parse_line_records(
        lines_df.filter(name_filter.accepts(F.col("file_name"))), SEPARATOR
    )


def parse_valid_predictions(
    records_df: DataFrame, columns: Sequence[str] = PREDICTION_COLUMNS
) -> DataFrame:
    """Return the well-formed records of all files as string columns, aligned by header name."""
    return records_df.filter(matches_header()).select(
        "file_name", *get_fields_by_name(columns)
    )


def rejection_reason(required: Sequence[str] = ()) -> Column:
    """Return the reason a record (or the whole file, for record 0) is invalid, or null if valid."""
    missing_columns = F.array_except(array_literal(required, "string"), "header")
    missing_reason = F.concat(
        F.lit("missing_column: "), F.array_join(missing_columns, ", ")
    )
    return (
        F.when(
            F.isnull("header"),
            F.when(is_file(), "unreadable").otherwise("missing_header"),
        )
        .when(is_file() & (F.array_size(missing_columns) > 0), missing_reason)
        .when(~matches_header(), "wrong_field_count")
    )


def malformed_records(records_df: DataFrame, required: Sequence[str] = ()) -> DataFrame:
    return records_df.withColumn("reason", rejection_reason(required)).dropna(
        subset="reason"
    )


def describe_files(records_df: DataFrame) -> DataFrame:
    """Return each file's comma-separated column names and record count."""
    return _summarize_by_file(records_df, F.array_join("header", SEPARATOR))


def describe_outputs(records_df: DataFrame) -> DataFrame:
    """Like ``describe_files``, but aggregate part files under their top-level subfolder name."""
    return describe_files(
        records_df.withColumn("file_name", F.substring_index("file_name", "/", 1))
    )


def describe_lines(
    lines_df: DataFrame, name_filter: NameRule = DEFAULT_FILE_NAME_FILTER
) -> DataFrame:
    """Return each matching file's raw header line and its count of non-header lines."""
    return _summarize_by_file(
        lines_df.filter(name_filter.accepts(F.col("file_name"))), F.col("raw_record")
    )


def _summarize_by_file(df: DataFrame, header: Column) -> DataFrame:
    return df.groupBy("file_name").agg(
        F.max(F.when(is_file(), header)).alias("header"),
        F.count_if(~is_file()).alias("records"),
    )
