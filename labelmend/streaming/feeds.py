"""Streaming sources for incoming Parquet and CSV files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from labelmend.core.storage import Folder, glob_escape
from labelmend.schemas import LINE_SCHEMA, REVISION_SCHEMA
from labelmend.sources.prediction_files import (
    DEFAULT_FILE_NAME_FILTER,
    NameRule,
    select_files,
)
from labelmend.sources.raw_records import BINARY_FILE_SCHEMA, as_named_files

# Approximate micro-batch size limit when processing a backlog, unless files_per_batch is set.
MAX_BYTES_PER_BATCH = 64 << 30

# By default a file stream silently skips files more than a week older than the newest file.
_MAX_FILE_AGE_OPTIONS = {"maxFileAge": "36500d"}


def read_parquet_stream(
    spark: SparkSession, path: str, schema: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream rows from a single Parquet file, or from Parquet files arriving in a folder."""
    return (
        _create_stream_reader(spark, files_per_batch)
        .schema(schema)
        .parquet(_to_glob_pattern(path))
    )


def read_csv_line_stream(
    spark: SparkSession, path: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream a Parquet table of raw CSV lines."""
    return read_parquet_stream(spark, path, LINE_SCHEMA, files_per_batch)


def read_revision_stream(
    spark: SparkSession, path: str, files_per_batch: int | None = None
) -> DataFrame:
    return read_parquet_stream(spark, path, REVISION_SCHEMA, files_per_batch)


def read_file_stream(
    spark: SparkSession, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream each new file in a folder once, as ``(file_name, body, uri)``."""
    reader = _create_stream_reader(spark, files_per_batch)
    return as_named_files(reader.load(folder, "binaryFile", BINARY_FILE_SCHEMA))


def read_prediction_file_stream(
    spark: SparkSession,
    folder: str,
    name_filter: NameRule = DEFAULT_FILE_NAME_FILTER,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream each new prediction file or segment part file as ``(file_name, body, uri)``."""
    reader = _create_stream_reader(spark, files_per_batch).option(
        "recursiveFileLookup", True
    )
    binary_files_df = reader.load(folder, "binaryFile", BINARY_FILE_SCHEMA)
    return select_files(
        binary_files_df, Folder(spark, folder).absolute_path(), name_filter
    )


def deduplicate_revisions(revisions_df: DataFrame) -> DataFrame:
    """Deduplicate by revision ID. All IDs stay in state, as a watermark would drop late data."""
    return revisions_df.dropDuplicates(["revision_id"])


def _create_stream_reader(
    spark: SparkSession, files_per_batch: int | None
) -> DataStreamReader:
    reader = spark.readStream.options(**_MAX_FILE_AGE_OPTIONS)
    if files_per_batch:
        return reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.option("maxBytesPerTrigger", MAX_BYTES_PER_BATCH)


def _to_glob_pattern(path: str) -> str:
    """Convert a path to a glob pattern, since a file stream accepts a single file only as a glob."""
    parent, slash, name = str(path).rstrip("/").rpartition("/")
    return f"{glob_escape(parent)}{slash}{{{glob_escape(name)}}}"
