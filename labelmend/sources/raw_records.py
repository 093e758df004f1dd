"""Readers for incoming CSV files that may have inconsistent schemas or be corrupt.

Spark's CSV reader maps columns by position, silently replaces invalid bytes and keeps the first
rows of a truncated file. These readers instead return *records*, one row each with

* ``file_name`` and ``record_no``, where record 0 is a file-level row,
* ``header``: the file's column names, empty if it has no lines and null if it is unreadable,
* ``fields``: the raw values, with empty values as null.

Python is used only to decompress files and find record boundaries. Everything after that, from
splitting fields to validating values, is a column expression.
"""

from __future__ import annotations

import gzip
import io
import re
import string
import zlib
from collections.abc import Iterator, Sequence
from itertools import batched
from typing import TextIO
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from labelmend.core.frames import create_small_df
from labelmend.core.joins import lookup_join
from labelmend.core.scratch import materialize
from labelmend.core.storage import Folder
from labelmend.functions.columns import with_optimization_barrier
from labelmend.functions.csv_fields import (
    get_field_by_name,
    build_field_pattern,
    split_record,
)

BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)
HIDDEN_PREFIXES = ("_", ".")
LARGEST_BODY_BYTES = 256 << 20
# Tasks can always open mounted files directly, so the streaming threshold is much lower for them.
LARGEST_MOUNTED_BODY_BYTES = 4 << 20

_MARKER = re.compile(r"_SUCCESS|\..+\.crc")
_BLOCK_SCHEMA = (
    "file_name string, header_line string, first_no bigint, lines array<string>"
)
_ARROW_BLOCK = pa.struct(
    {
        "file_name": pa.string(),
        "header_line": pa.string(),
        "first_no": pa.int64(),
        "lines": pa.list_(pa.string()),
    }
)
_BLOCK_CHARACTERS = 1 << 17
_BLOCKS_PER_BATCH = 64


def decode_path(path: Column | str) -> Column:
    """Decode a percent-encoded path from a file source."""
    return F.url_decode(F.replace(path, F.lit("+"), F.lit("%2B")))


def with_file_contents(
    binary_files_df: DataFrame, name: Column, is_mounted: bool = False
) -> DataFrame:
    """Convert ``binaryFile`` rows to ``(file_name, body, uri)``.

    Large files are not loaded into ``body``. They get only a ``uri``, which a task streams from.
    """
    max_bytes = (
        min(LARGEST_BODY_BYTES, LARGEST_MOUNTED_BODY_BYTES)
        if is_mounted
        else LARGEST_BODY_BYTES
    )
    is_small = F.col("length") <= max_bytes
    name = name.alias("file_name")
    small_files_df = binary_files_df.filter(is_small).select(
        name, F.col("content").alias("body")
    )
    large_files_df = binary_files_df.filter(~is_small).select(
        name, F.col("_metadata.file_path").alias("uri")
    )
    return small_files_df.unionByName(large_files_df, allowMissingColumns=True)


def as_named_files(binary_files_df: DataFrame, is_mounted: bool = False) -> DataFrame:
    """Apply ``with_file_contents`` with each file's base name as ``file_name``."""
    name = F.substring_index(decode_path("_metadata.file_path"), "/", -1)
    return with_file_contents(binary_files_df, name, is_mounted)


def read_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read a folder's files, including hidden and empty ones, as ``(file_name, body, uri)``."""
    is_mounted = Folder(spark, folder).is_mounted()
    files_df = as_named_files(spark.read.format("binaryFile").load(folder), is_mounted)
    return files_df.unionByName(
        list_skipped_files(spark, folder), allowMissingColumns=True
    )


def list_skipped_files(spark: SparkSession, folder: str) -> DataFrame:
    """List the files that Spark's readers skip: empty files and hidden ones (``_*`` or ``.*``).

    Hidden files may be uploads in progress, so they get a null body and are treated as unreadable.
    Spark's own ``_SUCCESS`` markers and checksum files are excluded because they are not input data.
    """
    skipped_files = [
        (name, None if name.startswith(HIDDEN_PREFIXES) else b"")
        for name, size in Folder(spark, folder).file_sizes().items()
        if (not size or name.startswith(HIDDEN_PREFIXES))
        and not _MARKER.fullmatch(name)
    ]
    return create_small_df(spark, skipped_files, "file_name string, body binary")


def parse_file_records(
    files_df: DataFrame, separator: str, header_filter: Column | bool = True
) -> DataFrame:
    """Parse ``(file_name, body)`` rows into records, decompressing ``.gz`` files.

    Each file is streamed into small blocks of complete records. The blocks are rebalanced before
    parsing so that one huge file does not cause task skew. A file whose ``header`` fails
    ``header_filter`` produces only its file-level row.
    """

    def split_into_blocks(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        blocks = (
            block
            for batch in batches
            for name, body, uri in zip(*batch.columns)
            for block in _blocks(
                name.as_py(), uri.as_py() or body.as_buffer(), separator
            )
        )
        for block_batch in batched(blocks, _BLOCKS_PER_BATCH):
            yield pa.RecordBatch.from_struct_array(pa.array(block_batch, _ARROW_BLOCK))

    uri = (
        "uri" if "uri" in files_df.columns else F.lit(None).cast("string").alias("uri")
    )
    blocks_df = (
        files_df.select("file_name", "body", uri)
        .mapInArrow(split_into_blocks, _BLOCK_SCHEMA)
        .hint("rebalance")
    )
    header_line = F.col("header_line")
    header = F.when(header_line == "", F.array()).otherwise(
        split_record(header_line, separator)
    )
    fields = F.transform("lines", lambda record: split_record(record, separator))
    record_no = (F.col("first_no") + F.col("offset")).alias("record_no")
    return (
        blocks_df.withColumn("header", with_optimization_barrier(header))
        .filter((F.col("first_no") == 0) | header_filter)
        .select(
            "file_name",
            "first_no",
            "header",
            F.posexplode(fields).alias("offset", "fields"),
        )
        .select("file_name", record_no, "header", "fields")
    )


def parse_line_records(lines: DataFrame, separator: str) -> DataFrame:
    """Parse ``(file_name, record_no, raw_record)`` rows, where record 0 is a file's header.

    Headers are materialized first. They are usually small enough to broadcast, so the records can
    be parsed without a shuffle. Records from a file without a header get a null ``header``.
    """
    raw_record = F.col("raw_record")
    line = F.when(
        raw_record.endswith("\r"), F.left(raw_record, F.length(raw_record) - 1)
    ).otherwise(raw_record)
    header = split_record(F.regexp_replace(line, "\\A\ufeff", ""), separator).alias(
        "header"
    )
    headers_df = materialize(
        lines.filter(is_file()).select("file_name", header), "headers"
    )
    is_record = (F.col("record_no") > 0) & ~raw_record.isin("", "\r")
    fields = with_optimization_barrier(
        F.when(~is_file(), split_record(line, separator))
    ).alias("fields")
    joined_df = lookup_join(
        lines.filter(is_file() | is_record),
        headers_df,
        "file_name",
        "left",
        "record_no",
    )
    return joined_df.select("file_name", "record_no", "header", fields)


def is_file() -> Column:
    return F.col("record_no") == 0


def matches_header() -> Column:
    """Return whether a record's field count matches its header; null for file-level rows."""
    return F.array_size("fields") == F.array_size("header")


def get_fields_by_name(names: Sequence[str]) -> list[Column]:
    return [get_field_by_name(name, "header", "fields").alias(name) for name in names]


def _blocks(name: str, body: pa.Buffer | str | None, separator: str) -> Iterator[tuple]:
    """Yield a file's records in blocks, followed by a placeholder block for record 0.

    ``body`` is either the file's content or its URI.
    """
    header, first_record_no = None, 1
    if _is_readable(name, body):
        header = ""
        for lines in _iter_record_chunks(_open_text(name, body), separator):
            if lines and not header:
                header = lines.pop(0)
            if lines:
                yield name, header, first_record_no, lines
                first_record_no += len(lines)
    yield name, header, 0, [None]


def _iter_record_chunks(text: TextIO, separator: str) -> Iterator[list[str]]:
    """Yield the non-blank records in each chunk of text, splitting on unquoted LF or CRLF."""
    field_pattern = build_field_pattern(separator + "\n")
    record_regex = re.compile(
        f"({field_pattern}(?:{re.escape(separator)}{field_pattern})*+)\n|(.+)",
        re.DOTALL,
    )
    remainder = ""
    # Read at least the length of the remainder to limit rescans of a very long record.
    while chunk := text.read(max(_BLOCK_CHARACTERS, len(remainder))):
        matches = record_regex.findall(remainder + chunk)
        remainder = matches[-1][1]
        yield [line for record, _ in matches if (line := record.removesuffix("\r"))]
    if remainder:
        yield [remainder]


def _is_readable(name: str, body: pa.Buffer | str | None) -> bool:
    """Return whether the entire file can be decompressed and decoded as UTF-8."""
    if not body:
        return body is not None and not name.endswith(".gz")
    try:
        text = _open_text(name, body)
        while text.read(_BLOCK_CHARACTERS):
            pass
    except (gzip.BadGzipFile, EOFError, zlib.error, UnicodeDecodeError):
        return False
    return True


def _open_text(name: str, body: pa.Buffer | str) -> TextIO:
    if isinstance(body, str):
        # Spark leaves non-ASCII characters unescaped, which Arrow rejects.
        uri = quote(re.sub("^s3a:", "s3:", body), safe=string.punctuation)
        filesystem, path = FileSystem.from_uri(uri)
        stream = filesystem.open_input_stream(path, compression=None)
    else:
        stream = pa.BufferReader(body)
    if name.endswith(".gz"):
        stream = gzip.GzipFile(fileobj=stream, mode="rb")
    return io.TextIOWrapper(stream, encoding="utf-8-sig", newline="\n")
