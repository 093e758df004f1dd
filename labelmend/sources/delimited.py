"""Read and write tables in a CSV dialect that round-trips losslessly.

Fields are quoted where needed and embedded quotes are doubled. Whitespace is preserved and a
backslash is a literal character. Null is an empty field and the empty string is ``""``.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import accumulate, pairwise, starmap
from typing import Any

from pyspark.sql import DataFrame, DataFrameReader, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from labelmend.core.scratch import materialize, new_temp_path
from labelmend.core.storage import Folder
from labelmend.roles import LISTING_ROLES, Roles
from labelmend.sources.outputs import reserve_output_path

# Multiline CSV is not splittable, so a single task has to read an entire part file.
MAX_RECORDS_PER_PART = 100_000

_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "quote": '"',
    "escape": '"',
    # Defaults to NUL, which the reader would then drop from quoted fields.
    "charToEscapeQuoteEscaping": '"',
    "timeZone": "UTC",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_MICROSECOND_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"

# The reader converts an unquoted empty field to its null marker, then that marker to null. With
# the default marker (the empty string), a quoted empty field would become null as well.
_NULL_MARKER = "\uffff\x00\uffff"


def csv_reader(spark: SparkSession, separator: str = ";") -> DataFrameReader:
    """Return a multiline CSV reader that fails on a mismatched header or malformed record."""
    return spark.read.format("csv").options(
        **_CSV_OPTIONS,
        sep=separator,
        multiLine=True,
        nullValue=_NULL_MARKER,
        enforceSchema=False,
        mode="FAILFAST",
    )


def csv_writer(
    df: DataFrame, separator: str = ";", gzip: bool = False
) -> DataFrameWriter:
    return df.write.format("csv").options(
        **_CSV_OPTIONS,
        sep=separator,
        lineSep="\n",
        timestampFormat=_MICROSECOND_TIMESTAMP_FORMAT,
        compression="gzip" if gzip else "none",
    )


def read_csv(
    spark: SparkSession,
    path: str | list[str],
    schema: StructType | str | None = None,
    separator: str = ";",
    infer_types: bool = False,
) -> DataFrame:
    """Read plain or gzipped CSV files with a header.

    Column types come from ``schema``, or are inferred if ``infer_types`` is set. Otherwise all
    columns are strings, which preserves codes such as ``007``. Each file is read by a single task.
    """
    return csv_reader(spark, separator).load(
        path, schema=schema, inferSchema=infer_types
    )


def write_csv(
    df: DataFrame, output_dir: str, name: str, separator: str = ";", gzip: bool = False
) -> DataFrame:
    """Write the output ``name`` as part files with headers, overwriting any previous output.

    Each part has at most ``MAX_RECORDS_PER_PART`` records. Returns the data read back from disk.
    """
    path = reserve_output_path(df, output_dir, name)
    csv_writer(df, separator, gzip).save(
        path, mode="overwrite", maxRecordsPerFile=MAX_RECORDS_PER_PART
    )
    return read_csv(df.sparkSession, path, df.schema, separator)


def write_csv_file(
    df: DataFrame, output_dir: str, file_name: str, separator: str = ";"
) -> str:
    """Write a single CSV file with one header, gzipped if named ``*.gz``, and return its path.

    Executors serialize and compress the parts in parallel. Concatenating them yields a valid file,
    including for gzip. The file is published under its final name only once it is complete.
    """
    output_folder = Folder(df.sparkSession, output_dir)
    _write_concatenated_parts(df, output_folder, file_name, separator)
    return output_folder / file_name


def write_and_read_csv_file(
    df: DataFrame, output_dir: str, file_name: str, separator: str = ";"
) -> DataFrame:
    """Write a single file like ``write_csv_file`` and return the data read back from it.

    Spark cannot split multiline CSV, but each written part holds complete records or one gzip
    member. Executors therefore split the output file at the part offsets into temporary chunks,
    each prefixed with the header, and parse them in parallel. If the file or the temp directory is
    not on a mounted filesystem, a single task reads the whole file.
    """
    spark = df.sparkSession
    output_folder = Folder(spark, output_dir)
    header_range, *part_ranges = _write_concatenated_parts(
        df, output_folder, file_name, separator
    )
    if len(part_ranges) > 1 and output_folder.is_mounted():
        temp_folder = Folder(spark, new_temp_path(spark, "csv-pieces"))
        if temp_folder.is_mounted():
            suffix = ".csv.gz" if file_name.endswith(".gz") else ".csv"
            chunks = {
                f"part-{i:05d}{suffix}": [header_range, part_range]
                for i, part_range in enumerate(part_ranges)
            }
            output_folder.extract(file_name, chunks, temp_folder)
            return read_csv(spark, temp_folder.path, df.schema, separator)
    return read_csv(spark, output_folder / file_name, df.schema, separator)


def _write_concatenated_parts(
    df: DataFrame, output_folder: Folder, file_name: str, separator: str
) -> list[range]:
    """Write a single CSV file and return the byte ranges of its header and of each part."""
    gzip = file_name.endswith(".gz")
    with output_folder.staging() as staging_dir:
        header = stage_header(
            df, output_folder, f"{staging_dir}/header", separator, gzip
        )
        csv_writer(df, separator, gzip).save(
            output_folder / f"{staging_dir}/body", header=False
        )
        sizes = [
            len(header),
            *map(
                output_folder.size,
                _list_part_files(output_folder, f"{staging_dir}/body"),
            ),
        ]
        publish_parts(output_folder, {file_name: f"{staging_dir}/body"}, header)
    return list(starmap(range, pairwise(accumulate(sizes, initial=0))))


def stage_header(
    df: DataFrame, folder: Folder, staging_dir: str, separator: str, gzip: bool
) -> bytes:
    """Stage a header-only CSV and return its bytes, as quoted and compressed by the writer."""
    csv_writer(df.limit(0), separator, gzip).save(folder / staging_dir)
    return folder.read_bytes(_list_part_files(folder, staging_dir)[0])


def publish_parts(
    folder: Folder, staging_dirs: Mapping[str, str], header: bytes
) -> None:
    """Publish each file by concatenating the header and the headerless parts staged for it.

    ``staging_dirs`` maps each output file name to the subfolder that holds its parts.
    """
    parts_by_temp_file = {}
    for staging_dir in staging_dirs.values():
        folder.create(f"{staging_dir}/header", header)
        parts_by_temp_file[f"{staging_dir}/whole"] = [
            f"{staging_dir}/header",
            *_list_part_files(folder, staging_dir),
        ]
    folder.concatenate(parts_by_temp_file)
    for temp_file, file_name in zip(parts_by_temp_file, staging_dirs):
        folder.publish(temp_file, file_name)


def _list_part_files(folder: Folder, subfolder: str) -> list[str]:
    return [
        f"{subfolder}/{name}"
        for name in folder.names(subfolder)
        if name.startswith("part-")
    ]


def read_source(
    spark: SparkSession,
    path: str,
    roles: Roles = LISTING_ROLES,
    *,
    ordered: bool = True,
    **csv_options: Any,
) -> DataFrame:
    """Read a source table: Parquet if the path ends in ``.parquet``, else plain or gzipped CSV.

    Multiline CSV cannot be split or pruned, so it is parsed once, rebalanced and materialized as a
    temporary Parquet table. If ``ordered`` is set and the source has no order column, increasing
    row IDs are assigned in read order. ``csv_options`` are passed to ``read_csv``.
    """
    is_parquet = path.rstrip("/").endswith(".parquet")
    source_df = (
        spark.read.parquet(path) if is_parquet else read_csv(spark, path, **csv_options)
    )
    roles.check(source_df, ordered=False)
    needs_row_ids = ordered and roles.order not in source_df.columns
    if needs_row_ids:
        source_df = source_df.select(
            F.monotonically_increasing_id().alias(roles.order), "*"
        )
    if is_parquet:
        return materialize(source_df, "source") if needs_row_ids else source_df
    return materialize(source_df.hint("rebalance"), "source")
