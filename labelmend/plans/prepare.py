"""Stage 1: write the training and candidate sets."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labelmend.core.storage import Folder
from labelmend.functions.columns import named
from labelmend.operators.prepare import build_candidate_set, build_training_set
from labelmend.roles import LISTING_ROLES, Roles
from labelmend.sources.delimited import read_csv, write_csv
from labelmend.sources.plain_files import read_numbered_records

TRAINING_OUTPUT = "training"
TRAINING_WITHOUT_SEGMENT_OUTPUT = "training_without_segment"
CANDIDATES_OUTPUT = "candidates"


def write_sets(
    source: DataFrame,
    output: str,
    roles: Roles = LISTING_ROLES,
    trusted_only: bool = True,
) -> None:
    """Write the training set, with and without ``segment``, and the candidates as semicolon CSV.

    Each write is a single filtered scan with no shuffle, and overwrites any previous output.
    """
    roles.check(source)
    training = build_training_set(source, roles, trusted_only)
    write_csv(training, output, TRAINING_OUTPUT)
    write_csv(training.drop("segment"), output, TRAINING_WITHOUT_SEGMENT_OUTPUT)
    write_candidates(source, output, roles)


def write_candidates(
    source: DataFrame, output: str, roles: Roles = LISTING_ROLES
) -> DataFrame:
    return write_csv(build_candidate_set(source, roles), output, CANDIDATES_OUTPUT)


def read_training_set(spark: SparkSession, input_path: str) -> DataFrame:
    """Read the training set as ``(row_id, text, category, segment)``.

    ``input_path`` is a ``write_sets`` output folder, a CSV file or a folder of part files. Columns
    are matched by header name, and ``segment`` is optional. If ``row_id`` is missing, records are
    numbered from 1, ordered by file name and then by line.
    """
    path = _resolve_input_path(spark, input_path, TRAINING_OUTPUT)
    df = read_csv(spark, path)
    if "row_id" not in df.columns:
        return read_numbered_records(
            spark, path, ("text", "category"), optional=("segment",)
        )
    selected = _select_by_name(
        df, path, ("row_id", "text", "category", "segment"), optional="segment"
    )
    return selected.withColumn("row_id", F.col("row_id").cast("bigint"))


def read_candidates(spark: SparkSession, input_path: str, key: str = "pk") -> DataFrame:
    """Read ``(text, category, segment, pk)`` from a folder or file, renaming ``key`` to ``pk``.

    All columns are read as strings to preserve values such as ``007``. ``category`` is optional.
    """
    path = _resolve_input_path(spark, input_path, CANDIDATES_OUTPUT)
    columns = ("text", "category", "segment")
    return _select_by_name(
        read_csv(spark, path), path, (*columns, key), "category"
    ).toDF(*columns, "pk")


def _resolve_input_path(spark: SparkSession, input_path: str, subfolder: str) -> str:
    folder = Folder(spark, input_path)
    if not folder.exists(""):
        raise FileNotFoundError(f"{input_path} does not exist")
    is_file = input_path.endswith((".csv", ".csv.gz"))
    return (
        folder / subfolder if not is_file and folder.exists(subfolder) else input_path
    )


def _select_by_name(
    df: DataFrame, path: str, columns: Sequence[str], optional: str
) -> DataFrame:
    if optional not in df.columns:
        df = df.withColumn(optional, F.lit(None).cast("string"))
    if missing := [name for name in columns if name not in df.columns]:
        raise ValueError(f"{path} lacks the column {', '.join(missing)}")
    return df.select(*map(named, columns))
