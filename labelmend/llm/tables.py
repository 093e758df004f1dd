"""Document keys, temporary tables and size-checked broadcasts for the corpus operators."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from labelmend.core.scratch import get_scratch_root, new_temp_path
from labelmend.core.storage import Folder

Materializer = Callable[[DataFrame], DataFrame]

DOCUMENT_KEY_TYPE = "struct<doc_id: bigint, text_hash: bigint>"
MAX_BROADCAST_BYTES = 32 << 20

_ROW_BYTES = 64
_RELEASE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def doc_id() -> Column:
    return F.col("doc_id").cast("long").alias("doc_id")


def text() -> Column:
    return F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")


def document_key() -> Column:
    """Build a non-null key that disambiguates null or duplicate ids. Identical rows share a key."""
    # Match the stored key's type exactly, so joins need no cast and can reuse the partitioning.
    return F.struct(doc_id(), F.xxhash64(text())).cast(DOCUMENT_KEY_TYPE)


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def is_broadcastable(df: DataFrame, *string_cols: str) -> bool:
    """Check whether a narrow table is small enough to broadcast, given its variable-length columns."""
    row_bytes = sum(map(F.octet_length, string_cols), F.lit(_ROW_BYTES))
    return (df.agg(F.sum(row_bytes)).first()[0] or 0) <= MAX_BROADCAST_BYTES


def broadcast_if_small(df: DataFrame, *string_cols: str) -> DataFrame:
    """Add a broadcast hint if the table is small. Larger tables fall back to a shuffle join."""
    return F.broadcast(df) if is_broadcastable(df, *string_cols) else df


def store(df: DataFrame, path: str) -> DataFrame:
    """Write a new Parquet table and read it back, cleaning up the upstream shuffle files."""
    spark = df.sparkSession
    previous_setting = spark.conf.get(_RELEASE_SHUFFLES)
    spark.conf.set(_RELEASE_SHUFFLES, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(_RELEASE_SHUFFLES, previous_setting)
    return spark.read.schema(df.schema).parquet(path)


def materialize_result(df: DataFrame, purpose: str) -> DataFrame:
    """Materialize a result in the shared scratch folder until the application ends."""
    return store(df, new_temp_path(df.sparkSession, purpose))


@contextmanager
def working_folder(spark: SparkSession) -> Iterator[str]:
    """Yield a temporary folder on shared storage that is deleted on exit."""
    root = Folder(spark, get_scratch_root(spark))
    with root.staging() as name:
        yield root / name


@contextmanager
def workspace(spark: SparkSession) -> Iterator[Materializer]:
    """Yield a function that materializes DataFrames to truncate lineage. Files are deleted on exit."""
    with working_folder(spark) as folder:
        yield lambda df: store(df, f"{folder}/{uuid.uuid4().hex}")
