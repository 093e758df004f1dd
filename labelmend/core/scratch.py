"""Scratch directories on storage shared by all executors."""

from __future__ import annotations

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from labelmend.core.storage import Folder


def get_scratch_root(spark: SparkSession) -> str:
    """Return the checkpoint directory, falling back to a temp directory in local mode only."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors can reach"
        )
    temp_dir = tempfile.mkdtemp(prefix="labelmend-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    sc.setCheckpointDir(temp_dir)
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the scratch root."""
    return f"{get_scratch_root(spark)}/{prefix}-{uuid.uuid4().hex}"


def new_temp_path(spark: SparkSession, prefix: str) -> str:
    """Like ``new_scratch_path``, but the path is deleted when the application exits."""
    root = Folder(spark, get_scratch_root(spark))
    return root / f"{root.staging_until_exit(prefix)}/rows"


def materialize(rows: DataFrame, prefix: str) -> DataFrame:
    """Materialize a DataFrame as a temporary shared Parquet table that survives executor loss."""
    return _write_and_reload(rows, new_temp_path(rows.sparkSession, prefix))


@contextmanager
def working_table(rows: DataFrame) -> Iterator[DataFrame]:
    """Like ``materialize``, but the table is deleted when the ``with`` block exits."""
    root = Folder(rows.sparkSession, get_scratch_root(rows.sparkSession))
    with root.staging() as staging_dir:
        yield _write_and_reload(rows, root / f"{staging_dir}/rows")


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame for reuse across actions. Lost blocks are recomputed from lineage."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def _write_and_reload(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
