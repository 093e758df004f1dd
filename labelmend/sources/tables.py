"""Read and write Parquet tables by name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from labelmend.sources.outputs import reserve_output_path


def table_path(folder: str, name: str) -> str:
    return f"{str(folder).rstrip('/')}/{name}.parquet"


def load_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet``, which may be a single file or a folder of part files."""
    return spark.read.parquet(table_path(folder, name))


def write_table(df: DataFrame, folder: str, name: str) -> DataFrame:
    """Write the table ``name``, overwriting any earlier run's output, and read it back."""
    path = reserve_output_path(df, folder, f"{name}.parquet")
    df.write.parquet(path, mode="overwrite")
    return df.sparkSession.read.schema(df.schema).parquet(path)


def quarantine(rejected_df: DataFrame, output: str, name: str) -> None:
    """Write a job's rejected rows to a table under ``<output>/quarantine``."""
    write_table(rejected_df, f"{output}/quarantine", name)
