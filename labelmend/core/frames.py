"""Conversions between DataFrames and Python values."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from labelmend.functions.columns import named


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence[object]], schema: str
) -> DataFrame:
    """Create a small DataFrame via Arrow, so its size is known and scans need no Python worker."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def collect_at_most(df: DataFrame, limit: int, error_message: str) -> list[Row]:
    """Collect all rows, raising ``ValueError(error_message)`` if there are more than ``limit``."""
    rows = df.limit(limit + 1).collect()
    if len(rows) > limit:
        raise ValueError(error_message)
    return rows


def fingerprint(df: DataFrame) -> str:
    """Return a checksum of the schema and data, independent of row order and storage layout."""
    columns = list(map(named, df.columns))
    # xxhash64 skips nulls, so also hash a null indicator for each column.
    row_hash = F.xxhash64(
        F.lit(df.schema.simpleString()), *columns, *map(F.isnull, columns)
    )
    row_count, hash_sum = df.agg(
        F.count("*"), F.sum(row_hash.cast("decimal(20)"))
    ).first()
    return f"{row_count}/{hash_sum}"
