"""Salts exact duplicate rows with a chunk number so a shuffle can spread them across partitions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from labelmend.functions.columns import named
from labelmend.llm import tables

DUPLICATE_CHUNK_ROWS = 1024


def chunk_duplicates(
    df: DataFrame, key: Column, size: int = DUPLICATE_CHUNK_ROWS
) -> DataFrame:
    """Add or replace ``lot``, a zero-based index splitting duplicate rows into chunks of ``size``.

    ``key`` is any cheap expression that duplicates share, such as an id, and may be null. Only rows
    with hot keys (more than ``size`` occurrences) are shuffled, and duplicates are aggregated to a
    count first. ``lot`` is derived from that count rather than from row order, so it is
    deterministic across task retries.
    """
    row_struct = F.struct(*map(named, df.drop("lot").columns))
    keyed = df.select(F.xxhash64(key).alias("key"), row_struct.alias("row"))
    first_chunk = F.lit(0).cast("long").alias("lot")
    hot_keys = keyed.groupBy("key").count().filter(F.col("count") > size).drop("count")
    hot_keys = tables.materialize_result(hot_keys, "common-keys")
    if hot_keys.isEmpty():
        return keyed.select("row.*", first_chunk)
    hot_keys = tables.broadcast_if_small(hot_keys)
    row_counts = keyed.join(hot_keys, "key", "semi").groupBy("row").count()
    chunks = row_counts.withColumn(
        "lot", F.explode(F.expr(f"sequence(0, (count - 1) div {size})"))
    )
    # An explicit partition count stops AQE from coalescing these few rows into a single task.
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    copy_index = F.explode(F.expr(f"sequence(1, least({size}, count - lot * {size}))"))
    hot_rows = chunks.repartition(num_partitions, "row", "lot").withColumn(
        "copy", copy_index
    )
    other_rows = keyed.join(hot_keys, "key", "anti").select("row", first_chunk)
    return other_rows.union(hot_rows.select("row", "lot")).select("row.*", "lot")
