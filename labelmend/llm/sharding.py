"""Partition a corpus into size-bounded shards using extendible hashing in pure Spark SQL.

A bucket holds the rows that share a ``depth``-bit hash prefix. Starting from one bucket of depth 0,
a bucket is split on its next bit only if it exceeds the byte limit (Fagin et al., 1979). As a
corpus grows, every bucket that stays within the limit therefore keeps its name and its rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from labelmend.core.joins import lookup_join
from labelmend.core.ranking import add_row_numbers
from labelmend.functions.columns import named
from labelmend.llm import tables

SHARD_BYTES = 16 << 20

_ID_BYTES = 8
_HASH_BITS = 64
# Number of split levels resolved in a single pass over the hashes.
_BITS_PER_PASS = 8
_NAME_FORMAT = "%02d-%016x"


def build_directory(documents: DataFrame, shard_bytes: int = SHARD_BYTES) -> DataFrame:
    """Return ``depth``, ``prefix``, ``n_rows``, ``n_bytes`` and ``largest`` (row size) per bucket.

    ``prefix`` is a hash with all but its first ``depth`` bits cleared. Empty buckets are omitted.
    A bucket exceeds the limit only if all its rows have the same hash, so it cannot be split.
    """
    if shard_bytes < 1:
        raise ValueError("shard_bytes must be positive")
    with tables.workspace(documents.sparkSession) as materialize:
        hashed_df = materialize(
            documents.select(
                _document_hash().alias("hash"), _row_size_bytes().alias("size")
            )
        )
        leaf_dfs, pending_df = [], hashed_df
        for min_depth in range(0, _HASH_BITS + 1, _BITS_PER_PASS):
            max_depth = min(min_depth + _BITS_PER_PASS - 1, _HASH_BITS)
            buckets_df = materialize(
                _split_buckets(pending_df, min_depth, max_depth, shard_bytes)
            )
            leaf_dfs.append(buckets_df.filter("NOT splits").drop("splits"))
            oversized_df = buckets_df.filter(f"splits AND depth = {max_depth}").select(
                "prefix"
            )
            if oversized_df.isEmpty():
                break
            matches_prefix = _prefix(F.col("hash"), F.lit(max_depth)) == F.col("prefix")
            pending_df = hashed_df.join(
                tables.broadcast_if_small(oversized_df), matches_prefix, "semi"
            )
        return tables.materialize_result(reduce(DataFrame.union, leaf_dfs), "directory")


def assign_shards(
    documents: DataFrame, directory: DataFrame, shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Add or replace ``shard`` and ``n_bytes``, using the directory built from the same documents.

    A row's size is its UTF-8 text length plus 8 bytes for the id. Rows are hashed by id and text;
    either may be null. Duplicate rows share a bucket and go to numbered overflow shards if they
    exceed its capacity. No shard exceeds the limit, except that an oversized row gets its own shard.
    """
    row_struct = F.struct(*map(named, documents.drop("shard", "n_bytes").columns))
    hashed_df = documents.select(
        row_struct.alias("row"),
        _document_hash().alias("hash"),
        _row_size_bytes().alias("size"),
    )
    assigned_df = _join_to_buckets(
        hashed_df, directory.filter(F.col("n_bytes") <= shard_bytes)
    )
    oversized_df = directory.filter(F.col("n_bytes") > shard_bytes)
    if not oversized_df.isEmpty():
        assigned_df = assigned_df.unionByName(
            _assign_overflow_shards(
                _join_to_buckets(hashed_df, oversized_df), shard_bytes
            )
        )
    return assigned_df.select("row.*", "shard", F.col("size").alias("n_bytes"))


def write_shards(
    documents: DataFrame, folder: str, shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Write ``directory`` and one Parquet file per shard under ``shards`` in a new folder.

    Returns the rows read back from the shards. Empty input yields an empty directory and no shards.
    """
    directory = tables.store(
        build_directory(documents, shard_bytes), f"{folder}/directory"
    )
    sharded_df = assign_shards(documents, directory, shard_bytes)
    sharded_df.repartitionByRange("shard").write.partitionBy("shard").parquet(
        f"{folder}/shards"
    )
    return documents.sparkSession.read.schema(sharded_df.schema).parquet(
        f"{folder}/shards"
    )


def locate(spark: SparkSession, folder: str, documents: DataFrame) -> DataFrame:
    """Return ``doc_id`` and ``shard`` for each document matching a bucket in the stored directory.

    No shard files are read. If a bucket has overflow shards, the returned name is their prefix.
    """
    hashed_df = documents.select("doc_id", _document_hash().alias("hash"))
    return _join_to_buckets(
        hashed_df, spark.read.parquet(f"{folder}/directory")
    ).select("doc_id", "shard")


def _document_hash() -> Column:
    return F.xxhash64(tables.document_key())


def _row_size_bytes() -> Column:
    return F.octet_length(tables.text()).cast("long") + _ID_BYTES


def _prefix(hash_col: Column, depth: Column) -> Column:
    mask = F.call_function("shiftleft", F.lit(-1).cast("long"), _HASH_BITS - depth)
    return hash_col.bitwiseAND(F.when(depth > 0, mask).otherwise(0))


def _split_buckets(
    df: DataFrame, min_depth: int, max_depth: int, shard_bytes: int
) -> DataFrame:
    """Return buckets in the inclusive depth range whose parent splits, each with a ``splits`` flag."""
    cell_stats_df = df.groupBy(
        _prefix(F.col("hash"), F.lit(max_depth)).alias("cell")
    ).agg(
        F.count("*").alias("n_rows"),
        F.sum("size").alias("n_bytes"),
        F.max("size").alias("largest"),
        F.min("hash").alias("low"),
        F.max("hash").alias("high"),
    )
    exploded_df = cell_stats_df.withColumn(
        "depth", F.explode(F.sequence(F.lit(min_depth), F.lit(max_depth)))
    )
    prefix = _prefix(F.col("cell"), F.col("depth")).alias("prefix")
    buckets_df = exploded_df.groupBy("depth", prefix).agg(
        F.sum("n_rows").alias("n_rows"),
        F.sum("n_bytes").alias("n_bytes"),
        F.max("largest").alias("largest"),
        ((F.sum("n_bytes") > shard_bytes) & (F.min("low") < F.max("high"))).alias(
            "splits"
        ),
    )
    parents_df = buckets_df.filter("splits").selectExpr(
        "depth + 1 AS depth", "prefix AS parent"
    )
    with_parent_df = buckets_df.withColumn(
        "parent", _prefix(F.col("prefix"), F.col("depth") - 1)
    )
    children_df = with_parent_df.join(parents_df, ["depth", "parent"], "semi").drop(
        "parent"
    )
    return buckets_df.filter(F.col("depth") == min_depth).unionByName(children_df)


def _join_to_buckets(df: DataFrame, directory: DataFrame) -> DataFrame:
    """Equi-join on the minimum-depth prefix, then filter by full prefix to at most one bucket."""
    min_depth = F.lit(directory.agg(F.min("depth")).first()[0] or 0)
    shard_name = F.format_string(_NAME_FORMAT, "depth", "prefix").alias("shard")
    buckets_df = tables.broadcast_if_small(
        directory.select("depth", "prefix", "largest", shard_name)
    )
    hash_col, prefix = F.col("hash"), F.col("prefix")
    matches_join_key = _prefix(hash_col, min_depth) == _prefix(prefix, min_depth)
    matches_prefix = _prefix(hash_col, F.col("depth")) == prefix
    return df.join(buckets_df, matches_join_key & matches_prefix).drop(
        "depth", "prefix"
    )


def _assign_overflow_shards(df: DataFrame, shard_bytes: int) -> DataFrame:
    """Distribute the rows of unsplittable buckets across as few overflow shards as possible."""
    # Materialize a unique id per row so that duplicate rows can be range-partitioned.
    with_id_df = tables.materialize_result(
        df.withColumn("copy", F.monotonically_increasing_id()), "overflow"
    )
    numbered_df = add_row_numbers(with_id_df, ["shard", "copy"], "number")
    offsets_df = numbered_df.groupBy("shard").agg(F.min("number").alias("first"))
    overflow_index = F.expr(
        f"(number - first) div greatest({shard_bytes} div largest, 1)"
    )
    with_offset_df = lookup_join(numbered_df, offsets_df, "shard", row_id="number")
    return with_offset_df.withColumn(
        "shard", F.concat_ws("-", "shard", overflow_index)
    ).select(df.columns)
