"""Exact ranking of large tables without a single-partition sort."""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from labelmend.core.scratch import materialize
from labelmend.functions.columns import array_literal

# The initial histogram is log-scaled, so it covers every bigint with at most 23,000 buckets and
# needs no min/max scan. Each refinement splits a range into equal-width buckets.
_BUCKETS_PER_LOG_UNIT = 256
_BUCKETS_PER_REFINEMENT = 65_536

# monotonically_increasing_id() stores the row's position within its partition in this many low
# bits, and the partition id in the bits above them.
_POSITION_BITS = 33


def first_per_group(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[Column]
) -> DataFrame:
    """Return the first row of each group."""
    return top_n_per_group(df, group_by, order_by, 1, "_rank").drop("_rank")


def top_n_per_group(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[Column | str],
    limit: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``limit`` rows of each group, with a 1-based rank in ``rank_col``.

    Spark applies the window limit within each task before the shuffle, so hot groups stay small.
    """
    ranked_df = df.withColumn(
        rank_col, F.row_number().over(Window.partitionBy(*group_by).orderBy(*order_by))
    )
    return ranked_df.filter(F.col(rank_col) <= limit)


def top_n_rows(
    df: DataFrame, order_by: Sequence[Column], limit: int, rank_col: str
) -> DataFrame:
    """Return the first ``limit`` rows in ascending order, with a 1-based rank in ``rank_col``."""
    sort_keys = [key.alias(f"_key_{i}") for i, key in enumerate(order_by)]
    sorted_rows = F.sort_array(F.collect_list(F.struct(*sort_keys, *df.columns)))
    top_df = df.orderBy(*order_by).limit(limit).agg(sorted_rows.alias("_top"))
    return top_df.select(F.posexplode("_top").alias("_position", "_row")).select(
        *(F.col("_row")[name].alias(name) for name in df.columns),
        (F.col("_position") + 1).alias(rank_col),
    )


def add_row_numbers(
    df: DataFrame, order_by: Sequence[str], output_col: str
) -> DataFrame:
    """Add a global 1-based row number as ``output_col``. The ``order_by`` key must be unique.

    Rows are range-partitioned, sorted and materialized so that their positions are stable. A row's
    number is its position within its partition plus the row counts of all preceding partitions.
    """
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    indexed_df = materialize(
        sorted_df.withColumn("_place", F.monotonically_increasing_id()), "sorted"
    )
    partition_id = F.shiftright("_place", _POSITION_BITS).cast("int")
    position = F.col("_place").bitwiseAND(2**_POSITION_BITS - 1)
    partition_sizes = dict(indexed_df.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (partition_sizes.get(i, 0) for i in range(max(partition_sizes, default=0))),
        initial=1,
    )
    offset = F.get(array_literal(list(offsets), "bigint"), partition_id)
    return indexed_df.withColumn(output_col, offset + position).drop("_place")


class _KeyRange(NamedTuple):
    """An inclusive key range and the ranks of its bounds. Both bounds exist in the data."""

    low: int
    high: int
    first_rank: int
    last_rank: int


class KeyRankIndex:
    """Finds the exact k-th smallest value of a unique bigint key by histogram refinement.

    Only per-bucket aggregates are shuffled, never rows. Two scans of the key column are enough for
    millions of consecutive ids, and three for a trillion.
    """

    def __init__(self, df: DataFrame, key: Column) -> None:
        self._keys = df.select(key.alias("key"))
        magnitude = F.log1p(F.abs(F.col("key").cast("double")))
        bucket = F.floor(F.signum("key") * magnitude * _BUCKETS_PER_LOG_UNIT)
        histogram = _compute_histogram(self._keys, bucket)
        if any(low is None for low, _, _ in histogram):
            raise ValueError("The order column must not be null")
        self._ranges = _build_ranked_ranges(histogram, first_rank=1)
        self.count = sum(size for _, _, size in histogram)

    def keys_at(self, ranks: Sequence[int]) -> list[int | None]:
        """Return the key at each 1-based rank, or None for rank 0."""
        keys_by_rank: dict[int, int] = {}
        ranges = self._ranges
        pending_ranks = {rank for rank in ranks if rank > 0}
        while pending_ranks:
            ranges_to_refine = set()
            for rank in pending_ranks:
                key_range = ranges[bisect_left(ranges, rank, key=lambda r: r.last_rank)]
                if rank == key_range.last_rank:
                    keys_by_rank[rank] = key_range.high
                elif key_range.low == key_range.high:
                    raise ValueError(
                        f"The order column must be unique, but {key_range.low} repeats"
                    )
                else:
                    ranges_to_refine.add(key_range)
            pending_ranks -= keys_by_rank.keys()
            ranges = self._divide(sorted(ranges_to_refine)) if ranges_to_refine else []
        return [keys_by_rank.get(rank) for rank in ranks]

    def _divide(self, ranges: list[_KeyRange]) -> list[_KeyRange]:
        key = F.col("key")
        in_any_range = F.lit(False)
        bucket_starts = []
        for low, high, _, _ in ranges:
            width = (high - low) // _BUCKETS_PER_REFINEMENT + 1
            bucket_starts.append(
                F.when(key.between(low, high), key - (key - low) % width)
            )
            in_any_range |= key.between(low, high)
        histogram = _compute_histogram(
            self._keys.filter(in_any_range), F.coalesce(*bucket_starts)
        )
        return [
            subrange
            for low, high, first_rank, _ in ranges
            for subrange in _build_ranked_ranges(
                [bucket for bucket in histogram if low <= bucket[0] <= high], first_rank
            )
        ]


def _compute_histogram(
    keys_df: DataFrame, bucket: Column
) -> list[tuple[int, int, int]]:
    """Return the min key, max key and row count of each non-empty bucket."""
    buckets_df = keys_df.groupBy(bucket.alias("bucket")).agg(
        F.min("key"), F.max("key"), F.count("*")
    )
    return [tuple(row) for row in buckets_df.drop("bucket").collect()]


def _build_ranked_ranges(
    histogram: list[tuple[int, int, int]], first_rank: int
) -> list[_KeyRange]:
    ranges = []
    for low, high, size in sorted(histogram):
        ranges.append(_KeyRange(low, high, first_rank, first_rank + size - 1))
        first_rank += size
    return ranges
