"""Deterministic, bounded samples for model fitting, independent of row order and partitioning."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame


def hash_sample(
    df: DataFrame, hash_col: Column, sample_size: int, population: int
) -> DataFrame:
    """Return up to ``sample_size`` distinct rows with the smallest 64-bit hashes.

    ``population`` is the approximate input row count. Rows are pre-filtered by a hash threshold,
    so all tasks combined emit only about twice the sample size.
    """
    fraction = min(1.0, (2 * sample_size + 100) / max(population, 1))
    threshold = int(fraction * 2**64) - 2**63 - 1
    return (
        df.filter(hash_col <= threshold).distinct().orderBy(hash_col).limit(sample_size)
    )
