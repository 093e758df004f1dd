"""Helpers based on Spark's query plan size estimates. None of them triggers a job."""

from __future__ import annotations

from pyspark.sql import DataFrame

# Below this size, the shuffle costs more than the extra parallelism saves.
_MIN_REPARTITION_BYTES = 2 << 20


def fits_broadcast(df: DataFrame) -> bool:
    """Whether Spark's own size check, ``spark.sql.autoBroadcastJoinThreshold``, will pass."""
    plan = df._jdf.queryExecution().optimizedPlan()
    return plan.stats().sizeInBytes() <= plan.conf().autoBroadcastJoinThreshold()


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition an input that is too small to give each core a split.

    Use before expensive per-row work. This shuffles at most a few megabytes per core; larger
    inputs are returned unchanged.
    """
    plan = df._jdf.queryExecution().optimizedPlan()
    leaves = plan.collectLeaves()
    input_bytes = sum(
        leaves.apply(i).stats().sizeInBytes() for i in range(leaves.size())
    )
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    if (
        _MIN_REPARTITION_BYTES
        <= input_bytes
        < num_cores * plan.conf().filesOpenCostInBytes()
    ):
        return df.repartition(num_cores)
    return df
