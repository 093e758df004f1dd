"""Deterministic tree aggregation of per-shard vectors, such as gradients and weight deltas."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from functools import reduce
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labelmend.model.examples import EncodedExamples
from labelmend.operators.splits import FIT

# Maximum number of vectors per result that a task merges or the driver collects.
FAN_IN = 16

_SCHEMA = "result bigint, part bigint, vector binary"

ShardFunction = Callable[[int, pa.ListArray, np.ndarray], Iterable[np.ndarray]]


def sum_over_shards(
    examples: EncodedExamples, shard_fn: ShardFunction, num_results: int, dtype: type
) -> list[np.ndarray]:
    """Run ``shard_fn(shard, bags, labels)`` on each shard's fit rows and sum the yielded vectors.

    ``shard_fn`` yields ``num_results`` vectors; the i-th vectors of all shards are summed on the
    executors by tree aggregation. Rows and partial sums are processed in a fixed order, so the
    results are bit-identical after an executor loss or a task retry.
    """
    return _merge_partial_sums(
        _compute_partial_sums(examples, shard_fn, dtype),
        examples.tasks,
        num_results,
        dtype,
    )


def sum_over_shards_concurrently(
    examples: EncodedExamples, shard_fns: Sequence[ShardFunction], dtype: type
) -> list[np.ndarray]:
    """Like ``sum_over_shards``, but run several functions that each yield one vector in one job.

    Each function runs in separate tasks, so the job can use more cores than there are shards.
    """
    partial_dfs = (
        _compute_partial_sums(examples, fn, dtype, result)
        for result, fn in enumerate(shard_fns)
    )
    return _merge_partial_sums(
        reduce(DataFrame.union, partial_dfs), examples.tasks, len(shard_fns), dtype
    )


def _compute_partial_sums(
    examples: EncodedExamples,
    shard_fn: ShardFunction,
    dtype: type,
    result_offset: int = 0,
) -> DataFrame:
    num_tasks = examples.tasks

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[tuple[int, int], np.ndarray] = {}
        for shard, table in _group_batches_by_shard(batches):
            vectors = shard_fn(
                shard, table["slots"].combine_chunks(), table["label_id"].to_numpy()
            )
            for result, vector in enumerate(vectors, result_offset):
                key = result, shard % num_tasks
                totals[key] = totals.get(key, 0) + vector.astype(dtype, copy=False)
        for (result, part), total in totals.items():
            yield _serialize_vector(result, part, total)

    return (
        examples.of(FIT)
        .select("shard", "label_id", "slots")
        .mapInArrow(sum_partition, _SCHEMA)
    )


def _merge_partial_sums(
    sums_df: DataFrame, num_parts: int, num_results: int, dtype: type
) -> list[np.ndarray]:
    def sum_group(group: pa.Table) -> pa.Table:
        result = group["result"][0].as_py()
        part = group["branch"][0].as_py()
        return pa.Table.from_batches(
            [_serialize_vector(result, part, _sum_vectors(group, dtype))]
        )

    while num_parts > 1 and num_parts * num_results > FAN_IN:
        branches_df = sums_df.withColumn("branch", F.floor(F.col("part") / FAN_IN))
        sums_df = branches_df.groupBy("result", "branch").applyInArrow(
            sum_group, _SCHEMA
        )
        num_parts = math.ceil(num_parts / FAN_IN)
    collected = sums_df.toArrow()
    return [
        _sum_vectors(collected.filter(pc.equal(collected["result"], i)), dtype)
        for i in range(num_results)
    ]


def _group_batches_by_shard(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, pa.Table]]:
    """Regroup shard-sorted batches into one table per shard, holding one in memory at a time."""
    shard_batches = (
        (shard, batch.filter(pc.equal(batch["shard"], shard)))
        for batch in batches
        for shard in batch["shard"].unique().to_pylist()
    )
    for shard, group in groupby(shard_batches, key=itemgetter(0)):
        yield shard, pa.Table.from_batches([shard_batch for _, shard_batch in group])


def _serialize_vector(result: int, part: int, vector: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch(
        {"result": [result], "part": [part], "vector": [vector.tobytes()]}
    )


def _sum_vectors(table: pa.Table, dtype: type) -> np.ndarray:
    order = np.argsort(table["part"].to_numpy())
    return sum(np.frombuffer(table["vector"][i].as_buffer(), dtype) for i in order)
