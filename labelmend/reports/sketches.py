"""Approximate, bounded-memory statistics for planning a run on data too large to count exactly."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labelmend.core.frames import create_small_df
from labelmend.core.ranking import top_n_rows
from labelmend.functions.measures import total
from labelmend.functions.text import words
from labelmend.operators.vocabulary import FEATURE_WIDTH

# 2^14 HyperLogLog registers give a standard error of 0.8%.
_REGISTER_BITS = 14
# Pre-merge sketches in this many groups, so no task receives one from every input partition.
_MERGE_GROUPS = 512
# The rank error of a quantile is at most the group's row count divided by this value.
_QUANTILE_ACCURACY = 1_000
# The error of a word count is at most the total word occurrences divided by this value.
MAX_WORD_COUNTERS = 50_000


def estimate_scoring_workload(candidates_df: DataFrame) -> DataFrame:
    """Count candidates and estimate their distinct texts and keys, per segment and in total.

    The total is computed by merging the per-segment sketches, so the input is scanned once.
    """
    grouped_df = candidates_df.withColumn(
        "merge_group", F.spark_partition_id() % _MERGE_GROUPS
    )
    sketches_df = grouped_df.groupBy("segment", "merge_group").agg(
        F.count("*").alias("rows"),
        F.hll_sketch_agg("text", _REGISTER_BITS).alias("texts"),
        F.hll_sketch_agg("pk", _REGISTER_BITS).alias("keys"),
    )
    empty_total_df = create_small_df(
        candidates_df.sparkSession, [("total",)], "level string"
    )
    levels_df = sketches_df.withColumn("level", F.explode(F.lit(["segment", "total"])))
    segment = F.when(F.col("level") == "segment", F.col("segment")).alias("segment")
    return (
        levels_df.unionByName(empty_total_df, allowMissingColumns=True)
        .groupBy("level", segment)
        .agg(
            total("rows").alias("candidates"),
            F.hll_sketch_estimate(F.hll_union_agg("texts")).alias("distinct_texts"),
            F.hll_sketch_estimate(F.hll_union_agg("keys")).alias("distinct_keys"),
        )
    )


def estimate_frequent_words(
    df: DataFrame,
    feature_width: int = FEATURE_WIDTH,
    max_counters: int = MAX_WORD_COUNTERS,
) -> DataFrame:
    """Estimate the vocabulary, retaining and shuffling at most ``max_counters`` words per task.

    Each task keeps a Misra-Gries summary, and summaries merge by addition (Agarwal et al., 2012).
    Counts are never overestimated, and are underestimated by at most the total word occurrences
    divided by ``max_counters``.
    """
    schema = pa.schema({"word": pa.string(), "occurrences": pa.int64()})

    def summarize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        summary = schema.empty_table()
        for batch in batches:
            batch_counts = pa.table(
                pc.value_counts(batch["words"].flatten()).flatten(), schema=schema
            )
            merged = pa.concat_tables([summary, batch_counts]).group_by(
                "word", use_threads=False
            )
            summary = merged.aggregate([("occurrences", "sum")]).rename_columns(
                schema.names
            )
            if len(summary) > max_counters:
                counts = summary["occurrences"].to_numpy()
                indices = np.argpartition(-counts, max_counters)
                top_indices = indices[:max_counters]
                cutoff_count = counts[indices[max_counters]]
                columns = [
                    summary["word"].take(top_indices),
                    counts[top_indices] - cutoff_count,
                ]
                summary = pa.table(columns, schema=schema)
        yield from summary.to_batches()

    summaries_df = df.select(words("text").alias("words")).mapInArrow(
        summarize_partition, "word string, occurrences bigint"
    )
    clamped_count = F.greatest(F.sum("occurrences"), F.lit(1))
    word_counts_df = summaries_df.groupBy("word").agg(
        clamped_count.alias("occurrences")
    )
    ranked_df = top_n_rows(
        word_counts_df,
        [-F.col("occurrences"), F.col("word")],
        feature_width - 1,
        "slot",
    )
    return ranked_df.select("word", "slot", "occurrences")


def estimate_confidence_quantiles(predictions_df: DataFrame) -> DataFrame:
    """Estimate the 5th, 50th and 95th percentiles of ``confidence`` for each ``prediction``."""
    quantile_levels = {"p05": 0.05, "p50": 0.5, "p95": 0.95}
    quantiles = F.percentile_approx(
        "confidence", list(quantile_levels.values()), _QUANTILE_ACCURACY
    )
    return predictions_df.groupBy("prediction").agg(
        F.count("*").alias("candidates"),
        *(quantiles[i].alias(name) for i, name in enumerate(quantile_levels)),
    )
