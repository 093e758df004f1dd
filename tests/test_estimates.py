"""Tests that approximate aggregates stay within their error bounds of the exact results."""

import math
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from labelmend.queries import estimates, inputs
from labelmend.reports.sketches import (
    estimate_frequent_words,
    estimate_scoring_workload,
)
from tests import brute_force
from tests.comparison import collect_rows


@pytest.fixture
def candidates(folder):
    return list(filter(brute_force.is_candidate, brute_force.table(folder, "listings")))


def assert_vocabulary_within_bounds(
    vocabulary_df, texts, vocabulary_size, num_counters
):
    exact_counts = Counter(word for text in texts for word in brute_force.words(text))
    max_error = math.ceil(exact_counts.total() / num_counters)
    ranked = sorted(collect_rows(vocabulary_df), key=lambda row: (-row[2], row[0]))
    assert [slot for _, slot, _ in ranked] == list(
        range(1, min(vocabulary_size, len(exact_counts)) + 1)
    )
    assert all(
        word in exact_counts and 0 <= exact_counts[word] - count <= max_error
        for word, _, count in ranked
    )
    min_selected_count = min(
        (exact_counts.pop(word) for word, _, _ in ranked), default=0
    )
    assert max(exact_counts.values(), default=0) <= min_selected_count + 2 * max_error


def test_vocabulary(spark, folder):
    rows = brute_force.table(folder, "listings")
    texts = [
        brute_force.text_of(row) for row in rows if not brute_force.is_candidate(row)
    ]
    assert_vocabulary_within_bounds(
        estimates.approx_vocabulary(spark, folder), texts, 999, 50_000
    )


def test_vocabulary_with_far_more_words_than_counters(spark, configure):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 500)
    text_col = F.format_string(
        "once%d often%d", "id", F.floor(30_000 / (F.col("id") + 1))
    )
    df = spark.range(30_000, numPartitions=3).select(text_col.alias("text"))
    assert_vocabulary_within_bounds(
        estimate_frequent_words(df, 101, 200),
        [row.text for row in df.collect()],
        100,
        200,
    )


def test_scoring_workload(spark, folder, candidates):
    groups = defaultdict(list, {("total", None): candidates})
    for row in candidates:
        groups["segment", row["segment"]].append(row)
    actual = collect_rows(estimates.approx_scoring_workload(spark, folder))
    assert {row[:2]: row[2] for row in actual} == {
        key: len(rows) for key, rows in groups.items()
    }
    for level, segment, _, *approx_counts in actual:
        for estimate, get_value in zip(
            approx_counts, (brute_force.text_of, brute_force.key_of)
        ):
            exact_count = len(set(map(get_value, groups[level, segment])) - {None})
            assert abs(estimate - exact_count) <= max(2, 0.05 * exact_count)


def test_distinct_counts_deduplicate_across_segments_and_partitions(spark):
    columns = [
        "string(id % 3) AS segment",
        "string(id % 100000) AS text",
        "string(id) AS pk",
    ]
    df = spark.range(600_000, numPartitions=6).selectExpr(*columns)
    for _, _, count, distinct_texts, distinct_keys in collect_rows(
        estimate_scoring_workload(df)
    ):
        assert (distinct_texts, distinct_keys) == pytest.approx(
            (100_000, count), rel=0.05
        )


def test_confidence_quantiles(spark, folder, candidates):
    model = inputs.model(spark, folder)
    features = brute_force.inputs(
        model, [brute_force.text_of(row) for row in candidates]
    )
    confidences_by_class = defaultdict(list)
    for probabilities in brute_force.predict_probabilities(model.weights, features):
        confidences_by_class[model.classes[probabilities.argmax()].upper()].append(
            probabilities.max()
        )
    actual = collect_rows(estimates.approx_confidence_quantiles(spark, folder))
    assert {row[0]: row[1] for row in actual} == {
        label: len(scores) for label, scores in confidences_by_class.items()
    }
    for prediction, count, *quantiles in actual:
        for quantile_level, estimate in zip((0.05, 0.5, 0.95), quantiles):
            ranks = 1 + np.flatnonzero(
                np.abs(np.sort(confidences_by_class[prediction]) - estimate) < 1e-12
            )
            assert np.abs(ranks - quantile_level * count).min() <= 0.01 * count + 1
