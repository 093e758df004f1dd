"""Query plan checks for performance problems that would go unnoticed on small test data."""

import re

import pytest
from pyspark.sql import functions as F

from labelmend.core.joins import lookup_join
from labelmend.core.scratch import materialize
from labelmend.core.sizes import repartition_if_small
from labelmend.model.scoring import label_id, predict_where
from labelmend.queries import (
    evaluation,
    features,
    inputs,
    preparation,
    reconciliation,
    review,
    splits,
)
from tests import samples
from tests.comparison import get_physical_plan


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, tables):
    plan = get_physical_plan(preparation.segment_filter(spark, tables))
    assert "Or(EqualNullSafe(flagged,1),IsNull(category))" in plan
    assert "In(segment, [east,north,south])" in plan
    assert "price" not in plan


def test_split_is_applied_as_scan_filter(spark, tables):
    assert "GreaterThan(row_id," in get_physical_plan(
        evaluation.confusion_matrix(spark, tables)
    )
    assert "Exchange" not in get_physical_plan(splits.shuffled_split(spark, tables))


def test_scoring_evaluates_udf_once_without_shuffle(spark, tables):
    plan = get_physical_plan(review.suspect_trusted_labels(spark, tables))
    assert len(re.findall(r"\) ArrowEvalPython", plan)) == 1
    assert "Exchange" not in plan


def test_review_queue_applies_partial_limit_before_shuffle(spark, tables):
    assert "row_number(), 5, Partial" in get_physical_plan(
        review.review_queue(spark, tables)
    )


def test_word_counts_do_not_require_sort(spark, tables):
    assert "Sort" not in get_physical_plan(features.word_counts(spark, tables))


@pytest.mark.parametrize(
    "query", [features.bag_of_words, features.encode_labels, reconciliation.reconcile]
)
def test_relational_queries_avoid_python_udfs(spark, tables, query):
    assert not re.search("Python|Arrow", get_physical_plan(query(spark, tables)))


def test_repartitions_small_inputs_but_not_tiny_or_large_ones(spark):
    tiny_df, small_df, large_df = (
        repartition_if_small(spark.range(n)) for n in (100, 300_000, 10**12)
    )
    assert "Exchange" in get_physical_plan(small_df)
    assert "Exchange" not in get_physical_plan(tiny_df) + get_physical_plan(large_df)


def test_lookup_join_respects_broadcast_threshold(spark, configure):
    large_df = spark.range(10**9)
    lookup_df = materialize(spark.range(1000), "test")
    assert "BroadcastHashJoin" in get_physical_plan(
        lookup_join(large_df, lookup_df, "id")
    )
    configure("spark.sql.autoBroadcastJoinThreshold", 100)
    plan = get_physical_plan(lookup_join(spark.range(1000), lookup_df, "id"))
    assert "Broadcast" not in plan and "_salt" in plan


def test_predict_where_sends_only_matching_rows_to_udf(spark, tables):
    df = predict_where(
        inputs.training(spark, tables), F.col("row_id") < 9, samples.MODELS["v2"]
    )
    scoring_plan, passthrough_plan = (
        df._jdf.queryExecution().optimizedPlan().toString().split("\n+- ")
    )
    assert re.search(
        r"ArrowEvalPython.*Filter[^\n]*row_id\S* < 9", scoring_plan, re.DOTALL
    )
    assert "Python" not in passthrough_plan


def test_label_encoding_avoids_python_udfs(spark, tables):
    df = inputs.training(spark, tables).select(
        label_id(["Unknown", "food"], "category")
    )
    assert "Python" not in get_physical_plan(df)
