"""Tests that skew-aware joins match a plain join and spread hot keys across partitions."""

import pytest
from pyspark.sql import functions as F

from labelmend.core.joins import find_hot_keys, skewed_left_join, lookup_join
from labelmend.operators.reconcile import enrich_with_predictions
from tests import samples

NUM_ROWS = 90_000


@pytest.fixture(autouse=True)
def shuffle_joins_only(configure):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.adaptive.enabled", False)


@pytest.fixture
def skewed(spark):
    """Return a DataFrame whose keys are one third identical, one third null and one third unique."""
    key = F.when(F.col("id") % 3 == 0, "0").when(
        F.col("id") % 3 == 1, F.col("id").cast("string")
    )
    return spark.range(NUM_ROWS).select(F.col("id").alias("row_id"), key.alias("pk"))


@pytest.fixture
def even(spark):
    key = F.when(F.col("id") != 2, F.col("id").cast("string"))
    return spark.range(0, NUM_ROWS, 2).select(
        key.alias("pk"), (F.col("id") * 10).alias("value")
    )


def get_max_partition_fraction(df):
    sizes = [size for _, size in df.groupBy(F.spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


def assert_dataframes_equal(actual, expected):
    expected = expected.select(actual.columns)
    assert actual.exceptAll(expected).isEmpty() and expected.exceptAll(actual).isEmpty()


def test_find_hot_keys_returns_only_frequent_keys(skewed, even):
    assert find_hot_keys(skewed, "pk") == ["0"]
    assert find_hot_keys(even, "pk") == []


@pytest.mark.parametrize("how", ["left", "inner"])
def test_lookup_join_spreads_hot_and_null_keys_across_partitions(skewed, even, how):
    joined_df = lookup_join(skewed, even, "pk", how)
    baseline_df = skewed.join(even, "pk", how)
    assert_dataframes_equal(joined_df, baseline_df)
    assert (
        get_max_partition_fraction(joined_df)
        < 0.25
        < 0.33
        < get_max_partition_fraction(baseline_df)
    )


def test_skewed_left_join_handles_hot_key_on_right_side(skewed, even):
    joined_df = skewed_left_join(even, skewed, "pk")
    baseline_df = even.join(skewed, "pk", "left")
    assert_dataframes_equal(joined_df, baseline_df)
    assert (
        get_max_partition_fraction(joined_df)
        < 0.2
        < 0.33
        < get_max_partition_fraction(baseline_df)
    )


def test_enrichment_spreads_duplicate_records_across_partitions(spark):
    predictions_df = spark.range(200_000).selectExpr(
        "'A_1' AS pk", "'FOOD' AS prediction"
    )
    enriched_df = enrich_with_predictions(
        samples.create_listings_df(spark), predictions_df
    )
    assert enriched_df.count() == 200_000 + len(samples.LISTINGS) - 1
    assert get_max_partition_fraction(enriched_df) < 0.25
