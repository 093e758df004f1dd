"""Tests that hash samples are bounded in size, deduplicated and independent of partitioning."""

from pyspark.sql import functions as F

from labelmend.llm.sampling import hash_sample


def test_hash_threshold_does_not_change_sampled_rows(spark):
    df = spark.range(20_000)
    hash_col = F.xxhash64("id")
    with_duplicates_df = df.union(
        spark.range(10_000).selectExpr("bigint(7)")
    ).repartition(5)
    sample_df = hash_sample(with_duplicates_df, hash_col, 300, population=30_000)
    assert sample_df.collect() == df.orderBy(hash_col).limit(300).collect()
    assert hash_sample(spark.range(9), hash_col, 300, population=9).count() == 9
