"""Tests that ranks and split sizes are exact for any ID distribution or partitioning."""

import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from labelmend.core.frames import create_small_df
from labelmend.core.ranking import KeyRankIndex, add_row_numbers
from labelmend.operators.splits import ordered_split, shuffled_split, stratified_split
from labelmend.queries import splits as queries
from tests import brute_force
from tests.comparison import assert_rows_equal, collect_rows

_RANDOM = random.Random(0)
ID_DISTRIBUTIONS = {
    "consecutive": list(range(-500, 2500)),
    "anywhere": [
        -(2**63),
        2**63 - 1,
        *(_RANDOM.randrange(-(2**63), 2**63) for _ in range(3000)),
    ],
    "clustered far out": [
        0,
        *(2**62 + offset for offset in range(3000)),
        2**62 + 2**50,
    ],
    "clusters in clusters": [
        -(2**60 + 2**a + 2**b) for a in range(25, 50) for b in range(25)
    ],
}


def create_ids_df(spark, ids):
    return create_small_df(spark, zip(ids), "row_id bigint").repartition(5)


@pytest.mark.parametrize("spread", ID_DISTRIBUTIONS)
def test_key_lookup_by_rank_is_exact(spark, spread):
    sorted_ids = sorted(ID_DISTRIBUTIONS[spread])
    ranks = [1, 2, 3, 77, len(sorted_ids) // 2, len(sorted_ids) - 1, len(sorted_ids)]
    actual = KeyRankIndex(
        create_ids_df(spark, ID_DISTRIBUTIONS[spread]), F.col("row_id")
    ).keys_at([0, *ranks])
    assert actual == [None, *(sorted_ids[rank - 1] for rank in ranks)]


@pytest.mark.parametrize("spread", ID_DISTRIBUTIONS)
def test_row_numbers_are_consecutive_across_partitions(spark, configure, spread):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    numbered_df = add_row_numbers(
        create_ids_df(spark, ID_DISTRIBUTIONS[spread]), ["row_id"], "number"
    )
    assert_rows_equal(
        numbered_df.select("number", "row_id"),
        enumerate(sorted(ID_DISTRIBUTIONS[spread]), start=1),
    )


@pytest.mark.parametrize("count", [0, 1, 2, 3, 10, 35])
def test_small_tables_split_into_exact_sizes(spark, count):
    df = create_ids_df(spark, range(count))
    subsets = brute_force.split([{"row_id": row_id} for row_id in range(count)])
    split_names = ("fit", "validation", "test")
    expected = [
        (row["row_id"], name)
        for name, subset in zip(split_names, subsets)
        for row in subset
    ]
    split = ordered_split(df)
    assert_rows_equal(df.select("row_id", split.name), expected)
    assert split.sizes == dict(zip(split_names, map(len, subsets)))


def test_split_sizes_are_unaffected_by_floating_point_error(spark):
    assert math.floor(0.29 * 100) == 28
    assert (
        ordered_split(create_ids_df(spark, range(100)), training_share=0.29).sizes[
            "test"
        ]
        == 71
    )


@pytest.mark.parametrize(
    ("ids", "complaint"), [([1, None], "null"), ([7] * 10, "unique")]
)
def test_ordered_split_rejects_null_or_duplicate_ids(spark, ids, complaint):
    with pytest.raises(ValueError, match=complaint):
        ordered_split(create_ids_df(spark, ids))


def test_stratified_split_is_exact_for_skewed_labels(spark, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    label = F.when(F.col("id") % 3 > 0, "hot").otherwise(
        (F.col("id") % 3000).cast("string")
    )
    df = spark.range(30_000).select(F.col("id").alias("row_id"), label.alias("label"))
    counts_df = stratified_split(df).groupBy(F.col("label") == "hot", "split").count()
    expected = [(True, "training", 16_000), (True, "test", 4_000)]
    assert_rows_equal(
        counts_df, [*expected, (False, "training", 8_000), (False, "test", 2_000)]
    )


def test_shuffled_split_has_exact_sizes_and_is_uniform_across_ids(spark, tables):
    listings = brute_force.table(tables, "listings")
    trusted_rows = [row for row in listings if not brute_force.is_candidate(row)]
    ids, split_names = zip(*sorted(collect_rows(queries.shuffled_split(spark, tables))))
    assert list(ids) == sorted(row["row_id"] for row in trusted_rows)
    expected_sizes = dict(
        zip(("fit", "validation", "test"), map(len, brute_force.split(trusted_rows)))
    )
    assert Counter(split_names) == expected_sizes
    for decile in range(10):
        bucket = split_names[
            decile * len(split_names) // 10 : (decile + 1) * len(split_names) // 10
        ]
        assert abs(bucket.count("test") / len(bucket) - 0.2) <= 2 / math.sqrt(
            len(bucket)
        )


def test_shuffled_split_depends_only_on_ids_and_seed(spark):
    def assign_splits(ids, seed):
        df = create_ids_df(spark, ids)
        return dict(collect_rows(df.select("row_id", shuffled_split(df, seed).name)))

    ids = ID_DISTRIBUTIONS["clustered far out"]
    assert assign_splits(ids, 1) == assign_splits(ids[::-1], 1) != assign_splits(ids, 2)
