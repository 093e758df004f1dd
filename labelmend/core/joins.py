"""Joins that handle heavily skewed join keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from labelmend.core.sizes import fits_broadcast
from labelmend.functions.columns import named

# Approximate row count at which a key is considered hot. Only the most frequent keys are salted;
# adaptive query execution handles the remaining skew. Hot key detection affects only partition
# balance, never results.
HOT_KEY_ROWS = 10_000
MAX_HOT_KEYS = 100
_SAMPLE_FRACTION = 0.01
_SALTS_PER_PARTITION = 4


def null_safe_join_condition(
    left: DataFrame, right: DataFrame, join_keys: Sequence[str]
) -> list[Column]:
    """Build a null-safe equality condition on the join keys."""
    return [left[name].eqNullSafe(right[name]) for name in join_keys]


def find_hot_keys(df: DataFrame, key_col: str) -> list:
    """Return the most frequent non-null values of a column, estimated from a sample."""
    counts_df = (
        df.select(key_col)
        .dropna()
        .sample(_SAMPLE_FRACTION, seed=0)
        .groupBy(key_col)
        .count()
    )
    hot_keys_df = counts_df.filter(F.col("count") >= HOT_KEY_ROWS * _SAMPLE_FRACTION)
    return [
        row[key_col]
        for row in hot_keys_df.orderBy(F.desc("count")).limit(MAX_HOT_KEYS).collect()
    ]


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    join_key: str,
    how: str = "left",
    row_id: str = "row_id",
) -> DataFrame:
    """Join a potentially skewed DataFrame to a lookup table with few rows per key.

    A lookup table within Spark's broadcast threshold is joined without shuffling ``df``. For a
    derived table to qualify, write or cache it first so that its size is known. Above the
    threshold, both sides are shuffled and hot keys are salted.
    """
    if fits_broadcast(lookup_df):
        joined_df = df.join(lookup_df, join_key, how)
    else:
        id_cols = [row_id] if row_id in df.columns else df.columns
        joined_df = _salted_join(df, lookup_df, join_key, how, id_cols)
    lookup_cols = [name for name in lookup_df.columns if name != join_key]
    return joined_df.select(*map(named, [*df.columns, *lookup_cols]))


def skewed_left_join(left: DataFrame, right: DataFrame, join_key: str) -> DataFrame:
    """Left join two DataFrames whose join key may be skewed on either side.

    A left outer join cannot split skewed partitions on its right side. However, keys that are hot
    on the right are guaranteed to match, so their rows use an inner join with the sides swapped.
    """
    hot_keys = find_hot_keys(right, join_key)
    if not hot_keys:
        return lookup_join(left, right, join_key)
    is_hot = F.col(join_key).isin(hot_keys).eqNullSafe(True)
    non_hot_df = lookup_join(left.filter(~is_hot), right.filter(~is_hot), join_key)
    hot_df = lookup_join(right.filter(is_hot), left.filter(is_hot), join_key, "inner")
    return non_hot_df.unionByName(hot_df)


def _salted_join(
    df: DataFrame, lookup_df: DataFrame, join_key: str, how: str, id_cols: Sequence[str]
) -> DataFrame:
    """Join with hot and null keys salted, replicating each hot key's lookup rows per salt value.

    The salt is a hash of ``id_cols``, so a retried task sends each row to the same partition.
    """
    num_salts = (
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        * _SALTS_PER_PARTITION
    )
    is_hot = F.col(join_key).isin(find_hot_keys(df, join_key))
    salt = F.pmod(F.xxhash64(*map(named, id_cols)), F.lit(num_salts)).cast("int")
    salted_df = df.withColumn(
        "_salt", F.when(is_hot | F.col(join_key).isNull(), salt).otherwise(0)
    )
    salt_values = F.sequence(F.lit(0), F.when(is_hot, num_salts - 1).otherwise(0))
    return salted_df.join(
        lookup_df.withColumn("_salt", F.explode(salt_values)), [join_key, "_salt"], how
    )
