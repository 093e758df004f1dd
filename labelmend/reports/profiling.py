"""Data quality checks on a run's input: keys, labels, completeness and dataset sizes."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from labelmend.core.frames import create_small_df
from labelmend.core.joins import lookup_join
from labelmend.functions.columns import named
from labelmend.functions.measures import total
from labelmend.operators.labels import get_dictionary_shape, label_dictionary
from labelmend.operators.prepare import (
    row_id,
    standardize_columns,
    build_training_set,
    with_label,
)
from labelmend.operators.splits import FIT, TEST, VALIDATION, ordered_split
from labelmend.operators.vocabulary import (
    FEATURE_WIDTH,
    bag_of_words,
    fit_vocabulary,
    active_slots,
)
from labelmend.roles import LISTING_ROLES, Roles


def key_audit(source_df: DataFrame, roles: Roles = LISTING_ROLES) -> DataFrame:
    """Return null and duplicate keys, classified in a ``problem`` column.

    A key is ``missing`` if null, a ``collision`` if different field values concatenate to it, a
    ``conflict`` if its rows differ in content, and otherwise a ``repeat``.
    """
    content_cols = [
        *roles.text_fields,
        roles.label,
        roles.segment,
        *filter(None, [roles.flag]),
    ]
    keyed_df = source_df.select(
        row_id(roles),
        roles.pk.alias("pk"),
        F.struct(*map(named, roles.key_fields)).alias("fields"),
        _hash_columns(content_cols).alias("content"),
    )
    # Most keys are unique, so run the expensive distinct counts only on duplicate and null keys.
    duplicate_keys_df = keyed_df.groupBy("pk").count().filter(F.col("count") > 1)
    invalid_rows_df = lookup_join(keyed_df, duplicate_keys_df, "pk").filter(
        F.col("count").isNotNull() | F.col("pk").isNull()
    )
    problem = (
        F.when(F.col("pk").isNull(), "missing")
        .when(F.col("field_pairs") > 1, "collision")
        .when(F.col("contents") > 1, "conflict")
        .otherwise("repeat")
    )
    key_stats_df = invalid_rows_df.groupBy("pk").agg(
        F.count("*").alias("listings"),
        F.min("row_id").alias("first_row_id"),
        F.count_distinct("fields").alias("field_pairs"),
        F.count_distinct("content").alias("contents"),
    )
    return key_stats_df.withColumn("problem", problem)


def find_conflicting_labels(training_df: DataFrame) -> DataFrame:
    """Return training texts (case-insensitive) with multiple labels, and their majority label."""
    label_counts_df = (
        with_label(training_df.dropna(subset="text"))
        .groupBy(F.lower("text").alias("text"), "label")
        .agg(F.count("*").alias("votes"))
    )
    per_text_df = label_counts_df.groupBy("text").agg(
        F.sum("votes").alias("listings"),
        F.sort_array(F.collect_list("label")).alias("labels"),
        F.min_by("label", F.struct(-F.col("votes"), "label")).alias("majority_label"),
        (F.sum("votes") - F.max("votes")).alias("dissenting"),
    )
    return per_text_df.filter(F.col("dissenting") > 0)


def count_non_nulls(stages: Mapping[str, DataFrame]) -> DataFrame:
    """Compute ``total_rows`` and ``non_null`` per stage and column, scanning each stage once."""

    def profile_stage(stage: str, df: DataFrame) -> DataFrame:
        non_null_counts = F.array(*(F.count(named(name)) for name in df.columns))
        totals_df = df.agg(
            F.count("*").alias("total_rows"),
            F.map_from_arrays(F.lit(df.columns), non_null_counts).alias("counts"),
        )
        per_column_df = totals_df.select(
            "total_rows", F.explode("counts").alias("column_name", "non_null")
        )
        return per_column_df.select(
            F.lit(stage).alias("stage"), "column_name", "total_rows", "non_null"
        )

    return reduce(
        DataFrame.union, (profile_stage(stage, df) for stage, df in stages.items())
    )


def compute_dataset_sizes(
    source_df: DataFrame, roles: Roles = LISTING_ROLES
) -> DataFrame:
    """Compute the feature and target matrix shapes for each split and for the candidates."""
    training_df = build_training_set(source_df, roles)
    split = ordered_split(training_df)
    train_split_df = with_label(training_df.filter(split.is_training))
    label_shape = get_dictionary_shape(label_dictionary(train_split_df))

    standardized_df = standardize_columns(
        source_df, roles, [row_id(roles), roles.is_candidate.alias("is_candidate")]
    )
    encoded_df = bag_of_words(standardized_df, fit_vocabulary(train_split_df)).select(
        F.when(F.col("is_candidate"), "candidate")
        .otherwise(split.name)
        .alias("dataset"),
        F.size(active_slots("features")).alias("ones"),
    )
    dataset_names = [(name,) for name in (FIT, VALIDATION, TEST, "candidate")]
    datasets_df = create_small_df(
        source_df.sparkSession, dataset_names, "dataset string"
    )
    return (
        encoded_df.unionByName(datasets_df, allowMissingColumns=True)
        .groupBy("dataset")
        .agg(
            F.count("ones").alias("row_count"),
            F.lit(FEATURE_WIDTH).alias("feature_width"),
            total("ones").alias("set_features"),
            F.count_if(F.col("ones") == 0).alias("blank_rows"),
            F.lit(label_shape.width).alias("target_width"),
            F.lit(label_shape.class_count).alias("class_count"),
        )
    )


def _hash_columns(columns: list[str]) -> Column:
    """Hash the columns to 32 bytes to avoid shuffling long values. Nulls compare equal."""
    return F.unhex(F.sha2(F.to_json(F.struct(*map(named, columns))), 256))
