"""Label dictionary construction and label encoding."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labelmend.core.frames import collect_at_most, create_small_df
from labelmend.core.joins import lookup_join
from labelmend.core.ranking import add_row_numbers
from labelmend.functions.labels import UNKNOWN_LABEL, one_hot
from labelmend.operators.splits import Split

# Bounds the model size: the network has one output per class, and its weights are broadcast.
MAX_CLASSES = 10_000


class LabelDictionaryShape(NamedTuple):
    """Number of labels, id of ``Unknown``, and the largest label id seen in training plus one."""

    width: int
    unknown_id: int
    class_count: int


def count_labels_with_sentinel(training_df: DataFrame) -> DataFrame:
    """Count ``training_rows`` per ``label`` and append an ``Unknown`` row with a count of zero."""
    counts_df = training_df.groupBy("label").agg(F.count("*").alias("training_rows"))
    sentinel = [(UNKNOWN_LABEL, 0)]
    return counts_df.union(
        create_small_df(training_df.sparkSession, sentinel, "label string, rows bigint")
    )


def label_dictionary(training_df: DataFrame) -> DataFrame:
    """Return ``(label, label_id, training_rows)`` with zero-based ids in code-point order."""
    numbered_df = add_row_numbers(
        count_labels_with_sentinel(training_df), ["label"], "number"
    )
    label_id = (F.col("number") - 1).cast("int")
    return numbered_df.select("label", label_id.alias("label_id"), "training_rows")


def get_dictionary_shape(dictionary_df: DataFrame) -> LabelDictionaryShape:
    shape_df = dictionary_df.agg(
        F.count("*"),
        F.max(F.when(F.col("label") == UNKNOWN_LABEL, F.col("label_id"))),
        F.max(F.when(F.col("training_rows") > 0, F.col("label_id") + 1).otherwise(0)),
    )
    return LabelDictionaryShape(*shape_df.first())


def fit_classes(training_df: DataFrame, least_rows: int = 1) -> list[str]:
    """Return the sorted class list. Labels with fewer than ``least_rows`` rows map to ``Unknown``."""
    frequent_df = (
        training_df.groupBy("label").count().filter(F.col("count") >= least_rows)
    )
    error_message = (
        f"More than {MAX_CLASSES} labels: raise least_label_rows to set rare ones aside"
    )
    label_rows = collect_at_most(
        frequent_df.select("label"), MAX_CLASSES, error_message
    )
    return sorted({UNKNOWN_LABEL, *(row.label for row in label_rows)})


def encode_labels(df: DataFrame, dictionary_df: DataFrame) -> DataFrame:
    """Add ``label_id``, the one-hot ``target`` and the ``decoded`` label.

    Labels missing from the dictionary are encoded as ``Unknown``.
    """
    shape = get_dictionary_shape(dictionary_df)
    is_known = F.col("label_id").isNotNull()
    label_id = F.coalesce("label_id", F.lit(shape.unknown_id))
    return lookup_join(df, dictionary_df.select("label", "label_id"), "label").select(
        *df.columns,
        label_id.alias("label_id"),
        one_hot(label_id, shape.width).alias("target"),
        F.when(is_known, F.col("label")).otherwise(UNKNOWN_LABEL).alias("decoded"),
    )


def find_unseen_labels(df: DataFrame, split: Split) -> DataFrame:
    """Return labels in ``(row_id, label, is_flagged)`` rows that no trusted training row has."""
    is_trusted = ~F.col("is_flagged")
    label_stats_df = df.groupBy("label").agg(
        F.some(is_trusted & split.is_training).alias("trained"),
        F.count_if(is_trusted & split.is_test).alias("test_rows"),
        F.count_if("is_flagged").alias("flagged_rows"),
        F.min("row_id").alias("first_row_id"),
    )
    return label_stats_df.filter(~F.col("trained")).drop("trained")
