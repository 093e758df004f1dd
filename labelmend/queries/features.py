"""Queries that encode texts and labels as model features and targets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from labelmend.core.frames import create_small_df
from labelmend.core.scratch import new_scratch_path
from labelmend.functions.text import words
from labelmend.operators import labels
from labelmend.operators import vocabulary as vocabularies
from labelmend.operators.prepare import (
    standardize_columns,
    build_training_set,
    with_label,
)
from labelmend.operators.splits import ordered_split
from labelmend.queries import inputs
from labelmend.queries.sql_terms import BASE_CTES, WORDS_SQL
from labelmend.roles import LISTING_ROLES
from labelmend.sources.tables import write_table


def tokenize_text(spark: SparkSession, tables: str) -> DataFrame:
    """Tokenize each listing's text with the tokenizer used for both training and scoring."""
    return inputs.listings(spark, tables).select(
        "row_id", words(LISTING_ROLES.text).alias("words")
    )


TOKENIZE_TEXT_SQL = f"{BASE_CTES} SELECT row_id, {WORDS_SQL} AS words FROM source"


def word_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Return each training word's total count, document frequency and first occurrence."""
    return vocabularies.count_words(inputs.load_training_rows(spark, tables))


WORD_COUNTS_SQL = f"{BASE_CTES} SELECT * FROM word_counts"


def vocabulary(spark: SparkSession, tables: str) -> DataFrame:
    """Write the 999 most frequent training words to a table, indexed by rank."""
    vocabulary_df = vocabularies.build_vocabulary(
        inputs.load_training_rows(spark, tables)
    )
    return write_table(
        vocabulary_df, new_scratch_path(spark, "dictionaries"), "vocabulary"
    )


VOCABULARY_SQL = f"{BASE_CTES} SELECT * FROM vocabulary"


def bag_of_words(spark: SparkSession, tables: str) -> DataFrame:
    """Return the nonzero indices of each listing's binary bag-of-words vector of size 1000."""
    vocab = vocabularies.fit_vocabulary(inputs.load_training_rows(spark, tables))
    listings_df = standardize_columns(inputs.listings(spark, tables), keep=["row_id"])
    encoded_df = vocabularies.bag_of_words(listings_df, vocab)
    return encoded_df.select(
        "row_id", vocabularies.active_slots("features").alias("slots")
    )


BAG_OF_WORDS_SQL = f"{BASE_CTES} SELECT * FROM bags"


def labels_with_sentinel(spark: SparkSession, tables: str) -> DataFrame:
    """Count the training rows per label, including the ``Unknown`` sentinel."""
    return labels.count_labels_with_sentinel(inputs.load_training_rows(spark, tables))


LABELS_WITH_SENTINEL_SQL = (
    f"{BASE_CTES} SELECT label, training_rows FROM label_dictionary"
)


def label_dictionary(spark: SparkSession, tables: str) -> DataFrame:
    """Write the training labels and ``Unknown`` to a table, indexed in code-point order."""
    dictionary_df = labels.label_dictionary(inputs.load_training_rows(spark, tables))
    return write_table(
        dictionary_df, new_scratch_path(spark, "dictionaries"), "label_dictionary"
    )


LABEL_DICTIONARY_SQL = f"{BASE_CTES} SELECT * FROM label_dictionary"


def class_count(spark: SparkSession, tables: str) -> DataFrame:
    """Return the label dictionary size and the number of model outputs the training labels need."""
    shape = labels.get_dictionary_shape(
        labels.label_dictionary(inputs.load_training_rows(spark, tables))
    )
    counts = [(shape.width, shape.class_count)]
    return create_small_df(spark, counts, "target_width int, class_count int")


CLASS_COUNT_SQL = f"""{BASE_CTES}
SELECT CAST(count(*) AS INTEGER) AS target_width,
    coalesce(max(label_id) FILTER (training_rows > 0) + 1, 0) AS class_count
FROM label_dictionary"""


def encode_labels(spark: SparkSession, tables: str) -> DataFrame:
    """Encode trusted labels as class IDs and one-hot targets; unseen labels map to ``Unknown``."""
    dictionary_df = labels.label_dictionary(inputs.load_training_rows(spark, tables))
    labeled_df = with_label(inputs.training(spark, tables)).select("row_id", "label")
    return labels.encode_labels(labeled_df, dictionary_df).drop("label")


ENCODE_LABELS_SQL = f"""{BASE_CTES}
SELECT row_id, label_id,
    list_transform(range(width), lambda i: CAST(i = label_id AS INTEGER)) AS target,
    label AS decoded
FROM (SELECT row_id, if(label IN (SELECT label FROM label_dictionary), label, 'Unknown') AS label
    FROM trusted)
JOIN (SELECT *, count(*) OVER () AS width FROM label_dictionary) USING (label)"""


def one_hot_labels(spark: SparkSession, tables: str) -> DataFrame:
    """Return the target matrix: one row per trusted listing and one column per dictionary label."""
    return encode_labels(spark, tables).select("row_id", "target")


ONE_HOT_LABELS_SQL = f"SELECT row_id, target FROM ({ENCODE_LABELS_SQL})"


def unseen_labels(spark: SparkSession, tables: str) -> DataFrame:
    """Find labels that are absent from the training rows and therefore cannot be predicted."""
    source_df = inputs.listings(spark, tables)
    labeled_df = with_label(source_df.dropna(subset="category"))
    labels_df = labeled_df.select(
        "row_id", "label", LISTING_ROLES.is_flagged.alias("is_flagged")
    )
    return labels.find_unseen_labels(
        labels_df, ordered_split(build_training_set(source_df))
    )


UNSEEN_LABELS_SQL = f"""{BASE_CTES}
SELECT label, count(*) FILTER (NOT is_candidate) AS test_rows,
    count(*) FILTER (flagged = 1) AS flagged_rows, min(row_id) AS first_row_id
FROM source WHERE category IS NOT NULL AND label NOT IN (SELECT label FROM training_rows)
GROUP BY label"""
