"""Reports on drift between a stored model's dictionaries and the current data."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labelmend.core.frames import create_small_df
from labelmend.functions.columns import array_literal
from labelmend.functions.text import words
from labelmend.model.classifier import Classifier
from labelmend.operators.labels import label_dictionary
from labelmend.operators.vocabulary import build_vocabulary


def compute_vocabulary_coverage(
    candidates_df: DataFrame, model: Classifier
) -> DataFrame:
    """Return vocabulary coverage and the most frequent out-of-vocabulary (OOV) word per segment."""
    has_no_known_words = ~F.arrays_overlap(
        "words", array_literal(model.words, "string")
    )
    tokenized_df = candidates_df.withColumn("words", words("text")).withColumn(
        "is_blind", has_no_known_words
    )
    # The outer explode emits at least one row per candidate. Count each candidate on its first row.
    exploded_df = tokenized_df.select(
        "segment", "is_blind", F.posexplode_outer("words").alias("at", "word")
    )
    is_first = F.coalesce("at", F.lit(0)) == 0
    word_counts_df = exploded_df.groupBy("segment", "word").agg(
        F.count("word").alias("occurrences"),
        F.count_if(is_first).alias("rows"),
        F.count_if(is_first & F.col("is_blind")).alias("blind_rows"),
    )
    entries = [(word, True) for word in model.words]
    vocabulary_df = create_small_df(
        candidates_df.sparkSession, entries, "word string, known boolean"
    )
    is_oov = F.col("word").isNotNull() & F.col("known").isNull()
    known_total = F.sum(F.when(F.col("known"), F.col("occurrences")).otherwise(0))
    top_oov_word = F.min(F.when(is_oov, F.struct(-F.col("occurrences"), "word")))[
        "word"
    ]
    return (
        word_counts_df.join(vocabulary_df, "word", "left")
        .groupBy("segment")
        .agg(
            F.sum("rows").alias("candidates"),
            F.sum("occurrences").alias("word_total"),
            known_total.alias("known_total"),
            F.try_divide(known_total, F.sum("occurrences")).alias("coverage"),
            F.sum("blind_rows").alias("blind_rows"),
            top_oov_word.alias("top_unknown"),
        )
    )


def compute_dictionary_drift(training_df: DataFrame, model: Classifier) -> DataFrame:
    """Compare each word and label index in the model with dictionaries refit on ``training_df``."""
    entries = [("word", word, slot) for slot, word in enumerate(model.words, start=1)]
    entries += [
        ("label", label, label_id) for label_id, label in enumerate(model.classes)
    ]
    old_df = create_small_df(
        training_df.sparkSession, entries, "kind string, entry string, old_no int"
    )
    new_words_df = build_vocabulary(training_df).select(F.lit("word"), "word", "slot")
    new_labels_df = label_dictionary(training_df).select(
        F.lit("label"), "label", "label_id"
    )
    new_df = new_words_df.union(new_labels_df).toDF("kind", "entry", "new_no")
    status = (
        F.when(F.col("old_no").isNull(), "added")
        .when(F.col("new_no").isNull(), "dropped")
        .when(F.col("old_no") != F.col("new_no"), "moved")
        .otherwise("same")
    )
    return old_df.join(new_df, ["kind", "entry"], "full").withColumn("status", status)
