"""Count words, build the vocabulary and encode texts as bag-of-words vectors."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from labelmend.core.ranking import top_n_rows
from labelmend.core.sizes import repartition_if_small
from labelmend.functions.text import words

# Size of the feature vector. Index 0 is reserved, so the vocabulary has one word fewer.
FEATURE_WIDTH = 1000

# A word's global offset is row_id * _MAX_POSITIONS_PER_ROW + position. Packing it into one decimal
# lets min() use a hash aggregate; min() over a struct would sort every word occurrence.
_MAX_POSITIONS_PER_ROW = 2**31


def count_words(df: DataFrame) -> DataFrame:
    """Return each word's count, document frequency and first occurrence in ``(row_id, text)``."""
    tokenized = _tokenize_rows(df)
    # Append each row's distinct words to its full list so that one aggregation gives both counts.
    exploded = tokenized.select(
        "row_start",
        F.size("words").alias("length"),
        F.posexplode(F.concat("words", F.array_distinct("words"))).alias(
            "position", "word"
        ),
    )
    is_occurrence = F.col("position") < F.col("length")
    counts = exploded.groupBy("word").agg(
        F.count_if(is_occurrence).alias("occurrences"),
        F.count_if(~is_occurrence).alias("row_count"),
        _first_occurrence(),
    )
    position = F.pmod("first_place", F.lit(_MAX_POSITIONS_PER_ROW))
    return counts.select(
        "word",
        "occurrences",
        "row_count",
        ((F.col("first_place") - position) / _MAX_POSITIONS_PER_ROW)
        .cast("bigint")
        .alias("first_row_id"),
        position.cast("int").alias("first_position"),
    )


def build_vocabulary(df: DataFrame, width: int = FEATURE_WIDTH) -> DataFrame:
    """Return ``(word, slot, occurrences)`` for the most frequent words; ties go to the first seen."""
    tokenized = _tokenize_rows(df)
    exploded = tokenized.select(
        "row_start", F.posexplode("words").alias("position", "word")
    )
    counts = exploded.groupBy("word").agg(
        F.count("*").alias("occurrences"), _first_occurrence()
    )
    ranked = top_n_rows(
        counts, [-F.col("occurrences"), F.col("first_place")], width - 1, "slot"
    )
    return ranked.select("word", "slot", "occurrences")


def fit_vocabulary(df: DataFrame, width: int = FEATURE_WIDTH) -> list[str]:
    """Collect the vocabulary as a list of at most ``width - 1`` words, ordered by feature index."""
    return [
        row.word
        for row in sorted(
            build_vocabulary(df, width).collect(), key=lambda row: row.slot
        )
    ]


def bag_of_words(
    df: DataFrame, vocabulary: Sequence[str], width: int = FEATURE_WIDTH
) -> DataFrame:
    """Add ``features``, a sparse binary ML vector marking the vocabulary words found in ``text``."""
    # Tokens never contain spaces, so these terms pad index 0 and unused indices without matching.
    placeholders = [f"unused {index}" for index in range(width)]
    vectorizer = CountVectorizerModel.from_vocabulary(
        [placeholders[0], *vocabulary, *placeholders[len(vocabulary) + 1 :]],
        inputCol="_words",
        outputCol="features",
        binary=True,
    )
    return vectorizer.transform(
        repartition_if_small(df).withColumn("_words", words("text"))
    ).drop("_words")


def active_slots(features: Column | str) -> Column:
    """Return the nonzero indices of a sparse feature vector in ascending order."""
    return F.unwrap_udt(features)["indices"]


def _tokenize_rows(df: DataFrame) -> DataFrame:
    row_start = F.col("row_id").cast("decimal(19,0)") * _MAX_POSITIONS_PER_ROW
    return repartition_if_small(df).select(
        row_start.alias("row_start"), words("text").alias("words")
    )


def _first_occurrence() -> Column:
    return F.min(F.col("row_start") + F.col("position")).alias("first_place")
