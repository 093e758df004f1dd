"""Tests of tie-breaking, batching and label encoding against hand-computed results."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from labelmend.core.frames import create_small_df
from labelmend.model import scoring
from labelmend.model.classifier import Classifier
from labelmend.model.network import Weights
from labelmend.operators.labels import (
    get_dictionary_shape,
    encode_labels,
    label_dictionary,
)
from labelmend.reports import review
from tests import samples
from tests.comparison import assert_rows_equal, collect_rows

# Words "a" and "b" each add 1 to the score of class "x", and "c" adds 2 to the score of "y".
VOTING_MODEL = Classifier(
    words=["a", "b", "c"],
    classes=["Unknown", "x", "y"],
    weights=Weights(
        hidden=np.array([[9.0, 9.0], [1, 0], [1, 0], [0, 2]]),
        hidden_bias=np.zeros(2),
        output=np.array([[0.0, 1, 0], [0, 0, 1]]),
        output_bias=np.zeros(3),
    ),
)


def texts(spark, *values):
    return create_small_df(spark, enumerate(values), "row_id bigint, text string")


def test_duplicate_words_count_once_and_ties_resolve_to_first_class(spark):
    classified_df = scoring.classify(
        texts(spark, "c b a", "a A a c", None, "other words"), VOTING_MODEL
    )
    expected = [(0, "x"), (1, "y"), (2, "Unknown"), (3, "Unknown")]
    assert_rows_equal(classified_df.select("row_id", "predicted"), expected)


def test_word_influence_ties_resolve_to_lowest_vocabulary_index(spark):
    top_words_df = review.find_most_influential_words(
        texts(spark, "c b a", "c", "other words"), VOTING_MODEL
    )
    assert_rows_equal(
        top_words_df, [("c b a", "x", "a", 1.0, "y"), ("c", "y", "c", 2.0, "Unknown")]
    )


def test_review_queue_breaks_margin_ties_by_row_id(spark):
    df = texts(spark, "c", "b c", "c a", "a b c").withColumn(
        "shop", F.lit(None).cast("string")
    )
    assert_rows_equal(
        review.build_review_queue(
            df.repartition(3), VOTING_MODEL, "shop", length=2, suggestions=2
        ),
        [(3, None, 1, ["x", "y"], 0.0), (1, None, 2, ["y", "x"], 1.0)],
    )


def test_scores_are_independent_of_batch_size(spark, configure, monkeypatch):
    df = samples.create_listings_df(spark).selectExpr(
        "title AS text", "lower(category) AS label"
    )
    expected = collect_rows(
        scoring.score_labeled_rows(df.coalesce(1), samples.make_keyword_model())
    )
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    monkeypatch.setattr(scoring, "_MAX_SCORES", 15)
    assert (
        collect_rows(
            scoring.score_labeled_rows(df.coalesce(1), samples.make_keyword_model())
        )
        == expected
    )


@pytest.mark.parametrize(
    ("known", "shape", "target"),
    [(["1a", "2b"], (3, 2, 2), [0, 0, 1]), (["a", " b"], (3, 1, 3), [0, 1, 0])],
    ids=["sorts last", "sorts between"],
)
def test_unseen_label_is_encoded_as_unknown_at_any_sort_position(
    spark, known, shape, target
):
    dictionary_df = label_dictionary(create_small_df(spark, zip(known), "label string"))
    assert get_dictionary_shape(dictionary_df) == shape
    encoded_df = encode_labels(
        create_small_df(spark, [("3c",)], "label string"), dictionary_df
    )
    assert_rows_equal(encoded_df, [("3c", target.index(1), target, "Unknown")])
