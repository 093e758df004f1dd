"""Tests for column expressions and column roles."""

import pytest
from pyspark.sql import functions as F

from labelmend.core.frames import create_small_df
from labelmend.functions import labels
from labelmend.functions.text import concat_fields, words
from labelmend.operators import prepare
from labelmend.operators.vocabulary import bag_of_words, build_vocabulary
from labelmend.roles import Roles
from tests import brute_force, samples
from tests.comparison import assert_rows_equal, collect_rows


@pytest.fixture
def value(spark):
    return lambda column: spark.range(1).select(column).first()[0]


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ("Baker's flour_1.5kg", ["baker's", "flour", "1", "5kg"]),
        ("a\\b\tc\nd a", ["a", "b", "c", "d", "a"]),
        ("a\r\nb\u00a0c–d", ["a\r", "b\u00a0c–d"]),
        ("İ ΟΔΟΣ Straße", ["i̇", "οδος", "straße"]),
        ("-- _", []),
        (None, []),
    ],
)
def test_word_tokenization(value, text, expected):
    assert value(words(F.lit(text).cast("string"))) == expected


def test_tokenizer_splits_only_on_listed_delimiters(spark):
    texts = [f"A{chr(code_point)}b" for code_point in range(0x250)]
    df = create_small_df(spark, zip(texts), "text string")
    assert_rows_equal(
        df.select("text", words("text")), zip(texts, map(brute_force.words, texts))
    )


def test_concat_fields_propagates_nulls_unless_skipped(value):
    fields = F.lit("a"), F.lit(None), F.lit(7)
    assert value(concat_fields(*fields)) is None
    assert value(concat_fields(*fields, skip_nulls=True)) == "a_7"


def test_normalize_label_distinguishes_null_from_literal_other(value):
    assert value(labels.normalize_label(F.lit(None).cast("string"))) == "OTHER"
    assert value(labels.normalize_label(F.lit("OTHER"))) == "other"


@pytest.mark.parametrize(
    ("category", "prediction", "exact", "ignoring_case"),
    [
        ("FOOD", "FOOD", 0, 0),
        ("Food", "FOOD", 1, 0),
        ("FOOD ", "FOOD", 1, 1),
        (None, "FOOD", 0, 0),
        ("FOOD", None, 0, 0),
        (7, "OTHER", 1, 1),
    ],
)
def test_discrepancy(value, category, prediction, exact, ignoring_case):
    assert value(labels.discrepancy(F.lit(category), F.lit(prediction))) == exact
    assert (
        value(labels.discrepancy(F.lit(category), F.lit(prediction), True))
        == ignoring_case
    )


def test_argmax_returns_first_index_on_ties(value):
    assert value(labels.argmax(F.lit([0.2, 0.4, 0.4]))) == 1


def test_one_hot_encodes_first_and_last_index(value):
    assert value(labels.one_hot(F.lit(0), 3)) == [1, 0, 0]
    assert value(labels.one_hot(F.lit(2), 3)) == [0, 0, 1]


def test_vocabulary_breaks_ties_by_first_occurrence(spark):
    rows = [(5, "apple pear"), (-3, "zebra mango"), (9, "pear")]
    vocabulary_df = build_vocabulary(
        create_small_df(spark, rows, "row_id bigint, text string"), width=4
    )
    assert_rows_equal(vocabulary_df, [("pear", 1, 2), ("zebra", 2, 1), ("mango", 3, 1)])


def test_feature_vector_size_is_fixed_with_small_vocabulary(spark):
    texts_df = create_small_df(spark, [("B a b unused 0",)], "text string")
    features = bag_of_words(texts_df, ["a", "x", "b"]).first().features
    assert (features.size, list(features.indices), list(features.values)) == (
        1000,
        [1, 3],
        [1, 1],
    )


def test_roles_check_reports_all_missing_columns(spark):
    with pytest.raises(ValueError, match=r"\['note', 'flagged'\]"):
        Roles().check(samples.create_listings_df(spark).drop("note", "flagged"))


def test_roles_support_arbitrary_column_names_and_types(spark):
    schema = "`no.` int, sku int, `a.b` string, kind int, bad string, region int"
    rows = [
        (1, 10, "x", 5, "1", 7),
        (2, 20, "y", 6, "yes", 7),
        (3, 30, "z", None, None, None),
    ]
    source_df = create_small_df(spark, rows, schema)
    roles = Roles(("sku",), ("a.b", "sku"), "kind", "bad", "region", "no.")
    assert collect_rows(prepare.build_training_set(source_df, roles)) == [
        (2, "y_20", "6", "7")
    ]
    expected = [("x_10", "5", "7", "10"), ("z_30", None, None, "30")]
    assert_rows_equal(prepare.build_candidate_set(source_df, roles), expected)


def test_parse_segments():
    assert prepare.parse_segments("") == ["north", "south", "east"]
    assert prepare.parse_segments("south ,007,south,007") == ["south ", "007", "south"]


def test_filter_training_scope(spark):
    def get_scoped_segments(**scope_options):
        scoped_df = prepare.filter_training_scope(
            samples.create_listings_df(spark), ["islands", "NA"], **scope_options
        )
        return {row.segment for row in scoped_df.collect()}

    assert get_scoped_segments() == {"north", "south", "east", "islands", "NA"}
    assert get_scoped_segments(reference_segments=["007"]) == {"007", "islands", "NA"}
    assert get_scoped_segments(all_data=True) == {
        row["segment"] for row in samples.LISTINGS
    }
