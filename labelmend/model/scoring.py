"""Batch inference on a text column.

Texts are tokenized in the JVM and scored within their partitions, in Arrow batches against broadcast
weights. There is no shuffle: rescoring duplicate texts is cheaper than shuffling to deduplicate them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from labelmend.functions.columns import array_literal
from labelmend.functions.labels import UNKNOWN_LABEL, format_prediction
from labelmend.functions.text import words
from labelmend.model.classifier import Classifier
from labelmend.model.network import (
    Weights,
    class_scores,
    softmax,
    find_most_influential_slots,
    to_bags,
)

ASSESSMENT = (
    "predicted string, confidence double, actual string, actual_probability double"
)

# Batches are sliced so that a task holds at most this many class scores in memory at a time.
_MAX_SCORES = 4_000_000


def classify(df: DataFrame, model: Classifier) -> DataFrame:
    """Add the top class for ``text`` as ``predicted`` and its probability as ``confidence``."""
    return with_struct_fields(df, best_class(model))


def predict(df: DataFrame, model: Classifier) -> DataFrame:
    """Add the upper-cased top class for ``text`` as ``prediction``, and its ``confidence``."""
    classified_df = classify(df, model).withColumnRenamed("predicted", "prediction")
    return classified_df.withColumn("prediction", format_prediction("prediction"))


def predict_where(df: DataFrame, condition: Column, model: Classifier) -> DataFrame:
    """Apply ``predict`` to rows matching ``condition``. Other rows get nulls and bypass the UDF."""
    is_match = condition.eqNullSafe(True)
    predicted_df = predict(df.filter(is_match), model)
    return predicted_df.unionByName(df.filter(~is_match), allowMissingColumns=True)


def score_labeled_rows(df: DataFrame, model: Classifier) -> DataFrame:
    """Classify rows that have a ``label``, also adding ``actual`` and ``actual_probability``.

    ``actual`` is the label, or ``Unknown`` if the model has no such class.
    """
    return with_struct_fields(df, assessment(model))


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add each field of a struct as a column, evaluating the struct once."""
    return df.withColumn("_struct", struct).select("*", "_struct.*").drop("_struct")


def best_class(model: Classifier, text: Column | str = "text") -> Column:
    """Return a struct of the ``predicted`` class (the first on a tie) and its ``confidence``."""

    def score_batch(
        weights: Weights, classes: pa.Array, bags: pa.ListArray
    ) -> pa.Array:
        scores = class_scores(weights, bags)
        predicted = classes.take(scores.argmax(axis=1))
        return _struct(predicted=predicted, confidence=softmax(scores).max(axis=1))

    return _apply_scoring_udf(
        model, score_batch, "predicted string, confidence double", text
    )


def assessment(
    model: Classifier, text: Column | str = "text", label: str = "label"
) -> Column:
    """Return the ``best_class`` fields plus the ``actual`` class and its ``actual_probability``."""

    def score_batch(
        weights: Weights, classes: pa.Array, bags: pa.ListArray, labels: pa.Array
    ) -> pa.Array:
        scores = class_scores(weights, bags)
        actual_ids = lookup_class_ids(labels, classes)
        probabilities = softmax(scores)
        return _struct(
            predicted=classes.take(scores.argmax(axis=1)),
            confidence=probabilities.max(axis=1),
            actual=classes.take(actual_ids),
            actual_probability=probabilities[np.arange(len(bags)), actual_ids],
        )

    return _apply_scoring_udf(model, score_batch, ASSESSMENT, text, label)


def predict_distribution(model: Classifier, text: Column | str = "text") -> Column:
    """Return a struct of the predicted ``class_id`` and all ``probabilities``, in class order."""

    def score_batch(weights: Weights, _: pa.Array, bags: pa.ListArray) -> pa.Array:
        scores = class_scores(weights, bags)
        probabilities = _to_list_array(
            pa.array(softmax(scores).ravel()), scores.shape[1]
        )
        return _struct(
            class_id=scores.argmax(axis=1).astype(np.int32), probabilities=probabilities
        )

    return _apply_scoring_udf(
        model, score_batch, "class_id int, probabilities array<double>", text
    )


def predict_top_k(
    model: Classifier, length: int, text: Column | str = "text"
) -> Column:
    """Return a struct of the top ``length`` classes as ``suggestions`` and their ``margin``.

    ``margin`` is the score difference between the two highest-scoring classes.
    """

    def score_batch(
        weights: Weights, classes: pa.Array, bags: pa.ListArray
    ) -> pa.Array:
        scores = class_scores(weights, bags)
        ranking = np.argsort(-scores, axis=1, kind="stable")
        top_k_ids = ranking[:, :length]
        top_two = np.take_along_axis(scores, ranking[:, :2], axis=1)
        suggestions = _to_list_array(
            classes.take(top_k_ids.ravel()), top_k_ids.shape[1]
        )
        return _struct(suggestions=suggestions, margin=top_two[:, 0] - top_two[:, -1])

    return _apply_scoring_udf(
        model, score_batch, "suggestions array<string>, margin double", text
    )


def explain_prediction(model: Classifier, text: Column | str = "text") -> Column:
    """Return a struct that explains the prediction using leave-one-out word ablation.

    The fields are the predicted ``best_class``, the ``word`` whose removal lowers its score most,
    the resulting ``score_drop``, and ``class_without``, the class predicted without that word.
    ``word`` is null if the text has no in-vocabulary words.
    """
    slot_to_word = pa.array([None, *model.words], pa.string())

    def score_batch(
        weights: Weights, classes: pa.Array, bags: pa.ListArray
    ) -> pa.Array:
        predicted_ids, top_slots, score_drops, ablated_ids = (
            find_most_influential_slots(weights, bags)
        )
        return _struct(
            best_class=classes.take(predicted_ids),
            word=slot_to_word.take(top_slots),
            score_drop=score_drops,
            class_without=classes.take(ablated_ids),
        )

    schema = "best_class string, word string, score_drop double, class_without string"
    return _apply_scoring_udf(model, score_batch, schema, text)


def word_slots(vocabulary: Sequence[str], text: Column | str = "text") -> Column:
    """Encode a text as sorted vocabulary indices, using the same encoding as inference."""
    vocabulary_array = pa.array(vocabulary, pa.string())
    return F.arrow_udf(lambda tokens: to_bags(tokens, vocabulary_array), "array<int>")(
        words(text)
    )


def label_id(classes: Sequence[str], label: str = "label") -> Column:
    """Return the index of a label in ``classes``, falling back to the index of ``Unknown``."""
    position = F.array_position(array_literal(classes, "string"), F.col(label)).cast(
        "int"
    )
    return F.when(position > 0, position - 1).otherwise(classes.index(UNKNOWN_LABEL))


def lookup_class_ids(labels: pa.Array, classes: pa.Array) -> np.ndarray:
    unknown_id = classes.index(UNKNOWN_LABEL).as_py()
    return pc.index_in(labels, value_set=classes).fill_null(unknown_id).to_numpy()


def iter_score_slices(num_rows: int, classes: int) -> Iterator[slice]:
    """Split a batch into row slices to bound the size of each score matrix."""
    step = max(1, _MAX_SCORES // classes)
    return (slice(start, start + step) for start in range(0, max(num_rows, 1), step))


def _apply_scoring_udf(
    model: Classifier,
    score_fn: Callable[..., pa.Array],
    fields: str,
    text: Column | str,
    *extra_cols: str,
) -> Column:
    """Call ``score_fn(weights, classes, bags, *extra_cols)`` on every batch of a text column."""
    broadcast_model = _broadcast_model(SparkSession.active().sparkContext, model)

    def score(tokens: pa.Array, *columns: pa.Array) -> pa.Array:
        vocabulary, labels, arrays = broadcast_model.value
        weights = Weights(*arrays).astype(np.float64)
        classes = pa.array(labels, pa.string())
        inputs = [to_bags(tokens, pa.array(vocabulary, pa.string())), *columns]
        row_slices = iter_score_slices(len(tokens), len(labels))
        return pa.concat_arrays(
            [
                score_fn(weights, classes, *(column[row_slice] for column in inputs))
                for row_slice in row_slices
            ]
        )

    # The UDF is deterministic, but marking it nondeterministic stops the optimizer from duplicating
    # the call in a downstream filter, which would score every row twice.
    return F.arrow_udf(score, fields).asNondeterministic()(words(text), *extra_cols)


@lru_cache(maxsize=4)
def _broadcast_model(context: SparkContext, model: Classifier) -> Broadcast:
    """Broadcast a model once and reuse it across the micro-batches of a stream.

    The ``Classifier`` constructor has already validated the model's size.
    """
    return context.broadcast(
        (list(model.words), list(model.classes), tuple(model.weights))
    )


def _struct(**fields: pa.Array | np.ndarray) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def _to_list_array(values: pa.Array, length: int) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        np.arange(0, len(values) + 1, length, dtype=np.int32), values
    )
