"""Model evaluation reports.

``scored_df`` is the output of ``model.scoring.score_labeled_rows``, with the columns ``actual``,
``predicted``, ``confidence`` and ``actual_probability``.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from labelmend.core.frames import create_small_df
from labelmend.core.ranking import top_n_rows
from labelmend.functions.columns import array_literal
from labelmend.functions.labels import format_prediction
from labelmend.functions.measures import cross_entropy, total
from labelmend.functions.text import normalized_text
from labelmend.model.classifier import Classifier
from labelmend.model.scoring import ASSESSMENT, assessment, best_class, classify
from labelmend.operators.prepare import with_label
from labelmend.operators.splits import Split, ordered_split


def held_out(training_df: DataFrame, split: Split | None = None) -> DataFrame:
    """Return the test split of a training set, with a ``label`` column added."""
    return with_label(training_df.filter((split or ordered_split(training_df)).is_test))


def evaluate(scored_df: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Compute ``test_rows``, ``correct``, ``accuracy`` and ``loss``, overall or per group."""
    return scored_df.groupBy(*group_cols).agg(
        F.count("actual").alias("test_rows"),
        F.count_if(_is_correct()).alias("correct"),
        F.try_divide(F.count_if(_is_correct()), F.count("actual")).alias("accuracy"),
        F.avg(cross_entropy("actual_probability")).alias("loss"),
    )


def evaluate_models(
    test_df: DataFrame, model_groups: Iterable[Mapping[str, Classifier]]
) -> DataFrame:
    """Run ``evaluate`` for each ``model_version``, scanning the test set once per model group."""
    metrics = [
        row
        for models in model_groups
        for row in _evaluate_model_group(test_df, models).collect()
    ]
    schema = "model_version string, test_rows bigint, correct bigint, accuracy double, loss double"
    return create_small_df(test_df.sparkSession, metrics, schema)


def _evaluate_model_group(
    test_df: DataFrame, models: Mapping[str, Classifier]
) -> DataFrame:
    versions_df = create_small_df(
        test_df.sparkSession, zip(models), "model_version string"
    )
    model_scores = F.array(*map(assessment, models.values())).cast(
        f"array<struct<{ASSESSMENT}>>"
    )
    exploded_df = test_df.select(F.posexplode(model_scores).alias("number", "verdict"))
    scored_df = exploded_df.select(
        F.get(array_literal(list(models), "string"), "number").alias("model_version"),
        "verdict.*",
    )
    return evaluate(
        scored_df.unionByName(versions_df, allowMissingColumns=True), ["model_version"]
    )


def build_confusion_matrix(scored_df: DataFrame) -> DataFrame:
    """Count rows per (actual, predicted) pair, with each pair's share of its actual class."""
    actual_class_total = F.sum("test_rows").over(Window.partitionBy("actual"))
    return _count_label_pairs(scored_df).withColumn(
        "share", F.col("test_rows") / actual_class_total
    )


def class_report(scored_df: DataFrame, classes: Sequence[str]) -> DataFrame:
    """Compute precision, recall and F1 per class. A metric is null if its denominator is zero."""
    count_cols = ("actual_rows", "predicted_rows", "correct")

    def build_count_struct(class_col: str, *values: Column) -> Column:
        return F.struct(
            F.col(class_col).alias("class_name"), *map(Column.alias, values, count_cols)
        )

    row_count = F.col("test_rows")
    zero = F.lit(0).cast("bigint")
    correct_count = F.when(_is_correct(), row_count).otherwise(zero)
    count_structs = F.array(
        build_count_struct("actual", row_count, zero, correct_count),
        build_count_struct("predicted", zero, row_count, zero),
    )
    classes_df = create_small_df(
        scored_df.sparkSession, [(name,) for name in classes], "class_name string"
    )
    counts_df = _count_label_pairs(scored_df).select(F.inline(count_structs))
    per_class_df = (
        counts_df.unionByName(classes_df, allowMissingColumns=True)
        .groupBy("class_name")
        .agg(*(total(name).alias(name) for name in count_cols))
    )
    f1_denominator = F.col("actual_rows") + F.col("predicted_rows")
    return per_class_df.withColumns(
        {
            "precision": F.try_divide("correct", "predicted_rows"),
            "recall": F.try_divide("correct", "actual_rows"),
            "f1": F.try_divide(2 * F.col("correct"), f1_denominator),
        }
    )


def compute_segment_accuracy(scored_df: DataFrame) -> DataFrame:
    """Compute accuracy, loss and the majority-class ``baseline`` accuracy per segment."""
    per_label_df = scored_df.groupBy("segment", "actual").agg(
        F.count("*").alias("rows"),
        F.count_if(_is_correct()).alias("correct"),
        F.sum(cross_entropy("actual_probability")).alias("loss"),
    )
    row_count = F.sum("rows")
    return per_label_df.groupBy("segment").agg(
        row_count.alias("trusted_rows"),
        (F.sum("correct") / row_count).alias("accuracy"),
        (F.sum("loss") / row_count).alias("loss"),
        (F.max("rows") / row_count).alias("baseline"),
    )


def evaluate_confidence_thresholds(
    scored_df: DataFrame, threshold_pcts: Sequence[int] = range(0, 100, 10)
) -> DataFrame:
    """Compute test accuracy and candidate count for the rows meeting each confidence threshold.

    The input holds both scored test rows and scored candidates, distinguished by ``is_candidate``.
    """
    is_test = ~F.col("is_candidate")
    passing_df = scored_df.select(
        "is_candidate",
        "confidence",
        _is_correct().alias("hit"),
        F.explode(F.lit(list(threshold_pcts))).alias("threshold_pct"),
    ).filter(F.col("confidence") >= F.col("threshold_pct") / 100)
    thresholds_df = create_small_df(
        scored_df.sparkSession, [(pct,) for pct in threshold_pcts], "threshold_pct int"
    )
    correct_count = F.count_if(is_test & F.col("hit"))
    return (
        passing_df.unionByName(thresholds_df, allowMissingColumns=True)
        .groupBy("threshold_pct")
        .agg(
            F.count_if(is_test).alias("test_rows"),
            correct_count.alias("correct"),
            F.try_divide(correct_count, F.count_if(is_test)).alias("accuracy"),
            F.avg(F.when(is_test, F.col("confidence"))).alias("mean_confidence"),
            F.count_if("is_candidate").alias("candidates"),
        )
    )


def spot_check(test_df: DataFrame, model: Classifier, num_rows: int = 20) -> DataFrame:
    """Return the text, label and predicted class of the first test rows for manual review."""
    projected_df = test_df.select("row_id", "text", "label")
    first_rows_df = top_n_rows(projected_df, [F.col("row_id")], num_rows, "row_no")
    text = normalized_text("text").alias("text")
    return classify(first_rows_df, model).select(
        "row_id", "row_no", text, "label", "predicted"
    )


def compare_models(
    candidates_df: DataFrame, old_model: Classifier, new_model: Classifier
) -> DataFrame:
    """Count candidates per (old, new) prediction pair, with each model's mean confidence."""
    predictions_df = candidates_df.select(
        best_class(old_model).alias("old"), best_class(new_model).alias("new")
    )
    return predictions_df.groupBy(
        format_prediction("old.predicted").alias("old_prediction"),
        format_prediction("new.predicted").alias("new_prediction"),
    ).agg(
        F.count("*").alias("candidates"),
        F.avg("old.confidence").alias("old_confidence"),
        F.avg("new.confidence").alias("new_confidence"),
    )


def _is_correct() -> Column:
    return F.col("predicted") == F.col("actual")


def _count_label_pairs(scored_df: DataFrame) -> DataFrame:
    return scored_df.groupBy("actual", "predicted").agg(F.count("*").alias("test_rows"))
