"""Write evaluation reports for validating a model before using its predictions."""

from __future__ import annotations

from pyspark.sql import DataFrame

from labelmend.core.scratch import working_table
from labelmend.model.classifier import Classifier
from labelmend.model.scoring import score_labeled_rows
from labelmend.operators.splits import Split
from labelmend.reports import evaluation
from labelmend.sources.tables import write_table


def write_model_reports(
    training: DataFrame, model: Classifier, output: str, split: Split | None = None
) -> dict[str, DataFrame]:
    """Score the test set once, write each report as a table and return the tables by name.

    ``split`` must match the split used to train the model. It defaults to the ordered split.
    """
    test_df = evaluation.held_out(training, split)
    with working_table(score_labeled_rows(test_df, model).drop("text")) as scored:
        reports = {
            "metrics": evaluation.evaluate(scored),
            "confusion_matrix": evaluation.build_confusion_matrix(scored),
            "class_report": evaluation.class_report(scored, model.classes),
            "segment_accuracy": evaluation.compute_segment_accuracy(scored),
            "spot_check": evaluation.spot_check(test_df, model),
        }
        return {
            name: write_table(report, output, name) for name, report in reports.items()
        }
