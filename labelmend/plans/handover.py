"""Complete a prediction run started by an external tool, using that tool's column names."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from labelmend.model.classifier import Classifier
from labelmend.plans.predict import predict_segments
from labelmend.plans.prepare import read_candidates
from labelmend.plans.reconcile import consolidate_keyed_predictions, reconcile
from labelmend.roles import LISTING_ROLES, Roles
from labelmend.schemas import DEFAULT_PREDICTION_COLUMN_NAMES, AnswerColumns
from labelmend.sources.prediction_files import read_folder


def finish_run(
    source: DataFrame,
    model: Classifier,
    *,
    candidates: str,
    predictions: str,
    segments: Sequence[str],
    output: str,
    names: AnswerColumns = DEFAULT_PREDICTION_COLUMN_NAMES,
    roles: Roles = LISTING_ROLES,
) -> DataFrame:
    """Write predictions for the remaining segments, then reconcile the whole prediction folder.

    ``candidates`` is a semicolon-delimited CSV file or a folder of them. The external tool's
    prediction files are preserved and included, except that files missing either column in
    ``names`` are quarantined in ``output``. Returns the audited table written to ``output``.
    """
    roles.check(source, ordered=False)
    spark = source.sparkSession
    candidates_df = read_candidates(spark, candidates, names.key)
    predict_segments(candidates_df, model, predictions, segments, names)
    predictions_df = consolidate_keyed_predictions(
        read_folder(spark, predictions), output, names
    )
    return reconcile(source, predictions_df, output, roles)
