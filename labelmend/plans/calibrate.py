"""Calibrate a model's confidence with temperature scaling."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labelmend.functions.measures import cross_entropy
from labelmend.model.calibration import fit_temperature, with_temperature
from labelmend.model.examples import prepare_examples_for_model
from labelmend.model.scoring import assessment
from labelmend.model.store import ModelStore
from labelmend.operators.splits import VALIDATION, Split, ordered_split, fit_only_split
from labelmend.reports.evaluation import held_out

logger = logging.getLogger(__name__)


def calibrate(
    training: DataFrame, store: ModelStore, version: str, split: Split | None = None
) -> dict[str, float | None]:
    """Calibrate the served model on the validation set and save the result as ``version``.

    Predicted classes do not change, and the new version is not promoted to serving. Returns the
    ``temperature``, the test accuracy, and the test loss and mean confidence before and after.
    """
    store.require_free(version)
    split = split or ordered_split(training)
    served_version = store.describe()["version"]
    model = store.load(served_version)
    validation = training.filter(split.name == VALIDATION)
    with prepare_examples_for_model(
        model, validation, fit_only_split(validation)
    ) as examples:
        temperature = fit_temperature(examples, model)
    calibrated = with_temperature(model, temperature)
    score_columns = {"before": assessment(model), "after": assessment(calibrated)}
    scored = held_out(training, split).withColumns(score_columns)
    metrics = scored.agg(
        F.avg((F.col("before.predicted") == F.col("before.actual")).cast("int")).alias(
            "accuracy"
        ),
        *(
            F.avg(cross_entropy(f"{name}.actual_probability")).alias(f"loss_{name}")
            for name in score_columns
        ),
        *(
            F.avg(f"{name}.confidence").alias(f"confidence_{name}")
            for name in score_columns
        ),
    )
    report = {"temperature": temperature, **metrics.first().asDict()}
    logger.info("Version %s: %s", version, report)
    store.save(calibrated, version, {"calibrated_from": served_version, **report})
    return report
