"""End-to-end pipeline: prepare, train, predict and reconcile."""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labelmend.core.frames import fingerprint
from labelmend.core.storage import Folder
from labelmend.model.classifier import Classifier
from labelmend.model.scoring import best_class
from labelmend.model.settings import DEFAULT_SETTINGS, Settings
from labelmend.model.store import ModelStore
from labelmend.operators.prepare import row_id, build_training_set
from labelmend.operators.splits import Split
from labelmend.plans.audit import PREDICTIONS_OUTPUT
from labelmend.plans.predict import predict_segments
from labelmend.plans.prepare import read_candidates, write_sets
from labelmend.plans.reconcile import AUDITED_OUTPUT, reconcile
from labelmend.plans.train import train_and_store
from labelmend.roles import LISTING_ROLES, Roles
from labelmend.sources.delimited import read_csv
from labelmend.sources.segment_folder import SegmentFolder
from labelmend.sources.tables import write_table

logger = logging.getLogger(__name__)

MODELS = "models"

_PROGRESS = "_stages.json"


@dataclass(frozen=True)
class RepairRunResult:
    """The audited table, the model and split that produced it, and the stages this call ran."""

    audited: DataFrame
    model: Classifier
    split: Split
    stages_run: list[str]


def repair_labels(
    source: DataFrame,
    output: str,
    roles: Roles = LISTING_ROLES,
    settings: Settings = DEFAULT_SETTINGS,
) -> RepairRunResult:
    """Train on the trusted rows, predict all candidates and write the audited table.

    Rerunning with the same ``output`` resumes after the last completed stage. Raises ``ValueError``
    if the source data, roles or settings have changed; use a new output folder in that case.
    """
    roles.check(source)
    spark = source.sparkSession
    store = ModelStore(spark, f"{output}/{MODELS}")
    predictions_path = f"{output}/{PREDICTIONS_OUTPUT}"
    checkpoint = _StageCheckpoint(
        Folder(spark, output), repr((roles, settings)), fingerprint(source)
    )

    def run_training() -> list:
        report = train_and_store(build_training_set(source, roles), store, settings)
        split = report.split
        return [report.version, split.last_fit, split.last_training, split.sizes]

    def run_prediction() -> None:
        predict_segments(read_candidates(spark, output), model, predictions_path)

    def run_reconciliation() -> str:
        audited = reconcile(
            source, SegmentFolder(spark, predictions_path).read(), output, roles
        )
        return audited.schema.toDDL()

    checkpoint.once("prepare", lambda: write_sets(source, output, roles))
    version, *split_args = checkpoint.once("train", run_training)
    model = store.load(version)
    checkpoint.once("predict", run_prediction)
    schema = checkpoint.once("reconcile", run_reconciliation)
    audited = read_csv(spark, f"{output}/{AUDITED_OUTPUT}", schema)
    return RepairRunResult(
        audited, model, Split(row_id(roles), *split_args), checkpoint.run
    )


def impute_column(
    source: DataFrame,
    roles: Roles,
    store: ModelStore,
    output: str,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Train a model to predict any column from the text and write the source with a ``prediction``.

    ``role`` marks each row as ``training``, ``test`` or ``candidate``. Test and candidate rows are
    scored directly, so no join key is needed. Predictions use the model's normalized labels.
    """
    roles.check(source)
    report = train_and_store(build_training_set(source, roles), store, settings)
    is_training = ~roles.is_candidate & report.split.on(row_id(roles)).is_training
    role = (
        F.when(is_training, "training")
        .when(roles.is_candidate, "candidate")
        .otherwise("test")
    )
    df = source.withColumn("role", role)
    prediction = best_class(store.load(report.version), roles.text)["predicted"]
    predicted = df.filter(~is_training).withColumn("prediction", prediction)
    imputed = df.filter(is_training).unionByName(predicted, allowMissingColumns=True)
    return write_table(imputed, output, "filled")


class _StageCheckpoint:
    """Persist the completed stages and their return values in the output folder."""

    def __init__(self, folder: Folder, recipe: str, source: str) -> None:
        self.folder = folder
        self.run: list[str] = []
        initial_state = {"recipe": recipe, "source": source, "finished": {}}
        self.progress = folder.read_json(_PROGRESS, initial_state)
        if self.progress["recipe"] != recipe:
            raise ValueError(f"{folder.path} holds a run with other roles or settings")
        if self.progress["source"] != source:
            raise ValueError(f"{folder.path} holds a run on another source")

    def once(self, name: str, stage_fn: Callable[[], Any]) -> Any:
        finished = self.progress["finished"]
        if name not in finished:
            logger.info("Running stage %s", name)
            finished[name] = stage_fn()
            self.folder.write_json(_PROGRESS, self.progress)
            self.run.append(name)
        return finished[name]
