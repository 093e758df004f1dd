"""Online training of the serving model on labels from the revision stream."""

from __future__ import annotations

from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labelmend.core.frames import create_small_df
from labelmend.model.classifier import Classifier
from labelmend.model.examples import prepare_examples_for_model
from labelmend.model.metrics import Metrics, measure
from labelmend.model.settings import Settings
from labelmend.model.store import ModelStore
from labelmend.model.training import train
from labelmend.operators.prepare import build_training_set
from labelmend.operators.splits import FIT, VALIDATION, Split, shuffled_split
from labelmend.operators.versions import is_withdrawn
from labelmend.roles import REVISION_ROLES
from labelmend.sources.batch_folder import BatchFolder
from labelmend.streaming.feeds import deduplicate_revisions
from labelmend.streaming.job import StreamJob
from labelmend.streaming.predictions import (
    select_revision_candidates,
    predict_revisions,
)

# Use a low learning rate so that a single batch does not cause catastrophic forgetting.
ONLINE_SETTINGS = Settings(epochs=1, learning_rate=0.0002)

_HISTORY_SCHEMA = (
    "batch_no bigint, served_version string, fit_rows bigint, validation_rows bigint, "
    "loss_before double, loss_after double, accuracy_before double, accuracy_after double, "
    "new_version string, promoted boolean"
)


class OnlineTrainingJob(StreamJob):
    """Score each batch's candidates with the serving model, then fine-tune it on the trusted rows.

    A random 10% of the trusted rows is held out for validation. The fine-tuned model is saved as a
    new version and promoted to serve from the next batch only if it lowers the validation loss.
    The vocabulary and classes are fixed; use ``compute_dictionary_drift`` to decide when to retrain
    from scratch.
    """

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        store: ModelStore,
        settings: Settings = ONLINE_SETTINGS,
        version_prefix: str = "online",
    ) -> None:
        super().__init__(spark, output)
        self.store = store
        self.settings = settings
        self.version_prefix = version_prefix
        self.predictions = BatchFolder(spark, f"{output}/predictions")
        self.history = BatchFolder(spark, f"{output}/history")

    def select(self, stream_df: DataFrame) -> DataFrame:
        return deduplicate_revisions(stream_df.filter(~is_withdrawn()))

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        version = f"{self.version_prefix}-{batch_id:06d}"
        # The version is saved last, so if it exists on replay, only the promotion step remains.
        if not self.store.has(version):
            self._predict_and_learn(batch_df, batch_id, version)
        elif self.history.last_batch() < batch_id:
            raise FileExistsError(
                f"Another stream saved {version!r}; choose a new version_prefix"
            )
        if (
            self.store.has(version)
            and self.store.describe(version)["notes"]["promoted"]
        ):
            self.store.promote(version)

    def read(self) -> DataFrame:
        """Return each candidate's prediction and the ``model_version`` that produced it."""
        return self.predictions.read()

    def _predict_and_learn(
        self, batch_df: DataFrame, batch_id: int, version: str
    ) -> None:
        served_version = self.store.describe()["version"]
        served_model = self.store.load(served_version)
        predictions_df = predict_revisions(
            select_revision_candidates(batch_df), served_model
        )
        self.predictions.append(
            predictions_df.withColumn("model_version", F.lit(served_version)), batch_id
        )

        training_df = build_training_set(batch_df, REVISION_ROLES)
        split = shuffled_split(training_df, self.settings.seed, training_share=1)
        if not split.sizes[FIT]:
            return
        tuned_model, metrics_before, metrics_after = self._train(
            served_model, training_df, split
        )
        should_promote = metrics_after.loss < metrics_before.loss
        history_row = (
            batch_id,
            served_version,
            split.sizes[FIT],
            metrics_after.rows,
            metrics_before.loss,
            metrics_after.loss,
        )
        history_row += (
            metrics_before.accuracy,
            metrics_after.accuracy,
            version,
            should_promote,
        )
        self.history.append(
            create_small_df(self.spark, [history_row], _HISTORY_SCHEMA), batch_id
        )
        notes = {"tuned_from": served_version, "promoted": should_promote}
        self.store.save(
            tuned_model, version, notes | {"settings": asdict(self.settings)}
        )

    def _train(
        self, served_model: Classifier, training_df: DataFrame, split: Split
    ) -> tuple[Classifier, Metrics, Metrics]:
        with prepare_examples_for_model(
            served_model, training_df, split, self.settings
        ) as examples:
            tuned_model = train(examples, self.settings, start=served_model)
            metrics_before, metrics_after = measure(
                examples, [served_model, tuned_model], VALIDATION
            )
        return tuned_model, metrics_before[VALIDATION], metrics_after[VALIDATION]
