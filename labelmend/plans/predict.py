"""Stage 3: score ``(text, segment, pk)`` candidates and store the predictions."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labelmend.core.frames import collect_at_most, create_small_df
from labelmend.core.joins import lookup_join, null_safe_join_condition
from labelmend.core.scratch import materialize
from labelmend.model.classifier import Classifier
from labelmend.model.predictions import predict_with_keys
from labelmend.model.scoring import predict
from labelmend.operators.prepare import filter_segments
from labelmend.schemas import DEFAULT_PREDICTION_COLUMN_NAMES, AnswerColumns
from labelmend.sources.keyed_table import KeyedTable
from labelmend.sources.segment_folder import SegmentFolder

logger = logging.getLogger(__name__)

# Each segment gets its own folder, so exceeding this limit indicates a misconfiguration.
MAX_SEGMENTS = 100_000

_CHECKPOINT_FILE = "_finished.json"


def predict_segments(
    candidates: DataFrame,
    model: Classifier,
    folder: str,
    segments: Sequence[str | None] | None = None,
    names: AnswerColumns = DEFAULT_PREDICTION_COLUMN_NAMES,
) -> DataFrame:
    """Predict the given segments (default: all) in one job and overwrite only their partitions.

    Returns those partitions, read back from the folder.
    """
    outputs = SegmentFolder(candidates.sparkSession, folder, names)
    outputs.replace(
        predict_with_keys(filter_segments(candidates, segments), model), segments
    )
    return outputs.read(segments)


def predict_segment(
    candidates: DataFrame, model: Classifier, folder: str, segment: str
) -> DataFrame:
    """Predict one segment and log its row counts before and after deduplication."""
    predictions = predict_segments(candidates, model, folder, [segment])
    input_count = filter_segments(candidates, [segment]).count()
    output_count = predictions.count()
    logger.info(
        "Segment %r: %d candidates, %d after removing repeats",
        segment,
        input_count,
        output_count,
    )
    return predictions


class ResumablePrediction:
    """A checkpointed prediction run over all segments that can resume after any interruption.

    Segments are predicted in at most ``steps`` batches. More batches lose less work on failure,
    but each one scans the candidates. A segment is checkpointed only after its output is complete,
    so a restart recomputes partially written segments and skips finished ones. A restart must use
    the same model, so that a run never mixes predictions from different models.
    """

    def __init__(self, spark: SparkSession, folder: str, steps: int = 4) -> None:
        self.spark = spark
        self.outputs = SegmentFolder(spark, folder)
        self.steps = steps

    def finished(self) -> dict[str | None, int]:
        """Map each finished segment to the number of the attempt that wrote it."""
        return dict(self._ledger()["finished"])

    def run(
        self,
        candidates: DataFrame,
        model: Classifier,
        stop_after: Sequence[str] | None = None,
    ) -> list[str | None]:
        """Predict the pending segments, or only those in ``stop_after``, and return their names."""
        checkpoint = self._ledger()
        finished = self.finished()
        if checkpoint.setdefault("model", model.fingerprint()) != model.fingerprint():
            raise ValueError(
                f"The run in {self.outputs.folder.path} began with another model"
            )
        error_message = (
            f"More than {MAX_SEGMENTS} segments: choose a coarser segment column"
        )
        segment_rows = collect_at_most(
            candidates.select("segment").distinct(), MAX_SEGMENTS, error_message
        )
        pending = sorted(
            (name for (name,) in segment_rows if name not in finished), key=repr
        )
        if not pending:
            return []
        checkpoint["attempts"] += 1
        self.outputs.folder.write_json(_CHECKPOINT_FILE, checkpoint)
        if stop_after is not None:
            pending = [name for name in pending if name in stop_after]
        for batch_index in range(min(self.steps, len(pending))):
            batch = pending[batch_index :: self.steps]
            self.outputs.replace(
                predict_with_keys(filter_segments(candidates, batch), model), batch
            )
            checkpoint["finished"] += [(name, checkpoint["attempts"]) for name in batch]
            self.outputs.folder.write_json(_CHECKPOINT_FILE, checkpoint)
        return pending

    def read(self) -> DataFrame:
        """Read the predictions of the finished segments, with an ``attempt`` column."""
        finished = self.finished()
        attempts = create_small_df(
            self.spark, finished.items(), "finished string, attempt int"
        )
        join_condition = F.col("segment").eqNullSafe(F.col("finished"))
        predictions = self.outputs.read(list(finished))
        return predictions.join(attempts, join_condition).drop("finished")

    def _ledger(self) -> dict:
        return self.outputs.folder.read_json(
            _CHECKPOINT_FILE, {"attempts": 0, "finished": []}
        )


class PredictionTable:
    """An incrementally updated table with one prediction per ``(pk, text)``."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        schema = "pk string, text string, prediction string, outcome string"
        self.table = KeyedTable(spark, path, schema, ["pk", "text"])

    def load(self, previous_predictions: DataFrame) -> None:
        """Initialize the table from a previous run's output, setting conflicting values to null."""
        prediction = F.when(
            F.min("prediction") == F.max("prediction"), F.min("prediction")
        )
        resolved = (
            previous_predictions.dropna(subset="pk")
            .groupBy("pk", "text")
            .agg(prediction.alias("prediction"))
        )
        self.table.load(resolved.withColumn("outcome", F.lit("filed")))

    def refresh(self, candidates: DataFrame, model: Classifier) -> DataFrame:
        """Sync the table to the candidates with non-null keys, scoring only those not yet predicted.

        Returns their rows with an ``outcome``: ``kept`` if the same key and text had a prediction,
        otherwise ``replaced`` if the key existed, or ``added``. Null text is always rescored.
        """
        stored = self.table.read()
        key_columns = self.table.key
        candidate_keys = candidates.select(*key_columns).dropna(subset="pk").distinct()
        joined = materialize(
            candidate_keys.join(stored.drop("outcome"), key_columns, "left"), "refresh"
        )
        has_prediction = F.col("prediction").isNotNull()
        existing_keys = stored.select(
            "pk", F.lit("replaced").alias("outcome")
        ).distinct()
        unscored = lookup_join(
            joined.filter(~has_prediction).select(*key_columns), existing_keys, "pk"
        )
        upserted = self.table.merge(
            upserts=predict(unscored.fillna({"outcome": "added"}), model),
            deletes=stored.join(
                joined,
                null_safe_join_condition(stored, joined, key_columns),
                "left_anti",
            ),
        )
        return (
            joined.filter(has_prediction)
            .withColumn("outcome", F.lit("kept"))
            .unionByName(upserted)
        )

    def read(self) -> DataFrame:
        return self.table.read().drop("outcome")
