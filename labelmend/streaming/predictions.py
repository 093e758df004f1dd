"""Streaming inference on incoming revisions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labelmend.core.scratch import cached
from labelmend.functions.labels import discrepancy
from labelmend.model.classifier import Classifier
from labelmend.model.scoring import predict
from labelmend.operators.prepare import build_candidate_set
from labelmend.operators.versions import is_withdrawn
from labelmend.sources.batch_folder import BatchFolder
from labelmend.sources.keyed_table import KeyedTable
from labelmend.sources.segment_folder import PARTITION_COLUMN, partition_by_segment
from labelmend.streaming.feeds import deduplicate_revisions
from labelmend.streaming.job import StreamJob


def select_revision_candidates(revisions_df: DataFrame) -> DataFrame:
    """Return the revisions that need a prediction, with their ID and arrival timestamp."""
    return build_candidate_set(
        revisions_df.filter(~is_withdrawn()), keep=["revision_id", "received_at"]
    )


def predict_revisions(candidates_df: DataFrame, model: Classifier) -> DataFrame:
    discrepancy_flag = discrepancy(F.col("category"), F.col("prediction")).alias(
        "discrepancy"
    )
    output_columns = [
        "revision_id",
        "pk",
        "segment",
        "category",
        "prediction",
        "confidence",
    ]
    return predict(candidates_df, model).select(*output_columns, discrepancy_flag)


class CandidatePredictionJob(StreamJob):
    """Append one prediction per candidate revision, partitioned by segment."""

    def __init__(self, spark: SparkSession, output: str, model: Classifier) -> None:
        super().__init__(spark, output)
        self.model = model
        self.predictions = BatchFolder(spark, f"{output}/predictions")

    def select(self, stream_df: DataFrame) -> DataFrame:
        return deduplicate_revisions(select_revision_candidates(stream_df))

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        predictions_df = partition_by_segment(predict_revisions(batch_df, self.model))
        self.predictions.append(
            predictions_df, batch_id, partition_by=[PARTITION_COLUMN]
        )

    def read(self) -> DataFrame:
        return self.predictions.read().drop(PARTITION_COLUMN)


class TextScoringJob(StreamJob):
    """Upsert one row per candidate text with its prediction, revision count and first/last arrival."""

    def __init__(self, spark: SparkSession, output: str, model: Classifier) -> None:
        super().__init__(spark, output)
        self.model = model
        schema = (
            "text string, prediction string, revisions bigint, "
            "first_received_at timestamp, last_received_at timestamp"
        )
        self.table = KeyedTable(spark, f"{output}/texts", schema, ["text"])

    def select(self, stream_df: DataFrame) -> DataFrame:
        text_df = select_revision_candidates(stream_df).select(
            "revision_id", "received_at", "text"
        )
        return deduplicate_revisions(text_df)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        if self.table.has_batch(batch_id):
            return
        increments_df = batch_df.select(
            "text",
            F.lit(1).alias("revisions"),
            F.col("received_at").alias("first_received_at"),
            F.col("received_at").alias("last_received_at"),
        )
        totals_df = (
            self.table.rows_for(increments_df)
            .unionByName(increments_df, allowMissingColumns=True)
            .groupBy("text")
            .agg(
                F.max("prediction").alias("prediction"),
                F.sum("revisions").alias("revisions"),
                F.min("first_received_at").alias("first_received_at"),
                F.max("last_received_at").alias("last_received_at"),
            )
        )
        with cached(totals_df):
            is_new = F.col("prediction").isNull()
            scored_df = predict(
                totals_df.filter(is_new).drop("prediction"), self.model
            ).drop("confidence")
            self.table.merge(
                totals_df.filter(~is_new).unionByName(scored_df), batch=batch_id
            )

    def read(self) -> DataFrame:
        return self.table.read()
