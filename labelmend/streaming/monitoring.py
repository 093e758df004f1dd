"""Daily counts of label quality issues in the revision stream."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from labelmend.functions.labels import discrepancy
from labelmend.model.classifier import Classifier
from labelmend.model.scoring import predict_where
from labelmend.operators.versions import is_withdrawn
from labelmend.roles import LISTING_ROLES
from labelmend.sources.batch_folder import BatchFolder
from labelmend.sources.keyed_table import KeyedTable
from labelmend.streaming.feeds import deduplicate_revisions
from labelmend.streaming.job import StreamJob

ALLOWED_DELAY = timedelta(hours=48)

_COUNT_COLUMNS = ("revisions", "missing", "flagged_rows", "discrepancies")
_SECONDS_PER_DAY = 86_400


class DailyDiscrepancyJob(StreamJob):
    """Count revisions, missing labels, flagged rows and discrepancies per UTC day and segment.

    Lateness is derived from each revision's own two timestamps rather than a watermark, so the
    counts do not depend on micro-batch boundaries. Early, late and undated revisions are written
    to ``set_aside`` with their ``timing`` status.
    """

    def __init__(self, spark: SparkSession, output: str, model: Classifier) -> None:
        super().__init__(spark, output)
        self.model = model
        schema = "day date, segment string, " + ", ".join(
            f"{name} bigint" for name in _COUNT_COLUMNS
        )
        self.table = KeyedTable(spark, f"{output}/daily", schema, ["day", "segment"])
        self.set_aside = BatchFolder(spark, f"{output}/set_aside")

    def select(self, stream_df: DataFrame) -> DataFrame:
        active_df = deduplicate_revisions(stream_df.filter(~is_withdrawn()))
        return active_df.withColumn("timing", _classify_arrival())

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        if self.table.has_batch(batch_id):
            return
        is_on_time = F.col("timing") == "on_time"
        self.set_aside.append(batch_df.filter(~is_on_time), batch_id)
        on_time_df = batch_df.filter(is_on_time).withColumn(
            "day", _to_utc_date("updated_at")
        )
        totals_df = (
            self.table.rows_for(on_time_df)
            .unionByName(self._increments(on_time_df))
            .groupBy("day", "segment")
            .agg(*(F.sum(name).alias(name) for name in _COUNT_COLUMNS))
        )
        self.table.merge(totals_df, batch=batch_id)

    def read(self) -> DataFrame:
        return self.table.read()

    def _increments(self, revisions_df: DataFrame) -> DataFrame:
        is_flagged = LISTING_ROLES.is_flagged
        category = LISTING_ROLES.category
        # Only flagged rows can count as discrepancies, so skip scoring the rest.
        text_df = revisions_df.withColumn("text", LISTING_ROLES.text)
        return predict_where(text_df, is_flagged, self.model).select(
            "day",
            "segment",
            F.lit(1).alias("revisions"),
            category.isNull().cast("int").alias("missing"),
            is_flagged.cast("int").alias("flagged_rows"),
            discrepancy(category, F.col("prediction")).alias("discrepancies"),
        )


def _classify_arrival() -> Column:
    delay_micros = F.unix_micros("received_at") - F.unix_micros("updated_at")
    return (
        F.when(delay_micros.isNull(), "undated")
        .when(delay_micros < 0, "early")
        .when(delay_micros > ALLOWED_DELAY // timedelta(microseconds=1), "late")
        .otherwise("on_time")
    )


def _to_utc_date(timestamp_col: str) -> Column:
    """Convert a timestamp column to its UTC date, regardless of the session time zone."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp_col) / _SECONDS_PER_DAY).cast("int")
    )
