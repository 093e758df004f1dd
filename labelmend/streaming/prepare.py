"""Incrementally build the training and candidate sets as source files arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from labelmend.operators.prepare import (
    union_sets,
    build_candidate_set,
    standardize_columns,
    filter_trusted_rows,
)
from labelmend.roles import LISTING_ROLES, Roles
from labelmend.schemas import LISTING_LAYOUT, FileLayout
from labelmend.sources.batch_folder import BatchFolder
from labelmend.sources.exports import accepted_records, check_files, rejects
from labelmend.sources.raw_records import list_skipped_files
from labelmend.sources.tables import write_table
from labelmend.streaming.job import StreamJob


class IncrementalPrepareJob(StreamJob):
    """Append valid records from a ``(file_name, body)`` stream to the training or candidate set.

    Spark's file source skips empty and hidden files. If ``inbox`` is set to the stream's input
    directory, those files are listed in the ``overlooked`` table, which is refreshed when the job
    starts and after each batch.
    """

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        roles: Roles = LISTING_ROLES,
        layout: FileLayout = LISTING_LAYOUT,
        inbox: str | None = None,
    ) -> None:
        super().__init__(spark, output)
        self.roles = roles
        self.layout = layout
        self.inbox = inbox
        self.training = BatchFolder(spark, f"{output}/training")
        self.candidates = BatchFolder(spark, f"{output}/candidates")
        self.quarantine = BatchFolder(spark, f"{output}/quarantine")

    def start(self, stream_df: DataFrame, every: str | None = None) -> StreamingQuery:
        self._list_overlooked()
        return super().start(stream_df, every)

    def select(self, stream_df: DataFrame) -> DataFrame:
        return check_files(stream_df, self.layout)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        accepted_df = accepted_records(batch_df)
        trusted_df = standardize_columns(
            filter_trusted_rows(accepted_df, self.roles), self.roles, ["file_name"]
        )
        self.training.append(trusted_df.drop("pk"), batch_id)
        self.candidates.append(
            build_candidate_set(accepted_df, self.roles, ["file_name"]), batch_id
        )
        self.quarantine.append(rejects(batch_df), batch_id)
        self._list_overlooked()

    def read(self) -> DataFrame:
        combined_df = union_sets(self.training.read(), self.candidates.read())
        return combined_df.select(
            "file_name", "set_name", "text", "category", "segment", "pk"
        )

    def _list_overlooked(self) -> None:
        if self.inbox is not None:
            checked_df = check_files(
                list_skipped_files(self.spark, self.inbox), self.layout
            )
            write_table(rejects(checked_df), self.output, "overlooked")
