"""Streaming jobs that incrementally update audit tables as revisions or prediction files arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labelmend.core.frames import fingerprint
from labelmend.core.joins import lookup_join
from labelmend.core.scratch import cached, working_table
from labelmend.functions.labels import discrepancy
from labelmend.model.classifier import Classifier
from labelmend.operators.prepare import row_id, standardize_columns
from labelmend.plans.revisions import CurrentAudit
from labelmend.roles import LISTING_ROLES, Roles
from labelmend.schemas import DEFAULT_PREDICTION_COLUMN_NAMES, LINE_SCHEMA
from labelmend.sources.batch_folder import BatchFolder
from labelmend.sources.keyed_table import KeyedTable
from labelmend.sources.prediction_files import (
    DEFAULT_FILE_NAME_FILTER,
    SEPARATOR,
    NameRule,
    parse_valid_predictions,
    malformed_records,
)
from labelmend.sources.raw_records import (
    is_file,
    parse_file_records,
    parse_line_records,
)
from labelmend.streaming.job import StreamJob

_FINGERPRINT_FILE = "_fingerprint.json"


class StreamingAudit(StreamJob):
    """Maintains the latest state and prediction of each listing from out-of-order revisions.

    No streaming state is needed: a redelivered or replayed revision never supersedes the stored one.
    """

    def __init__(self, spark: SparkSession, output: str, model: Classifier) -> None:
        super().__init__(spark, output)
        self.audit = CurrentAudit(spark, output, model)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        self.audit.apply(batch_df)

    def read(self) -> DataFrame:
        revision_id = F.col("origin_id").alias("revision_id")
        return self.audit.read().select(
            "shop",
            "item",
            revision_id,
            "segment",
            "category",
            "prediction",
            "discrepancy",
        )


class StreamingReconciliation(StreamJob):
    """Updates the audit rows of a static source whenever a prediction file arrives.

    The stream contains either whole files as ``(file_name, body)`` or lines as ``(file_name,
    record_no, raw_record)``. Lines may arrive in later batches than their header; those that arrive
    before it are quarantined. Conflicting predictions for a key set its prediction to null.

    The source is stored once, bucketed by key, so each batch reads only the affected buckets.
    Restarting with a different source raises an error.
    """

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        source: DataFrame,
        roles: Roles = LISTING_ROLES,
        name_filter: NameRule = DEFAULT_FILE_NAME_FILTER,
    ) -> None:
        super().__init__(spark, output)
        roles.check(source)
        self.rule = name_filter
        self.given = standardize_columns(source, roles, [row_id(roles)]).drop(
            "text", "segment"
        )
        source_schema = "row_id bigint, pk string, category string"
        prediction_schema = "pk string, prediction string"
        self.source = KeyedTable(
            spark, f"{output}/source", source_schema, ["row_id"], bucket_by=["pk"]
        )
        self.answers = KeyedTable(
            spark,
            f"{output}/answers",
            prediction_schema,
            DEFAULT_PREDICTION_COLUMN_NAMES,
            bucket_by=["pk"],
        )
        self.headers = KeyedTable(
            spark, f"{output}/headers", LINE_SCHEMA, ["file_name"]
        )
        audit_schema = (
            "row_id bigint, pk string, category string, answers bigint, prediction string, "
            "discrepancy int"
        )
        self.audit = KeyedTable(spark, f"{output}/audit", audit_schema, ["row_id"])
        self.quarantine = BatchFolder(spark, f"{output}/quarantine")

    def start(self, stream_df: DataFrame, every: str | None = None) -> StreamingQuery:
        source_fingerprint = fingerprint(self.given)
        stored_fingerprint = self.source.folder.read_json(_FINGERPRINT_FILE)
        if stored_fingerprint is None:
            self.source.load(self.given.dropna(subset="pk"))
            self.source.folder.write_json(_FINGERPRINT_FILE, source_fingerprint)
        elif stored_fingerprint != source_fingerprint:
            raise ValueError(f"{self.output} holds the audit of another source")
        return super().start(stream_df, every)

    def select(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.filter(self.rule.accepts(F.col("file_name")))

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        has_file_body = "body" in batch_df.columns
        parsed_df = (
            parse_file_records(batch_df, SEPARATOR)
            if has_file_body
            else self._records_of_lines(batch_df)
        )
        with cached(parsed_df) as records_df:
            self.quarantine.append(
                malformed_records(records_df, required=DEFAULT_PREDICTION_COLUMN_NAMES),
                batch_id,
            )
            predictions_df = parse_valid_predictions(records_df).select(
                *DEFAULT_PREDICTION_COLUMN_NAMES
            )
            upserted_df = self.answers.merge(predictions_df.dropna().distinct())
        affected_df = self.answers.rows_for(upserted_df)
        resolved_df = affected_df.groupBy("pk").agg(
            F.count("*").alias("answers"),
            F.when(F.count("*") == 1, F.max("prediction")).alias("prediction"),
        )
        discrepancy_flag = discrepancy(F.col("category"), F.col("prediction"))
        with working_table(resolved_df) as changed_keys_df:
            pruned_source_df = self.source.read(self.source.buckets_of(changed_keys_df))
            changed_rows_df = lookup_join(
                pruned_source_df, changed_keys_df, "pk", "inner"
            )
            self.audit.merge(
                changed_rows_df.withColumn("discrepancy", discrepancy_flag)
            )

    def read(self) -> DataFrame:
        return self.audit.read()

    def _records_of_lines(self, lines_df: DataFrame) -> DataFrame:
        self.headers.merge(lines_df.filter(is_file()).dropDuplicates(["file_name"]))
        with_headers_df = lines_df.filter(~is_file()).unionByName(
            self.headers.rows_for(lines_df)
        )
        return parse_line_records(with_headers_df, SEPARATOR)
