"""Streaming subcommands that process new files from an input directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from labelmend.cli.options import (
    MODEL_ARGS,
    NAME_RULE_ARGS,
    OUTPUT_ARG,
    SETTINGS_ARGS,
    SOURCE_ARGS,
    STORE_ARGS,
    Options,
    argument,
    command,
    load_model_from_options,
    name_rule_from_options,
    roles_from_options,
    settings_from_options,
    read_source_from_options,
    store_from_options,
)
from labelmend.sources.tables import write_table
from labelmend.streaming.audits import StreamingAudit, StreamingReconciliation
from labelmend.streaming.feeds import (
    read_file_stream,
    read_prediction_file_stream,
    read_revision_stream,
)
from labelmend.streaming.job import StreamJob
from labelmend.streaming.monitoring import DailyDiscrepancyJob
from labelmend.streaming.online_training import ONLINE_SETTINGS, OnlineTrainingJob
from labelmend.streaming.predictions import CandidatePredictionJob, TextScoringJob
from labelmend.streaming.prepare import IncrementalPrepareJob

_INBOX_ARG = argument("inbox", "folder in which the files arrive")
_STREAM_ARGS = (
    OUTPUT_ARG,
    argument(
        "--every",
        "keep running at an interval such as '1 minute'; else catch up and stop",
    ),
    argument("--files-per-batch", "most files to take in one batch", type=int),
    argument("--export", "folder in which to write result.parquet after catching up"),
)


@command(_INBOX_ARG, *_STREAM_ARGS)
def stream_prepare(spark: SparkSession, options: Options) -> None:
    """Append incoming raw listing files to the training and candidate sets."""
    stream_df = read_file_stream(spark, options.inbox, options.files_per_batch)
    _run_stream(
        IncrementalPrepareJob(spark, options.output, inbox=options.inbox),
        stream_df,
        options,
    )


@command(_INBOX_ARG, *MODEL_ARGS, *_STREAM_ARGS)
def stream_predict(spark: SparkSession, options: Options) -> None:
    """Predict each incoming revision that lacks a category or is flagged."""
    model = load_model_from_options(spark, options)
    job = CandidatePredictionJob(spark, options.output, model)
    _run_revision_stream(job, options)


@command(_INBOX_ARG, *MODEL_ARGS, *_STREAM_ARGS)
def stream_texts(spark: SparkSession, options: Options) -> None:
    """Maintain a table of distinct candidate texts from incoming revisions, each scored once."""
    job = TextScoringJob(spark, options.output, load_model_from_options(spark, options))
    _run_revision_stream(job, options)


@command(_INBOX_ARG, *MODEL_ARGS, *_STREAM_ARGS)
def stream_audit(spark: SparkSession, options: Options) -> None:
    """Maintain the latest state and prediction for each listing as revisions arrive."""
    _run_revision_stream(
        StreamingAudit(spark, options.output, load_model_from_options(spark, options)),
        options,
    )


@command(_INBOX_ARG, *MODEL_ARGS, *_STREAM_ARGS)
def stream_monitor(spark: SparkSession, options: Options) -> None:
    """Count missing, flagged and mismatched labels in incoming revisions per day and segment."""
    job = DailyDiscrepancyJob(
        spark, options.output, load_model_from_options(spark, options)
    )
    _run_revision_stream(job, options)


@command(_INBOX_ARG, *STORE_ARGS, *_STREAM_ARGS, *SETTINGS_ARGS)
def stream_train(spark: SparkSession, options: Options) -> None:
    """Train the served model online on incoming revisions while predicting their candidates."""
    store = store_from_options(spark, options)
    settings = settings_from_options(options, ONLINE_SETTINGS)
    job = OnlineTrainingJob(spark, options.output, store, settings)
    _run_revision_stream(job, options)


@command(*SOURCE_ARGS, _INBOX_ARG, *_STREAM_ARGS, *NAME_RULE_ARGS)
def stream_reconcile(spark: SparkSession, options: Options) -> None:
    """Update the audited rows of a source as each prediction file arrives."""
    source_df = read_source_from_options(spark, options)
    name_filter = name_rule_from_options(options)
    job = StreamingReconciliation(
        spark, options.output, source_df, roles_from_options(options), name_filter
    )
    _run_stream(
        job,
        read_prediction_file_stream(
            spark, options.inbox, name_filter, options.files_per_batch
        ),
        options,
    )


def _run_revision_stream(job: StreamJob, options: Options) -> None:
    _run_stream(
        job,
        read_revision_stream(job.spark, options.inbox, options.files_per_batch),
        options,
    )


def _run_stream(job: StreamJob, stream_df: DataFrame, options: Options) -> None:
    job.start(stream_df, options.every).awaitTermination()
    if options.export:
        write_table(job.read(), options.export, "result")


COMMANDS = (
    stream_prepare,
    stream_predict,
    stream_texts,
    stream_audit,
    stream_monitor,
    stream_train,
    stream_reconcile,
)
