"""Batch subcommands for data preparation, prediction, reconciliation and table maintenance."""

from __future__ import annotations

from pyspark.sql import SparkSession

from labelmend.cli.options import (
    ANSWER_COLUMN_ARGS,
    IGNORE_CASE_ARG,
    KEY_COLUMN_ARG,
    MODEL_ARGS,
    NAME_RULE_ARGS,
    OUTPUT_ARG,
    SETTINGS_ARGS,
    SOURCE_ARGS,
    Options,
    answer_columns_from_options,
    argument,
    comma_list,
    command,
    load_model_from_options,
    name_rule_from_options,
    roles_from_options,
    settings_from_options,
    read_source_from_options,
    switch,
)
from labelmend.model.predictions import REPAIR_THRESHOLD
from labelmend.model.store import ModelStore
from labelmend.operators.prepare import filter_segments, parse_segments
from labelmend.plans import audit as audits
from labelmend.plans import predict as predictions
from labelmend.plans import reconcile as reconciliation
from labelmend.plans.end_to_end import impute_column, repair_labels
from labelmend.plans.handover import finish_run
from labelmend.plans.ingest import ingest_files
from labelmend.plans.prepare import read_candidates, write_sets
from labelmend.plans.revisions import CurrentListings
from labelmend.queries.catalog import get_all_queries
from labelmend.sources.delimited import write_csv_file
from labelmend.sources.prediction_files import read_folder
from labelmend.sources.raw_records import read_files
from labelmend.sources.segment_folder import SegmentFolder
from labelmend.sources.tables import write_table

_FILES_ARG = argument("files", "folder of plain and gzip source files")


@command(
    *SOURCE_ARGS,
    OUTPUT_ARG,
    switch("--all-rows", "also train on missing and flagged labels"),
)
def prepare(spark: SparkSession, options: Options) -> None:
    """Write the training set and the candidates."""
    write_sets(
        read_source_from_options(spark, options),
        options.output,
        roles_from_options(options),
        not options.all_rows,
    )


@command(
    argument(
        "prepared",
        "output folder of the prepare command, or one CSV file of candidates",
    ),
    *MODEL_ARGS,
    OUTPUT_ARG,
    argument("--segments", "comma list; empty means north, south and east", default=""),
    switch("--all-segments", "predict every segment, the null one too"),
    switch(
        "--resume", "skip the segments that an earlier start with --resume finished"
    ),
    argument(
        "--flat-files", "folder in which to also put one single CSV file per segment"
    ),
    KEY_COLUMN_ARG,
)
def predict(spark: SparkSession, options: Options) -> None:
    """Predict the prepared candidates and write one output per segment."""
    candidates_df = read_candidates(spark, options.prepared, options.key_column)
    model = load_model_from_options(spark, options)
    segments = None if options.all_segments else parse_segments(options.segments)
    if options.resume:
        job = predictions.ResumablePrediction(spark, options.output)
        job.run(filter_segments(candidates_df, segments), model)
    elif segments and len(segments) == 1:
        predictions.predict_segment(candidates_df, model, options.output, segments[0])
    else:
        predictions.predict_segments(candidates_df, model, options.output, segments)
    if options.flat_files:
        SegmentFolder(spark, options.output).deliver(options.flat_files, segments)


@command(
    *SOURCE_ARGS,
    argument("predictions", "folder of prediction files or per-segment outputs"),
    OUTPUT_ARG,
    *NAME_RULE_ARGS,
    *ANSWER_COLUMN_ARGS,
    IGNORE_CASE_ARG,
    argument(
        "--single-file",
        "also deliver the table as one file of this name, gzip for *.gz",
    ),
)
def reconcile(spark: SparkSession, options: Options) -> None:
    """Join prediction files back to the source and write the audited table."""
    records_df = read_folder(
        spark, options.predictions, name_rule_from_options(options)
    )
    source_df = read_source_from_options(spark, options, ordered=False)
    roles = roles_from_options(options)
    predictions_df = reconciliation.consolidate_keyed_predictions(
        records_df, options.output, answer_columns_from_options(options)
    )
    audited_df = reconciliation.reconcile(
        source_df, predictions_df, options.output, roles, options.ignore_case
    )
    if options.single_file:
        write_csv_file(audited_df, options.output, options.single_file)


@command(
    *SOURCE_ARGS,
    argument("candidates", "CSV file of candidates, or a folder of them"),
    argument("predictions", "folder of the prediction files made so far"),
    *MODEL_ARGS,
    OUTPUT_ARG,
    argument("--segments", "the outstanding segments", type=comma_list, required=True),
    *ANSWER_COLUMN_ARGS,
)
def finish(spark: SparkSession, options: Options) -> None:
    """Predict the outstanding segments of another tool's run and reconcile all its files."""
    finish_run(
        read_source_from_options(spark, options, ordered=False),
        load_model_from_options(spark, options),
        candidates=options.candidates,
        predictions=options.predictions,
        segments=options.segments,
        output=options.output,
        names=answer_columns_from_options(options),
        roles=roles_from_options(options),
    )


@command(*SOURCE_ARGS, OUTPUT_ARG, *SETTINGS_ARGS)
def repair(spark: SparkSession, options: Options) -> None:
    """Prepare, train, predict and reconcile; a restart skips the finished stages."""
    source_df = read_source_from_options(spark, options)
    roles = roles_from_options(options)
    repair_labels(source_df, options.output, roles, settings_from_options(options))


@command(
    *SOURCE_ARGS,
    argument("models", "folder of the model store"),
    OUTPUT_ARG,
    *SETTINGS_ARGS,
)
def fill(spark: SparkSession, options: Options) -> None:
    """Train a model on the --label column, store it under that name and predict it per row."""
    store = ModelStore(spark, options.models, options.label)
    source_df = read_source_from_options(spark, options)
    roles = roles_from_options(options)
    impute_column(
        source_df, roles, store, options.output, settings_from_options(options)
    )


@command(*SOURCE_ARGS, *MODEL_ARGS, OUTPUT_ARG, IGNORE_CASE_ARG)
def audit(spark: SparkSession, options: Options) -> None:
    """Audit a source with a stored model."""
    model = load_model_from_options(spark, options)
    source_df = read_source_from_options(spark, options, ordered=False)
    audits.audit_source(
        source_df,
        model,
        options.output,
        roles_from_options(options),
        options.ignore_case,
    )


@command(_FILES_ARG, *MODEL_ARGS, OUTPUT_ARG)
def audit_files(spark: SparkSession, options: Options) -> None:
    """Audit a folder of raw listing files with a stored model, quarantining corrupt ones."""
    audits.audit_files(
        read_files(spark, options.files),
        load_model_from_options(spark, options),
        options.output,
    )


@command(
    *SOURCE_ARGS,
    *MODEL_ARGS,
    OUTPUT_ARG,
    argument(
        "--threshold", "least confidence to apply", type=float, default=REPAIR_THRESHOLD
    ),
)
def apply_repairs(spark: SparkSession, options: Options) -> None:
    """Apply confident predictions and write the other candidates out for review."""
    model = load_model_from_options(spark, options)
    source_df = read_source_from_options(spark, options, ordered=False)
    audits.apply_repairs(
        source_df, model, options.output, roles_from_options(options), options.threshold
    )


@command(_FILES_ARG, OUTPUT_ARG)
def ingest(spark: SparkSession, options: Options) -> None:
    """Incrementally load new raw listing files into a typed table."""
    ingest_files(read_files(spark, options.files), options.output)


@command(
    argument("listings", "Parquet table to start from, read only on the first run"),
    argument("revisions", "Parquet table of new, changed and withdrawn listings"),
    OUTPUT_ARG,
)
def merge(spark: SparkSession, options: Options) -> None:
    """Merge revisions into the stored listings and export them as current.parquet."""
    current_listings = CurrentListings(spark, options.output)
    if not current_listings.table.exists():
        current_listings.load(spark.read.parquet(options.listings))
    current_listings.apply(spark.read.parquet(options.revisions))
    write_table(current_listings.read(), options.output, "current")


@command(
    argument(
        "name", "one of: %(choices)s", choices=list(get_all_queries()), metavar="NAME"
    ),
    argument("tables", "folder of the listing tables"),
    argument(
        "--output", "folder in which to write NAME.parquet instead of showing some rows"
    ),
)
def query(spark: SparkSession, options: Options) -> None:
    """Run a predefined report or job on a folder of listing tables."""
    result_df = get_all_queries()[options.name](spark, options.tables)
    if options.output:
        write_table(result_df, options.output, options.name)
    else:
        result_df.show(truncate=40)


COMMANDS = (
    prepare,
    predict,
    reconcile,
    finish,
    repair,
    fill,
    audit,
    audit_files,
    apply_repairs,
    ingest,
    merge,
    query,
)
