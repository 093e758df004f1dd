"""Subcommands that train, compare and publish models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from labelmend.cli.options import (
    MODEL_ARGS,
    OUTPUT_ARG,
    SETTINGS_ARGS,
    STORE_ARGS,
    UNTUNED_SETTINGS_ARGS,
    Options,
    argument,
    comma_list,
    command,
    load_model_from_options,
    settings_from_options,
    store_from_options,
    switch,
)
from labelmend.core.scratch import working_table
from labelmend.model import tuning
from labelmend.model.examples import prepare_examples
from labelmend.model.store import (
    LATEST_ALIAS,
    ModelStore,
    load_model_from_table,
    generate_version_name,
)
from labelmend.operators.prepare import filter_training_scope
from labelmend.operators.splits import shuffled_split
from labelmend.plans import calibrate as calibration
from labelmend.plans import cross_validate as folding
from labelmend.plans import train as jobs
from labelmend.plans.evaluate import write_model_reports
from labelmend.plans.prepare import read_training_set

_PREPARED_ARG = argument(
    "prepared", "output folder of the prepare command, or one training CSV file"
)
_SCOPE_ARGS = (
    argument("--targets", "use only these segments", type=comma_list, default=()),
    argument(
        "--reference-segments", "and these beside them", type=comma_list, default=()
    ),
    switch("--all-data", "use all segments despite --targets"),
    switch("--shuffle", "hold out random rows instead of the last ones"),
)


@command(
    _PREPARED_ARG,
    *STORE_ARGS,
    *SETTINGS_ARGS,
    argument("--version", "name of the new version; by default made from the time"),
    *_SCOPE_ARGS,
    argument(
        "--states", "folder in which to save each epoch, so that a restart can resume"
    ),
)
def train(spark: SparkSession, options: Options) -> None:
    """Train on the prepared training set, evaluate, and publish the model."""
    with working_table(_load_scoped_training_set(spark, options)) as training_df:
        jobs.train_and_store(
            training_df,
            store_from_options(spark, options),
            settings_from_options(options),
            version=options.version,
            split=shuffled_split(training_df) if options.shuffle else None,
            states=(
                ModelStore(spark, options.states, "states") if options.states else None
            ),
        )


@command(_PREPARED_ARG, *MODEL_ARGS, OUTPUT_ARG, *_SCOPE_ARGS)
def evaluate(spark: SparkSession, options: Options) -> None:
    """Write test set reports for a model; pass the same scope options used for training."""
    model = load_model_from_options(spark, options)
    with working_table(_load_scoped_training_set(spark, options)) as training_df:
        split = shuffled_split(training_df) if options.shuffle else None
        reports = write_model_reports(training_df, model, options.output, split)
    reports["metrics"].show()
    reports["spot_check"].orderBy("row_no").show(truncate=50)


@command(_PREPARED_ARG, *STORE_ARGS, *SETTINGS_ARGS)
def train_until_best(spark: SparkSession, options: Options) -> None:
    """Train with early stopping on validation loss and publish the best epoch."""
    settings = settings_from_options(options, jobs.EARLY_STOPPING_SETTINGS)
    with working_table(read_training_set(spark, options.prepared)) as training_df:
        jobs.train_with_early_stopping(
            training_df, store_from_options(spark, options), settings
        )


@command(_PREPARED_ARG, *STORE_ARGS, *SETTINGS_ARGS)
def retrain(spark: SparkSession, options: Options) -> None:
    """Train a new version and promote it only if it outperforms the served model."""
    with working_table(read_training_set(spark, options.prepared)) as training_df:
        jobs.retrain_and_promote(
            training_df,
            store_from_options(spark, options),
            settings_from_options(options),
        )


@command(
    _PREPARED_ARG,
    *STORE_ARGS,
    argument("version", "name of the tuned version"),
    argument(
        "--steps", "number of gradient steps", type=int, default=jobs.TUNING_STEPS
    ),
    argument("--rate", "size of each step", type=float, default=jobs.TUNING_RATE),
)
def fine_tune(spark: SparkSession, options: Options) -> None:
    """Fine-tune the served model on the prepared labels and save it as a new version."""
    training_df = read_training_set(spark, options.prepared)
    store = store_from_options(spark, options)
    history = jobs.fine_tune(
        training_df, store, options.version, options.steps, options.rate
    )
    for step, metrics in enumerate(history):
        print(f"step {step}: loss {metrics.loss}")


@command(
    _PREPARED_ARG,
    argument(
        "--batch-sizes",
        "sizes to try",
        type=int,
        nargs="+",
        default=tuning.GRID_BATCH_SIZES,
    ),
    argument(
        "--epochs",
        "to try",
        dest="lengths",
        type=int,
        nargs="+",
        default=tuning.GRID_EPOCHS,
    ),
    argument(
        "--dropouts",
        "shares to try",
        type=float,
        nargs="+",
        default=tuning.GRID_DROPOUTS,
    ),
    *UNTUNED_SETTINGS_ARGS,
)
def experiment(spark: SparkSession, options: Options) -> None:
    """Run a grid search over the given hyperparameters without saving a model."""
    base_settings = settings_from_options(options)
    grid = tuning.settings_grid(
        options.batch_sizes, options.lengths, options.dropouts, base_settings
    )
    with working_table(read_training_set(spark, options.prepared)) as training_df:
        with prepare_examples(training_df, settings=base_settings) as examples:
            trials = tuning.grid_search(examples, grid)
    best_settings = tuning.best_trial(trials).settings
    for settings, validation_metrics, test_metrics in trials:
        print(
            f"batch {settings.batch_size}, {settings.epochs} epochs, dropout {settings.dropout}: "
            f"validation loss {validation_metrics.loss}, test loss {test_metrics.loss}, "
            f"test accuracy {test_metrics.accuracy}{' (chosen)' if settings == best_settings else ''}"
        )


@command(
    _PREPARED_ARG, *STORE_ARGS, argument("version", "name of the calibrated version")
)
def calibrate(spark: SparkSession, options: Options) -> None:
    """Calibrate the served model's confidence on the validation set and save a new version."""
    with working_table(read_training_set(spark, options.prepared)) as training_df:
        calibration.calibrate(
            training_df, store_from_options(spark, options), options.version
        )


@command(
    _PREPARED_ARG,
    OUTPUT_ARG,
    *SETTINGS_ARGS,
    argument("--folds", "how many", type=int, default=folding.FOLDS),
)
def cross_validate(spark: SparkSession, options: Options) -> None:
    """Run k-fold cross-validation, grouped by text, without saving a model."""
    settings = settings_from_options(options)
    with working_table(read_training_set(spark, options.prepared)) as training_df:
        reports = folding.cross_validate(
            training_df, options.output, settings, options.folds
        )
    reports["folds"].orderBy("fold").show()


@command(*STORE_ARGS, argument("version", "a saved version"))
def promote(spark: SparkSession, options: Options) -> None:
    """Point the serving alias at a saved version; also used to roll back."""
    store_from_options(spark, options).promote(options.version)


@command(
    argument("table", "Parquet table with one whole model per row"),
    argument(
        "version",
        "model_version of the row; it keeps that name unless it is the fixed one",
    ),
    *STORE_ARGS,
)
def import_model(spark: SparkSession, options: Options) -> None:
    """Publish an externally trained model."""
    model = load_model_from_table(spark.read.parquet(options.table), options.version)
    version = (
        generate_version_name() if options.version == LATEST_ALIAS else options.version
    )
    store_from_options(spark, options).publish(model, version)


def _load_scoped_training_set(spark: SparkSession, options: Options) -> DataFrame:
    training_df = read_training_set(spark, options.prepared)
    all_data = options.all_data or not options.targets
    return filter_training_scope(
        training_df, options.targets, options.reference_segments, all_data
    )


COMMANDS = (
    train,
    evaluate,
    train_until_best,
    retrain,
    fine_tune,
    experiment,
    calibrate,
    cross_validate,
    promote,
    import_model,
)
