"""Queries that train the classifier. Training has no SQL equivalent, so tests check invariants."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labelmend.core.frames import create_small_df
from labelmend.core.scratch import new_scratch_path
from labelmend.functions.labels import format_prediction
from labelmend.functions.measures import cross_entropy
from labelmend.model import tuning
from labelmend.model.estimator import TextClassifier
from labelmend.model.examples import prepare_examples
from labelmend.model.metrics import measure
from labelmend.model.scoring import (
    score_labeled_rows,
    assessment,
    best_class,
    classify,
    predict,
)
from labelmend.model.settings import DEFAULT_SETTINGS, Settings
from labelmend.model.training import ResumableTraining, train
from labelmend.operators.prepare import (
    filter_segments,
    filter_training_scope,
    build_training_set,
)
from labelmend.operators.splits import FIT, TEST, VALIDATION, ordered_split
from labelmend.operators.versions import is_withdrawn
from labelmend.plans import train as jobs
from labelmend.plans.calibrate import calibrate
from labelmend.plans.cross_validate import cross_validate
from labelmend.plans.end_to_end import impute_column, repair_labels
from labelmend.queries import inputs
from labelmend.queries.preparation import TARGET_SEGMENT
from labelmend.queries.sql_terms import BASE_CTES
from labelmend.reports.evaluation import held_out
from labelmend.roles import LISTING_ROLES, REVISION_ROLES, Roles

EXPERIMENT_SETTINGS = Settings(batch_size=16, epochs=4, dropout=0.4)
TAX_CODE_ROLES = Roles(label="tax_code", flag=None)


def repair_labels_end_to_end(spark: SparkSession, tables: str) -> DataFrame:
    """Prepare, train, store, predict and reconcile, and return the audited listings.

    Test rows also get a ``test_prediction`` from their own text, for model evaluation.
    """
    run = repair_labels(
        inputs.listings(spark, tables), new_scratch_path(spark, "repair")
    )
    is_test = ~LISTING_ROLES.is_candidate & run.split.is_test
    test_prediction = format_prediction(
        best_class(run.model, LISTING_ROLES.text)["predicted"]
    )
    output_cols = ["row_id", "pk", "category", "prediction", "discrepancy"]
    test_df = run.audited.filter(is_test).select(
        *output_cols, test_prediction.alias("test_prediction")
    )
    return test_df.unionByName(
        run.audited.filter(~is_test).select(output_cols), allowMissingColumns=True
    )


def train_and_store_model(spark: SparkSession, tables: str) -> DataFrame:
    """Train on the trusted listings, save and reload the model, and score the test rows."""
    training_df = inputs.training(spark, tables)
    store = inputs.create_empty_store(spark)
    report = jobs.train_and_store(training_df, store)
    scored_df = score_labeled_rows(held_out(training_df, report.split), store.load())
    return scored_df.select("row_id", "actual", "predicted", "actual_probability")


def artifact_save(spark: SparkSession, tables: str) -> DataFrame:
    """Train and save a model, and return the dictionaries stored under its version and fixed name."""
    store = inputs.create_empty_store(spark)
    jobs.train_and_store(inputs.training(spark, tables), store, version="first")

    def load_dictionaries(name: str) -> DataFrame:
        words_df = store.table("words", name).select(F.lit(name), F.lit("word"), "*")
        labels_df = store.table("classes", name).select(
            F.lit(name), F.lit("label"), "*"
        )
        return words_df.union(labels_df).toDF("saved_name", "kind", "entry", "number")

    return load_dictionaries("first").union(load_dictionaries(store.fixed_name))


ARTIFACT_SAVE_SQL = f"""{BASE_CTES}
SELECT unnest(['first', 'latest']) AS saved_name, *
FROM (SELECT 'word' AS kind, word AS entry, slot AS number FROM vocabulary
    UNION ALL SELECT 'label', label, label_id FROM label_dictionary)"""


def train_scoped_model(spark: SparkSession, tables: str) -> DataFrame:
    """Train on the reference segments and ``islands``; score test rows and ``islands`` candidates."""
    training_df = inputs.training(spark, tables)
    store = inputs.create_empty_store(spark)
    report = jobs.train_for_segments(training_df, store, [TARGET_SEGMENT])
    model = store.load()
    candidates_df = inputs.candidates(spark, tables, "row_id")
    scored_test_df = score_labeled_rows(
        held_out(filter_training_scope(training_df, [TARGET_SEGMENT]), report.split),
        model,
    )
    scored_candidates_df = classify(
        filter_segments(candidates_df, [TARGET_SEGMENT]), model
    )
    combined_df = scored_test_df.withColumn("role", F.lit("test")).unionByName(
        scored_candidates_df.withColumn("role", F.lit("candidate")),
        allowMissingColumns=True,
    )
    return combined_df.select("row_id", "role", "segment", "actual", "predicted")


def fill_tax_codes(spark: SparkSession, tables: str) -> DataFrame:
    """Impute missing tax codes by running the same pipeline with ``tax_code`` as the label."""
    store = inputs.create_empty_store(spark, "tax_code")
    output_path = new_scratch_path(spark, "tax-codes")
    imputed_df = impute_column(
        inputs.listings(spark, tables), TAX_CODE_ROLES, store, output_path
    )
    return imputed_df.select("row_id", "role", "tax_code", "prediction")


def train_classifier(spark: SparkSession, tables: str) -> DataFrame:
    """Fit the Spark ML estimator to the training rows and apply it to the test rows."""
    training_df = inputs.training(spark, tables)
    split = ordered_split(training_df)
    model = TextClassifier().fit(training_df.filter(split.is_training))
    return model.transform(held_out(training_df, split)).select(
        "row_id", "label", "predicted"
    )


def train_minibatch(spark: SparkSession, tables: str) -> DataFrame:
    """Return loss and accuracy for each split after mini-batch training with dropout 0.5."""
    with prepare_examples(inputs.training(spark, tables)) as examples:
        model = train(examples, Settings(dropout=0.5))
        (metrics_by_split,) = measure(examples, [model], FIT, VALIDATION, TEST)
    rows = [
        (name, metrics.rows, metrics.loss, metrics.accuracy)
        for name, metrics in metrics_by_split.items()
    ]
    return create_small_df(
        spark, rows, "split string, row_count bigint, loss double, accuracy double"
    )


def training_history(spark: SparkSession, tables: str) -> DataFrame:
    """Return fit and validation loss and accuracy before training and after each epoch."""
    with prepare_examples(inputs.training(spark, tables)) as examples:
        history = [
            (metrics[FIT], metrics[VALIDATION])
            for metrics in tuning.training_history(examples)
        ]
    rows = [
        (
            epoch,
            fit.rows,
            validation.rows,
            fit.loss,
            fit.accuracy,
            validation.loss,
            validation.accuracy,
        )
        for epoch, (fit, validation) in enumerate(history)
    ]
    schema = (
        "epoch int, fit_rows bigint, validation_rows bigint, fit_loss double, fit_accuracy double, "
        "validation_loss double, validation_accuracy double"
    )
    return create_small_df(spark, rows, schema)


def run_experiment(spark: SparkSession, tables: str) -> DataFrame:
    """Return test loss and accuracy for batch size 16, 4 epochs and dropout 0.4. Saves no model."""
    with prepare_examples(inputs.training(spark, tables)) as examples:
        _, (settings, _, test) = tuning.run_experiment(examples, EXPERIMENT_SETTINGS)
    row = (
        settings.batch_size,
        settings.epochs,
        settings.dropout,
        test.loss,
        test.accuracy,
    )
    schema = "batch_size int, epochs int, dropout double, test_loss double, test_accuracy double"
    return create_small_df(spark, [row], schema)


def dropout_experiment(spark: SparkSession, tables: str) -> DataFrame:
    """Return per-row test results for batch size 16, 4 epochs and dropout 0.4. Saves no model."""
    training_df = inputs.training(spark, tables)
    with prepare_examples(training_df) as examples:
        model, _ = tuning.run_experiment(examples, EXPERIMENT_SETTINGS)
    row_loss = cross_entropy("actual_probability").alias("row_loss")
    scored_df = score_labeled_rows(held_out(training_df, examples.split), model)
    return scored_df.select("row_id", "actual", "predicted", "confidence", row_loss)


def grid_search(spark: SparkSession, tables: str) -> DataFrame:
    """Search 27 combinations of batch size, epochs and dropout, selecting on the validation set."""
    with prepare_examples(inputs.training(spark, tables)) as examples:
        trials = tuning.grid_search(examples, tuning.settings_grid())
    best_settings = tuning.best_trial(trials).settings
    rows = [
        (settings.batch_size, settings.epochs, round(settings.dropout * 100))
        + (examples.sizes[FIT], validation.rows, test.rows)
        + (
            validation.loss,
            validation.accuracy,
            test.loss,
            test.accuracy,
            settings == best_settings,
        )
        for settings, validation, test in trials
    ]
    schema = (
        "batch_size int, epochs int, dropout_pct int, "
        "fit_rows bigint, validation_rows bigint, test_rows bigint, "
        "validation_loss double, validation_accuracy double, "
        "test_loss double, test_accuracy double, chosen boolean"
    )
    return create_small_df(spark, rows, schema)


def early_stopping(spark: SparkSession, tables: str) -> DataFrame:
    """Train until the validation loss stops improving, and save the best epoch's model."""
    training_df = inputs.training(spark, tables)
    store = inputs.create_empty_store(spark)
    best_epoch, history = jobs.train_with_early_stopping(training_df, store)
    rows = [
        (epoch, metrics.rows, metrics.loss, metrics.accuracy, epoch == best_epoch)
        for epoch, metrics in enumerate(history, start=1)
    ]
    schema = (
        "epoch int, validation_rows bigint, validation_loss double, validation_accuracy double, "
        "kept boolean"
    )
    return create_small_df(spark, rows, schema)


def resume_training(spark: SparkSession, tables: str) -> DataFrame:
    """Show that resuming from a checkpoint after one epoch matches an uninterrupted run."""
    training_df = inputs.training(spark, tables)
    store = inputs.create_empty_store(spark)
    checkpoint_store = inputs.create_empty_store(spark, "states")
    with prepare_examples(training_df) as examples:
        baseline_model = train(examples)
        ResumableTraining(examples, DEFAULT_SETTINGS, checkpoint_store).run(until=1)
    resumed_report = jobs.train_and_store(training_df, store, states=checkpoint_store)
    comparison_df = held_out(training_df, resumed_report.split).select(
        "row_id",
        assessment(baseline_model).alias("straight"),
        assessment(store.load()).alias("resumed"),
    )
    return comparison_df.select(
        "row_id",
        "resumed.actual",
        F.col("straight.predicted").alias("straight_class"),
        F.col("resumed.predicted").alias("resumed_class"),
        F.col("straight.actual_probability").alias("straight_probability"),
        F.col("resumed.actual_probability").alias("resumed_probability"),
        F.lit(resumed_report.epochs_run).alias("epochs_after_restart"),
    )


def fine_tune_model(spark: SparkSession, tables: str) -> DataFrame:
    """Fine-tune the stored model on the labels in the revision feed for five gradient steps."""
    active_revisions_df = inputs.revisions(spark, tables).filter(~is_withdrawn())
    training_df = (
        build_training_set(active_revisions_df, REVISION_ROLES)
        .drop("segment")
        .distinct()
    )
    history = jobs.fine_tune(
        training_df, inputs.create_serving_store(spark, tables), "tuned"
    )
    rows = [
        (step, metrics.rows, metrics.loss, metrics.mean_probability)
        for step, metrics in enumerate(history)
    ]
    schema = "step int, examples bigint, loss double, mean_probability double"
    return create_small_df(spark, rows, schema)


def retrain_and_promote(spark: SparkSession, tables: str) -> DataFrame:
    """Retrain, promote the new model only if it is better, and return each model's test predictions."""
    training_df = inputs.training(spark, tables)
    store = inputs.create_serving_store(spark, tables)
    old_model = store.load()
    promotion = jobs.retrain_and_promote(training_df, store)
    models = {
        "old": old_model,
        "new": store.load(promotion.version),
        "served": store.load(),
    }
    return held_out(training_df, promotion.split).select(
        "row_id",
        "label",
        *(
            best_class(model)["predicted"].alias(f"{name}_class")
            for name, model in models.items()
        ),
    )


def calibrate_confidence(spark: SparkSession, tables: str) -> DataFrame:
    """Calibrate the stored model; return raw and calibrated confidence for test and candidate rows."""
    training_df = inputs.training(spark, tables)
    store = inputs.create_serving_store(spark, tables)
    split = ordered_split(training_df)
    report = calibrate(training_df, store, "calibrated", split)
    test_df = training_df.filter(split.is_test).selectExpr(
        "row_id", "'test' AS role", "text"
    )
    candidates_df = inputs.candidates(spark, tables, "row_id").selectExpr(
        "row_id", "'candidate'", "text"
    )
    return predict(test_df.union(candidates_df), store.load()).select(
        "row_id",
        "role",
        "prediction",
        "confidence",
        best_class(store.load("calibrated"))["confidence"].alias(
            "calibrated_confidence"
        ),
        F.lit(report["temperature"]).alias("temperature"),
    )


def cross_validate_model(spark: SparkSession, tables: str) -> DataFrame:
    """Return out-of-fold predictions for all trusted listings, using five folds grouped by text."""
    out_of_fold_df = cross_validate(
        inputs.training(spark, tables), new_scratch_path(spark, "folds")
    )["rows"]
    label_probability = F.when(
        F.col("actual") == F.col("label"), F.col("actual_probability")
    )
    return out_of_fold_df.select(
        "row_id",
        "fold",
        "label",
        "predicted",
        label_probability.alias("label_probability"),
    )
