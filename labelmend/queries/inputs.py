"""Loaders for the tables and models that the queries use."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from labelmend.core.scratch import new_scratch_path
from labelmend.model.classifier import Classifier
from labelmend.model.store import LATEST_ALIAS, ModelStore, load_model_from_table
from labelmend.operators.prepare import (
    build_candidate_set,
    build_training_set,
    with_label,
)
from labelmend.operators.splits import ordered_split
from labelmend.sources.prediction_files import parse_valid_predictions, read_lines
from labelmend.sources.tables import load_table


def listings(spark: SparkSession, tables: str) -> DataFrame:
    """Load the source table of shop listings, some with a missing or incorrect category."""
    return load_table(spark, tables, "listings")


def revisions(spark: SparkSession, tables: str) -> DataFrame:
    """Load the change feed of new, updated and withdrawn listings."""
    return load_table(spark, tables, "listing_revisions")


def export_files(spark: SparkSession, tables: str) -> DataFrame:
    """Load additional listings stored as raw plain or gzipped CSV files, one file per row."""
    return load_table(spark, tables, "export_files")


def load_prediction_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Load the prediction output of a previous run, one CSV record per row."""
    return load_table(spark, tables, "prediction_records")


def stored_models(spark: SparkSession, tables: str) -> DataFrame:
    """Load the trained classifiers, one per row."""
    return load_table(spark, tables, "stored_models")


def model(spark: SparkSession, tables: str, version: str = LATEST_ALIAS) -> Classifier:
    return load_model_from_table(stored_models(spark, tables), version)


def training(spark: SparkSession, tables: str) -> DataFrame:
    """Load all trusted listings."""
    return build_training_set(listings(spark, tables))


def load_training_rows(spark: SparkSession, tables: str) -> DataFrame:
    """Load the trusted listings with their ``label``, excluding the test set."""
    trusted_df = training(spark, tables)
    return with_label(trusted_df.filter(ordered_split(trusted_df).is_training))


def candidates(spark: SparkSession, tables: str, *extra_columns: str) -> DataFrame:
    return build_candidate_set(listings(spark, tables), keep=extra_columns)


def load_stored_predictions(spark: SparkSession, tables: str) -> DataFrame:
    """Load the valid predictions from the previous run."""
    return parse_valid_predictions(read_lines(load_prediction_lines(spark, tables)))


def create_empty_store(spark: SparkSession, model_name: str = "category") -> ModelStore:
    return ModelStore(spark, new_scratch_path(spark, "models"), model_name)


def create_serving_store(spark: SparkSession, tables: str) -> ModelStore:
    """Create a store that serves the latest model in ``tables`` as version ``imported``."""
    store = create_empty_store(spark)
    store.publish(model(spark, tables), "imported")
    return store
