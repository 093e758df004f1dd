"""Approximate queries that run in bounded memory. Tests verify their error bounds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from labelmend.model.scoring import predict
from labelmend.queries import inputs
from labelmend.reports import sketches


def approx_scoring_workload(spark: SparkSession, tables: str) -> DataFrame:
    """Estimate the number of distinct texts and keys to score, per segment and overall."""
    return sketches.estimate_scoring_workload(inputs.candidates(spark, tables))


def approx_vocabulary(spark: SparkSession, tables: str) -> DataFrame:
    """Estimate the top 999 words in the trusted listings without counting every distinct word."""
    return sketches.estimate_frequent_words(inputs.training(spark, tables))


def approx_confidence_quantiles(spark: SparkSession, tables: str) -> DataFrame:
    """Estimate confidence quantiles per predicted category, for setting review thresholds."""
    predictions_df = predict(
        inputs.candidates(spark, tables), inputs.model(spark, tables)
    )
    return sketches.estimate_confidence_quantiles(predictions_df)
