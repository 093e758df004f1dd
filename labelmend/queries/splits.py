"""Queries that split the trusted listings into training and test sets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labelmend.core.ranking import add_row_numbers
from labelmend.operators import splits
from labelmend.operators.prepare import with_label
from labelmend.queries import inputs
from labelmend.queries.sql_terms import BASE_CTES


def ordered_split(spark: SparkSession, tables: str) -> DataFrame:
    """Number trusted listings in source order and assign exact 72/8/20 fit/validation/test splits."""
    numbered_df = add_row_numbers(
        inputs.training(spark, tables).select("row_id"), ["row_id"], "row_no"
    )
    return numbered_df.withColumn(
        "split", splits.split_by_row_number(numbered_df, F.col("row_no")).name
    )


ORDERED_SPLIT_SQL = f"{BASE_CTES} SELECT row_id, row_no, split FROM trusted"


def validation_split(spark: SparkSession, tables: str) -> DataFrame:
    """Assign the first 90% of the training rows to the fit split and the rest to validation."""
    training_df = inputs.training(spark, tables)
    split = splits.ordered_split(training_df)
    return training_df.filter(split.is_training).select(
        "row_id", split.name.alias("split")
    )


VALIDATION_SPLIT_SQL = f"{BASE_CTES} SELECT row_id, split FROM training_rows"


def stratified_split(spark: SparkSession, tables: str) -> DataFrame:
    """Stratify by label so that the training and test sets have the same label distribution."""
    labeled_df = with_label(inputs.training(spark, tables))
    return splits.stratified_split(labeled_df.select("row_id", "label"))


STRATIFIED_SPLIT_SQL = f"""{BASE_CTES}
SELECT row_id, label,
    if(row_number() OVER (PARTITION BY label ORDER BY row_id)
        <= count(*) OVER (PARTITION BY label) * 8 // 10, 'training', 'test') AS split
FROM trusted"""


def shuffled_split(spark: SparkSession, tables: str) -> DataFrame:
    """Return a reproducible random split with exact sizes, for sources with a biased row order."""
    training_df = inputs.training(spark, tables)
    return training_df.select(
        "row_id", splits.shuffled_split(training_df).name.alias("split")
    )
