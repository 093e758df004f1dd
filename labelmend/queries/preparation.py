"""Queries that derive the training set and the candidates from the listings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labelmend.core.scratch import new_scratch_path
from labelmend.functions.text import normalized_text, stringify
from labelmend.operators import prepare
from labelmend.plans.prepare import write_sets
from labelmend.queries import inputs
from labelmend.queries.sql_terms import BASE_CTES
from labelmend.roles import LISTING_ROLES, Roles

TARGET_SEGMENT = "islands"


def prepare_sets(spark: SparkSession, tables: str) -> DataFrame:
    """Write the training and candidate sets, and return each listing with its assigned set."""
    source_df = inputs.listings(spark, tables)
    write_sets(source_df, new_scratch_path(spark, "prepared"))
    candidates = prepare.build_candidate_set(source_df, keep=["row_id"])
    combined_df = prepare.union_sets(prepare.build_training_set(source_df), candidates)
    return combined_df.select("row_id", "set_name", "text", "category", "segment", "pk")


PREPARE_SETS_SQL = f"""{BASE_CTES}
SELECT row_id, if(is_candidate, 'candidate', 'training') AS set_name, text, category, segment,
    CASE WHEN is_candidate THEN pk END AS pk
FROM source"""


def composite_key(spark: SparkSession, tables: str) -> DataFrame:
    """Concatenate shop and item into a composite key, which is null if either field is null."""
    return prepare.with_key(inputs.listings(spark, tables)).select(
        "row_id", "shop", "item", "pk"
    )


COMPOSITE_KEY_SQL = f"{BASE_CTES} SELECT row_id, shop, item, pk FROM source"


def feature_text(spark: SparkSession, tables: str) -> DataFrame:
    """Concatenate title and note in two variants: one propagates nulls, the other skips them."""
    skip_null_roles = Roles(skip_null_text_fields=True)
    return inputs.listings(spark, tables).select(
        "row_id",
        LISTING_ROLES.text.alias("text"),
        skip_null_roles.text.alias("present_text"),
    )


FEATURE_TEXT_SQL = f"""{BASE_CTES}
SELECT row_id, text, concat_ws('_', title, note) AS present_text FROM source"""


def normalize_text(spark: SparkSession, tables: str) -> DataFrame:
    """Lowercase each listing's text for model input, replacing nulls with an empty string."""
    text = normalized_text(LISTING_ROLES.text)
    return inputs.listings(spark, tables).select("row_id", text.alias("text"))


NORMALIZE_TEXT_SQL = (
    f"{BASE_CTES} SELECT row_id, coalesce(lower(text), '') AS text FROM source"
)


def stringify_text(spark: SparkSession, tables: str) -> DataFrame:
    """Return each listing's text, replacing nulls with the string ``nan``."""
    text = stringify(LISTING_ROLES.text)
    return inputs.listings(spark, tables).select("row_id", text.alias("text"))


STRINGIFY_TEXT_SQL = (
    f"{BASE_CTES} SELECT row_id, coalesce(text, 'nan') AS text FROM source"
)


def normalize_label(spark: SparkSession, tables: str) -> DataFrame:
    """Return each listing's category and its normalized training label."""
    return prepare.with_label(
        inputs.listings(spark, tables).select("row_id", "category")
    )


NORMALIZE_LABEL_SQL = f"{BASE_CTES} SELECT row_id, category, label FROM source"


def training_projection(spark: SparkSession, tables: str) -> DataFrame:
    """Project all listings, trusted or not, to the training set schema."""
    return prepare.build_training_set(
        inputs.listings(spark, tables), trusted_only=False
    )


TRAINING_PROJECTION_SQL = (
    f"{BASE_CTES} SELECT row_id, text, category, segment FROM source"
)


def trusted_rows(spark: SparkSession, tables: str) -> DataFrame:
    """Return the training set: listings whose category is present and not flagged as incorrect."""
    return inputs.training(spark, tables)


TRUSTED_ROWS_SQL = f"{BASE_CTES} SELECT row_id, text, category, segment FROM trusted"


def drop_columns(spark: SparkSession, tables: str) -> DataFrame:
    """Union the training and candidate sets and drop the non-feature segment and key columns."""
    candidates = inputs.candidates(spark, tables, "row_id")
    return prepare.union_sets(inputs.training(spark, tables), candidates).drop(
        "segment", "pk"
    )


DROP_COLUMNS_SQL = f"""{BASE_CTES}
SELECT row_id, text, category, if(is_candidate, 'candidate', 'training') AS set_name FROM source"""


def repair_candidates(spark: SparkSession, tables: str) -> DataFrame:
    """Return the candidate set: listings whose category is missing or flagged as incorrect."""
    return inputs.candidates(spark, tables)


REPAIR_CANDIDATES_SQL = (
    f"{BASE_CTES} SELECT text, category, segment, pk FROM candidates"
)


def segment_filter(spark: SparkSession, tables: str) -> DataFrame:
    """Filter the candidates to the default segments."""
    return prepare.filter_segments(
        inputs.candidates(spark, tables), prepare.DEFAULT_SEGMENTS
    )


SEGMENT_FILTER_SQL = (
    f"{REPAIR_CANDIDATES_SQL} WHERE segment IN ('north', 'south', 'east')"
)


def training_scope(spark: SparkSession, tables: str) -> DataFrame:
    """Filter the training set to the default reference segments and the target, ``islands``."""
    return prepare.filter_training_scope(
        inputs.training(spark, tables), [TARGET_SEGMENT]
    )


TRAINING_SCOPE_SQL = (
    f"{TRUSTED_ROWS_SQL} WHERE segment IN ('north', 'south', 'east', 'islands')"
)


def scoped_training_rows(spark: SparkSession, tables: str) -> DataFrame:
    """Return normalized text and labels for all listings in the training scope, trusted or not."""
    scoped_df = prepare.filter_training_scope(
        training_projection(spark, tables), [TARGET_SEGMENT]
    )
    text = normalized_text(F.col("text")).alias("text")
    return prepare.with_label(scoped_df).select("row_id", text, "label")


SCOPED_TRAINING_ROWS_SQL = f"""{BASE_CTES}
SELECT row_id, coalesce(lower(text), '') AS text, label FROM source
WHERE segment IN ('north', 'south', 'east', 'islands')"""


def distinct_inputs(spark: SparkSession, tables: str) -> DataFrame:
    """Count the candidates for each distinct (text, category) pair."""
    return prepare.count_distinct_inputs(inputs.candidates(spark, tables))


DISTINCT_INPUTS_SQL = f"""{BASE_CTES}
SELECT coalesce(text, 'nan') AS text, category, count(*) AS candidates
FROM candidates GROUP BY 1, 2"""
