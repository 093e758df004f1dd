"""Data quality checks to run on the listings before the pipeline uses them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from labelmend.operators.prepare import build_candidate_set
from labelmend.queries import inputs
from labelmend.queries.sql_terms import BASE_CTES
from labelmend.reports import profiling


def key_audit(spark: SparkSession, tables: str) -> DataFrame:
    """Find null keys, duplicate keys, keys with conflicting rows and composite key collisions."""
    return profiling.key_audit(inputs.listings(spark, tables))


KEY_AUDIT_SQL = f"""{BASE_CTES}
SELECT pk, count(*) AS listings, min(row_id) AS first_row_id,
    count(DISTINCT (shop, item)) AS field_pairs,
    count(DISTINCT (title, note, category, segment, flagged)) AS contents,
    CASE WHEN pk IS NULL THEN 'missing' WHEN field_pairs > 1 THEN 'collision'
        WHEN contents > 1 THEN 'conflict' ELSE 'repeat' END AS problem
FROM source GROUP BY pk HAVING count(*) > 1 OR pk IS NULL"""


def conflicting_labels(spark: SparkSession, tables: str) -> DataFrame:
    """Find texts with multiple labels among the trusted listings, which indicates label noise."""
    return profiling.find_conflicting_labels(inputs.training(spark, tables))


CONFLICTING_LABELS_SQL = f"""{BASE_CTES}
SELECT text, CAST(sum(votes) AS BIGINT) AS listings, list(label ORDER BY label) AS labels,
    first(label ORDER BY votes DESC, label) AS majority_label,
    CAST(sum(votes) - max(votes) AS BIGINT) AS dissenting
FROM (SELECT lower(text) AS text, label, count(*) AS votes FROM trusted GROUP BY 1, 2)
WHERE text IS NOT NULL GROUP BY text HAVING count(*) > 1"""


def non_null_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Count rows and non-null values per column at each pipeline stage to locate data loss."""
    source_df = inputs.listings(spark, tables)
    candidates = build_candidate_set(source_df)
    stages = {
        "source": source_df,
        "candidates": candidates,
        "distinct_inputs": candidates.select("text", "category").distinct(),
        "predictions": inputs.load_stored_predictions(spark, tables).drop("file_name"),
    }
    return profiling.count_non_nulls(stages)


_STAGE_SQL = {
    "source": "SELECT * FROM listings",
    "candidates": "SELECT text, category, segment, pk FROM candidates",
    "distinct_inputs": "SELECT DISTINCT text, category FROM candidates",
    "predictions": "SELECT text, prediction, segment, pk FROM filed",
}
NON_NULL_COUNTS_SQL = BASE_CTES + "\nUNION ALL".join(
    f"""
SELECT '{stage}' AS stage, column_name, total_rows, non_null
FROM (SELECT count(*) AS total_rows, count(COLUMNS(*)) FROM ({subquery}))
UNPIVOT (non_null FOR column_name IN (COLUMNS(* EXCLUDE total_rows)))"""
    for stage, subquery in _STAGE_SQL.items()
)


def dataset_sizes(spark: SparkSession, tables: str) -> DataFrame:
    """Return the feature and target matrix shapes for each split and for the candidates."""
    return profiling.compute_dataset_sizes(inputs.listings(spark, tables))


DATASET_SIZES_SQL = f"""{BASE_CTES}
SELECT dataset, count(row_id) AS row_count, 1000 AS feature_width,
    CAST(coalesce(sum(len(slots)), 0) AS BIGINT) AS set_features,
    count(*) FILTER (len(slots) = 0) AS blank_rows,
    (SELECT CAST(count(*) AS INTEGER) FROM label_dictionary) AS target_width,
    (SELECT coalesce(max(label_id) + 1, 0) FROM label_dictionary WHERE training_rows > 0)
        AS class_count
FROM (SELECT unnest(['fit', 'validation', 'test', 'candidate']) AS dataset)
LEFT JOIN (SELECT row_id, slots, coalesce(split, 'candidate') AS dataset
    FROM bags LEFT JOIN trusted USING (row_id)) USING (dataset)
GROUP BY dataset"""
