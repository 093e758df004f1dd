"""Queries that apply the revision feed to stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from labelmend.core.scratch import new_scratch_path
from labelmend.plans.revisions import (
    CurrentAudit,
    CurrentListings,
    compute_audit_changes,
)
from labelmend.queries import inputs
from labelmend.queries.sql_terms import DISCREPANCY_SQL, BASE_CTES, scores

_VERSIONS = f"""{BASE_CTES},
versions AS (
    SELECT *, row_number() OVER (PARTITION BY shop, item
        ORDER BY updated_at DESC NULLS LAST, origin = 'revision' DESC, origin_id DESC) AS age
    FROM (SELECT *, 'listing' AS origin, row_id AS origin_id, true AS is_live FROM source
        UNION ALL BY NAME SELECT *, 'revision' AS origin, revision_id AS origin_id FROM revisions)
    WHERE shop IS NOT NULL AND item IS NOT NULL)"""


def merge_revisions(spark: SparkSession, tables: str) -> DataFrame:
    """Merge the revisions: upsert new and changed listings and delete withdrawn ones."""
    listings_table = CurrentListings(spark, new_scratch_path(spark, "listings"))
    listings_table.load(inputs.listings(spark, tables))
    listings_table.apply(inputs.revisions(spark, tables))
    return listings_table.read()


MERGE_REVISIONS_SQL = f"""{_VERSIONS}
SELECT shop, item, title, note, category, segment, flagged, tax_code, price, in_stock, updated_at,
    origin, origin_id
FROM versions WHERE age = 1 AND is_live"""


def incremental_audit(spark: SparkSession, tables: str) -> DataFrame:
    """Update a stored audit incrementally, scoring only the revisions, and return the changes."""
    audit_table = CurrentAudit(
        spark, new_scratch_path(spark, "audit"), inputs.model(spark, tables)
    )
    audit_table.load(inputs.listings(spark, tables))
    revisions_df = inputs.revisions(spark, tables)
    before_df = audit_table.read(revisions_df)
    return compute_audit_changes(before_df, audit_table.apply(revisions_df))


INCREMENTAL_AUDIT_SQL = f"""{_VERSIONS},
wanted AS (SELECT * FROM versions WHERE is_candidate), {scores("scored", "wanted")},
audits AS (
    SELECT *, {DISCREPANCY_SQL} FROM versions
    LEFT JOIN (SELECT origin, origin_id, upper(predicted) AS prediction FROM scored_rows)
    USING (origin, origin_id)),
earlier AS (
    SELECT * FROM audits WHERE origin = 'listing'
    QUALIFY age = min(age) OVER (PARTITION BY shop, item)),
later AS (SELECT * FROM audits WHERE age = 1 AND is_live)
SELECT shop, item,
    CASE WHEN a.age IS NULL THEN 'insert' WHEN b.age IS NULL THEN 'delete' ELSE 'update' END
        AS change_type,
    a.category AS old_category, a.prediction AS old_prediction, a.discrepancy AS old_discrepancy,
    b.category AS new_category, b.prediction AS new_prediction, b.discrepancy AS new_discrepancy
FROM earlier a FULL JOIN later b USING (shop, item)
WHERE a.age IS NULL OR b.age IS NULL
    OR a.category IS DISTINCT FROM b.category OR a.prediction IS DISTINCT FROM b.prediction"""
