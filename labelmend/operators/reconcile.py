"""Join predictions back to their source rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labelmend.core.joins import skewed_left_join, lookup_join
from labelmend.core.scratch import materialize
from labelmend.functions.labels import discrepancy
from labelmend.operators.prepare import with_key
from labelmend.roles import LISTING_ROLES, Roles


def with_segment(df: DataFrame, segment: str) -> DataFrame:
    return df.withColumn("segment", F.lit(segment))


def join_keys_by_text(text_predictions: DataFrame, candidates: DataFrame) -> DataFrame:
    """Left join on ``text`` to add the ``pk`` and ``own_segment`` of every matching candidate.

    ``matched`` is ``both``, or ``left_only`` if no candidate has that text.
    """
    keys = candidates.select(
        "text", "pk", F.col("segment").alias("own_segment")
    ).distinct()
    joined = skewed_left_join(
        text_predictions, keys.withColumn("matched", F.lit("both")), "text"
    )
    return joined.fillna({"matched": "left_only"})


def resolve_predictions(predictions: DataFrame) -> DataFrame:
    """Return one row per predicted ``pk``, with a null ``prediction`` if it is ``conflicting``.

    Comparing the min (``lowest``) and max (``highest``) detects conflicts in constant space per key.
    """
    non_null = predictions.dropna(subset=["pk", "prediction"])
    min_max = non_null.groupBy("pk").agg(
        F.min("prediction").alias("lowest"), F.max("prediction").alias("highest")
    )
    has_conflict = F.col("lowest") != F.col("highest")
    return min_max.withColumns(
        {
            "prediction": F.when(~has_conflict, F.col("lowest")),
            "conflicting": has_conflict,
        }
    )


def find_conflicts(resolved: DataFrame) -> DataFrame:
    """Return the keys with conflicting predictions, each with its min and max prediction."""
    return resolved.filter("conflicting").select("pk", "lowest", "highest")


def audit(
    source: DataFrame,
    resolved: DataFrame,
    roles: Roles = LISTING_ROLES,
    ignore_case: bool = False,
) -> DataFrame:
    """Return each source row exactly once, with ``pk``, ``prediction`` and ``discrepancy`` added."""
    predictions = resolved.select("pk", "prediction")
    joined = lookup_join(
        _drop_audit_columns(source, roles), predictions, "pk", row_id=roles.order
    )
    return flag_discrepancies(joined, roles, ignore_case)


def enrich_with_predictions(
    source: DataFrame, predictions: DataFrame, roles: Roles = LISTING_ROLES
) -> DataFrame:
    """Like ``audit``, but return one row per prediction, including duplicates and conflicts."""
    # Materialize a unique ID per row so that even identical records get different salts.
    unique_id = F.monotonically_increasing_id().alias("_copy")
    with_ids = predictions.select("pk", "prediction", unique_id)
    joined = skewed_left_join(
        _drop_audit_columns(source, roles), materialize(with_ids, "filed"), "pk"
    )
    return flag_discrepancies(joined.drop("_copy"), roles)


def flag_discrepancies(
    df: DataFrame, roles: Roles = LISTING_ROLES, ignore_case: bool = False
) -> DataFrame:
    flag = discrepancy(roles.category, F.col("prediction"), ignore_case)
    return df.withColumn("discrepancy", flag)


def _drop_audit_columns(source: DataFrame, roles: Roles) -> DataFrame:
    """Drop any result columns left by a previous audit and add ``pk``."""
    return with_key(source.drop("prediction", "discrepancy"), roles)
