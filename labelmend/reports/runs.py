"""Reports on a completed prediction run: label changes, coverage and hit rate.

``predictions_df`` holds the stored predictions as ``(file_name, text, prediction, segment, pk)``.
``audited_df`` is the source table with ``prediction`` and ``discrepancy`` columns added.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from labelmend.core.joins import lookup_join
from labelmend.core.ranking import first_per_group
from labelmend.functions.labels import discrepancy
from labelmend.functions.measures import total
from labelmend.operators.prepare import build_candidate_set, row_id, filter_trusted_rows
from labelmend.operators.reconcile import resolve_predictions
from labelmend.operators.versions import is_withdrawn
from labelmend.roles import LISTING_ROLES, Roles


def summarize_discrepancies(
    audited_df: DataFrame, owner: str, roles: Roles = LISTING_ROLES
) -> DataFrame:
    """Count missing, flagged, filled and mismatched labels in a cube over owner and segment."""
    is_missing = roles.category.isNull()
    has_prediction = F.col("prediction").isNotNull()
    has_discrepancy = F.col("discrepancy") == 1
    matches_ignoring_case = (
        discrepancy(roles.category, F.col("prediction"), ignore_case=True) == 0
    )
    metric_conditions = {
        "listings": F.lit(True),
        "missing": is_missing,
        "flagged_rows": roles.is_flagged,
        "predicted": has_prediction,
        "filled": has_prediction & is_missing,
        "discrepancies": has_discrepancy,
        "case_only": has_discrepancy & matches_ignoring_case,
    }
    # Pre-aggregate to the finest grain, because cube replicates its input once per grouping set.
    preaggregated_df = audited_df.groupBy(owner, roles.segment).agg(
        *(
            F.count_if(condition).alias(name)
            for name, condition in metric_conditions.items()
        )
    )
    level_names = F.lit([f"{owner}_{roles.segment}", owner, roles.segment, "total"])
    summary_df = preaggregated_df.cube(owner, roles.segment).agg(
        F.get(level_names, F.grouping_id().cast("int")).alias("level"),
        *(F.sum(name).alias(name) for name in metric_conditions),
    )
    return summary_df.select("level", owner, roles.segment, *metric_conditions)


def count_label_transitions(
    audited_df: DataFrame, owner: str, roles: Roles = LISTING_ROLES
) -> DataFrame:
    """Count rows and distinct owners per (current label, prediction) pair."""
    transitions_df = (
        audited_df.dropna(subset="prediction")
        .groupBy(F.upper(roles.category).alias("from_category"), "prediction")
        .agg(F.count("*").alias("listings"), F.count_distinct(owner).alias("owners"))
    )
    category_total = F.sum("listings").over(Window.partitionBy("from_category"))
    return transitions_df.withColumn("share", F.col("listings") / category_total)


def find_duplicate_keys(
    source_df: DataFrame, predictions_df: DataFrame, roles: Roles = LISTING_ROLES
) -> DataFrame:
    """Return duplicate prediction keys and the ``extra_rows`` their join fan-out would add."""
    duplicate_keys_df = (
        predictions_df.dropna(subset="pk")
        .groupBy("pk")
        .agg(
            F.count("*").alias("records"),
            F.count_distinct("file_name").alias("files"),
            F.sort_array(F.collect_set("prediction")).alias("predictions"),
        )
        .filter(F.col("records") > 1)
    )
    source_counts_df = source_df.groupBy(roles.pk.alias("pk")).count()
    listing_count = F.coalesce("count", F.lit(0))
    return duplicate_keys_df.join(source_counts_df, "pk", "left").select(
        *duplicate_keys_df.columns,
        (F.size("predictions") > 1).alias("conflicting"),
        listing_count.alias("listings"),
        (listing_count * (F.col("records") - 1)).alias("extra_rows"),
    )


def compute_prediction_coverage(
    source_df: DataFrame, predictions_df: DataFrame, roles: Roles = LISTING_ROLES
) -> DataFrame:
    """Count candidates by prediction status, and predictions with no source row, per segment."""
    candidates_df = build_candidate_set(source_df, roles, [row_id(roles)]).select(
        "row_id", "segment", "pk"
    )
    has_key = F.col("pk").isNotNull()
    is_conflicting = F.col("conflicting")
    candidate_counts_df = (
        lookup_join(
            candidates_df,
            resolve_predictions(predictions_df).select("pk", "conflicting"),
            "pk",
        )
        .groupBy("segment")
        .agg(
            F.count("*").alias("candidates"),
            F.count_if(~has_key).alias("keyless"),
            F.count_if(has_key & is_conflicting.isNull()).alias("unanswered"),
            F.count_if(~is_conflicting).alias("answered"),
            F.count_if(is_conflicting).alias("conflicting"),
        )
    )
    source_keys_df = (
        source_df.select(roles.pk.alias("pk"))
        .distinct()
        .withColumn("held", F.lit(True))
    )
    prediction_counts_df = (
        predictions_df.groupBy("segment", "pk")
        .agg(F.count("*").alias("records"))
        .join(source_keys_df, "pk", "left")
        .select(
            "segment",
            "records",
            F.when(F.isnull("held"), F.col("records")).alias("orphans"),
        )
    )
    combined_df = candidate_counts_df.unionByName(
        prediction_counts_df, allowMissingColumns=True
    )
    return combined_df.groupBy("segment").agg(
        *(total(name).alias(name) for name in combined_df.columns[1:])
    )


def compute_hit_rate(
    predictions_df: DataFrame, revisions_df: DataFrame, roles: Roles = LISTING_ROLES
) -> DataFrame:
    """Compute how often each predicted label matches the first trusted revision of its key."""
    trusted_labels_df = filter_trusted_rows(
        revisions_df.filter(~is_withdrawn()), roles
    ).select(
        roles.pk.alias("pk"),
        F.upper(roles.category).alias("verdict"),
        "received_at",
        "revision_id",
    )
    ground_truth_df = first_per_group(
        trusted_labels_df, ["pk"], [F.asc("received_at"), F.asc("revision_id")]
    )
    resolved_df = resolve_predictions(predictions_df).dropna(subset="prediction")
    hit_count = F.count_if(F.col("verdict") == F.col("prediction"))
    return (
        resolved_df.join(ground_truth_df, "pk", "left")
        .groupBy("prediction")
        .agg(
            F.count("*").alias("predicted_keys"),
            F.count("verdict").alias("judged"),
            hit_count.alias("hits"),
            F.try_divide(hit_count, F.count("verdict")).alias("hit_rate"),
        )
    )
