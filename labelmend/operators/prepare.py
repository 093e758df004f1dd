"""Build the training and candidate sets from a source table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from labelmend.functions.columns import named
from labelmend.functions.labels import normalize_label
from labelmend.functions.text import stringify
from labelmend.roles import LISTING_ROLES, Roles

DEFAULT_SEGMENTS = ("north", "south", "east")


def with_key(source: DataFrame, roles: Roles = LISTING_ROLES) -> DataFrame:
    """Add the composite key as the ``pk`` column."""
    return source.withColumn("pk", roles.pk)


def with_label(df: DataFrame) -> DataFrame:
    """Add the training target ``label`` by normalizing ``category``."""
    return df.withColumn("label", normalize_label("category"))


def filter_trusted_rows(source: DataFrame, roles: Roles = LISTING_ROLES) -> DataFrame:
    return source.filter(~roles.is_candidate)


def filter_candidate_rows(source: DataFrame, roles: Roles = LISTING_ROLES) -> DataFrame:
    return source.filter(roles.is_candidate)


def row_id(roles: Roles = LISTING_ROLES) -> Column:
    return named(roles.order).cast("bigint").alias("row_id")


def standardize_columns(
    source: DataFrame, roles: Roles = LISTING_ROLES, keep: Sequence[Column | str] = ()
) -> DataFrame:
    """Select the ``keep`` columns, followed by ``text``, ``category``, ``segment`` and ``pk``.

    Downstream steps use these standard names regardless of the source schema.
    """
    return source.select(
        *keep,
        roles.text.alias("text"),
        roles.category.alias("category"),
        named(roles.segment).cast("string").alias("segment"),
        roles.pk.alias("pk"),
    )


def build_training_set(
    source: DataFrame, roles: Roles = LISTING_ROLES, trusted_only: bool = True
) -> DataFrame:
    """Return the training rows as ``(row_id, text, category, segment)``.

    If ``trusted_only`` is False, the model also trains on labels reported as incorrect and learns
    to predict ``OTHER`` for the rows it is meant to impute.
    """
    df = filter_trusted_rows(source, roles) if trusted_only else source
    return standardize_columns(df, roles, [row_id(roles)]).drop("pk")


def build_candidate_set(
    source: DataFrame, roles: Roles = LISTING_ROLES, keep: Sequence[Column | str] = ()
) -> DataFrame:
    """Return ``(text, category, segment, pk)`` for rows whose label is missing or reported wrong."""
    return standardize_columns(filter_candidate_rows(source, roles), roles, keep)


def union_sets(training: DataFrame, candidates: DataFrame) -> DataFrame:
    """Union both sets, tagging each row with ``set_name`` and filling missing columns with null."""
    return training.withColumn("set_name", F.lit("training")).unionByName(
        candidates.withColumn("set_name", F.lit("candidate")), allowMissingColumns=True
    )


def parse_segments(segments_csv: str) -> list[str]:
    """Parse comma-separated names into a deduplicated, untrimmed list; use the defaults if empty."""
    return list(
        dict.fromkeys(segments_csv.split(",") if segments_csv else DEFAULT_SEGMENTS)
    )


def filter_segments(df: DataFrame, segments: Sequence[str | None] | None) -> DataFrame:
    """Filter to ``segments``, or return all rows if it is None. List None to match null segments."""
    if segments is None:
        return df
    in_segments = F.col("segment").isin([name for name in segments if name is not None])
    return df.filter(
        in_segments | F.col("segment").isNull() if None in segments else in_segments
    )


def filter_training_scope(
    df: DataFrame,
    targets: Sequence[str],
    reference_segments: Sequence[str] = (),
    all_data: bool = False,
) -> DataFrame:
    """Filter to the target and reference segments, unless ``all_data`` is set.

    An empty ``reference_segments`` falls back to ``DEFAULT_SEGMENTS``.
    """
    if all_data:
        return df
    return filter_segments(df, [*(reference_segments or DEFAULT_SEGMENTS), *targets])


def count_distinct_inputs(candidates: DataFrame) -> DataFrame:
    """Count the rows for each distinct ``(text, category)`` pair, treating null text as ``nan``."""
    text = stringify(F.col("text")).alias("text")
    return candidates.groupBy(text, "category").agg(F.count("*").alias("candidates"))
