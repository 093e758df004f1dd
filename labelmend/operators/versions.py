"""Select the latest version of each listing from the source and a revision feed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from labelmend.core.ranking import first_per_group
from labelmend.schemas import STATE_COLUMNS

KEY_COLUMNS = ("shop", "item")

# Highest values take precedence. A null timestamp is oldest, and "revision" sorts after "listing".
PRECEDENCE_COLUMNS = ("updated_at", "origin", "origin_id")


def has_full_key() -> Column:
    return F.col("shop").isNotNull() & F.col("item").isNotNull()


def is_withdrawn() -> Column:
    return F.col("withdrawn").eqNullSafe(True)


def listing_versions(listings: DataFrame) -> DataFrame:
    return _to_versions(listings, "listing", "row_id", F.lit(False))


def revision_versions(revisions: DataFrame) -> DataFrame:
    return _to_versions(revisions, "revision", "revision_id", is_withdrawn())


def get_latest_versions(versions: DataFrame) -> DataFrame:
    """Return the latest version of each key, which may be a withdrawal."""
    return first_per_group(
        versions, KEY_COLUMNS, [F.desc(name) for name in PRECEDENCE_COLUMNS]
    )


def get_newer_versions(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return the latest incoming version of each key, if it is newer than any stored version.

    Ties go to the stored version, so replaying the same versions returns no rows. ``stored`` holds
    the stored versions of the incoming keys; only its key and precedence columns are shuffled.
    """
    combined = incoming.withColumn("_stored", F.lit(False)).unionByName(
        stored.select(*KEY_COLUMNS, *PRECEDENCE_COLUMNS, F.lit(True).alias("_stored")),
        allowMissingColumns=True,
    )
    latest = first_per_group(
        combined,
        KEY_COLUMNS,
        [F.desc(name) for name in (*PRECEDENCE_COLUMNS, "_stored")],
    )
    return latest.filter(~F.col("_stored")).drop("_stored")


def _to_versions(
    df: DataFrame, origin: str, id_column: str, withdrawn: Column
) -> DataFrame:
    return df.select(
        *STATE_COLUMNS,
        F.lit(origin).alias("origin"),
        F.col(id_column).alias("origin_id"),
        withdrawn.alias("withdrawn"),
    )
