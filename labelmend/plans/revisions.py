"""Tables maintained incrementally from a change feed of listing inserts, updates and deletes."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from labelmend.core.scratch import working_table
from labelmend.model.classifier import Classifier
from labelmend.model.scoring import predict_where
from labelmend.operators.reconcile import flag_discrepancies
from labelmend.operators.versions import (
    KEY_COLUMNS,
    PRECEDENCE_COLUMNS,
    has_full_key,
    listing_versions,
    get_newer_versions,
    get_latest_versions,
    revision_versions,
)
from labelmend.roles import LISTING_ROLES
from labelmend.schemas import STATE_SCHEMA
from labelmend.sources.keyed_table import KeyedTable

_ORIGIN_SCHEMA = "origin string, origin_id bigint, withdrawn boolean"
_VERSION_SCHEMA = f"{STATE_SCHEMA}, {_ORIGIN_SCHEMA}"
_AUDIT_COLUMNS = ("category", "prediction", "discrepancy")


class CurrentListings:
    """The latest version of each listing, regardless of how revisions are ordered or batched.

    A withdrawn key is kept as a tombstone, so a late-arriving older revision cannot reinsert
    it. Rows with an incomplete key are quarantined in ``keyless``.
    """

    schema = _VERSION_SCHEMA

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.table = KeyedTable(spark, f"{path}/table", self.schema, KEY_COLUMNS)
        self.keyless = KeyedTable(
            spark, f"{path}/quarantine", _VERSION_SCHEMA, PRECEDENCE_COLUMNS[1:]
        )

    def load(self, listings: DataFrame) -> None:
        """Run the initial load from the source table."""
        with self._finished(
            get_latest_versions(self._admit(listing_versions(listings)))
        ) as df:
            self.table.load(df)

    def apply(self, revisions: DataFrame) -> DataFrame:
        """Upsert revisions and return the versions that were applied. This is idempotent."""
        incoming_df = self._admit(revision_versions(revisions))
        with self._finished(
            get_newer_versions(self.table.rows_for(incoming_df), incoming_df)
        ) as df:
            return self.table.merge(df)

    def read(self, keys_df: DataFrame | None = None) -> DataFrame:
        """Return all active listings, or only those whose key appears in ``keys_df``."""
        df = self.table.read() if keys_df is None else self.table.rows_for(keys_df)
        return df.filter(~F.col("withdrawn")).drop("withdrawn")

    def _admit(self, versions: DataFrame) -> DataFrame:
        """Quarantine versions with an incomplete key and return the rest."""
        invalid_df = versions.filter(~has_full_key())
        if not invalid_df.isEmpty():
            self.keyless.merge(invalid_df.distinct())
        return versions.filter(has_full_key())

    @contextmanager
    def _finished(self, latest_df: DataFrame) -> Iterator[DataFrame]:
        """Yield the latest versions as output rows, which must be written inside the block."""
        yield latest_df


class CurrentAudit(CurrentListings):
    """The category, prediction and discrepancy flag for the latest version of each listing.

    Predictions run only on the versions being applied, so a merge never scores unchanged keys.
    """

    schema = (
        "shop string, item string, segment string, category string, prediction string, "
        f"discrepancy int, updated_at timestamp, {_ORIGIN_SCHEMA}"
    )

    def __init__(self, spark: SparkSession, path: str, model: Classifier) -> None:
        super().__init__(spark, path)
        self.model = model

    def _admit(self, versions: DataFrame) -> DataFrame:
        """Quarantine incomplete keys and keep text only for active candidates to shuffle less."""
        needs_prediction = LISTING_ROLES.is_candidate & ~F.col("withdrawn")
        text = F.when(needs_prediction, LISTING_ROLES.text).alias("text")
        columns = [
            *KEY_COLUMNS,
            *PRECEDENCE_COLUMNS,
            "withdrawn",
            "segment",
            "category",
        ]
        return (
            super()
            ._admit(versions)
            .select(*columns, needs_prediction.alias("wanted"), text)
        )

    @contextmanager
    def _finished(self, latest_df: DataFrame) -> Iterator[DataFrame]:
        with working_table(latest_df) as df:
            yield flag_discrepancies(predict_where(df, F.col("wanted"), self.model))


def compute_audit_changes(previous_df: DataFrame, applied_df: DataFrame) -> DataFrame:
    """Return the inserts, updates and deletes that the applied versions make to an audit."""

    def flatten_struct(prefix: str) -> list[Column]:
        return [
            F.col(prefix)[name].alias(f"{prefix}_{name}") for name in _AUDIT_COLUMNS
        ]

    state = F.struct(*_AUDIT_COLUMNS)
    new_df = applied_df.select(
        *KEY_COLUMNS, F.when(~F.col("withdrawn"), state).alias("new")
    )
    old_df = previous_df.join(applied_df, list(KEY_COLUMNS), "left_semi").select(
        *KEY_COLUMNS, state.alias("old")
    )
    change_type = (
        F.when(F.isnull("old"), "insert")
        .when(F.isnull("new"), "delete")
        .otherwise("update")
    )
    return (
        new_df.join(old_df, list(KEY_COLUMNS), "left")
        .filter(~F.col("old").eqNullSafe(F.col("new")))
        .select(
            *KEY_COLUMNS,
            change_type.alias("change_type"),
            *flatten_struct("old"),
            *flatten_struct("new"),
        )
    )
