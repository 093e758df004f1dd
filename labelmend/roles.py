"""Mapping of source table columns to their roles in a job."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from labelmend.functions.columns import named
from labelmend.functions.text import concat_fields


@dataclass(frozen=True)
class Roles:
    """Maps each role in a job to source column names. The defaults match the listings table.

    Attributes:
        key_fields: Concatenated with ``_`` into ``pk``, the join key between predictions and rows.
        text_fields: Concatenated with ``_`` into ``text``, from which the label is predicted.
        label: The column to impute and audit. May be any type; it is compared as a string.
        flag: Equals 1 where the label was reported wrong. None to predict only missing labels.
        segment: The grouping column for scoped training and for prediction outputs.
        order: A unique, non-null integer column that orders the rows for dataset splitting.
        skip_null_text_fields: Skip null fields when building the text, instead of
            returning null if any field is null.
    """

    key_fields: tuple[str, ...] = ("shop", "item")
    text_fields: tuple[str, ...] = ("title", "note")
    label: str = "category"
    flag: str | None = "flagged"
    segment: str = "segment"
    order: str = "row_id"
    skip_null_text_fields: bool = False

    def check(self, source_df: DataFrame, ordered: bool = True) -> None:
        """Raise ``ValueError`` for missing columns, so a job fails before processing or writing."""
        required_cols = [
            *self.key_fields,
            *self.text_fields,
            self.label,
            self.flag,
            self.segment,
        ]
        if ordered:
            required_cols.append(self.order)
        missing_cols = [
            name
            for name in required_cols
            if name is not None and name not in source_df.columns
        ]
        if missing_cols:
            raise ValueError(
                f"The source lacks the columns {missing_cols}; it has {source_df.columns}"
            )

    @property
    def pk(self) -> Column:
        return concat_fields(*map(named, self.key_fields))

    @property
    def text(self) -> Column:
        return concat_fields(
            *map(named, self.text_fields), skip_nulls=self.skip_null_text_fields
        )

    @property
    def category(self) -> Column:
        return named(self.label).cast("string")

    @property
    def is_flagged(self) -> Column:
        """True where the flag is 1. Null-safe, so negating it keeps null and non-numeric flags."""
        if self.flag is None:
            return F.lit(False)
        return named(self.flag).try_cast("double").eqNullSafe(1)

    @property
    def is_candidate(self) -> Column:
        """True where the label must be predicted because it is null or flagged as wrong."""
        return self.is_flagged | named(self.label).isNull()


LISTING_ROLES = Roles()
REVISION_ROLES = Roles(order="revision_id")
