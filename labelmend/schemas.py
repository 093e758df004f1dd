"""Schemas of the listing tables and prediction files."""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple


@dataclass(frozen=True)
class FileLayout:
    """Required and optional columns to load from input files, as (name, type) pairs."""

    required: tuple[tuple[str, str], ...]
    optional: tuple[tuple[str, str], ...] = ()
    separator: str = ";"

    @property
    def types(self) -> dict[str, str]:
        return dict(self.required + self.optional)


LISTING_LAYOUT = FileLayout(
    required=(
        ("shop", "string"),
        ("item", "string"),
        ("title", "string"),
        ("note", "string"),
        ("category", "string"),
        ("segment", "string"),
        ("flagged", "int"),
    ),
    optional=(
        ("tax_code", "int"),
        ("price", "double"),
        ("in_stock", "boolean"),
        ("updated_at", "timestamp"),
    ),
)

# Schemas for a listing's state and for the revision feed messages that update it.
STATE_COLUMNS = tuple(LISTING_LAYOUT.types)
STATE_SCHEMA = ", ".join(
    f"{name} {data_type}" for name, data_type in LISTING_LAYOUT.types.items()
)
REVISION_SCHEMA = (
    f"revision_id bigint, {STATE_SCHEMA}, withdrawn boolean, received_at timestamp"
)


class AnswerColumns(NamedTuple):
    """Names of the key and predicted label columns in candidate and prediction files."""

    key: str = "pk"
    prediction: str = "prediction"


DEFAULT_PREDICTION_COLUMN_NAMES = AnswerColumns()
PREDICTION_COLUMNS = ("text", "prediction", "segment", "pk")
LINE_SCHEMA = "file_name string, record_no bigint, raw_record string"
