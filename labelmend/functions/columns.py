"""Helpers for column references and literals."""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def named(name: str) -> Column:
    """Reference a column by its exact name, escaping any dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def array_literal(values: Sequence[object], element_type: str) -> Column:
    """Build an array literal without making one Py4J call per element."""
    return F.from_json(F.lit(json.dumps(list(values))), f"array<{element_type}>")


def with_optimization_barrier(value: Column) -> Column:
    """Wrap an expression in an optimization barrier so downstream filters do not recompute it."""
    return F.explode(F.array(value))
