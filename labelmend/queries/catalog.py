"""Look up the predefined queries and their reference SQL by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from labelmend.queries import (
    data_quality,
    estimates,
    evaluation,
    features,
    files,
    prediction,
    preparation,
    reconciliation,
    review,
    revisions,
    splits,
    streams,
    training,
)

Query = Callable[[SparkSession, str], DataFrame]

_QUERY_MODULES = (
    preparation,
    data_quality,
    splits,
    features,
    training,
    prediction,
    review,
    evaluation,
    reconciliation,
    files,
    revisions,
    streams,
    estimates,
)


def get_all_queries() -> dict[str, Query]:
    """Return every public function defined in the query modules, keyed by name."""
    return {
        name: member
        for module in _QUERY_MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and name[0] != "_"
    }


def get_reference_sql(query: Query) -> str | None:
    """Return the equivalent DuckDB SQL for a query, or None if it has none."""
    return getattr(inspect.getmodule(query), f"{query.__name__.upper()}_SQL", None)
