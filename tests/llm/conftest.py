"""Shared fixtures for the corpus tests."""

from __future__ import annotations

from collections.abc import Callable

import pytest
from pyspark.sql import DataFrameWriter

from tests.llm.corpus import get_executed_plan


@pytest.fixture(autouse=True)
def few_partitions(request: pytest.FixtureRequest) -> None:
    if "spark" in request.fixturenames:
        configure = request.getfixturevalue("configure")
        configure("spark.sql.shuffle.partitions", 3)


@pytest.fixture
def written_plans(monkeypatch: pytest.MonkeyPatch) -> list[str]:
    """Capture the physical plan of every Parquet write during the test."""
    plans: list[str] = []
    original_write: Callable = DataFrameWriter.parquet

    def capture_plan_and_write(
        writer: DataFrameWriter, *args: object, **kwargs: object
    ) -> None:
        plans.append(get_executed_plan(writer._df))
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    return plans
