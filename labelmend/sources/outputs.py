"""Overwrite protection that every job applies before replacing a named output."""

from __future__ import annotations

from urllib.parse import unquote, urlparse

from pyspark.sql import DataFrame

from labelmend.core.storage import Folder


def reserve_output_path(df: DataFrame, folder: str, name: str) -> str:
    """Check that ``df`` can safely be written as the output ``name`` and return its path.

    The first call creates a hidden marker file next to the output. Raises ``FileExistsError`` if
    the path exists without a marker, meaning labelmend did not write it, or if ``df`` reads from it.
    """
    parent = Folder(df.sparkSession, folder)
    marker = f".{name}.labelmend"
    if parent.exists(name):
        if not parent.exists(marker):
            raise FileExistsError(
                f"{parent / name} exists and is not the output of an earlier run"
            )
        output_prefix = f"{parent.absolute_path()}/{name}/"
        if any(
            unquote(urlparse(file).path).startswith(output_prefix)
            for file in df.inputFiles()
        ):
            raise FileExistsError(
                f"{parent / name} is an input of this job; choose another output"
            )
    elif not parent.exists(marker):
        parent.create(marker, b"")
    return parent / name
