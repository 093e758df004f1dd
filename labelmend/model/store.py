"""Versioned classifier storage, with an alias that points to the version later runs load."""

from __future__ import annotations

import hashlib
import re
import uuid
from collections.abc import Iterator, Mapping
from datetime import datetime, timezone
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labelmend.core.storage import Folder
from labelmend.model.classifier import MAX_PARAMETERS, Classifier
from labelmend.model.network import Weights

LATEST_ALIAS = "latest"
MODELS_AT_ONCE = 8

_BUNDLE_PARTS = ("words", "classes", "weights")
_VALID_NAME_PATTERN = re.compile(r"[A-Za-z0-9][A-Za-z0-9._-]*")


def generate_version_name() -> str:
    """Generate a unique version name that sorts chronologically."""
    return f"{datetime.now(timezone.utc):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:6]}"


class ModelStore:
    """Stores the versions of one model under ``<root>/<model_name>/``.

    Each save writes its words, classes and weights as Parquet tables to a new directory under
    ``bundles/``, and only then writes a pointer file in ``names/``. Saves are therefore atomic: a
    name always resolves to three parts from the same save, and an interrupted save is not visible.
    ``fixed_name`` is the alias that points to the promoted version.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        model_name: str = "category",
        fixed_name: str = LATEST_ALIAS,
    ) -> None:
        self.spark = spark
        self.folder = Folder(spark, f"{root}/{_validate_name(model_name)}")
        self.fixed_name = _validate_name(fixed_name)

    def names(self) -> list[str]:
        """List all loadable names: the committed versions and the alias."""
        filenames = self.folder.names("names")
        return [
            name.removesuffix(".json") for name in filenames if name.endswith(".json")
        ]

    def has(self, name: str) -> bool:
        return self.folder.exists(_pointer_path(name))

    def require_free(self, version: str) -> None:
        """Raise ``FileExistsError`` if the name is taken or reserved. Versions are immutable."""
        if version == self.fixed_name or self.has(version):
            raise FileExistsError(
                f"The name {version!r} is already taken in {self.folder.path}"
            )

    def begin(self, version: str) -> StagedVersion:
        """Stage a new version whose parts can be written separately."""
        self.require_free(version)
        return StagedVersion(self.folder, version)

    def save(
        self, model: Classifier, version: str, metadata: Mapping | None = None
    ) -> None:
        """Save a version with optional metadata, such as metrics, without updating the alias."""
        staged = self.begin(version)
        staged.write_dictionaries(model)
        staged.write_weights(model)
        staged.commit(metadata)

    def promote(self, version: str) -> None:
        """Point the alias at a saved version. Promote an earlier version to roll back."""
        self.folder.write_json(_pointer_path(self.fixed_name), self.describe(version))

    def publish(
        self, model: Classifier, version: str, metadata: Mapping | None = None
    ) -> None:
        """Save a version and point the alias at it."""
        self.save(model, version, metadata)
        self.promote(version)

    def describe(self, name: str | None = None) -> dict:
        """Return the manifest for a name: ``version``, ``notes``, ``bundle`` and ``checksums``."""
        name = name or self.fixed_name
        manifest = self.folder.read_json(_pointer_path(name))
        if manifest is None:
            raise FileNotFoundError(f"{self.folder.path} holds no model named {name!r}")
        return manifest

    def load(self, name: str | None = None) -> Classifier:
        """Load a version (the alias by default), verifying the checksum of each part."""
        manifest = self.describe(name)
        words, classes, weights = (
            self._read_part(manifest, part) for part in _BUNDLE_PARTS
        )
        arrays = (
            values.values.to_numpy().reshape(shape.as_py())
            for shape, values in zip(weights["shape"], weights["values"])
        )
        return Classifier(
            words["word"].to_pylist(), classes["label"].to_pylist(), Weights(*arrays)
        )

    def table(self, part: str, name: str | None = None) -> DataFrame:
        """Read the ``words``, ``classes`` or ``weights`` of a saved model as a DataFrame."""
        return self.spark.read.parquet(
            self.folder / _part_path(self.describe(name)["bundle"], part)
        )

    def _read_part(self, manifest: dict, part: str) -> pa.Table:
        content = self.folder.read_bytes(_part_path(manifest["bundle"], part))
        if hashlib.sha256(content).hexdigest() != manifest["checksums"][part]:
            raise ValueError(
                f"The {part} of version {manifest['version']!r} are not the ones saved"
            )
        return pq.ParquetFile(pa.BufferReader(content)).read()


class StagedVersion:
    """An uncommitted model version. It cannot be loaded until ``commit`` is called."""

    def __init__(self, folder: Folder, version: str) -> None:
        self.folder = folder
        self.version = version
        self.bundle = f"{version}-{uuid.uuid4().hex}"
        self.checksums: dict[str, str] = {}

    def write_dictionaries(self, model: Classifier) -> None:
        slots = np.arange(1, len(model.words) + 1, dtype=np.int32)
        label_ids = np.arange(len(model.classes), dtype=np.int32)
        self._write(
            "words", {"word": pa.array(model.words, pa.string()), "slot": slots}
        )
        self._write("classes", {"label": list(model.classes), "label_id": label_ids})

    def write_weights(self, model: Classifier) -> None:
        columns = {
            "part": list(Weights._fields),
            "shape": [param.shape for param in model.weights],
            "values": [param.ravel() for param in model.weights],
        }
        self._write("weights", columns)

    def commit(self, metadata: Mapping | None = None) -> None:
        missing_parts = [part for part in _BUNDLE_PARTS if part not in self.checksums]
        if missing_parts:
            raise ValueError(
                f"Version {self.version!r} still lacks its {' and '.join(missing_parts)}"
            )
        manifest = {
            "version": self.version,
            "notes": dict(metadata or {}),
            "bundle": self.bundle,
            "checksums": self.checksums,
        }
        self.folder.write_json(_pointer_path(self.version), manifest)

    def _write(self, part: str, columns: Mapping[str, object]) -> None:
        buffer = pa.BufferOutputStream()
        pq.write_table(pa.table(columns), buffer)
        content = buffer.getvalue().to_pybytes()
        self.folder.create(_part_path(self.bundle, part), content)
        self.checksums[part] = hashlib.sha256(content).hexdigest()


def load_model_from_table(
    models_df: DataFrame, version: str = LATEST_ALIAS
) -> Classifier:
    """Load a model from a table with one row per ``model_version``, stored in array columns."""
    num_params = (F.size("hidden_weights") + F.size("classes")).cast("long") * F.size(
        "hidden_bias"
    )
    model_table = (
        models_df.filter(
            (F.col("model_version") == version) & (num_params <= MAX_PARAMETERS)
        )
        .select(
            "words",
            "classes",
            F.flatten("hidden_weights"),
            "hidden_bias",
            F.flatten("output_weights"),
            "output_bias",
        )
        .toArrow()
    )
    if model_table.num_rows != 1:
        raise LookupError(
            f"Expected one model {version!r} of at most {MAX_PARAMETERS} weights, "
            f"found {model_table.num_rows}"
        )
    words, classes, *arrays = (column[0].values for column in model_table.columns)
    hidden, hidden_bias, output, output_bias = (array.to_numpy() for array in arrays)
    hidden = hidden.reshape(-1, len(hidden_bias))
    output = output.reshape(len(hidden_bias), -1)
    weights = Weights(hidden, hidden_bias, output, output_bias)
    return Classifier(words.to_pylist(), classes.to_pylist(), weights)


def load_models_from_table(models_df: DataFrame) -> Iterator[dict[str, Classifier]]:
    """Yield all models in the table, keyed by version, in batches of up to ``MODELS_AT_ONCE``."""
    versions = (
        version for (version,) in models_df.select("model_version").toLocalIterator()
    )
    for version_batch in batched(versions, MODELS_AT_ONCE):
        yield {
            version: load_model_from_table(models_df, version)
            for version in version_batch
        }


def _validate_name(name: str) -> str:
    if not _VALID_NAME_PATTERN.fullmatch(name):
        raise ValueError(
            f"{name!r} is not a valid name: use letters, digits, '.', '_' and '-'"
        )
    return name


def _pointer_path(name: str) -> str:
    return f"names/{_validate_name(name)}.json"


def _part_path(bundle: str, part: str) -> str:
    return f"bundles/{bundle}/{part}.parquet"
