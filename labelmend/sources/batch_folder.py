"""An append-only sink with exactly-once semantics per batch ID."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from labelmend.core.storage import Folder

_PROGRESS_FILE = "_progress.json"


class BatchFolder:
    """Parquet sink partitioned as ``batch=<n>/``. Requires a single writer and ascending batch IDs.

    Writes are idempotent: a batch retried after a crash overwrites its previous attempt. Readers
    see only committed batches.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.folder = Folder(spark, path)

    def last_batch(self) -> int:
        """Return the ID of the last committed batch, or -1 if there is none."""
        return self.folder.read_json(_PROGRESS_FILE, {"batch": -1})["batch"]

    def append(
        self, df: DataFrame, batch_id: int, partition_by: Sequence[str] = ()
    ) -> None:
        df.write.partitionBy(*partition_by).save(
            self.folder / f"batch={batch_id}",
            format="parquet",
            mode="overwrite",
            partitionOverwriteMode="static",
        )
        self.folder.write_json(
            _PROGRESS_FILE, {"batch": batch_id, "schema": df.schema.jsonValue()}
        )

    def read(self) -> DataFrame:
        """Read all committed batches."""
        progress = self.folder.read_json(_PROGRESS_FILE)
        if progress is None:
            raise FileNotFoundError(f"No batch has been written to {self.folder.path}")
        schema = StructType.fromJson(progress["schema"])
        columns = schema.fieldNames()
        df = self.spark.read.schema(schema.add("batch", "long")).parquet(
            self.folder.path
        )
        return df.filter(F.col("batch") <= progress["batch"]).select(*columns)
