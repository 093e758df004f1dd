"""Base class for streaming jobs, handling checkpointing, triggers and micro-batch processing."""

from __future__ import annotations

import uuid
from abc import ABC, abstractmethod
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

# Deduplication state (revision IDs) can outgrow the executor heap, so it is stored in RocksDB.
_ROCKSDB_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


class StreamJob(ABC):
    """A streaming job that stores its outputs and checkpoint under ``output``.

    On restart Spark replays the unfinished micro-batch with the same batch ID. ``process`` must be
    idempotent to provide exactly-once semantics.
    """

    def __init__(self, spark: SparkSession, output: str) -> None:
        self.spark = spark
        self.output = output

    def select(self, stream_df: DataFrame) -> DataFrame:
        """Apply streaming transformations, such as filters and cross-batch deduplication."""
        return stream_df

    @abstractmethod
    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        """Process one micro-batch of selected rows and write the results."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the job's current result."""

    def start(self, stream_df: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the query with a trigger interval such as ``"1 minute"``, or else ``availableNow``."""
        trigger = {"processingTime": every} if every else {"availableNow": True}
        writer = (
            self.select(stream_df)
            .writeStream.foreachBatch(self._run_batch)
            .option("checkpointLocation", f"{self.output}/_checkpoint")
            .trigger(**trigger)
        )
        with _with_default_conf(self.spark, _ROCKSDB_STATE_STORE_CONF):
            return writer.start()

    def catch_up(self, stream_df: DataFrame) -> DataFrame:
        """Process everything that has arrived since the last run and return the result."""
        self.start(stream_df).awaitTermination()
        return self.read()

    def _run_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        # A stateful stream runs in a cloned session with adaptive query execution disabled.
        # Reading the batch through a global temp view restores the job's config for joins and writes.
        view_name = f"batch_{uuid.uuid4().hex}"
        batch_df.persist().createGlobalTempView(view_name)
        try:
            # Evaluate every partition, even on a replay: state is committed only for those read.
            batch_df.count()
            self.process(self.spark.table(f"global_temp.{view_name}"), batch_id)
        finally:
            batch_df.unpersist()
            self.spark.catalog.dropGlobalTempView(view_name)


@contextmanager
def _with_default_conf(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply the ``settings`` that are not already set on the session."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
