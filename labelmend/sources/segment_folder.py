"""Predictions stored as comma-separated CSV, partitioned by segment."""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from labelmend.core.frames import create_small_df
from labelmend.core.storage import Folder, glob_escape
from labelmend.schemas import (
    DEFAULT_PREDICTION_COLUMN_NAMES,
    PREDICTION_COLUMNS,
    AnswerColumns,
)
from labelmend.sources.delimited import (
    csv_reader,
    csv_writer,
    publish_parts,
    stage_header,
)
from labelmend.sources.prediction_files import SEPARATOR

# Output names are chosen to match the default prediction file name filter.
PARTITION_COLUMN = "cat_predicted_for"
FILE_PREFIX = "cat_predicted_"

_MAX_SEGMENTS_WITHOUT_SHUFFLE = 8
_PARTITION_PREFIX = f"{PARTITION_COLUMN}="
_SCHEMA = ", ".join(f"{name} string" for name in PREDICTION_COLUMNS)


def encode_segment_name(segment: Column) -> Column:
    """Encode a segment as a name that is valid and unique on every file system.

    Names that are already short slugs are unchanged. Others, such as ``North``, ``south `` or
    ``north/east``, are slugified and given a hash suffix to avoid collisions.
    """
    slug = F.left(F.regexp_replace(F.lower(segment), "[^a-z0-9]+", "-"), F.lit(64))
    digest = F.left(F.sha2(segment, 256), F.lit(16))
    return (
        F.when(segment.isNull(), "no_segment")
        .when(segment.rlike(r"\A[a-z0-9-]{1,64}\z"), segment)
        .otherwise(F.concat_ws("_", slug, digest))
    )


def partition_by_segment(
    df: DataFrame, segments: Sequence[str | None] | None = None
) -> DataFrame:
    """Prepare ``df`` for a write partitioned by ``PARTITION_COLUMN``.

    The shuffle is skipped when only a few ``segments`` are given. Otherwise every task would write
    many small files, so rows are rebalanced: small segments are coalesced and skewed ones split.
    """
    encoded_df = df.withColumn(PARTITION_COLUMN, encode_segment_name(F.col("segment")))
    if segments is not None and len(segments) <= _MAX_SEGMENTS_WITHOUT_SHUFFLE:
        return encoded_df
    return encoded_df.hint("rebalance", PARTITION_COLUMN)


class SegmentFolder:
    """A folder of ``cat_predicted_for=<segment>/`` partitions whose part files each have a header.

    The files keep the segment column, so its exact value never depends on a folder name. ``names``
    sets the header names of the key and prediction columns.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        names: AnswerColumns = DEFAULT_PREDICTION_COLUMN_NAMES,
    ) -> None:
        self.spark = spark
        self.folder = Folder(spark, path)
        self.header = [
            dict(zip(DEFAULT_PREDICTION_COLUMN_NAMES, names)).get(name, name)
            for name in PREDICTION_COLUMNS
        ]

    def replace(
        self, predictions: DataFrame, segments: Sequence[str | None] | None = None
    ) -> None:
        """Overwrite the partitions for ``segments`` (default: all), leaving the others unchanged."""
        output_df = predictions.select(*PREDICTION_COLUMNS).toDF(*self.header)
        existing_partitions = self._outputs(segments)
        marker = f"_outdated-{uuid.uuid4().hex}"
        for name in existing_partitions:
            self.folder.create(f"{name}/{marker}", b"")
        csv_writer(partition_by_segment(output_df, segments), SEPARATOR).save(
            self.folder.path,
            mode="overwrite",
            partitionBy=PARTITION_COLUMN,
            partitionOverwriteMode="dynamic",
        )
        # Dynamic overwrite skips partitions with no new rows, so truncate any that still have a marker.
        for name in existing_partitions:
            if self.folder.exists(f"{name}/{marker}"):
                csv_writer(output_df.limit(0), SEPARATOR).save(
                    self.folder / name, mode="overwrite"
                )

    def read(self, segments: Sequence[str | None] | None = None) -> DataFrame:
        """Read the rows for ``segments`` (default: all) without scanning other partitions."""
        paths = [glob_escape(self.folder / name) for name in self._outputs(segments)]
        if not paths:
            return create_small_df(self.spark, [], _SCHEMA)
        schema = StructType([StructField(name, StringType()) for name in self.header])
        df = csv_reader(self.spark, SEPARATOR).load(paths, schema=schema)
        return df.toDF(*PREDICTION_COLUMNS)

    def deliver(
        self, folder: str, segments: Sequence[str | None] | None = None
    ) -> None:
        """Export each of ``segments`` (default: all) to a single flat file.

        An empty segment gets a header-only file, which overwrites any stale predictions.
        """
        partitions = self._outputs(None) if segments is None else self._names(segments)
        write_segment_files(self.read(segments), folder, even_if_empty=partitions)

    def _outputs(self, segments: Sequence[str | None] | None) -> list[str]:
        existing_partitions = [
            name for name in self.folder.names() if name.startswith(_PARTITION_PREFIX)
        ]
        if segments is None or not existing_partitions:
            return existing_partitions
        return sorted(set(self._names(segments)).intersection(existing_partitions))

    def _names(self, segments: Sequence[str | None]) -> list[str]:
        segments_df = create_small_df(
            self.spark, [(segment,) for segment in segments], "segment string"
        )
        encoded_names = segments_df.select(
            encode_segment_name(F.col("segment"))
        ).collect()
        return [_PARTITION_PREFIX + name for (name,) in encoded_names]


def write_segment_files(
    predictions: DataFrame,
    folder: str,
    prefix: str = FILE_PREFIX,
    even_if_empty: Sequence[str] = (),
) -> None:
    """Write one flat ``<prefix><segment>.csv`` per segment, for consumers that need single files."""
    output_df = predictions.select(*PREDICTION_COLUMNS)
    target = Folder(output_df.sparkSession, folder)
    with target.staging() as staging_dir:
        header = stage_header(
            output_df, target, f"{staging_dir}/header", SEPARATOR, gzip=False
        )
        body_dir = f"{staging_dir}/body"
        writer = csv_writer(partition_by_segment(output_df), SEPARATOR)
        writer.save(target / body_dir, partitionBy=PARTITION_COLUMN, header=False)
        staged_dirs_by_file = {
            f"{prefix}{name.removeprefix(_PARTITION_PREFIX)}.csv": f"{body_dir}/{name}"
            for name in (*target.names(body_dir), *even_if_empty)
            if name.startswith(_PARTITION_PREFIX)
        }
        publish_parts(target, staged_dirs_by_file, header)
