"""A keyed table that supports upserts and deletes without a full rewrite."""

from __future__ import annotations

import uuid
from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from labelmend.core.frames import create_small_df
from labelmend.core.joins import null_safe_join_condition
from labelmend.core.ranking import first_per_group
from labelmend.core.storage import Folder, glob_escape

_MANIFEST_FILE = "_manifest.json"
_BUCKET_COLUMN = "key_bucket"
_MAX_DELTA_FRACTION = 0.25

# Maps each snapshot or delta folder name to the IDs of its active buckets.
_BucketsByPart = dict[str, list[int]]


class KeyedTable:
    """A single-writer, merge-on-read table stored as a Parquet snapshot plus deltas.

    Both are hash-partitioned on ``bucket_by`` (default: the full key), so lookups and compaction
    read only the relevant buckets. The first write fixes the bucket count at the session's number
    of shuffle partitions.

    A merge writes only the changed rows, then commits their folder by atomically replacing the
    manifest. A crash therefore leaves the table unchanged, and a DataFrame from ``read`` has
    snapshot isolation. After ``max_changes`` merges the deltas are compacted into one, or into the
    affected snapshot buckets once they exceed a quarter of those buckets' size. Files are never
    deleted; ``unused_folders`` lists what a retention job may remove.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: Sequence[str],
        max_changes: int = 16,
        bucket_by: Sequence[str] | None = None,
    ) -> None:
        self.spark = spark
        self.folder = Folder(spark, path)
        self.schema = schema
        self.types = {
            field.name: field.dataType for field in StructType.fromDDL(schema)
        }
        self.key = list(key)
        self.max_changes = max_changes
        self.bucket_by = list(bucket_by or key)

    def exists(self) -> bool:
        return self.folder.exists(_MANIFEST_FILE)

    def has_batch(self, batch: int) -> bool:
        """Return whether the merge for this micro-batch has already been committed."""
        return batch <= self._manifest()["batch"]

    def read(self, buckets: Collection[int] | None = None) -> DataFrame:
        """Return the current rows of ``buckets`` (default: all), joining only those with deltas."""
        manifest = self._manifest()
        requested_buckets = set(
            range(manifest["buckets"]) if buckets is None else buckets
        )
        changed_buckets = requested_buckets & _all_buckets(manifest["changes"])
        unchanged_buckets_df = self._snapshot(
            manifest, requested_buckets - changed_buckets
        )
        if not changed_buckets:
            return unchanged_buckets_df
        base_df = self._snapshot(manifest, changed_buckets)
        delta_df = self._last_changes(manifest, changed_buckets)
        unmatched_df = base_df.join(
            delta_df, null_safe_join_condition(base_df, delta_df, self.key), "left_anti"
        )
        return unchanged_buckets_df.union(unmatched_df).union(self._upserts(delta_df))

    def buckets_of(self, keys_df: DataFrame) -> set[int]:
        """Return the IDs of the buckets that the keys in ``keys_df`` hash to."""
        buckets_df = keys_df.select(self._bucket(self._manifest())).distinct()
        return {bucket for (bucket,) in buckets_df.collect()}

    def rows_for(self, keys_df: DataFrame) -> DataFrame:
        """Return the current rows whose ``bucket_by`` values match a row in ``keys_df``.

        Reads only the relevant buckets and resolves the latest version only for matching rows.
        """
        if not self.exists():
            return self.read()
        manifest = self._manifest()
        buckets = self.buckets_of(keys_df)
        snapshot_metadata = {"_change_no": F.lit(-1), "_deleted": F.lit(False)}
        versions_df = self._snapshot(manifest, buckets).withColumns(snapshot_metadata)
        versions_df = versions_df.unionByName(
            self._changes(manifest["changes"], buckets)
        )
        distinct_keys_df = keys_df.select(
            F.struct(*self.bucket_by).alias("_key")
        ).distinct()
        join_condition = [
            F.col(name).eqNullSafe(F.col("_key")[name]) for name in self.bucket_by
        ]
        matched_df = versions_df.join(distinct_keys_df, join_condition, "left_semi")
        return self._upserts(
            first_per_group(matched_df, self.key, [F.desc("_change_no")])
        )

    def load(self, df: DataFrame) -> None:
        """Overwrite the table with ``df``, which must have one row per key."""
        manifest = self._manifest()
        snapshot_parts = self._write(df.select(*self.types), "snapshot", manifest)
        self._commit(manifest | {"snapshot": snapshot_parts, "changes": {}})

    def merge(
        self,
        upserts: DataFrame,
        deletes: DataFrame | None = None,
        batch: int | None = None,
    ) -> DataFrame:
        """Apply ``upserts`` and delete the keys in ``deletes``; keys must be unique across both.

        Returns the upserted rows as stored.
        """
        manifest = self._manifest()
        delta_df = upserts.select(*self.types, F.lit(False).alias("_deleted"))
        if deletes is not None:
            tombstones_df = deletes.select(*self.key, F.lit(True).alias("_deleted"))
            delta_df = delta_df.unionByName(tombstones_df, allowMissingColumns=True)
        delta_df = delta_df.withColumn("_change_no", F.lit(len(manifest["changes"])))
        delta_parts = self._write(delta_df, "changes", manifest)
        manifest["changes"] |= delta_parts
        if batch is not None:
            manifest["batch"] = batch
        self._commit(manifest)
        if len(manifest["changes"]) >= self.max_changes:
            self._fold(manifest)
        return self._upserts(self._changes(delta_parts, _all_buckets(delta_parts)))

    def unused_folders(self) -> list[str]:
        """List paths orphaned by compaction or failed writes. Call only when no writer is active."""
        manifest, unused = self._manifest(), []
        active_parts = manifest["snapshot"] | manifest["changes"]
        for name in self.folder.names():
            if name in active_parts:
                stale_buckets = sorted(
                    set(self._buckets_in(name)) - set(active_parts[name])
                )
                unused += _names({name: stale_buckets}, stale_buckets)
            elif name.startswith(("snapshot-", "changes-")):
                unused.append(name)
        return [self.folder / name for name in unused]

    def _fold(self, manifest: dict) -> None:
        changed_buckets = _all_buckets(manifest["changes"])
        delta_size, snapshot_size = (
            sum(map(self.folder.size, _names(manifest[kind], changed_buckets)))
            for kind in ("changes", "snapshot")
        )
        if delta_size <= snapshot_size * _MAX_DELTA_FRACTION:
            compacted_df = self._last_changes(manifest, changed_buckets).withColumn(
                "_change_no", F.lit(0)
            )
            self._commit(
                manifest | {"changes": self._write(compacted_df, "changes", manifest)}
            )
            return
        snapshot_parts = self._write(self.read(changed_buckets), "snapshot", manifest)
        for name, buckets in manifest["snapshot"].items():
            if unchanged_buckets := sorted(set(buckets) - changed_buckets):
                snapshot_parts[name] = unchanged_buckets
        self._commit(manifest | {"snapshot": snapshot_parts, "changes": {}})

    def _snapshot(self, manifest: dict, buckets: Collection[int]) -> DataFrame:
        return self._parquet(_names(manifest["snapshot"], buckets), self.schema)

    def _changes(self, parts: _BucketsByPart, buckets: Collection[int]) -> DataFrame:
        schema = f"{self.schema}, _change_no int, _deleted boolean"
        return self._parquet(_names(parts, buckets), schema)

    def _last_changes(self, manifest: dict, buckets: Collection[int]) -> DataFrame:
        delta_df = self._changes(manifest["changes"], buckets)
        if len(manifest["changes"]) == 1:
            return delta_df
        return first_per_group(delta_df, self.key, [F.desc("_change_no")])

    def _upserts(self, delta_df: DataFrame) -> DataFrame:
        return delta_df.filter(~F.col("_deleted")).select(*self.types)

    def _manifest(self) -> dict:
        num_buckets = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        empty_manifest = {
            "buckets": num_buckets,
            "snapshot": {},
            "changes": {},
            "batch": -1,
        }
        return self.folder.read_json(_MANIFEST_FILE, empty_manifest)

    def _commit(self, manifest: dict) -> None:
        self.folder.write_json(_MANIFEST_FILE, manifest)

    def _bucket(self, manifest: dict) -> Column:
        hash_columns = (F.col(name).cast(self.types[name]) for name in self.bucket_by)
        return F.pmod(F.xxhash64(*hash_columns), F.lit(manifest["buckets"]))

    def _write(self, df: DataFrame, kind: str, manifest: dict) -> _BucketsByPart:
        """Write ``df`` by bucket, rebalancing to avoid small files and split skewed buckets."""
        name = f"{kind}-{uuid.uuid4().hex}"
        bucketed_df = df.withColumn(_BUCKET_COLUMN, self._bucket(manifest)).hint(
            "rebalance", _BUCKET_COLUMN
        )
        bucketed_df.write.parquet(self.folder / name, partitionBy=_BUCKET_COLUMN)
        buckets = self._buckets_in(name)
        return {name: buckets} if buckets else {}

    def _buckets_in(self, name: str) -> list[int]:
        return [
            int(entry.split("=")[1])
            for entry in self.folder.names(name)
            if "=" in entry
        ]

    def _parquet(self, relative_paths: Sequence[str], schema: str) -> DataFrame:
        if not relative_paths:
            return create_small_df(self.spark, [], schema)
        paths = (glob_escape(self.folder / name) for name in relative_paths)
        return self.spark.read.schema(schema).parquet(*paths)


def _all_buckets(parts: _BucketsByPart) -> set[int]:
    return set().union(*parts.values())


def _names(parts: _BucketsByPart, buckets: Collection[int]) -> list[str]:
    """Return the relative paths of the partition folders for ``buckets``."""
    return [
        f"{name}/{_BUCKET_COLUMN}={n}"
        for name, active in parts.items()
        for n in active
        if n in buckets
    ]
