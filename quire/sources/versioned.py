"""Versioned Parquet tables tracked by numbered manifests.

Plain Parquet supports neither updates nor atomic replacement, so every write goes to a new directory.
A small JSON manifest, written last, lists the directories that make up the next version. Readers
see only committed versions, and an interrupted job leaves the table unchanged. A table supports one
writer at a time: a conflicting commit fails instead of overwriting the other writer's changes.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import asdict, dataclass, field, replace
from functools import reduce
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.types import BooleanType, IntegerType, StructType

from quire.session import create_empty_df
from quire.sources.buckets import (
    BUCKET_COLUMN,
    get_bucket_count,
    get_bucket_ids,
    with_bucket,
)
from quire.sources.storage import Location, unique_name

DELETED_COLUMN = "deleted"


@dataclass(frozen=True)
class Manifest:
    """Metadata for one table version: ``base`` directories, with ``patches`` applied by key, oldest first.

    ``deletions`` holds tombstones that are already applied to the base and retained only as history. Every
    directory is partitioned by ``partition_by``, and into ``buckets`` by a hash of the ``bucket_by`` column.
    """

    schema: dict[str, Any]
    base: list[str] = field(default_factory=list)
    patches: list[str] = field(default_factory=list)
    deletions: list[str] = field(default_factory=list)
    key: list[str] = field(default_factory=list)
    partition_by: list[str] = field(default_factory=list)
    properties: dict[str, Any] = field(default_factory=dict)
    version: int = 0
    bucket_by: str | None = None
    buckets: int = 0

    def with_properties(self, **properties: Any) -> Manifest:
        return replace(self, properties=self.properties | properties)


class VersionedTable:
    """A merge-on-read table at ``path``. Update cost scales with the size of the change, not the table.

    If the table is created with ``bucket_by`` set to a key column, key lookups read only the matching buckets.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        *,
        bucket_by: str | None = None,
        max_patches: int = 16,
    ):
        self.spark = spark
        self.path = path.rstrip("/")
        self._bucket_by = bucket_by
        self._max_patches = max_patches
        self._seen: dict[int, Manifest] = {}

    def latest_version(self) -> int:
        """Return the latest committed version, or 0. Versions are contiguous, so no directory listing is needed."""
        version, stride = max(self._seen, default=0), 1
        while stride:
            if self._manifest_file(version + stride).exists():
                version, stride = version + stride, stride * 2
            else:
                stride //= 2
        return version

    def exists(self) -> bool:
        return bool(self._seen) or self._manifest_file(1).exists()

    def manifest(self, version: int | None = None) -> Manifest:
        """Return the manifest of a committed version, defaulting to the latest."""
        version = self.latest_version() if version is None else version
        if version not in self._seen:
            manifest_file = self._manifest_file(version)
            if not manifest_file.exists():
                raise LookupError(f"{self.path} has no published version {version}")
            self._seen[version] = Manifest(**json.loads(manifest_file.read_text()))
        return self._seen[version]

    def properties(self) -> dict[str, Any]:
        """Return the latest version's table properties, or an empty dict before the first commit."""
        return self.manifest().properties if self.exists() else {}

    def read(
        self, version: int | Manifest | None = None, *, among: DataFrame | None = None
    ) -> DataFrame:
        """Read a snapshot of one version, defaulting to the latest. Later writes do not affect the result.

        ``among`` holds values for a subset of the key columns. Only matching keys are merged and returned.
        """
        manifest = version if isinstance(version, Manifest) else self.manifest(version)
        bucket_ids = _buckets(manifest, among)
        base_df = _filter_by_keys(self._base(manifest, bucket_ids), among)
        if not manifest.patches:
            return base_df
        patches_df = _filter_by_keys(self._patches(manifest, bucket_ids), among)
        upserts_df = (
            self._folded(manifest, patches_df)
            .filter(f"NOT {DELETED_COLUMN}")
            .select(base_df.columns)
        )
        return upserts_df.unionByName(
            base_df.join(patches_df, manifest.key, "left_anti")
        )

    def read_around(self, manifest: Manifest, values_df: DataFrame) -> DataFrame:
        """Return a superset of the rows matching ``values_df`` on ``bucket_by``, which need not be a key column."""
        return (
            self.read(manifest)
            if manifest.patches
            else self._base(manifest, _buckets(manifest, values_df))
        )

    def history(self, among: DataFrame) -> DataFrame:
        """Return all retained rows for the keys in ``among``: current rows, superseded rows and tombstones."""
        manifest = self.manifest()
        bucket_ids = _buckets(manifest, among)
        df = self._base(manifest, bucket_ids)
        if manifest.patches or manifest.deletions:
            df = df.union(
                self._patches(_with_deletions(manifest), bucket_ids).select(df.columns)
            )
        return _filter_by_keys(df, among)

    def publish(
        self, df: DataFrame, *, partition_by: Sequence[str] = (), **properties: Any
    ) -> int:
        """Replace the table's contents with ``df`` and return the new version number."""
        return self.commit(self.stage(df, partition_by=partition_by, **properties))

    def stage(
        self, df: DataFrame, *, partition_by: Sequence[str] = (), **properties: Any
    ) -> Manifest:
        """Write ``df`` as an uncommitted version, readable only through the returned manifest."""
        manifest = replace(
            self._new(df),
            partition_by=list(partition_by),
            version=self.latest_version(),
        )
        return replace(
            manifest, base=[self._write(df, manifest)], properties=properties
        )

    def restage(self, current: Manifest, df: DataFrame) -> Manifest:
        """Stage ``df`` as a rewrite of ``current``, preserving its properties and tombstones."""
        manifest = replace(current, schema=df.schema.jsonValue(), patches=[])
        deletions = current.deletions
        if current.patches:
            deletions = [
                self._write(
                    self._folded(_with_deletions(current)).filter(DELETED_COLUMN),
                    current,
                )
            ]
        return replace(manifest, base=[self._write(df, manifest)], deletions=deletions)

    def commit(self, manifest: Manifest) -> int:
        """Atomically commit ``manifest`` as the next version after the one it is based on.

        Raises ``FileExistsError`` if that next version has already been committed, preventing a lost update.
        """
        manifest = replace(manifest, version=manifest.version + 1)
        self._manifest_file(manifest.version).create_text(json.dumps(asdict(manifest)))
        self._seen = {manifest.version: manifest}
        return manifest.version

    def append(self, df: DataFrame, **properties: Any) -> DataFrame:
        """Append ``df`` to an append-only table and return the new rows, read back from storage."""
        current = self._current(df)
        base, new_dirs = current.base, [self._write(df, current)]
        if len(base) > self._max_patches:
            start = _find_compaction_start([self._size([name]) for name in base])
            base = [
                *base[:start],
                self._write(self._base(replace(current, base=base[start:])), current),
            ]
        self.commit(
            replace(current, base=base + new_dirs).with_properties(**properties)
        )
        return self._scan(new_dirs, df.schema, current)

    def upsert(
        self, changes_df: DataFrame, key: Sequence[str], **properties: Any
    ) -> int:
        """Replace all rows for each non-null key in ``changes_df`` and return the new version number.

        A key may have multiple rows. A row whose ``deleted`` column is true is a tombstone that deletes its key.
        """
        if DELETED_COLUMN not in changes_df.columns:
            changes_df = changes_df.withColumn(DELETED_COLUMN, lit(False))
        current = self._current(changes_df.drop(DELETED_COLUMN))
        patches = [*current.patches, self._write(changes_df.hint("rebalance"), current)]
        updated = replace(current, patches=patches, key=list(key)).with_properties(
            **properties
        )
        return self.commit(
            self._tidied(updated) if len(patches) > self._max_patches else updated
        )

    def note(self, **properties: Any) -> int:
        """Update the table properties in a metadata-only commit."""
        current = (
            self.manifest() if self.exists() else Manifest(StructType().jsonValue())
        )
        return self.commit(current.with_properties(**properties))

    def compact(self) -> int:
        """Compact the table for faster reads. Tombstones are retained so late changes cannot undo deletes."""
        return self.commit(self._compacted(self.manifest()))

    def restore(self, version: int) -> int:
        """Roll back to an earlier version by recommitting its manifest. No data is copied."""
        target = self.manifest(version)
        current = self.manifest()
        restored = replace(target, version=current.version)
        return current.version if restored == current else self.commit(restored)

    def _base(
        self, manifest: Manifest, bucket_ids: list[int] | None = None
    ) -> DataFrame:
        return self._scan(
            manifest.base, StructType.fromJson(manifest.schema), manifest, bucket_ids
        )

    def _patches(
        self, manifest: Manifest, bucket_ids: list[int] | None = None
    ) -> DataFrame:
        schema = StructType.fromJson(manifest.schema).add(DELETED_COLUMN, BooleanType())
        patch_dfs = [
            self._scan([name], schema, manifest, bucket_ids)
            for name in manifest.patches
        ]
        return reduce(
            DataFrame.union,
            [df.withColumn("_age", lit(i)) for i, df in enumerate(patch_dfs)],
        )

    def _folded(
        self, manifest: Manifest, patches_df: DataFrame | None = None
    ) -> DataFrame:
        """Return each key's rows from the latest patch that contains that key."""
        patches_df = self._patches(manifest) if patches_df is None else patches_df
        if len(manifest.patches) > 1:
            latest_df = patches_df.groupBy(*manifest.key).agg(
                F.max("_age").alias("_age")
            )
            patches_df = patches_df.join(latest_df, latest_df.columns, "left_semi")
        return patches_df.drop("_age")

    def _tidied(self, manifest: Manifest) -> Manifest:
        """Run size-tiered compaction on the patches.

        The newest patches are merged, stopping at one that is more than twice their combined size. If no
        patch is that large and neither is the base, the whole table is compacted. Each row is therefore
        rewritten only a logarithmic number of times, however long a stream runs.
        """
        sizes = [self._size([name]) for name in manifest.patches]
        start = _find_compaction_start(sizes)
        if start == 0 and self._size(manifest.base) <= 2 * sum(sizes):
            return self._compacted(manifest)
        df = self._folded(replace(manifest, patches=manifest.patches[start:]))
        return replace(
            manifest,
            patches=[
                *manifest.patches[:start],
                self._write(df.hint("rebalance"), manifest),
            ],
        )

    def _compacted(self, manifest: Manifest) -> Manifest:
        return self.restage(manifest, self.read(manifest))

    def _size(self, dirs: Sequence[str]) -> int:
        return sum(Location(self.spark, f"{self.path}/{name}").size() for name in dirs)

    def _scan(
        self,
        dirs: Sequence[str],
        schema: StructType,
        manifest: Manifest,
        bucket_ids: list[int] | None = None,
    ) -> DataFrame:
        if not dirs:
            return create_empty_df(self.spark, schema)
        read_schema = (
            StructType([*schema]).add(BUCKET_COLUMN, IntegerType())
            if manifest.bucket_by
            else schema
        )
        dfs = [
            self.spark.read.schema(read_schema)
            .parquet(f"{self.path}/{d}")
            .select(read_schema.names)
            for d in dirs
        ]
        df = reduce(DataFrame.union, dfs)
        return (
            df if bucket_ids is None else df.filter(col(BUCKET_COLUMN).isin(bucket_ids))
        ).drop(BUCKET_COLUMN)

    def _write(self, df: DataFrame, manifest: Manifest) -> str:
        name = unique_name("rows")
        partition_cols = manifest.partition_by
        if manifest.bucket_by:
            df = with_bucket(df, manifest.bucket_by, manifest.buckets)
            partition_cols = [*partition_cols, BUCKET_COLUMN]
        if partition_cols:
            df = df.hint("rebalance", *partition_cols)
        df.write.partitionBy(*partition_cols).parquet(f"{self.path}/{name}")
        return name

    def _new(self, df: DataFrame) -> Manifest:
        num_buckets = get_bucket_count(self.spark) if self._bucket_by else 0
        return Manifest(
            df.schema.jsonValue(), bucket_by=self._bucket_by, buckets=num_buckets
        )

    def _current(self, df: DataFrame) -> Manifest:
        return self.manifest() if self.exists() else self._new(df)

    def _manifest_file(self, version: int) -> Location:
        return Location(self.spark, f"{self.path}/manifests/{version:08d}.json")


def publish_table(df: DataFrame, path: str, **properties: Any) -> DataFrame:
    """Publish ``df`` as the next version of the table at ``path`` and read it back."""
    table = VersionedTable(df.sparkSession, path)
    return table.read(table.publish(df, **properties))


def _find_compaction_start(sizes: Sequence[int]) -> int:
    """Return the index of the first directory to compact, given sizes ordered oldest first.

    Starting from the newest two, include older directories until one is over twice the size of all later ones.
    """
    start = max(len(sizes) - 2, 0)
    while start > 0 and sizes[start - 1] <= 2 * sum(sizes[start:]):
        start -= 1
    return start


def _buckets(manifest: Manifest, keys_df: DataFrame | None) -> list[int] | None:
    if keys_df is None or manifest.bucket_by not in keys_df.columns:
        return None
    return get_bucket_ids(keys_df, manifest.bucket_by, manifest.buckets)


def _filter_by_keys(df: DataFrame, keys_df: DataFrame | None) -> DataFrame:
    return (
        df
        if keys_df is None
        else df.join(keys_df, keys_df.columns, "left_semi").select(df.columns)
    )


def _with_deletions(manifest: Manifest) -> Manifest:
    return replace(manifest, patches=manifest.deletions + manifest.patches)
