"""Build, sync and roll back a versioned vector index stored in Parquet."""

from __future__ import annotations

import logging
import math
from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import cached_property
from typing import Any

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, isnull, lit, xxhash64

from quire.functions.text import content_hash
from quire.functions.vectors import is_valid_vector, vector_validation_error
from quire.models.base import Embedder, ModelError, PrecomputedEmbedder
from quire.operators.changes import (
    CHANGE_ORDER,
    compare_versions,
    get_latest_changes,
    filter_newer_changes,
)
from quire.operators.clustering import Centroids, assign_lists, k_means
from quire.operators.inference import embed_text
from quire.operators.rebalancing import split_lists
from quire.operators.saved_calls import run_with_cache
from quire.operators.skew import broadcast_if_small
from quire.sources.storage import materialize
from quire.sources.versioned import DELETED_COLUMN, Manifest, VersionedTable

log = logging.getLogger(__name__)

# Each inverted list is a partition directory, so the default sizing targets at least this many rows per list.
_MIN_LIST_ROWS = 4096
_KEY = ["chunk_id"]
_TEXT_KEY = ["chunk_id", "content_hash"]
_VECTOR_COLUMNS = (
    "embedding",
    "norm",
    "list_id",
    "similarity",
    "parent_list_id",
    "sub_list",
)


@dataclass(frozen=True)
class IndexVersion:
    """An immutable snapshot of an index."""

    table: VersionedTable
    manifest: Manifest
    centroids: Centroids | None

    @cached_property
    def entries(self) -> DataFrame:
        """The indexed chunks with their source columns, ``embedding`` and ``list_id``."""
        return self.table.read(self.manifest)

    def entries_for(self, questions: DataFrame) -> DataFrame:
        """Return the entries, pruned to the matching buckets if the index is bucketed by a ``questions`` column."""
        return (
            self.table.read_around(self.manifest, questions)
            if self.manifest.bucket_by
            else self.entries
        )

    @property
    def version(self) -> int:
        return self.manifest.version

    @property
    def model(self) -> PrecomputedEmbedder:
        return PrecomputedEmbedder(
            self.manifest.properties["model_id"], self.manifest.properties["dim"]
        )

    def require_lists(self) -> Centroids:
        """Return the centroids used for probing, or raise ``ValueError`` for a flat index."""
        if self.centroids is None:
            raise ValueError("n_probe needs an index that was built with lists")
        return self.centroids

    def require_model(self, model: Embedder | PrecomputedEmbedder) -> None:
        """Raise ``ValueError`` on a model mismatch, since vectors from different models are not comparable."""
        if PrecomputedEmbedder(model.model_id, model.dim) != self.model:
            raise ValueError(
                f"the index was built with the model {self.model.model_id}, not {model.model_id}"
            )


class VectorIndex:
    """A vector index stored at ``path`` and keyed by ``chunk_id``.

    With centroids, entries are partitioned by inverted list, so a search reads only the lists it
    probes. Otherwise the index is flat and is searched exhaustively. Each version's manifest records
    its model, dimension, number of lists and centroids, so they change atomically. For searches scoped
    by a column such as the folder, pass that column as ``bucket_by``.
    """

    def __init__(self, spark: SparkSession, path: str, *, bucket_by: str | None = None):
        self.spark = spark
        self.path = path
        self.table = VersionedTable(spark, f"{path}/entries", bucket_by=bucket_by)
        self.quarantine = VersionedTable(spark, f"{path}/quarantine")
        self._centroid_table = VersionedTable(spark, f"{path}/centroids")
        self._centroids: dict[int | None, Centroids | None] = {None: None}

    def open(self, version: int | None = None) -> IndexVersion:
        """Open a published version, defaulting to the current one."""
        return self._version(self.table.manifest(version))

    def stage(
        self,
        entries: DataFrame,
        model: Embedder | PrecomputedEmbedder,
        centroids: Centroids | None = None,
        **properties: Any,
    ) -> IndexVersion:
        """Write ``entries`` with valid vectors as a version that is hidden from readers until :meth:`switch_to`."""
        if "list_id" not in entries.columns:
            entries = _with_list_ids(entries, centroids)
        properties |= {"model_id": model.model_id, "dim": model.dim}
        if centroids is None:
            return self._version(self.table.stage(entries, n_lists=1, **properties))
        return self._with_centroids(
            self.table.stage(entries, partition_by=["list_id"], **properties), centroids
        )

    def switch_to(self, staged: IndexVersion) -> IndexVersion:
        """Atomically commit a staged version. Fails if the index has changed since it was staged."""
        return self.open(self.table.commit(staged.manifest))

    def publish(
        self,
        entries: DataFrame,
        model: Embedder | PrecomputedEmbedder,
        centroids: Centroids | None = None,
        **properties: Any,
    ) -> IndexVersion:
        """Stage ``entries`` and commit them as the current version."""
        return self.switch_to(self.stage(entries, model, centroids, **properties))

    def build_flat(self, chunks: DataFrame, embedder: Embedder) -> IndexVersion:
        """Embed ``chunks`` and publish a flat index in a single pass. Intended for models that are cheap to rerun."""
        _validate_ids_and_count(chunks)
        return self.publish(embed_entries(chunks, embedder), embedder)

    def build(
        self,
        chunks: DataFrame,
        embedder: Embedder,
        *,
        n_lists: int | None = None,
        centroids: Centroids | None = None,
        seed: int = 0,
    ) -> IndexVersion:
        """Embed ``chunks``, train centroids unless they are given or ``n_lists`` is 1, and publish the index.

        Vectors are saved as they are computed, so a restart embeds only what is missing. Chunks
        without text or with a zero vector are skipped and counted in the manifest as ``n_left_out``.
        """

        def embed(pending: DataFrame) -> DataFrame:
            return embed_text(pending, "content", embedder, keep_failures=True)

        n_chunks = _validate_ids_and_count(chunks)
        embedded = run_with_cache(
            _with_content_hash(chunks),
            n_chunks,
            _TEXT_KEY,
            embed,
            embedder,
            f"{self.path}/embedded",
        )
        n_entries, n_failed, error = embedded.selectExpr(
            "count_if(norm > 0)", "count(error)", "max(error)"
        ).first()
        if n_failed:
            raise ModelError(
                f"{n_failed} chunks could not be embedded, and the others are saved: {error}"
            )
        entries = embedded.filter("norm > 0").drop("error", "retryable")
        if centroids is None and n_lists != 1:
            k = n_lists or min(
                math.isqrt(n_entries), math.ceil(n_entries / _MIN_LIST_ROWS)
            )
            centroids = (
                k_means(entries, _KEY, k, embedder.dim, seed).means
                if n_entries
                else _single_list_centroids(embedder.dim)
            )
        log.info(
            "indexing %d chunks and leaving out %d", n_entries, n_chunks - n_entries
        )
        return self.publish(
            entries, embedder, centroids, n_left_out=n_chunks - n_entries
        )

    def load_vectors(
        self,
        chunks: DataFrame,
        model: PrecomputedEmbedder,
        centroids: Centroids | None = None,
    ) -> IndexVersion:
        """Publish chunks with a precomputed ``embedding``. Invalid vectors are quarantined with their ``status``."""
        _validate_ids_and_count(chunks)
        invalid_chunks = chunks.withColumn(
            "status", vector_validation_error("embedding", model.dim)
        ).filter("status IS NOT NULL")
        n_quarantined = self.quarantine.read(
            self.quarantine.publish(invalid_chunks)
        ).count()
        log.info("%d vectors go to quarantine", n_quarantined)
        return self.publish(
            chunks.filter(is_valid_vector("embedding", model.dim)),
            model,
            centroids,
            n_left_out=n_quarantined,
        )

    def sync(
        self,
        chunks: DataFrame,
        embedder: Embedder,
        *,
        scope: DataFrame | None = None,
        **properties: Any,
    ) -> DataFrame:
        """Publish a version that matches ``chunks``, embedding and writing only what changed.

        Centroids are not retrained. Returns every chunk indexed before or after the sync, with its new
        entry and a ``status``. Metadata-only changes are written but reported as ``unchanged``. If ``scope``
        is given (for example, a set of paths), only the chunks and entries that match it are considered.
        """
        current = self.open()
        current.require_model(embedder)
        source, entries = (
            _with_content_hash(chunks).select(
                current.entries.drop(*_VECTOR_COLUMNS).columns
            ),
            current.entries,
        )
        if scope is not None:
            source, entries = (
                df.join(scope, scope.columns, "left_semi") for df in (source, entries)
            )
        # Compare only hashes and metadata to avoid shuffling the text and vectors of unchanged chunks.
        source_metadata = source.drop("content")
        diff = compare_versions(
            entries, source_metadata, _KEY, source_metadata.drop(*_KEY).columns
        )
        changed = materialize(
            diff.filter("status != 'unchanged'").select(*_KEY, "status")
        )
        changed_ids = broadcast_if_small(changed.select(_KEY))

        existing_vectors = entries.join(changed_ids, _KEY, "left_semi").select(
            *_TEXT_KEY, "embedding", "norm"
        )
        changed_chunks = materialize(
            source.join(changed_ids, _KEY, "left_semi")
            .join(existing_vectors, _TEXT_KEY, "left")
            .hint("rebalance")
        )
        patch = (
            embed_text(changed_chunks.filter("norm IS NULL"), "content", embedder)
            .unionByName(changed_chunks.filter("norm IS NOT NULL"))
            .unionByName(
                changed.filter("status = 'deleted'").select(_KEY),
                allowMissingColumns=True,
            )
            .withColumn(DELETED_COLUMN, expr("(norm > 0) IS NOT TRUE"))
        )
        upserted = self.table.read(
            self._patch(current, patch, **properties).manifest, among=changed_ids
        )
        unchanged = entries.join(changed_ids, _KEY, "left_anti").withColumn(
            "status", lit("unchanged")
        )
        return compare_versions(
            existing_vectors, upserted, _KEY, ["content_hash"]
        ).unionByName(unchanged)

    def apply_changes(self, feed: DataFrame, **properties: Any) -> IndexVersion:
        """Apply a change feed with a precomputed ``embedding`` per row. An invalid vector deletes the entry.

        The entries must have the feed's ordering columns (see ``snapshot_as_changes``). Changes that are
        not newer than the stored entry or its tombstone are ignored.
        """
        current = self.open()
        changes = filter_newer_changes(
            self.table, get_latest_changes(feed), _KEY, CHANGE_ORDER
        )
        is_deleted = col(DELETED_COLUMN) | ~is_valid_vector(
            "embedding", current.model.dim
        )
        return self._patch(
            current, changes.withColumn(DELETED_COLUMN, is_deleted), **properties
        )

    def compact(self) -> IndexVersion:
        """Publish the same entries with all past changes merged into their lists, to speed up searches."""
        return self.open(self.table.compact())

    def split_oversized(self, parts: int = 32) -> IndexVersion:
        """Publish a version in which no list holds more than ``1 / parts`` of the entries, rounded up.

        Each sub-list becomes a list with its own centroid. Entries record their lineage in
        ``parent_list_id`` and ``sub_list``. Tombstones and streaming progress are preserved.
        """
        current = self.open()
        entries = current.entries.drop("similarity", "sub_list").withColumn(
            "parent_list_id", col("list_id")
        )
        centroids = current.centroids
        if not centroids:
            entries = entries.withColumn("list_id", expr("0L"))
            centroids = _single_list_centroids(current.model.dim)
        list_sizes = dict(entries.groupBy("list_id").count().collect())
        if list_sizes:
            entries, centroids = split_lists(
                entries,
                centroids,
                list_sizes,
                math.ceil(sum(list_sizes.values()) / parts),
            )
        else:
            entries = entries.withColumn("sub_list", lit(0))
        staged = self.table.restage(
            replace(current.manifest, partition_by=["list_id"]), entries
        )
        return self.switch_to(self._with_centroids(staged, centroids))

    def roll_back(
        self, version: int, compared: Sequence[str] = ("content", "embedding")
    ) -> DataFrame:
        """Restore an earlier version without rebuilding it. Fails if that version cannot be read.

        Returns every chunk in either version with its entry after the rollback and an ``action``:
        ``restored``, ``removed``, ``reverted`` if a ``compared`` column differs, or ``kept``.
        """
        digest = xxhash64(*(part for name in compared for part in (isnull(name), name)))
        latest = self.open().entries.withColumn("_digest", digest)
        target = self.open(version).entries.withColumns(
            {"_digest": digest, "content_hash": content_hash("content")}
        )
        self.table.restore(version)
        action = "decode(status, 'inserted', 'restored', 'deleted', 'removed', 'updated', 'reverted', 'kept')"
        changes = compare_versions(latest, target, _KEY, ["_digest"])
        return changes.withColumn("action", expr(action)).drop("status", "_digest")

    def _with_centroids(self, staged: Manifest, centroids: Centroids) -> IndexVersion:
        centroids_version = self._centroid_table.publish(centroids.to_frame(self.spark))
        self._centroids[centroids_version] = centroids
        return self._version(
            staged.with_properties(n_lists=len(centroids), centroids=centroids_version)
        )

    def _patch(
        self, current: IndexVersion, changes: DataFrame, **properties: Any
    ) -> IndexVersion:
        changes = changes.withColumn(
            "embedding", expr(f"if({DELETED_COLUMN}, NULL, embedding)")
        )
        return self.open(
            self.table.upsert(
                _with_list_ids(changes, current.centroids), _KEY, **properties
            )
        )

    def _version(self, manifest: Manifest) -> IndexVersion:
        centroids_version = manifest.properties.get("centroids")
        if centroids_version not in self._centroids:
            self._centroids[centroids_version] = Centroids.read(
                self._centroid_table.read(centroids_version), manifest.properties["dim"]
            )
        return IndexVersion(self.table, manifest, self._centroids[centroids_version])


def embed_entries(chunks: DataFrame, embedder: Embedder) -> DataFrame:
    """Add ``content_hash``, ``embedding`` and ``norm``, keeping only chunks whose ``content`` has a non-zero vector."""
    return embed_text(_with_content_hash(chunks), "content", embedder).filter(
        "norm > 0"
    )


def _single_list_centroids(dim: int) -> Centroids:
    return Centroids(np.zeros(1, np.int64), np.eye(1, dim))


def _with_content_hash(chunks: DataFrame) -> DataFrame:
    return (
        chunks.drop(*_VECTOR_COLUMNS)
        .filter("content != ''")
        .withColumn("content_hash", content_hash("content"))
    )


def _with_list_ids(entries: DataFrame, centroids: Centroids | None) -> DataFrame:
    return (
        entries.withColumn("list_id", expr("0L"))
        if centroids is None
        else assign_lists(entries, centroids)
    )


def _validate_ids_and_count(chunks: DataFrame) -> int:
    """Check that every ``chunk_id`` is unique and non-null, and return the row count."""
    n_rows, n_ids = chunks.selectExpr("count(*)", "count(DISTINCT chunk_id)").first()
    if n_ids != n_rows:
        raise ValueError(f"{n_rows - n_ids} chunks have a null or repeated chunk_id")
    return n_rows
