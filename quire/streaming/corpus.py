"""Streaming jobs that incrementally update the chunk table and the vector index.

Each event is compared with the ordering columns stored for its key, including tombstones. Late and
duplicate events are therefore handled without streaming state or a watermark.
"""

from __future__ import annotations

from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.streaming import DataStreamWriter

from quire.models.base import Embedder
from quire.operators.changes import filter_newer_changes
from quire.operators.chunking import chunk_fixed, clean_text
from quire.operators.index import VectorIndex
from quire.operators.ingestion import (
    EVENT_ORDER,
    ChunkTable,
    get_latest_events,
    read_uploads,
)
from quire.sources.storage import materialize
from quire.sources.versioned import DELETED_COLUMN, VersionedTable
from quire.streaming.runner import write_exactly_once


def chunk_uploads(
    events: DataFrame,
    checkpoint: str,
    chunks: VersionedTable,
    quarantine: VersionedTable,
) -> DataStreamWriter:
    """Chunk each Word file's latest upload and upsert it into ``chunks``. Track unreadable files in ``quarantine``."""

    def process_batch(batch_df: DataFrame, commit_properties: dict[str, Any]) -> None:
        docs_df = materialize(
            read_uploads(
                filter_newer_changes(
                    chunks, get_latest_events(batch_df), ["path"], EVENT_ORDER
                )
            )
        )
        status_df = docs_df.selectExpr(
            "path", "event_id", "error AS reason", f"error IS NULL AS {DELETED_COLUMN}"
        )
        quarantine.upsert(status_df, ["path"])
        new_chunks_df = chunk_fixed(clean_text(docs_df.drop("error"))).withColumn(
            DELETED_COLUMN, lit(False)
        )
        tombstones_df = docs_df.select("path", *EVENT_ORDER).withColumn(
            DELETED_COLUMN, lit(True)
        )
        chunks.upsert(
            new_chunks_df.unionByName(tombstones_df, allowMissingColumns=True),
            ["path"],
            **commit_properties,
        )

    return write_exactly_once(events, chunks, checkpoint, process_batch)


def sync_index(
    feed: DataFrame, checkpoint: str, index: VectorIndex
) -> DataStreamWriter:
    """Apply a change feed to ``index``, committing one version per micro-batch."""

    def process_batch(batch_df: DataFrame, commit_properties: dict[str, Any]) -> None:
        index.apply_changes(batch_df, **commit_properties)

    return write_exactly_once(feed, index.table, checkpoint, process_batch)


def index_uploads(
    events: DataFrame,
    checkpoint: str,
    table: ChunkTable,
    ingested: DataFrame,
    index: VectorIndex,
    embedder: Embedder,
) -> DataStreamWriter:
    """Apply each micro-batch of uploads and deletions to the chunk table, then sync ``index``.

    The index is synced from the table rather than the events, so a failure between the two writes loses no data.
    """

    def process_batch(batch_df: DataFrame, commit_properties: dict[str, Any]) -> None:
        paths_df, _ = table.apply(batch_df, ingested)
        index.sync(
            materialize(table.chunks_of(paths_df)),
            embedder,
            scope=paths_df,
            **commit_properties,
        )

    return write_exactly_once(
        events, index.table, checkpoint, process_batch, stateful=False
    )
