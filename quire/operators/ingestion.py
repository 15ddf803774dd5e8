"""Ingest Word files and their change events into a chunk table."""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, expr, lit, struct

from quire.operators.changes import compare_versions
from quire.operators.chunking import chunk_fixed, clean_text
from quire.operators.skew import broadcast_if_small, latest_per_key
from quire.operators.word import extract_text
from quire.sources.catalog import Namespace, validate_name
from quire.sources.storage import materialize
from quire.sources.word_folder import is_word_path

# Ordering columns that determine the latest event for a path.
EVENT_ORDER = ("event_time", "event_id")


def chunk_documents(
    documents: DataFrame, size: int = 500, overlap: int = 100
) -> DataFrame:
    """Clean the ``text`` of each ``path`` and split it into fixed-size chunks with ids ``<path>#<chunk_no>``."""
    chunks = chunk_fixed(clean_text(documents.select("path", "text")), size, overlap)
    return chunks.selectExpr("concat(path, '#', chunk_no) AS chunk_id", "*")


def get_latest_events(events: DataFrame) -> DataFrame:
    """Return the latest ``put`` or ``delete`` for each Word file, regardless of arrival order."""
    word_events = events.filter(
        col("event_type").isin("put", "delete") & is_word_path()
    )
    return latest_per_key(word_events, ["path"], EVENT_ORDER)


def read_uploads(events: DataFrame) -> DataFrame:
    """Parse events into ``path``, the ordering columns, ``text`` and ``error``. The last two are null for deletes."""
    uploads = events.selectExpr(
        "path",
        *EVENT_ORDER,
        "event_type",
        "if(event_type = 'put', content, NULL) AS content",
    )
    return (
        extract_text(uploads)
        .withColumn("error", expr("if(event_type = 'put', error, NULL)"))
        .drop("event_type")
    )


@dataclass(frozen=True)
class ChunkTable:
    """The catalog table that holds the chunks of a Word folder.

    It has two companion tables: ``<name>_quarantine`` lists unreadable files with the reason, and
    ``<name>_events`` holds the last event applied to each path. All three are bucketed by path.
    """

    namespace: Namespace
    name: str = "chunked_contents"
    size: int = 500
    overlap: int = 100

    def __post_init__(self) -> None:
        validate_name(self.name, "table")

    @property
    def quarantine_name(self) -> str:
        return f"{self.name}_quarantine"

    @property
    def events_name(self) -> str:
        return f"{self.name}_events"

    def exists(self) -> bool:
        """Return whether the table has been ingested, re-registering it if it is missing from the catalog."""
        self.namespace.attach(self.name, self.quarantine_name, self.events_name)
        return self.namespace.has(self.name)

    def ingest(self, files: DataFrame) -> DataFrame:
        """Overwrite the table with the chunks of ``files`` and return a DataFrame that reads it."""
        documents = materialize(extract_text(files.select("path", "content")))
        empty_events = documents.selectExpr(
            "path", "timestamp(NULL) AS event_time", "bigint(NULL) AS event_id"
        ).limit(0)
        save = partial(self.namespace.save, replace=True, bucket_by="path")
        save(empty_events, self.events_name)
        save(_select_unreadable_files(documents), self.quarantine_name)
        return save(chunk_documents(documents, self.size, self.overlap), self.name)

    def refresh(self, events: DataFrame, ingested: DataFrame) -> DataFrame:
        """:meth:`apply` the events and return every old or new chunk position with its ``status`` and ``content``."""
        old_chunks = self.namespace.snapshot(self.name)
        paths, new_chunks = self.apply(events, ingested)
        diff = compare_versions(
            old_chunks.join(paths, "path", "left_semi"),
            new_chunks,
            ["path", "chunk_no"],
            ["content"],
        )
        unchanged = old_chunks.join(paths, "path", "left_anti").withColumn(
            "status", lit("unchanged")
        )
        return diff.unionByName(unchanged).select(
            "path", "chunk_no", "status", "content"
        )

    def apply(
        self, events: DataFrame, ingested: DataFrame
    ) -> tuple[DataFrame, DataFrame]:
        """Apply uploads and deletions, parsing only the affected files and rewriting only their buckets.

        ``ingested`` holds the ``path`` and ``modification_time`` of the files the table was built from.
        Events older than that time or than the last applied event are ignored. Returns the replaced
        paths and their chunks.
        """
        events = get_latest_events(events).join(
            ingested.select("path", "modification_time"), "path", "left"
        )
        events = materialize(
            events.filter("(event_time < modification_time) IS NOT TRUE")
        )
        applied_events = self.namespace.around(self.events_name, events.select("path"))
        events = events.join(
            applied_events.select("path", struct(*EVENT_ORDER).alias("_applied")),
            "path",
            "left",
        )
        is_current = coalesce(struct(*EVENT_ORDER) >= col("_applied"), lit(True))
        documents = materialize(read_uploads(events.filter(is_current)))
        paths = broadcast_if_small(documents.select("path"))
        chunks = chunk_documents(documents, self.size, self.overlap)
        # Write the event order first, so a restart can reapply the same event but never an older one.
        self.namespace.upsert(
            documents.select("path", *EVENT_ORDER), self.events_name, paths
        )
        self.namespace.upsert(
            _select_unreadable_files(documents), self.quarantine_name, paths
        )
        self.namespace.upsert(chunks, self.name, paths)
        return paths, chunks

    def chunks_of(self, paths: DataFrame) -> DataFrame:
        """Return the chunks for ``paths``, each with the last ``event_id`` applied to its file, if any."""
        tables = (
            self.namespace.around(name, paths) for name in (self.name, self.events_name)
        )
        chunks, applied_events = (
            table.join(paths, "path", "left_semi") for table in tables
        )
        return chunks.join(applied_events.select("path", "event_id"), "path", "left")


def _select_unreadable_files(documents: DataFrame) -> DataFrame:
    return documents.filter("error IS NOT NULL").selectExpr("path", "error AS reason")
