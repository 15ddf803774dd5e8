"""Jobs that clean and chunk text, and that store, merge and audit the chunk table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from quire.models.base import Embedder
from quire.models.offline import HashingEmbedder
from quire.operators import chunking
from quire.operators.changes import (
    snapshot_as_changes,
    audit_chunks,
    chunk_history,
    merge_changes,
)
from quire.sources.catalog import Namespace
from quire.sources.storage import new_storage_path
from quire.sources.tables import STORED_MODEL, load_table
from quire.sources.versioned import VersionedTable, publish_table

_CHUNK_COLUMNS = (
    "chunk_id",
    "doc_id",
    "chunk_no",
    "folder",
    "lang",
    "content",
    "updated_at",
)


def _texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "doc_texts", spread=True)


def clean_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalise line endings and whitespace, dropping documents that end up empty."""
    return chunking.clean_text(_texts(spark, data_dir)).withColumn(
        "n_chars", length("text")
    )


def chunk_fixed(
    spark: SparkSession, data_dir: str, *, size: int = 500, overlap: int = 100
) -> DataFrame:
    """Split each document into overlapping fixed-size chunks."""
    chunks = chunking.chunk_fixed(_texts(spark, data_dir), size, overlap)
    return chunks.select("doc_id", "chunk_no", "char_start", "content", "folder")


def chunk_sentences(
    spark: SparkSession, data_dir: str, *, size: int = 500
) -> DataFrame:
    """Pack whole Japanese or English sentences into chunks of bounded size."""
    return chunking.chunk_sentences(
        _texts(spark, data_dir).select("doc_id", "text"), size
    )


def chunk_by_separators(
    spark: SparkSession, data_dir: str, *, size: int = 500, overlap: int = 50
) -> DataFrame:
    """Split each document at the highest-priority separator within the size limit: paragraph, line, sentence or word."""
    return chunking.chunk_by_separators(
        _texts(spark, data_dir).select("doc_id", "text"), size, overlap
    )


def chunk_by_tokens(
    spark: SparkSession, data_dir: str, *, size: int = 256, overlap: int = 32
) -> DataFrame:
    """Split each document by token count, so that both Japanese and English chunks fit the embedding model."""
    chunks = chunking.chunk_by_tokens(_texts(spark, data_dir), size, overlap)
    return chunks.select("doc_id", "chunk_no", "n_tokens", "char_start", "content")


def chunk_by_topic_shift(
    spark: SparkSession, data_dir: str, *, embedder: Embedder = HashingEmbedder()
) -> DataFrame:
    """Split each cleaned document where adjacent sentences have the lowest embedding similarity."""
    documents = chunking.clean_text(_texts(spark, data_dir).select("doc_id", "text"))
    return chunking.chunk_by_topic_shift(documents, embedder)


def save_chunk_table(
    spark: SparkSession,
    data_dir: str,
    *,
    namespace: Namespace | None = None,
    table: str = "chunked_contents",
    replace: bool = False,
) -> DataFrame:
    """Save the chunks as a catalog table and return the saved rows with their embedding dimensions."""
    namespace = namespace or Namespace.fresh(spark)
    saved = namespace.save(
        load_table(spark, data_dir, "source_chunks"), table, replace=replace
    )
    return saved.selectExpr(*_CHUNK_COLUMNS, "array_size(embedding) AS dim")


def audit_chunk_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each document's chunks are complete and valid for indexing."""
    return audit_chunks(load_table(spark, data_dir, "source_chunks"), STORED_MODEL.dim)


def merge_chunk_changes(
    spark: SparkSession, data_dir: str, *, out: str | None = None
) -> DataFrame:
    """Create the chunk table if needed, merge its change feed into it, and return the merged table."""
    table = VersionedTable(
        spark, out or new_storage_path(spark, "chunks"), bucket_by="chunk_id"
    )
    if not table.exists():
        table.publish(snapshot_as_changes(load_table(spark, data_dir, "source_chunks")))
    merged = table.read(
        merge_changes(table, load_table(spark, data_dir, "chunk_changes"))
    )
    return merged.selectExpr(
        *_CHUNK_COLUMNS, "coalesce(commit_version, 0) AS commit_version"
    )


def build_chunk_history(
    spark: SparkSession, data_dir: str, *, out: str | None = None
) -> DataFrame:
    """Build and publish an SCD Type 2 history from the chunk table and its change feed."""
    chunks = load_table(spark, data_dir, "source_chunks")
    change_feed = load_table(spark, data_dir, "chunk_changes")
    return publish_table(
        chunk_history(chunks, change_feed), out or new_storage_path(spark, "history")
    )
