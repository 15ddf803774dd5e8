"""Input loaders and index builders shared by several jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quire.models.base import get_model_limits
from quire.operators.chain import Chain
from quire.operators.changes import snapshot_as_changes
from quire.operators.clustering import Centroids
from quire.operators.index import IndexVersion, VectorIndex
from quire.operators.requests import get_valid_questions
from quire.sources.storage import new_storage_path
from quire.sources.tables import STORED_MODEL, load_requests, load_table, load_vectors
from quire.sources.word_folder import filter_word_files, write_file_tree


def load_word_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the ``path`` and ``content`` of the archived files, filtered to Word documents."""
    return filter_word_files(
        load_table(spark, data_dir, "word_files", spread=True)
    ).select("path", "content")


def unpack_word_files(spark: SparkSession, data_dir: str) -> str:
    """Write the archived files to a new directory tree in shared storage and return its root path."""
    root = new_storage_path(spark, "raw")
    write_file_tree(load_table(spark, data_dir, "word_files", spread=True), root)
    return root


def load_centroids(spark: SparkSession, data_dir: str) -> Centroids:
    """Load the IVF list centroids saved from a previous index."""
    return Centroids.read(
        load_table(spark, data_dir, "index_centroids"), STORED_MODEL.dim
    )


def load_chunk_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the chunk table without its stored embeddings, ready for embedding or tokenization."""
    return load_table(spark, data_dir, "source_chunks", spread=True).drop("embedding")


def load_logged_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the question and search parameters of each valid request in the log."""
    return get_valid_questions(load_requests(spark, data_dir)).select(
        "request_id", "folder", "question", "top_k"
    )


def get_or_build_index_version(
    spark: SparkSession, data_dir: str, chain: Chain, path: str
) -> IndexVersion:
    """Return the current index version at ``path``, building it for ``chain`` from the chunk table if missing."""
    index = VectorIndex(spark, path)
    if index.table.exists():
        return index.open()
    chunks = load_chunk_texts(spark, data_dir)
    if chain.n_probe or get_model_limits(chain.embedder).max_tasks:
        return index.build(chunks, chain.embedder, n_lists=None if chain.n_probe else 1)
    return index.build_flat(chunks, chain.embedder)


def get_or_build_vector_index(
    spark: SparkSession, data_dir: str, path: str
) -> VectorIndex:
    """Return the index at ``path`` for change feed sync, bootstrapping it from the stored embeddings if missing."""
    index = VectorIndex(spark, path)
    if not index.table.exists():
        entries = snapshot_as_changes(load_vectors(spark, data_dir, "source_chunks"))
        index.publish(entries, STORED_MODEL, load_centroids(spark, data_dir))
    return index
