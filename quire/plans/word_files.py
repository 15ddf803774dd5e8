"""Jobs over raw Word files: listing, extraction, ingestion and refresh."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import date_trunc

from quire.functions.text import content_hash
from quire.operators import word
from quire.operators.ingestion import ChunkTable
from quire.plans.inputs import load_word_files, unpack_word_files
from quire.sources.catalog import Namespace
from quire.sources.tables import load_table
from quire.sources.word_folder import read_word_folder, top_folder


def scan_word_folder(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the Word files in the directory tree with their size, modification time and content hash."""
    return read_word_folder(spark, unpack_word_files(spark, data_dir)).select(
        "path",
        top_folder().alias("folder"),
        "length",
        date_trunc("second", "modification_time").alias("modification_time"),
        content_hash("content").alias("content_hash"),
    )


def extract_word_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the body text of each Word file, or the error reason if the file is unreadable."""
    return word.extract_text(load_word_files(spark, data_dir))


def extract_word_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each table cell with its column header so that table content can be indexed."""
    return word.extract_tables(load_word_files(spark, data_dir))


def extract_word_notes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the text outside the document body: footnotes, comments, headers and footers."""
    return word.extract_notes(load_word_files(spark, data_dir))


def extract_word_properties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each file's title, author, revision and creation time for citations and search filters."""
    return word.extract_properties(load_word_files(spark, data_dir))


def chunk_word_sections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chunk Word files within section boundaries and attach the heading path to each chunk."""
    chunks = word.chunk_sections(load_word_files(spark, data_dir))
    return chunks.select("path", "section_no", "chunk_no", "headings", "content")


def chunk_word_table_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create one chunk per table row, labelling values with their column headers so each row is searchable on its own."""
    return word.chunk_table_rows(word.extract_tables(load_word_files(spark, data_dir)))


def ingest_word_folder(
    spark: SparkSession, data_dir: str, *, namespace: Namespace | None = None
) -> DataFrame:
    """Ingest the directory tree into the chunk table and quarantine unreadable files."""
    table = ChunkTable(namespace or Namespace.fresh(spark))
    return table.ingest(read_word_folder(spark, unpack_word_files(spark, data_dir)))


def refresh_chunk_table(
    spark: SparkSession, data_dir: str, *, namespace: Namespace | None = None
) -> DataFrame:
    """Apply subsequent upload and delete events to the chunk table and return each chunk's change status."""
    table = ChunkTable(namespace or Namespace.fresh(spark))
    if not table.exists():
        table.ingest(load_word_files(spark, data_dir))
    return table.refresh(
        load_table(spark, data_dir, "file_events"),
        load_table(spark, data_dir, "word_files"),
    )
