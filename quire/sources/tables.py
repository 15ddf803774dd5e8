"""Schemas and loaders for the input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quire.functions.vectors import is_valid_vector
from quire.models.base import PrecomputedEmbedder
from quire.sources.storage import Location

# The embedding model for all stored ``embedding`` and ``centroid`` columns.
STORED_MODEL = PrecomputedEmbedder("stored-64", dim=64)

SCHEMAS = {
    "word_files": "path string, modification_time timestamp, length bigint, content binary",
    "file_events": (
        "event_id bigint, path string, event_type string, event_time timestamp, received_at timestamp, "
        "content binary"
    ),
    "doc_texts": "doc_id bigint, folder string, lang string, text string",
    "source_chunks": (
        "chunk_id bigint, doc_id bigint, chunk_no int, folder string, lang string, content string, "
        "embedding array<float>, updated_at timestamp"
    ),
    "chunk_changes": (
        "change_id bigint, chunk_id bigint, change_type string, commit_version bigint, "
        "committed_at timestamp, doc_id bigint, chunk_no int, folder string, lang string, content string, "
        "embedding array<float>"
    ),
    "index_centroids": "list_id bigint, centroid array<double>",
    "eval_questions": (
        "question_id bigint, question string, lang string, embedding array<float>, expected_phrase string"
    ),
    "judgments": (
        "judgment_id bigint, question_id bigint, chunk_id bigint, grade int, assessor string, "
        "judged_at timestamp"
    ),
    "experiment_runs": (
        "run_id bigint, experiment string, run_name string, baseline_run_id bigint, status string, "
        "started_at timestamp, top_k int, max_chars int, prompt_template string"
    ),
    "run_hits": "run_id bigint, question_id bigint, hit_rank int, chunk_id bigint, score double",
    "run_replies": (
        "run_id bigint, question_id bigint, attempt int, reply string, error string, latency_ms int"
    ),
    "chat_requests": (
        "request_id bigint, user_id bigint, session_id bigint, folder string, requested_at timestamp, "
        "logged_at timestamp, payload string, embedding array<float>, status_code int, latency_ms int, "
        "prompt_tokens int, completion_tokens int"
    ),
    "folder_access": "grant_id bigint, user_id bigint, folder string, valid_from timestamp, valid_to timestamp",
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "benchmark": "item_id bigint, text string",
}

# Typical Parquet row group size. A row group cannot be split across tasks.
_ROW_GROUP_BYTES = 128 * 2**20


def load_table(
    spark: SparkSession, data_dir: str, name: str, *, spread: bool = False
) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` with its declared schema.

    Set ``spread`` before expensive per-row work: a table with too few files and bytes to use every
    core is then repartitioned by its first column. Large tables are never shuffled here.
    """
    path = f"{data_dir}/{name}.parquet"
    df = spark.read.schema(SCHEMAS[name]).parquet(path)
    parallelism = spark.sparkContext.defaultParallelism
    if (
        spread
        and Location(spark, path).size() < parallelism * _ROW_GROUP_BYTES
        and len(df.inputFiles()) < parallelism
    ):
        return df.repartition(parallelism, df.columns[0])
    return df


def load_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [load_table(spark, data_dir, name) for name in names]


def load_vectors(
    spark: SparkSession, data_dir: str, name: str, *, spread: bool = False
) -> DataFrame:
    """Load a table, keeping only rows with a valid embedding."""
    return load_table(spark, data_dir, name, spread=spread).filter(
        is_valid_vector("embedding", STORED_MODEL.dim)
    )


def load_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the request log, deduplicated by ``request_id``."""
    return load_table(spark, data_dir, "chat_requests").dropDuplicates(["request_id"])


def load_request_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the requests that have a valid embedding, deduplicated by ``request_id``."""
    return load_vectors(spark, data_dir, "chat_requests").dropDuplicates(["request_id"])
