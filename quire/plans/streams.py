"""Jobs that replay a stored log as a stream and return the resulting sink table."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from quire.functions.text import join_with_commas
from quire.models.base import Embedder
from quire.models.offline import HashingEmbedder
from quire.operators.chain import Chain
from quire.operators.experiments import Deployment, select_best_runs, deploy_best_run
from quire.operators.index import VectorIndex
from quire.operators.ingestion import ChunkTable
from quire.plans.inputs import (
    load_centroids,
    load_word_files,
    get_or_build_vector_index,
)
from quire.sources.catalog import Namespace
from quire.sources.storage import materialize, new_storage_path
from quire.sources.tables import STORED_MODEL, load_table, load_tables, load_vectors
from quire.sources.versioned import VersionedTable
from quire.streaming.corpus import chunk_uploads, index_uploads, sync_index
from quire.streaming.endpoint import answer_requests, track_traffic, track_visits
from quire.streaming.runner import replay

_SERVED_CHAIN = Chain(embedder=STORED_MODEL, within="folder")


def serve_request_stream(
    spark: SparkSession,
    data_dir: str,
    *,
    chain: Chain = _SERVED_CHAIN,
    out: str | None = None,
) -> DataFrame:
    """Answer each incoming request from its folder's chunks, with exactly-once semantics across restarts."""
    return _run_serving_stream(
        spark, data_dir, chain, out or new_storage_path(spark, "serving")
    )


def serve_promoted_chain(
    spark: SparkSession,
    data_dir: str,
    *,
    defaults: Chain = _SERVED_CHAIN,
    out: str | None = None,
) -> DataFrame:
    """Register the best experiment runs and serve the request stream with the top run's configuration."""
    out = out or new_storage_path(spark, "serving")
    registry = VersionedTable(spark, f"{out}/registry")
    if (
        saved_deployment := VersionedTable(spark, f"{out}/answers")
        .properties()
        .get("deployed")
    ):
        deployed = Deployment(**saved_deployment)
    else:
        runs, *eval_tables = load_tables(
            spark, data_dir, "experiment_runs", "run_hits", "judgments"
        )
        deployed = deploy_best_run(
            materialize(select_best_runs(runs, *eval_tables)),
            runs,
            registry,
            defaults.name,
        )
    answers = _run_serving_stream(
        spark, data_dir, deployed.load(registry, defaults), out, deployed
    )
    return answers.select(
        "request_id", "run_id", "prompt", "answer", "sources", "error"
    )


def _run_serving_stream(
    spark: SparkSession,
    data_dir: str,
    chain: Chain,
    out: str,
    deployed: Deployment | None = None,
) -> DataFrame:
    """Start or resume the stream in ``out``, pinned to the index version used for its first answers."""
    index = VectorIndex(spark, f"{out}/index", bucket_by=chain.within)
    if not index.table.exists():
        chunks = load_vectors(spark, data_dir, "source_chunks").filter("content != ''")
        index.publish(
            chunks,
            STORED_MODEL,
            load_centroids(spark, data_dir) if chain.n_probe else None,
        )
    answers = VersionedTable(spark, f"{out}/answers", bucket_by="request_id")
    pinned_index = index.open(answers.properties().get("index_version"))
    sink = partial(
        answer_requests,
        answers=answers,
        chain=chain,
        index=pinned_index,
        deployed=deployed,
    )
    replay(load_table(spark, data_dir, "chat_requests"), out, sink)
    return answers.read().withColumn("sources", join_with_commas("sources"))


def stream_word_uploads(
    spark: SparkSession, data_dir: str, *, out: str | None = None
) -> DataFrame:
    """Maintain a chunk table from upload and delete events, handling late, duplicate and out-of-order events."""
    out = out or new_storage_path(spark, "uploads")
    chunks = VersionedTable(spark, f"{out}/chunks", bucket_by="path")
    sink = partial(
        chunk_uploads,
        chunks=chunks,
        quarantine=VersionedTable(spark, f"{out}/quarantine"),
    )
    replay(load_table(spark, data_dir, "file_events"), out, sink)
    return chunks.read().select("path", "chunk_no", "content", "event_id")


def word_uploads_to_index(
    spark: SparkSession,
    data_dir: str,
    *,
    embedder: Embedder = HashingEmbedder(),
    namespace: Namespace | None = None,
) -> DataFrame:
    """Apply upload and delete events to the chunk table and its published index as they arrive."""
    namespace = namespace or Namespace.fresh(spark)
    table = ChunkTable(namespace)
    index = VectorIndex(spark, namespace.folder("chunk_index"))
    if not (table.exists() and index.table.exists()):
        chunks = table.ingest(load_word_files(spark, data_dir))
        index.build(chunks.selectExpr("*", "bigint(NULL) AS event_id"), embedder)
    ingested_files = load_table(spark, data_dir, "word_files")
    sink = partial(
        index_uploads,
        table=table,
        ingested=ingested_files,
        index=index,
        embedder=embedder,
    )
    replay(
        load_table(spark, data_dir, "file_events"), namespace.folder("uploads"), sink
    )
    return index.open().entries.select(
        "path", "chunk_no", "content", "norm", "event_id"
    )


def stream_index_sync(
    spark: SparkSession, data_dir: str, *, out: str | None = None
) -> DataFrame:
    """Sync the vector index with the chunk table's change feed."""
    out = out or new_storage_path(spark, "sync")
    index = get_or_build_vector_index(spark, data_dir, f"{out}/index")
    replay(
        load_table(spark, data_dir, "chunk_changes"),
        out,
        partial(sync_index, index=index),
    )
    synced_entries = index.open().entries.fillna({"commit_version": 0})
    return synced_entries.select(
        "chunk_id", "folder", "commit_version", "list_id", "similarity"
    )


def stream_endpoint_traffic(
    spark: SparkSession, data_dir: str, *, out: str | None = None
) -> DataFrame:
    """Maintain hourly traffic, error and token metrics per folder from the request log."""
    out = out or new_storage_path(spark, "traffic")
    traffic = VersionedTable(spark, f"{out}/traffic")
    replay(
        load_table(spark, data_dir, "chat_requests"),
        out,
        partial(track_traffic, traffic=traffic),
    )
    return traffic.read()


def stream_user_visits(
    spark: SparkSession, data_dir: str, *, out: str | None = None
) -> DataFrame:
    """Sessionize each user's incoming requests into visits, to measure how many attempts users need."""
    out = out or new_storage_path(spark, "visits")
    visits = VersionedTable(spark, f"{out}/visits", bucket_by="user_id")
    replay(
        load_table(spark, data_dir, "chat_requests"),
        out,
        partial(track_visits, visits=visits),
    )
    return visits.read()
