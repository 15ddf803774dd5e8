"""Jobs that embed the chunk table, and that build and maintain its indexes."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, when

from quire.functions.text import join_with_commas
from quire.models.base import Embedder
from quire.models.offline import HashingEmbedder
from quire.operators.chain import Chain
from quire.operators.changes import apply_changes, snapshot_as_changes
from quire.operators.clustering import (
    cluster_vectors,
    compute_cluster_stats,
    refine_centroids,
)
from quire.operators.index import VectorIndex, embed_entries
from quire.operators.inference import embed_text
from quire.operators.keywords import KeywordIndex
from quire.operators.quantization import quantize, unpack_codes
from quire.plans.inputs import (
    load_centroids,
    load_chunk_texts,
    get_or_build_vector_index,
)
from quire.sources.storage import materialize, new_storage_path
from quire.sources.tables import STORED_MODEL, load_table, load_vectors
from quire.sources.versioned import publish_table

log = logging.getLogger(__name__)


def _open_index(spark: SparkSession, out: str | None) -> VectorIndex:
    return VectorIndex(spark, out or new_storage_path(spark, "index"))


def embed_chunks(
    spark: SparkSession,
    data_dir: str,
    *,
    embedder: Embedder = HashingEmbedder(),
    out: str | None = None,
) -> DataFrame:
    """Embed each chunk and save the vectors with the model ID. Returns the vectors as comma-separated strings."""
    embedded = embed_text(load_chunk_texts(spark, data_dir), "content", embedder)
    vectors = embedded.select(
        "chunk_id", "embedding", "norm", lit(embedder.model_id).alias("model_id")
    )
    saved = publish_table(
        vectors,
        out or new_storage_path(spark, "vectors"),
        model_id=embedder.model_id,
        dim=embedder.dim,
    )
    int_vector = expr("try_cast(embedding AS array<int>)")
    is_integral = int_vector.cast("array<float>") == col("embedding")
    vector_text = when(is_integral, join_with_commas(int_vector)).otherwise(
        join_with_commas("embedding")
    )
    return saved.select("chunk_id", vector_text.alias("vector"), "norm")


def build_vector_index(
    spark: SparkSession,
    data_dir: str,
    *,
    embedder: Embedder = HashingEmbedder(),
    out: str | None = None,
) -> DataFrame:
    """Embed the chunk table, cluster it into IVF lists and publish the index. Returns the index entries."""
    snapshot = _open_index(spark, out).build(
        load_chunk_texts(spark, data_dir), embedder
    )
    return snapshot.entries.selectExpr(
        "chunk_id",
        "doc_id",
        "folder",
        "lang",
        "content_hash",
        "norm",
        f"{snapshot.version} AS version",
        "list_id",
    )


def sync_vector_index(
    spark: SparkSession,
    data_dir: str,
    *,
    embedder: Embedder = HashingEmbedder(),
    out: str | None = None,
) -> DataFrame:
    """Incrementally sync the index with the updated chunk table, embedding only new and changed text."""
    index = _open_index(spark, out)
    chunks = load_chunk_texts(spark, data_dir)
    if not index.table.exists():
        index.build(chunks, embedder)
    report = index.sync(
        apply_changes(chunks, load_table(spark, data_dir, "chunk_changes")), embedder
    )
    return report.select("chunk_id", "status", "folder", "content_hash", "norm")


def index_given_vectors(
    spark: SparkSession, data_dir: str, *, out: str | None = None
) -> DataFrame:
    """Index the stored vectors using precomputed centroids, and report the reason for each quarantined vector."""
    index = _open_index(spark, out)
    chunks = load_table(spark, data_dir, "source_chunks")
    snapshot = index.load_vectors(chunks, STORED_MODEL, load_centroids(spark, data_dir))
    indexed = snapshot.entries.selectExpr(
        "chunk_id", "'indexed' AS status", "list_id", "similarity"
    )
    return indexed.unionByName(
        index.quarantine.read().select("chunk_id", "status"), allowMissingColumns=True
    )


def train_index_centroids(
    spark: SparkSession,
    data_dir: str,
    *,
    n_lists: int = 32,
    seed: int = 0,
    out: str | None = None,
) -> DataFrame:
    """Train new centroids on the corpus and assign each chunk to an IVF list.

    The centroids are saved with their list sizes and the fit scores of both the new and old centroids.
    """
    vectors = load_vectors(spark, data_dir, "source_chunks", spread=True)
    assignments, stats = cluster_vectors(
        vectors, "chunk_id", n_lists, STORED_MODEL.dim, seed
    )
    old_fit = compute_cluster_stats(vectors, load_centroids(spark, data_dir)).fit
    log.info(
        "fit %.4f against %.4f before; list sizes %s", stats.fit, old_fit, stats.sizes
    )
    centroids = stats.means.to_frame(spark, n_members=stats.sizes)
    publish_table(
        centroids,
        out or new_storage_path(spark, "centroids"),
        fit=stats.fit,
        old_fit=old_fit,
        seed=seed,
    )
    return assignments


def refine_index_centroids(
    spark: SparkSession, data_dir: str, *, iterations: int = 10, out: str | None = None
) -> DataFrame:
    """Refine the centroids with k-means on the current vectors, preserving their IDs. Returns one row per element."""
    vectors = materialize(
        load_vectors(spark, data_dir, "source_chunks", spread=True).select("embedding")
    )
    refined = refine_centroids(vectors, load_centroids(spark, data_dir), iterations)
    saved = publish_table(
        refined.means.to_frame(spark, n_members=refined.sizes),
        out or new_storage_path(spark, "centroids"),
    )
    return saved.selectExpr(
        "list_id", "posexplode(centroid) AS (position, value)", "n_members"
    )


def split_oversized_lists(
    spark: SparkSession, data_dir: str, *, out: str | None = None
) -> DataFrame:
    """Rebalance the index by splitting oversized IVF lists into compact sub-lists."""
    index = _open_index(spark, out)
    index.publish(
        load_vectors(spark, data_dir, "source_chunks"),
        STORED_MODEL,
        load_centroids(spark, data_dir),
    )
    return index.split_oversized().entries.selectExpr(
        "chunk_id", "parent_list_id AS list_id", "sub_list"
    )


def compact_vector_index(
    spark: SparkSession, data_dir: str, *, out: str | None = None
) -> DataFrame:
    """Apply the change feed to the index, then compact all changes into its IVF lists."""
    index = get_or_build_vector_index(
        spark, data_dir, out or new_storage_path(spark, "index")
    )
    index.apply_changes(load_table(spark, data_dir, "chunk_changes"))
    return index.compact().entries.select("chunk_id", "folder", "list_id")


def roll_back_index(
    spark: SparkSession,
    data_dir: str,
    *,
    last_good_commit: int = 20,
    out: str | None = None,
) -> DataFrame:
    """Apply the full change feed, roll back to ``last_good_commit``, and report the rollback action per chunk."""
    index = _open_index(spark, out)
    change_feed = load_table(spark, data_dir, "chunk_changes")
    index.publish(
        snapshot_as_changes(load_vectors(spark, data_dir, "source_chunks")),
        STORED_MODEL,
    )
    target = index.apply_changes(
        change_feed.filter(col("commit_version") <= last_good_commit)
    )
    index.apply_changes(change_feed.filter(col("commit_version") > last_good_commit))
    report = index.roll_back(
        target.version, compared=["content", "folder", "embedding"]
    )
    return report.select("chunk_id", "action", "folder", "content_hash")


def migrate_embedding_model(
    spark: SparkSession,
    data_dir: str,
    *,
    old_model: Embedder = HashingEmbedder(256),
    new_model: Embedder = HashingEmbedder(1024),
    out: str | None = None,
) -> DataFrame:
    """Re-embed the corpus into a staged index version, compare search results with the live version, then cut over."""
    index = _open_index(spark, out)
    chunks = load_chunk_texts(spark, data_dir)
    live = index.build_flat(chunks, old_model)
    staged = index.stage(embed_entries(chunks, new_model), new_model)
    questions = load_table(spark, data_dir, "eval_questions").select(
        "question_id", "question"
    )
    comparison = materialize(
        Chain(embedder=old_model).compare_models(questions, live, new_model, staged)
    )
    index.switch_to(staged)
    return comparison


def quantize_index(
    spark: SparkSession, data_dir: str, *, out: str | None = None
) -> DataFrame:
    """Save the vectors quantized to one byte per element. Returns each vector's scale and comma-separated codes."""
    vectors = load_vectors(spark, data_dir, "source_chunks", spread=True).select(
        "chunk_id", "embedding"
    )
    quantized = publish_table(
        quantize(vectors, STORED_MODEL.dim),
        out or new_storage_path(spark, "compact"),
        **vars(STORED_MODEL),
    )
    return unpack_codes(quantized, STORED_MODEL.dim).select(
        "chunk_id", "scale", join_with_commas("embedding").alias("codes")
    )


def build_keyword_index(
    spark: SparkSession, data_dir: str, *, out: str | None = None
) -> DataFrame:
    """Publish the inverted index of the chunk table. Returns its vocabulary with frequency counts."""
    return (
        KeywordIndex.of(load_chunk_texts(spark, data_dir))
        .save(out or new_storage_path(spark, "keywords"))
        .vocabulary()
    )
