"""Jobs that retrieve chunks for questions, requests and other chunks.

``vector_index`` and ``keyword_index`` are paths to published indexes. Each index is built on first use and
then searched without reading the chunk table. If no path is given, a job searches the chunk table in a single pass.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from quire.functions.matchers import PairFilter
from quire.models.base import Embedder
from quire.models.offline import HashingEmbedder
from quire.operators.access import search_permitted
from quire.operators.approximate import probe_recall, search_approximately
from quire.operators.changes import apply_changes
from quire.operators.chunking import chunk_fixed
from quire.operators.clustering import assign_lists
from quire.operators.index import IndexVersion
from quire.operators.inference import embed_text
from quire.operators.keywords import KeywordIndex
from quire.operators.learning import Reranker, build_labelled_pairs, with_pair_features
from quire.operators.quantization import quantize, search_quantized
from quire.operators.releases import SearchIndex
from quire.operators.search import VectorSearch, fuse_rankings
from quire.plans.inputs import (
    load_centroids,
    load_chunk_texts,
    get_or_build_vector_index,
)
from quire.sources.storage import materialize, new_storage_path
from quire.sources.tables import (
    STORED_MODEL,
    load_request_vectors,
    load_table,
    load_tables,
    load_vectors,
)
from quire.sources.versioned import VersionedTable

_DIM = STORED_MODEL.dim
_MICROS_PER_DAY = 24 * 60 * 60 * 10**6


def _load_question_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_vectors(spark, data_dir, "eval_questions").select(
        "question_id", "embedding"
    )


def _chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_vectors(spark, data_dir, "source_chunks")


def _load_questions_and_index(
    spark: SparkSession, data_dir: str, path: str, embedder: Embedder | None
) -> tuple[DataFrame, IndexVersion]:
    """Return the question embeddings (from ``embedder`` if given, otherwise stored) and the index at ``path``."""
    index = get_or_build_vector_index(spark, data_dir, path).open()
    index.require_model(embedder or STORED_MODEL)
    if embedder is None:
        return _load_question_vectors(spark, data_dir), index
    questions = load_table(spark, data_dir, "eval_questions").select(
        "question_id", "question"
    )
    return materialize(embed_text(questions, "question", embedder)), index


def search_exact(
    spark: SparkSession,
    data_dir: str,
    *,
    k: int = 5,
    vector_index: str | None = None,
    embedder: Embedder | None = None,
) -> DataFrame:
    """Return the top-k chunks for each evaluation question using exact search over the whole corpus."""
    if vector_index:
        questions, index = _load_questions_and_index(
            spark, data_dir, vector_index, embedder
        )
        hits = VectorSearch(index.model.dim).exact(questions, index.entries, k)
    else:
        hits = VectorSearch(_DIM).exact(
            _load_question_vectors(spark, data_dir), _chunks(spark, data_dir), k
        )
    return hits.select("question_id", "rank", "chunk_id", "score")


def search_with_filters(
    spark: SparkSession, data_dir: str, *, k: int = 5, max_age_days: int = 90
) -> DataFrame:
    """Return the top-k chunks for each logged request, filtered to recently updated chunks in its folder."""
    cutoff_expr = f"timestamp_micros(unix_micros(requested_at) - {max_age_days * _MICROS_PER_DAY}) AS oldest"
    request_vectors = load_request_vectors(spark, data_dir)
    requests = materialize(
        request_vectors.selectExpr("request_id", "folder", "embedding", cutoff_expr)
    )
    # Push the earliest cutoff down to the scan to skip chunks that are too old for every request.
    min_cutoff_micros = requests.selectExpr("unix_micros(min(oldest))").first()[0] or 0
    chunks = _chunks(spark, data_dir).filter(
        f"updated_at >= timestamp_micros({min_cutoff_micros})"
    )
    recency_filter = PairFilter("updated_at", np.greater_equal, "oldest")
    hits = VectorSearch(
        _DIM, query_id=["request_id"], within="folder", allow=recency_filter
    ).exact(requests, chunks, k)
    return hits.select("request_id", "rank", "chunk_id", "score")


def search_with_permissions(
    spark: SparkSession, data_dir: str, *, k: int = 5
) -> DataFrame:
    """Return the top-k chunks for each logged request, restricted to folders the user could read at request time."""
    requests = load_request_vectors(spark, data_dir)
    grants = load_table(spark, data_dir, "folder_access")
    hits = search_permitted(requests, grants, _chunks(spark, data_dir), _DIM, k)
    return hits.select("request_id", "rank", "chunk_id", "folder", "score")


def search_probed_lists(
    spark: SparkSession,
    data_dir: str,
    *,
    k: int = 5,
    n_probe: int = 4,
    vector_index: str | None = None,
    embedder: Embedder | None = None,
) -> DataFrame:
    """Return the top-k chunks for each evaluation question from its ``n_probe`` nearest IVF lists."""
    if vector_index:
        questions, index = _load_questions_and_index(
            spark, data_dir, vector_index, embedder
        )
        entries = index.entries
        centroids = index.require_lists()
    else:
        questions = _load_question_vectors(spark, data_dir)
        centroids = load_centroids(spark, data_dir)
        entries = assign_lists(
            _chunks(spark, data_dir).select("chunk_id", "embedding"), centroids
        )
    hits = VectorSearch(centroids.dim, carry=["list_id"]).probed(
        questions, entries, centroids, n_probe, k
    )
    return hits.select("question_id", "rank", "chunk_id", "list_id", "score")


def search_published_index(
    spark: SparkSession, data_dir: str, *, k: int = 5, out: str | None = None
) -> DataFrame:
    """Run vector and keyword search on every version of the index at ``out``, without reading its source table.

    A new index is first initialized with two versions: the chunk table before and after applying its change feed.
    """
    index = SearchIndex(spark, out or new_storage_path(spark, "search_index"))
    while (latest_version := index.latest_version()) < 2:
        chunks = load_table(spark, data_dir, "source_chunks", spread=True)
        if latest_version:
            chunks = apply_changes(chunks, load_table(spark, data_dir, "chunk_changes"))
        index.publish(chunks, STORED_MODEL, load_centroids(spark, data_dir))
    questions = load_table(spark, data_dir, "eval_questions")

    def search_version(version: int) -> DataFrame:
        release = index.open(version)
        hits_by_mode = {
            "vector": release.nearest(questions, k),
            "keyword": release.keywords.search(questions, k),
        }
        hits = [
            df.selectExpr(f"{version} AS version", f"'{mode}' AS mode", "*")
            for mode, df in hits_by_mode.items()
        ]
        return release.describe(reduce(DataFrame.unionByName, hits))

    hits = reduce(
        DataFrame.unionByName, map(search_version, range(1, latest_version + 1))
    )
    return hits.select(
        "version",
        "mode",
        "question_id",
        "rank",
        "chunk_id",
        "score",
        "doc_id",
        "folder",
        "content",
    )


def search_approximate(spark: SparkSession, data_dir: str, *, k: int = 5) -> DataFrame:
    """Run approximate nearest neighbor search over the corpus for all logged requests, trading some recall for speed."""
    search = VectorSearch(_DIM, query_id=["request_id"])
    hits = search_approximately(
        search, load_request_vectors(spark, data_dir), _chunks(spark, data_dir), k
    )
    return hits.select("request_id", "rank", "chunk_id", "score")


def search_plain_documents(
    spark: SparkSession,
    data_dir: str,
    *,
    k: int = 5,
    embedder: Embedder = HashingEmbedder(),
) -> DataFrame:
    """Chunk, embed and search plain-text documents in one pass, returning the top-k passages for each question."""
    chunks = chunk_fixed(
        load_table(spark, data_dir, "documents", spread=True).select("doc_id", "text")
    )
    questions = materialize(
        embed_text(load_table(spark, data_dir, "benchmark"), "text", embedder)
    )
    search = VectorSearch(
        embedder.dim, query_id=["item_id"], item_id=["doc_id", "chunk_no"]
    )
    hits = search.exact(questions, embed_text(chunks, "content", embedder), k)
    return hits.select("item_id", "rank", "doc_id", "chunk_no", "score")


def search_above_threshold(
    spark: SparkSession, data_dir: str, *, threshold: float = 0.7
) -> DataFrame:
    """Return all chunks whose similarity to an evaluation question is at least ``threshold``, with no top-k limit."""
    return VectorSearch(_DIM, carry=["doc_id"]).above(
        _load_question_vectors(spark, data_dir), _chunks(spark, data_dir), threshold
    )


def search_top_documents(
    spark: SparkSession, data_dir: str, *, k: int = 5
) -> DataFrame:
    """Return the top-k distinct documents for each evaluation question, each with its highest-scoring chunk."""
    hits = VectorSearch(_DIM).best_groups(
        _load_question_vectors(spark, data_dir), _chunks(spark, data_dir), "doc_id", k
    )
    return hits.select("question_id", "rank", "doc_id", "chunk_id", "score")


def search_diverse(
    spark: SparkSession, data_dir: str, *, k: int = 5, n_candidates: int = 20
) -> DataFrame:
    """Select relevant, non-redundant chunks for each evaluation question by maximal marginal relevance (MMR)."""
    hits = VectorSearch(_DIM).diverse(
        _load_question_vectors(spark, data_dir),
        _chunks(spark, data_dir),
        k,
        n_candidates,
    )
    return hits.select("question_id", "rank", "chunk_id", "score")


def search_keywords(
    spark: SparkSession, data_dir: str, *, k: int = 5, keyword_index: str | None = None
) -> DataFrame:
    """Return the top-k chunks for each evaluation question by BM25 score."""
    if keyword_index and KeywordIndex.exists(spark, keyword_index):
        index = KeywordIndex.open(spark, keyword_index)
    else:
        index = KeywordIndex.of(load_chunk_texts(spark, data_dir))
        index = index.save(keyword_index) if keyword_index else index
    hits = index.search(load_table(spark, data_dir, "eval_questions"), k)
    return hits.select("question_id", "rank", "chunk_id", "score")


def search_hybrid(
    spark: SparkSession,
    data_dir: str,
    *,
    k: int = 5,
    depth: int = 50,
    vector_index: str | None = None,
    keyword_index: str | None = None,
    embedder: Embedder | None = None,
) -> DataFrame:
    """Fuse vector and keyword search results into a single ranking for each evaluation question."""
    rankings = {
        "vector_rank": search_exact(
            spark, data_dir, k=depth, vector_index=vector_index, embedder=embedder
        ),
        "keyword_rank": search_keywords(
            spark, data_dir, k=depth, keyword_index=keyword_index
        ),
    }
    return fuse_rankings(rankings, k).select(
        "question_id", "rank", "chunk_id", "score", *rankings
    )


def search_quantized_index(
    spark: SparkSession, data_dir: str, *, k: int = 5, out: str | None = None
) -> DataFrame:
    """Search the 8-bit quantized index for each evaluation question, then rescore the candidates at full precision.

    The index at ``out`` is built from the chunk table if it does not exist.
    """
    chunks = _chunks(spark, data_dir)
    quantized_table = VersionedTable(spark, out or new_storage_path(spark, "compact"))
    if not quantized_table.exists():
        quantized_table.publish(
            quantize(chunks.select("chunk_id", "embedding"), _DIM), **vars(STORED_MODEL)
        )
    hits = search_quantized(
        VectorSearch(_DIM),
        _load_question_vectors(spark, data_dir),
        quantized_table.read(),
        chunks,
        k,
        depth=4 * k,
    )
    return hits.select("question_id", "rank", "chunk_id", "score")


def rerank_search_hits(
    spark: SparkSession,
    data_dir: str,
    *,
    k: int = 5,
    depth: int = 50,
    trained: str | None = None,
) -> DataFrame:
    """Rerank the nearest chunks for each evaluation question.

    ``trained`` is the ``out`` path of ``train_reranker``. If omitted, a reranker is trained on all human labels,
    including those for the questions being ranked. This leaks labels, so the result does not measure
    performance on unseen questions.
    """
    feature_inputs = load_tables(spark, data_dir, "eval_questions", "source_chunks")
    if trained:
        reranker = Reranker.load(
            VersionedTable(spark, trained).properties()["model_path"]
        )
    else:
        labelled_pairs = build_labelled_pairs(load_table(spark, data_dir, "judgments"))
        reranker = Reranker.fit(
            materialize(with_pair_features(labelled_pairs, *feature_inputs, _DIM))
        )
    candidates = materialize(
        search_exact(spark, data_dir, k=depth).withColumnRenamed("rank", "vector_rank")
    )
    hits = reranker.rerank(with_pair_features(candidates, *feature_inputs, _DIM), k)
    return hits.select("question_id", "rank", "chunk_id", "probability", "vector_rank")


def find_related_chunks(spark: SparkSession, data_dir: str, *, k: int = 3) -> DataFrame:
    """Find each chunk's approximate nearest neighbors in other documents, for use as see-also links."""
    chunks = _chunks(spark, data_dir)
    candidates = chunks.selectExpr(
        "chunk_id AS related_id", "doc_id AS related_doc_id", "embedding"
    )
    search = VectorSearch(
        _DIM,
        query_id=["chunk_id"],
        item_id=["related_id"],
        allow=PairFilter("related_doc_id", np.not_equal, "doc_id"),
    )
    return search_approximately(search, chunks, candidates, k).select(
        "chunk_id", "rank", "related_id", "score"
    )


def measure_probe_recall(
    spark: SparkSession,
    data_dir: str,
    *,
    n_probes: tuple[int, ...] = (1, 2, 4, 8, 16, 32),
) -> DataFrame:
    """Measure recall and the fraction of the corpus scanned for each value in ``n_probes``, to tune the index."""
    centroids = load_centroids(spark, data_dir)
    entries = materialize(
        assign_lists(
            _chunks(spark, data_dir).select("chunk_id", "embedding"), centroids
        )
    )
    return probe_recall(
        VectorSearch(_DIM),
        _load_question_vectors(spark, data_dir),
        entries,
        centroids,
        n_probes,
    )
