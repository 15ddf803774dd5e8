"""Jobs that evaluate experiment runs and train models on human labels."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from quire.models.base import Embedder
from quire.models.offline import HashingEmbedder
from quire.operators import reply_metrics, retrieval_metrics
from quire.operators.agreement import assessor_agreement
from quire.operators.chain import Chain
from quire.operators.chunking import clean_text
from quire.operators.experiments import (
    select_best_runs,
    record_runs,
    register_best_runs,
    score_chunk_sizes,
)
from quire.operators.learning import (
    Reranker,
    calibrate_scores,
    held_out_metrics,
    build_labelled_pairs,
    with_pair_features,
)
from quire.sources.storage import materialize, new_storage_path, unique_name
from quire.sources.tables import STORED_MODEL, load_table, load_tables
from quire.sources.versioned import VersionedTable, publish_table

log = logging.getLogger(__name__)


def evaluate_retrieval_runs(
    spark: SparkSession, data_dir: str, *, out: str | None = None
) -> DataFrame:
    """Score each run's retrieval against the relevance judgments, and save the metrics by experiment and run."""
    runs, hits, judgments = load_tables(
        spark, data_dir, "experiment_runs", "run_hits", "judgments"
    )
    metrics = retrieval_metrics.score_chunk_retrieval(
        runs.select("run_id", "experiment"), hits, judgments
    )
    return record_runs(metrics, out or new_storage_path(spark, "metrics"), "run_id")


def evaluate_document_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute document-level retrieval metrics per run, counting any chunk of a relevant document as a match."""
    runs, *other_tables = load_tables(
        spark, data_dir, "experiment_runs", "run_hits", "judgments", "source_chunks"
    )
    return retrieval_metrics.score_document_retrieval(
        runs.select("run_id"), *other_tables
    )


def evaluate_graded_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute nDCG from the graded relevance judgments, per run and question language."""
    tables = load_tables(
        spark, data_dir, "experiment_runs", "run_hits", "judgments", "eval_questions"
    )
    return retrieval_metrics.score_graded_ranking(*tables)


def evaluate_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each run's replies against the expected phrases."""
    runs, replies, questions = load_tables(
        spark, data_dir, "experiment_runs", "run_replies", "eval_questions"
    )
    return reply_metrics.score_replies(runs.select("run_id"), replies, questions)


def check_reply_grounding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how well each reply is grounded in its retrieved chunks, and select the chunk to cite."""
    return reply_metrics.score_reply_grounding(
        *load_tables(spark, data_dir, "run_replies", "run_hits", "source_chunks")
    )


def compare_runs_to_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each run with its baseline, paired by question, to distinguish real gains from noise."""
    tables = load_tables(spark, data_dir, "experiment_runs", "run_hits", "judgments")
    return retrieval_metrics.compare_to_baselines(*tables)


def promote_best_runs(
    spark: SparkSession,
    data_dir: str,
    *,
    chain: str = Chain.name,
    out: str | None = None,
) -> DataFrame:
    """Select each experiment's best finished run, and register its settings as the chain to deploy."""
    best_runs = materialize(
        select_best_runs(
            *load_tables(spark, data_dir, "experiment_runs", "run_hits", "judgments")
        )
    )
    register_best_runs(
        best_runs,
        VersionedTable(spark, out or new_storage_path(spark, "registry")),
        chain,
    )
    return best_runs


def compare_chunk_sizes(
    spark: SparkSession,
    data_dir: str,
    *,
    sizes: tuple[int, ...] = (250, 500, 1000),
    embedder: Embedder = HashingEmbedder(),
    experiment: str = "chunk_sizes",
    out: str | None = None,
) -> DataFrame:
    """Chunk, embed and search the corpus at several chunk sizes, and record each as a run of ``experiment``."""
    documents = clean_text(load_table(spark, data_dir, "doc_texts", spread=True))
    scores = score_chunk_sizes(
        documents, load_table(spark, data_dir, "eval_questions"), embedder, sizes
    )
    runs = scores.withColumns(
        {"experiment": lit(experiment), "model_id": lit(embedder.model_id)}
    )
    return record_runs(
        runs, out or new_storage_path(spark, "metrics"), "chunk_size"
    ).select(scores.columns)


def pool_hits_for_judging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each question's judging pool from the unlabelled chunks retrieved by the most runs."""
    pool = retrieval_metrics.pool_for_judging(
        *load_tables(spark, data_dir, "run_hits", "judgments", "source_chunks")
    )
    return pool.select("question_id", "priority", "chunk_id", "n_runs", "best_rank")


def report_chunk_retrieval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often each chunk is retrieved, to find unused content and boilerplate that displaces relevant hits."""
    report = retrieval_metrics.count_chunk_retrievals(
        *load_tables(spark, data_dir, "source_chunks", "run_hits")
    )
    return report.select(
        "chunk_id", "doc_id", "n_searches", "n_questions", "search_share", "mean_rank"
    )


def find_stale_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find questions whose source chunks changed after the run started, so that only their replies are regenerated."""
    tables = load_tables(
        spark, data_dir, "run_hits", "experiment_runs", "chunk_changes"
    )
    return retrieval_metrics.find_stale_searches(*tables)


def train_reranker(
    spark: SparkSession, data_dir: str, *, out: str | None = None
) -> DataFrame:
    """Train a reranker to predict a chunk's probability of relevance to a question, and score every labelled pair.

    Every fifth question is held out from training. The scored pairs are saved, and their manifest
    records the path of the saved model and its metrics on the held-out pairs.
    """
    out = out or new_storage_path(spark, "reranker")
    judgments, questions = load_tables(spark, data_dir, "judgments", "eval_questions")
    chunks = load_table(spark, data_dir, "source_chunks", spread=True)
    pairs = build_labelled_pairs(judgments).withColumn(
        "held_out", expr("question_id % 5 = 0")
    )
    examples = materialize(
        with_pair_features(pairs, questions, chunks, STORED_MODEL.dim)
    )
    reranker = Reranker.fit(examples.filter("NOT held_out"))
    model_path = f"{out}/{unique_name('model')}"
    reranker.save(model_path)
    scored = reranker.score(examples)
    metrics = held_out_metrics(scored)
    log.info("held-out metrics: %s", metrics)
    return publish_table(scored, out, model_path=model_path, **metrics)


def calibrate_hit_scores(
    spark: SparkSession, data_dir: str, *, out: str | None = None
) -> DataFrame:
    """Fit and save a calibration from retrieval score to relevance, for choosing the chain's abstention threshold."""
    calibration = calibrate_scores(
        *load_tables(spark, data_dir, "run_hits", "judgments")
    )
    return publish_table(calibration, out or new_storage_path(spark, "calibration"))


def measure_assessor_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure inter-annotator agreement per assessor, to gauge the reliability of the run metrics."""
    return assessor_agreement(load_table(spark, data_dir, "judgments"))
