"""Jobs that call hosted models within their batch and rate limits.

Models are configured by the session's ``spark.quire.<role>.*`` settings (see ``get_configured_model``).
Inputs are deduplicated and results are cached incrementally, so rerunning a job with the same ``out``
calls the model only for missing results and transient failures. Each row records its ``model_id``.

A job that is given ``out`` never falls back to an offline model. Without ``out`` it is a dry run that writes
to a scratch directory and falls back to an offline model for any unconfigured embedding or chat model.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from quire.functions.text import join_with_commas
from quire.models.base import ChatModel, Embedder
from quire.models.hosted import get_configured_model
from quire.operators.chain import Chain
from quire.operators.ingestion import chunk_documents
from quire.operators.reply_metrics import grade_replies, mean_grades
from quire.operators.saved_calls import embed_with_cache
from quire.operators.word import extract_text
from quire.plans.answers import ENDPOINT_CHAIN
from quire.plans.inputs import (
    load_logged_questions,
    load_word_files,
    get_or_build_index_version,
)
from quire.sources.storage import new_storage_path
from quire.sources.tables import load_tables
from quire.sources.versioned import publish_table


def embed_with_hosted_model(
    spark: SparkSession,
    data_dir: str,
    *,
    embedder: Embedder | None = None,
    out: str | None = None,
) -> DataFrame:
    """Embed the chunks of all Word files and save the vectors. Returns each chunk's embedding metadata and any error."""
    embedder = embedder or get_configured_model(spark, "embedding", dry_run=out is None)
    out = out or new_storage_path(spark, "vectors")
    chunks = chunk_documents(extract_text(load_word_files(spark, data_dir)))
    embedded = embed_with_cache(chunks, "content", embedder, f"{out}/calls").withColumn(
        "model_id", lit(embedder.model_id)
    )
    saved = publish_table(
        embedded, f"{out}/vectors", model_id=embedder.model_id, dim=embedder.dim
    )
    return saved.selectExpr(
        "chunk_id",
        "path",
        "chunk_no",
        "model_id",
        "array_size(embedding) AS dim",
        "norm",
        "error",
    )


def answer_with_hosted_model(
    spark: SparkSession,
    data_dir: str,
    *,
    embedder: Embedder | None = None,
    chat_model: ChatModel | None = None,
    out: str | None = None,
) -> DataFrame:
    """Answer all logged questions with the RAG chain, and save the answers, sources and errors."""
    answers = _answer_logged_questions(
        spark, data_dir, ENDPOINT_CHAIN, embedder, chat_model, out
    )
    return answers.select(
        "request_id", "question", "answer", "sources", "model_id", "error"
    )


def run_chain_with_hosted_models(
    spark: SparkSession,
    data_dir: str,
    *,
    embedder: Embedder | None = None,
    chat_model: ChatModel | None = None,
    n_probe: int = 16,
    out: str | None = None,
) -> DataFrame:
    """Build an IVF index of all chunks, then embed and answer all logged questions. Uses hosted models and is resumable."""
    answers = _answer_logged_questions(
        spark,
        data_dir,
        replace(ENDPOINT_CHAIN, n_probe=n_probe),
        embedder,
        chat_model,
        out,
    )
    return answers.drop("top_k", "chain").withColumnRenamed("model_id", "chat_model_id")


def judge_replies_with_model(
    spark: SparkSession,
    data_dir: str,
    *,
    grader: ChatModel | None = None,
    out: str | None = None,
) -> DataFrame:
    """Grade each reply for correctness and faithfulness with an LLM judge. Returns the mean grades per run."""
    grader = grader or get_configured_model(spark, "grader")
    out = out or new_storage_path(spark, "grades")
    tables = load_tables(
        spark, data_dir, "run_replies", "run_hits", "source_chunks", "eval_questions"
    )
    grades = publish_table(
        grade_replies(*tables, grader, f"{out}/calls"),
        f"{out}/grades",
        model_id=grader.model_id,
    )
    return mean_grades(grades).withColumn("model_id", lit(grader.model_id))


def _answer_logged_questions(
    spark: SparkSession,
    data_dir: str,
    chain: Chain,
    embedder: Embedder | None,
    chat_model: ChatModel | None,
    out: str | None,
) -> DataFrame:
    embedder = embedder or get_configured_model(spark, "embedding", dry_run=out is None)
    chat_model = chat_model or get_configured_model(spark, "chat", dry_run=out is None)
    chain = replace(chain, embedder=embedder, chat_model=chat_model)
    out = out or new_storage_path(spark, "chain")
    index = get_or_build_index_version(spark, data_dir, chain, f"{out}/index")
    answers = chain.answer_log(
        load_logged_questions(spark, data_dir), index, saved_calls=f"{out}/calls"
    )
    lineage = {
        "model_id": chat_model.model_id,
        "embedding_model_id": embedder.model_id,
        "index_version": index.version,
    }
    answers_with_lineage = answers.withColumns(
        {name: lit(value) for name, value in lineage.items()}
    )
    return publish_table(answers_with_lineage, f"{out}/hosted/{chain.name}").withColumn(
        "sources", join_with_commas("sources")
    )
