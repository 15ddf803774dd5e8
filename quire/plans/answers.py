"""Jobs that build contexts, render prompts and answer questions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from quire.functions.text import join_with_commas
from quire.models.base import ChatModel
from quire.models.offline import ExtractiveChat
from quire.operators.chain import Chain, backfill_replies
from quire.operators.contexts import (
    SEARCH_KEY,
    build_logged_contexts,
    build_logged_prompts,
    expand_hits_to_passages,
)
from quire.operators.requests import MAX_TOP_K
from quire.plans.inputs import load_logged_questions, get_or_build_index_version
from quire.sources.storage import new_storage_path
from quire.sources.tables import load_table, load_tables
from quire.sources.versioned import publish_table

# The chain served by the endpoint. Each request searches its own folder with its own top_k.
ENDPOINT_CHAIN = Chain(top_k=MAX_TOP_K, within="folder")


def answer_questions(
    spark: SparkSession,
    data_dir: str,
    *,
    chain: Chain = Chain(),
    out: str | None = None,
) -> DataFrame:
    """Run the chain over the evaluation questions and save each answer with the chunks it cites."""
    out = out or new_storage_path(spark, "chain")
    questions = load_table(spark, data_dir, "eval_questions").select(
        "question_id", "question"
    )
    index = get_or_build_index_version(spark, data_dir, chain, f"{out}/index")
    answers = chain.answer(questions, index).select(
        "question_id",
        "question",
        "answer",
        join_with_commas("sources").alias("sources"),
        length("context").alias("context_chars"),
        "chain",
        "error",
    )
    return publish_table(answers, f"{out}/answers/{chain.name}")


def replay_logged_requests(
    spark: SparkSession,
    data_dir: str,
    *,
    chain: Chain = ENDPOINT_CHAIN,
    out: str | None = None,
) -> DataFrame:
    """Replay the full request log against the current chain and index as a pre-release check."""
    out = out or new_storage_path(spark, "chain")
    index = get_or_build_index_version(spark, data_dir, chain, f"{out}/index")
    answers = chain.answer_log(load_logged_questions(spark, data_dir), index)
    published = publish_table(answers, f"{out}/replayed/{chain.name}")
    return published.select(
        "request_id",
        "answer",
        join_with_commas("sources").alias("sources"),
        "top_score",
    )


def assemble_contexts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Concatenate the logged hits for each run and question into one context within the run's character budget."""
    contexts = build_logged_contexts(
        *load_tables(spark, data_dir, "run_hits", "source_chunks", "experiment_runs")
    )
    return contexts.withColumn("sources", join_with_commas("sources"))


def widen_hits_with_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expand the top logged hits with their adjacent chunks and merge them into contiguous passages."""
    return expand_hits_to_passages(
        *load_tables(spark, data_dir, "run_hits", "source_chunks")
    )


def render_prompts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render the chat model prompt for each run and question from the run's template."""
    tables = load_tables(
        spark,
        data_dir,
        "experiment_runs",
        "eval_questions",
        "run_hits",
        "source_chunks",
    )
    return build_logged_prompts(*tables).select(*SEARCH_KEY, "prompt", "has_context")


def resume_failed_replies(
    spark: SparkSession,
    data_dir: str,
    *,
    chat_model: ChatModel = ExtractiveChat(max_prompt_chars=1000),
    out: str | None = None,
) -> DataFrame:
    """Resume interrupted runs by calling the model only for prompts without a reply. Failures are recorded as rows."""
    out = out or new_storage_path(spark, "replies")
    tables = load_tables(
        spark,
        data_dir,
        "experiment_runs",
        "eval_questions",
        "run_hits",
        "source_chunks",
    )
    replies = backfill_replies(
        *tables, load_table(spark, data_dir, "run_replies"), chat_model, f"{out}/calls"
    )
    return publish_table(replies, f"{out}/completed")
