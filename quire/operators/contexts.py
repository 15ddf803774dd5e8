"""Build chat model contexts and prompts from ranked search hits."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    dense_rank,
    expr,
    isnotnull,
    lit,
    sort_array,
    struct,
)

from quire.functions.text import fill_template
from quire.operators.skew import (
    broadcast_if_small,
    get_hot_key_threshold,
    with_running_aggregate,
    skew_join,
)
from quire.sources.storage import materialize

DEFAULT_MAX_CHARS = 4000
DEFAULT_TEMPLATE = "{context}\n\n{question}"
# Composite key that identifies a single search in an experiment.
SEARCH_KEY = ["run_id", "question_id"]


def truncate_content(max_chars: int) -> Column:
    """Truncate ``content`` to ``max_chars + 1`` characters. The extra character signals overflow.

    Apply this before a join to avoid copying a very long chunk in full for each of its hits.
    """
    return expr(f"left(content, {min(max_chars + 1, 2**31 - 1)}) AS content")


def aggregate_contexts(
    hits: DataFrame, key: Sequence[str], depth: int, top_columns: Sequence[str] = ()
) -> DataFrame:
    """Aggregate each search's hits (``rank, chunk_id, content, max_chars``) into one ``context``.

    Expects at most ``depth`` hits per search. The context is the longest prefix of the hits whose
    contents, separated by a blank line, fit in ``max_chars``. If the first hit alone is too long, it is
    truncated and ``truncated`` is set. ``sources`` lists the included chunk ids, and each of
    ``top_columns`` is returned for the first hit as ``top_<name>``. Only hits that fit are collected,
    so ``max_chars`` bounds the size of a group.
    """
    sized_hits = hits.selectExpr(
        "* EXCEPT (content)",
        "left(content, max_chars) AS content",
        "length(content) + 2L AS _size",
        "length(content) + 2L AS _total",
    )
    running_totals = with_running_aggregate(
        sized_hits,
        "_total",
        F.sum,
        key,
        ["rank"],
        hot=depth > get_hot_key_threshold(hits.sparkSession),
    )
    included_hits = running_totals.filter("_total - 2 <= max_chars OR _total = _size")
    aggregated = included_hits.groupBy(*key).agg(
        sort_array(
            collect_list(struct("rank", "chunk_id", "content", *top_columns))
        ).alias("_hits"),
        expr("max(_total - 2 > max_chars) AS truncated"),
    )
    return aggregated.selectExpr(
        *key,
        "array_join(_hits.content, '\n\n') AS context",
        "_hits.chunk_id AS sources",
        "truncated",
        *(f"_hits[0].{name} AS top_{name}" for name in top_columns),
    )


def with_prompts(
    questions: DataFrame, contexts: DataFrame, key: Sequence[str], template: Column
) -> DataFrame:
    """Add the context and ``prompt`` to each ``question``. Questions without hits get an empty context."""
    joined = questions.join(contexts, list(key), "left").withColumns(
        {
            "has_context": isnotnull("context"),
            "context": expr("coalesce(context, '')"),
            "sources": expr("coalesce(sources, array())"),
        }
    )
    return joined.withColumn(
        "prompt",
        fill_template(template, col("context"), expr("coalesce(question, '')")),
    )


def deduplicate_hits(run_hits: DataFrame, depth: int | None = None) -> DataFrame:
    """Return one row per search and chunk with its best ``rank``, optionally limited to ranks 1 to ``depth``."""
    if depth is not None:
        run_hits = run_hits.filter(f"hit_rank BETWEEN 1 AND {int(depth)}")
    return run_hits.groupBy(*SEARCH_KEY, "chunk_id").agg(expr("min(hit_rank) AS rank"))


def cross_join_runs(runs: DataFrame, cases: DataFrame) -> DataFrame:
    """Cross join runs with cases, for reports and work lists that need every combination."""
    return runs.crossJoin(broadcast_if_small(cases))


def build_logged_contexts(
    run_hits: DataFrame, chunks: DataFrame, runs: DataFrame
) -> DataFrame:
    """Build each logged search's context within its run's ``max_chars``, using the hits that still have text."""
    char_limits = runs.filter("max_chars >= 1").select("run_id", "max_chars")
    hits = (
        deduplicate_hits(run_hits)
        .join(char_limits, "run_id", "left")
        .fillna({"max_chars": DEFAULT_MAX_CHARS})
    )
    max_char_limit = char_limits.selectExpr(
        f"greatest(max(max_chars), {DEFAULT_MAX_CHARS})"
    ).first()[0]
    texts = chunks.filter("content != ''").select(
        "chunk_id", truncate_content(max_char_limit)
    )
    depth = run_hits.selectExpr("1L + max(hit_rank) - min(hit_rank)").first()[0] or 0
    return aggregate_contexts(
        skew_join(hits, texts, ["chunk_id"], like=run_hits), SEARCH_KEY, depth
    )


def build_logged_prompts(
    runs: DataFrame, questions: DataFrame, run_hits: DataFrame, chunks: DataFrame
) -> DataFrame:
    """Build the prompt for every run and question from the run's template and logged hits."""
    run_questions = cross_join_runs(
        runs.select("run_id", "prompt_template"),
        questions.select("question_id", "question"),
    )
    template = coalesce("prompt_template", lit(DEFAULT_TEMPLATE))
    return with_prompts(
        run_questions,
        build_logged_contexts(run_hits, chunks, runs),
        SEARCH_KEY,
        template,
    )


def expand_hits_to_passages(
    run_hits: DataFrame, chunks: DataFrame, depth: int = 3, radius: int = 1
) -> DataFrame:
    """Expand hits up to rank ``depth`` by ``radius`` positions on each side and merge them into passages.

    A passage is a range of consecutive positions in one document, with its ``first_no``, ``last_no``,
    ``best_rank`` and ``text``. Duplicate positions use the text of the highest chunk id.
    """
    position_key = ["doc_id", "chunk_no"]
    passage_key = [*SEARCH_KEY, "doc_id"]
    hit_positions = skew_join(
        deduplicate_hits(run_hits, depth),
        chunks.select("chunk_id", *position_key),
        ["chunk_id"],
        like=run_hits,
    )
    expanded_positions = (
        materialize(hit_positions)
        .selectExpr(
            *passage_key,
            "rank",
            "chunk_no",
            f"explode(sequence(-{radius}L, {radius}L)) AS step",
        )
        .selectExpr(
            *passage_key,
            "chunk_no + step AS chunk_no",
            "if(step = 0, rank, NULL) AS rank",
        )
    )
    texts = chunks.groupBy(*position_key).agg(
        expr("coalesce(max_by(content, chunk_id), '') AS content")
    )
    passage_chunks = skew_join(
        expanded_positions,
        texts.withColumn("chunk_no", expr("bigint(chunk_no)")),
        position_key,
    )
    # Gaps and islands: chunk_no minus its dense rank is constant across consecutive positions.
    island_id = col("chunk_no") - dense_rank().over(
        Window.partitionBy(*passage_key).orderBy("chunk_no")
    )
    return (
        passage_chunks.withColumn("_island", island_id)
        .groupBy(*passage_key, "_island")
        .agg(
            expr("int(min(chunk_no)) AS first_no"),
            expr("int(max(chunk_no)) AS last_no"),
            expr("min(rank) AS best_rank"),
            expr(
                "array_join(sort_array(collect_set(struct(chunk_no, content))).content, '\n') AS text"
            ),
        )
        .drop("_island")
    )
