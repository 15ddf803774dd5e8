"""Reply quality metrics for experiment runs."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    asc_nulls_first,
    col,
    concat,
    expr,
    lit,
    lower,
    regexp_replace,
    size,
    struct,
    to_json,
)

from quire.functions.text import (
    normalize_text,
    extract_matches,
    count_shared_characters,
    trigrams,
)
from quire.models.base import ChatModel
from quire.operators.contexts import (
    DEFAULT_MAX_CHARS,
    SEARCH_KEY,
    deduplicate_hits,
    truncate_content,
    aggregate_contexts,
)
from quire.operators.retrieval_metrics import means_per_run
from quire.operators.saved_calls import generate_with_cache
from quire.operators.skew import salt_hot_keys, skew_join
from quire.sources.storage import materialize

GRADING_INSTRUCTIONS = (
    "Grade the reply in the JSON object on the last line, from 1 (worst) to 5 (best). "
    "correctness: does it answer the question in line with the expected phrase? "
    "faithfulness: is everything it claims backed by the sources? "
    'Answer only with {"correctness": n, "faithfulness": n}.\n\nSources:\n'
)


def get_latest_replies(run_replies: DataFrame) -> DataFrame:
    """Return the ``reply`` from each search's latest attempt, dropping searches where it is null."""
    return (
        run_replies.groupBy(*SEARCH_KEY)
        .agg(expr("max_by(reply, attempt) AS reply"))
        .filter("reply IS NOT NULL")
    )


def score_replies(
    runs: DataFrame, run_replies: DataFrame, questions: DataFrame
) -> DataFrame:
    """Score each run's replies against the expected phrases, ignoring case, character width and whitespace.

    ``exact_rate``, ``contains_rate`` and ``char_f1`` are averaged over all questions with an expected phrase.
    """
    expected = questions.select(
        "question_id", _normalize_for_matching("expected_phrase").alias("phrase")
    )
    phrases = materialize(expected.filter("phrase != ''"))
    replies = (
        get_latest_replies(run_replies)
        .join(phrases, "question_id")
        .withColumn("reply", _normalize_for_matching("reply"))
    )
    f1 = (
        2
        * count_shared_characters(col("reply"), col("phrase"))
        / expr("length(reply) + length(phrase)")
    )
    sums = replies.groupBy("run_id").agg(
        expr("count(*) AS n_replied"),
        expr("count_if(reply = phrase) AS exact_rate"),
        expr("count_if(contains(reply, phrase)) AS contains_rate"),
        F.sum(f1).alias("char_f1"),
    )
    scores = means_per_run(
        runs,
        sums,
        phrases.groupBy().count().scalar(),
        ["exact_rate", "contains_rate", "char_f1"],
    )
    return scores.fillna({"n_replied": 0})


def score_reply_grounding(
    run_replies: DataFrame, run_hits: DataFrame, chunks: DataFrame, depth: int = 5
) -> DataFrame:
    """Return the fraction of each reply's trigrams found in its sources, and the source with the most matches.

    Each reply is shuffled to its source chunks (at most ``depth``) instead of copying chunk text to every
    reply, so a long chunk retrieved by every search is still processed only a few times.
    """
    replies = get_latest_replies(run_replies).withColumnRenamed("reply", "text")
    chunk_texts = chunks.selectExpr("chunk_id", "content AS text")
    reply_hits = deduplicate_hits(run_hits, depth).join(replies, SEARCH_KEY)
    reply_hits, chunk_texts, partition_key = salt_hot_keys(
        reply_hits, chunk_texts, ["chunk_id"], like=run_hits
    )
    partitioned = (
        reply_hits.unionByName(chunk_texts, allowMissingColumns=True)
        .repartition(*partition_key)
        .sortWithinPartitions("chunk_id", asc_nulls_first("rank"))
    )
    match_stats = (
        partitioned.mapInArrow(
            _match_trigrams,
            f"{partitioned.drop('text').schema.toDDL()}, held array<int>",
        )
        .filter("size(held) > 0")
        .groupBy(*SEARCH_KEY)
        .agg(
            expr("size(array_distinct(flatten(collect_list(held)))) AS n_held"),
            expr("max_by(chunk_id, struct(size(held), -rank)) AS cited_chunk_id"),
        )
    )
    return (
        replies.withColumn(
            "n_grams",
            size(array_distinct(extract_matches(lower("text"), "(?=(...)).", 1))),
        )
        .filter("n_grams > 0")
        .join(match_stats, SEARCH_KEY, "left")
        .selectExpr(
            *SEARCH_KEY,
            "n_grams",
            "coalesce(n_held, 0) / n_grams AS support",
            "cited_chunk_id",
        )
    )


def grade_replies(
    run_replies: DataFrame,
    run_hits: DataFrame,
    chunks: DataFrame,
    questions: DataFrame,
    grader: ChatModel,
    cache_dir: str,
    depth: int = 5,
    max_chars: int = DEFAULT_MAX_CHARS,
) -> DataFrame:
    """Grade each reply from 1 to 5 for ``correctness`` and ``faithfulness`` using a chat model.

    The sources are the hits up to rank ``depth`` that fit in ``max_chars``. Runs with the same reply and
    sources share one model call. ``error`` is set if the call fails or the response has no valid grade.
    """
    grading_input = to_json(struct("question", "expected", "reply"))
    chunk_texts = chunks.filter("content != ''").select(
        "chunk_id", truncate_content(max_chars)
    )
    hits = skew_join(
        deduplicate_hits(run_hits, depth), chunk_texts, ["chunk_id"], like=run_hits
    )
    prompts = (
        get_latest_replies(run_replies)
        .join(
            aggregate_contexts(
                hits.withColumn("max_chars", lit(max_chars)), SEARCH_KEY, depth
            ),
            SEARCH_KEY,
            "left",
        )
        .join(
            questions.selectExpr(
                "question_id", "question", "expected_phrase AS expected"
            ),
            "question_id",
            "left",
        )
        .fillna({"context": ""})
        .withColumn(
            "prompt",
            concat(lit(GRADING_INSTRUCTIONS), "context", lit("\n\n"), grading_input),
        )
        .select(*SEARCH_KEY, "question", "context", "prompt")
    )
    parse_expr = r"from_json(regexp_extract(reply, r'\{[^{}]*\}', 0), 'correctness double, faithfulness double')"
    grade_exprs = [
        f"if(v.{name} BETWEEN 1 AND 5, v.{name}, NULL) AS {name}"
        for name in ("correctness", "faithfulness")
    ]
    error_expr = "if(correctness IS NULL AND faithfulness IS NULL, coalesce(error, 'no_grade'), NULL)"
    return (
        generate_with_cache(prompts, grader, cache_dir)
        .withColumn("v", expr(parse_expr))
        .selectExpr(*SEARCH_KEY, *grade_exprs, "error")
        .withColumn("error", expr(error_expr))
    )


def mean_grades(grades: DataFrame) -> DataFrame:
    """Return the reply count, ungraded reply count and mean grades for each run."""
    return grades.groupBy("run_id").agg(
        expr("count(*) AS n_replies"),
        expr("count(error) AS n_ungraded"),
        expr("avg(correctness) AS correctness"),
        expr("avg(faithfulness) AS faithfulness"),
    )


def _match_trigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace ``text`` with ``held``, the indices of the reply's trigrams that occur in its chunk.

    Chunk rows have a null rank and must precede their reply rows.
    """
    current_chunk_id, chunk_text, chunk_trigrams = None, None, None
    for batch in batches:
        matches = []
        for chunk_id, rank, text in zip(
            *(batch[name].to_pylist() for name in ("chunk_id", "rank", "text"))
        ):
            if rank is None:
                current_chunk_id, chunk_text, chunk_trigrams = chunk_id, text, None
            if rank is None or chunk_id != current_chunk_id:
                matches.append([])
            else:
                chunk_trigrams = chunk_trigrams or trigrams(chunk_text)
                matches.append(
                    [
                        i
                        for i, trigram in enumerate(trigrams(text))
                        if trigram in chunk_trigrams
                    ]
                )
        yield batch.drop_columns("text").append_column(
            "held", pa.array(matches, pa.list_(pa.int32()))
        )


def _normalize_for_matching(column: str) -> Column:
    return regexp_replace(normalize_text(column), "[ \t\r\n]+", "")
