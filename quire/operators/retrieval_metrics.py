"""Retrieval metrics for experiment runs, evaluated against human relevance labels.

Means cover every scored question, but only questions with a relevant hit produce rows. Dividing
the sums by the total question count avoids a cross join of runs and questions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, desc, expr, greatest, lit

from quire.operators.contexts import SEARCH_KEY, deduplicate_hits, cross_join_runs
from quire.operators.skew import (
    broadcast_if_small,
    has_hot_key,
    with_running_aggregate,
    skew_join,
    top_k_per_key,
)
from quire.sources.storage import materialize

PAIR_KEY = ["question_id", "chunk_id"]


def get_max_grades(judgments: DataFrame) -> DataFrame:
    """Return the maximum ``grade``, floored at 0, for each graded question-chunk pair."""
    return (
        judgments.filter("grade IS NOT NULL")
        .groupBy(*PAIR_KEY)
        .agg(expr("greatest(max(grade), 0) AS grade"))
    )


def get_relevant_pairs(judgments: DataFrame) -> DataFrame:
    """Return the distinct question-chunk pairs with any grade of at least 1."""
    return judgments.filter("grade >= 1").select(PAIR_KEY).distinct()


def means_per_run(
    runs: DataFrame, sums: DataFrame, n_questions: Column, metrics: list[str]
) -> DataFrame:
    """Return every run with ``n_questions`` and its summed ``metrics`` divided by that count (null if it is 0)."""
    joined = runs.withColumn("n_questions", n_questions).join(sums, "run_id", "left")
    return joined.withColumns(
        {
            name: expr(f"try_divide(coalesce({name}, 0), n_questions)")
            for name in metrics
        }
    )


def score_chunk_retrieval(
    runs: DataFrame, run_hits: DataFrame, judgments: DataFrame, k: int = 5
) -> DataFrame:
    """Add ``n_questions`` and the mean ``hit_rate``, ``recall`` and ``mrr`` at ``k`` to each run."""
    relevant = get_relevant_pairs(judgments)
    return _compute_run_metrics(
        runs,
        deduplicate_hits(run_hits, k).join(relevant, PAIR_KEY, "left_semi"),
        relevant,
    )


def score_document_retrieval(
    runs: DataFrame,
    run_hits: DataFrame,
    judgments: DataFrame,
    chunks: DataFrame,
    k: int = 5,
) -> DataFrame:
    """Like :func:`score_chunk_retrieval`, but for each search's top ``k`` documents, regardless of which chunks matched."""
    documents = chunks.select("chunk_id", "doc_id")
    relevant = materialize(
        get_relevant_pairs(judgments)
        .join(documents, "chunk_id")
        .drop("chunk_id")
        .distinct()
    )
    hits = skew_join(deduplicate_hits(run_hits), documents, ["chunk_id"], like=run_hits)
    first_hits = hits.groupBy(*SEARCH_KEY, "doc_id").agg(expr("min(rank) AS first_hit"))
    ranked = top_k_per_key(first_hits, SEARCH_KEY, ["first_hit", "doc_id"], k)
    return _compute_run_metrics(
        runs,
        ranked.join(broadcast_if_small(relevant), relevant.columns, "left_semi"),
        relevant,
    )


def score_graded_ranking(
    runs: DataFrame,
    run_hits: DataFrame,
    judgments: DataFrame,
    questions: DataFrame,
    k: int = 10,
) -> DataFrame:
    """Compute the mean ``ndcg`` at ``k`` and the ``judged_share`` of hits per run and question language."""
    grades = get_max_grades(judgments)
    ideal_ranking = top_k_per_key(
        grades.filter("grade > 0"), ["question_id"], [desc("grade")], k
    )
    ideal_dcg = ideal_ranking.groupBy("question_id").agg(
        expr("sum(grade / log2(rank + 1)) AS ideal")
    )
    scored_questions = materialize(
        questions.select("question_id", "lang")
        .fillna({"lang": "unknown"})
        .join(ideal_dcg, "question_id")
    )
    sums = (
        deduplicate_hits(run_hits, k)
        .join(broadcast_if_small(scored_questions), "question_id")
        .join(grades, PAIR_KEY, "left")
        .groupBy("run_id", "lang")
        .agg(
            expr("sum(grade / log2(rank + 1) / ideal) AS gain"),
            expr("count(grade) / count(*) AS judged_share"),
        )
    )
    language_counts = scored_questions.groupBy("lang").agg(
        expr("count(*) AS n_questions")
    )
    report = cross_join_runs(runs.select("run_id"), language_counts).join(
        sums, ["run_id", "lang"], "left"
    )
    return report.selectExpr(
        "run_id",
        "lang",
        "n_questions",
        "coalesce(gain, 0) / n_questions AS ndcg",
        "judged_share",
    )


def compare_to_baselines(
    runs: DataFrame, run_hits: DataFrame, judgments: DataFrame, k: int = 5
) -> DataFrame:
    """Compute paired reciprocal rank differences over all scored questions for each run with a known baseline.

    Returns ``wins``, ``losses``, ``ties``, the ``mean_gain`` and its ``std_error``.
    """
    relevant = get_relevant_pairs(judgments)
    relevant_hits = deduplicate_hits(run_hits, k).join(relevant, PAIR_KEY, "left_semi")
    reciprocal_ranks = (
        relevant_hits.groupBy(*SEARCH_KEY)
        .agg(expr("1 / min(rank) AS value"))
        .withColumnRenamed("run_id", "member")
    )
    known_run_ids = runs.selectExpr("run_id AS baseline_run_id")
    run_pairs = runs.select("run_id", "baseline_run_id").join(
        known_run_ids, "baseline_run_id", "left_semi"
    )
    pair_members = run_pairs.selectExpr(
        "run_id", "stack(2, run_id, 1, baseline_run_id, -1) AS (member, sign)"
    )
    signed_scores = skew_join(
        pair_members,
        reciprocal_ranks,
        ["member"],
        like=runs.selectExpr("baseline_run_id AS member"),
    )
    gains = signed_scores.groupBy(*SEARCH_KEY).agg(expr("sum(sign * value) AS gain"))
    gain_stats = gains.groupBy("run_id").agg(
        expr("count_if(gain > 0) AS wins"),
        expr("count_if(gain < 0) AS losses"),
        expr("count(*) AS m"),
        expr("avg(gain) AS mean"),
        expr("var_pop(gain) AS spread"),
    )
    joined = (
        run_pairs.join(gain_stats, "run_id", "left")
        .fillna(0, gain_stats.columns[1:])
        .withColumn("n", _count_questions(relevant))
    )
    # The remaining n - m questions have zero gain; add their contribution to the sum of squared deviations.
    sum_squares_expr = "m * spread + try_divide(m * mean * mean * (n - m), n)"
    return joined.selectExpr(
        "run_id",
        "baseline_run_id",
        "wins",
        "losses",
        "n - wins - losses AS ties",
        "round(try_divide(m * mean, n), 9) AS mean_gain",
        f"round(sqrt(try_divide({sum_squares_expr}, n * (n - 1D))), 9) AS std_error",
    )


def pool_for_judging(
    run_hits: DataFrame,
    judgments: DataFrame,
    chunks: DataFrame,
    depth: int = 5,
    max_per_question: int = 20,
) -> DataFrame:
    """Return the ungraded chunks retrieved by the most runs for each question, ranked by ``priority``."""
    candidates = (
        deduplicate_hits(run_hits, depth)
        .groupBy(*PAIR_KEY)
        .agg(expr("count(*) AS n_runs"), expr("min(rank) AS best_rank"))
        .join(chunks.select("chunk_id"), "chunk_id")
        .join(get_max_grades(judgments), PAIR_KEY, "left_anti")
    )
    order = [desc("n_runs"), "best_rank", "chunk_id"]
    return top_k_per_key(
        candidates, ["question_id"], order, max_per_question, "priority"
    )


def count_chunk_retrievals(chunks: DataFrame, run_hits: DataFrame) -> DataFrame:
    """Return the search count, question count, mean rank and search share per chunk, including unretrieved chunks."""
    per_question = (
        deduplicate_hits(run_hits)
        .groupBy(*PAIR_KEY)
        .agg(expr("count(*) AS n"), expr("sum(rank) AS ranks"))
    )
    counts = per_question.groupBy("chunk_id").agg(
        expr("sum(n) AS n_searches"),
        expr("count(*) AS n_questions"),
        expr("sum(ranks) / sum(n) AS mean_rank"),
    )
    total_searches = run_hits.select(count_distinct(*SEARCH_KEY)).scalar()
    return (
        chunks.select("chunk_id", "doc_id")
        .join(counts, "chunk_id", "left")
        .fillna(0, ["n_searches", "n_questions"])
        .withColumn(
            "search_share", col("n_searches") / greatest(total_searches, lit(1))
        )
    )


def find_stale_searches(
    run_hits: DataFrame, runs: DataFrame, change_feed: DataFrame
) -> DataFrame:
    """Return the searches with a source chunk that was updated or deleted after their run started."""
    join_key = ["chunk_id", "started_at"]
    sources = materialize(
        deduplicate_hits(run_hits).join(runs.select("run_id", "started_at"), "run_id")
    )
    return (
        skew_join(
            sources,
            _find_next_changes(sources.select(join_key).distinct(), change_feed),
            join_key,
            "left",
        )
        .groupBy(*SEARCH_KEY)
        .agg(
            expr("int(count(*)) AS n_sources"),
            expr("int(count(since)) AS n_stale"),
            expr("int(count_if(is_deleted)) AS n_deleted"),
            expr("min(if(since IS NULL, NULL, rank)) AS best_stale_rank"),
            expr("min(since) AS stale_since"),
        )
        .filter("n_stale > 0")
    )


def _find_next_changes(retrievals: DataFrame, change_feed: DataFrame) -> DataFrame:
    """Return the next change time (``since``) and ``is_deleted`` for each ``chunk_id, started_at`` with a later change.

    Run starts and changes are unioned into one timeline per chunk, which avoids a many-to-many join
    for chunks that are both frequently updated and frequently retrieved.
    """
    changes = change_feed.filter("change_type IN ('update_postimage', 'delete')")
    latest_changes = changes.groupBy("chunk_id").agg(
        expr("max(committed_at) AS last_change"),
        expr("max(if(change_type = 'delete', committed_at, NULL)) AS last_delete"),
    )
    start_events = (
        retrievals.join(latest_changes, "chunk_id")
        .filter("last_change > started_at")
        .selectExpr(
            "chunk_id",
            "started_at AS time",
            "started_at",
            "last_delete > started_at AS is_deleted",
        )
    )
    change_events = changes.selectExpr(
        "chunk_id", "committed_at AS time", "committed_at AS since"
    ).distinct()
    timeline = materialize(
        start_events.unionByName(change_events, allowMissingColumns=True)
    )
    # On timestamp ties, sort the run start first so its window includes only strictly later changes.
    latest_first = [desc("time"), desc("started_at")]
    with_next_change = with_running_aggregate(
        timeline,
        "since",
        F.min,
        ["chunk_id"],
        latest_first,
        hot=has_hot_key(timeline, ["chunk_id"]),
    )
    return with_next_change.filter("started_at IS NOT NULL").drop("time")


def _compute_run_metrics(
    runs: DataFrame, relevant_hits: DataFrame, relevant: DataFrame
) -> DataFrame:
    search_stats = relevant_hits.groupBy(*SEARCH_KEY).agg(
        expr("count(*) AS n_found"), expr("min(rank) AS best")
    )
    sums = (
        search_stats.join(relevant.groupBy("question_id").count(), "question_id")
        .groupBy("run_id")
        .agg(
            expr("count(*) AS hit_rate"),
            expr("sum(n_found / count) AS recall"),
            expr("sum(1 / best) AS mrr"),
        )
    )
    return means_per_run(
        runs, sums, _count_questions(relevant), ["hit_rate", "recall", "mrr"]
    )


def _count_questions(relevant: DataFrame) -> Column:
    return relevant.select(count_distinct("question_id")).scalar()
