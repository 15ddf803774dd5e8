"""DuckDB SQL equivalents of the evaluation jobs, except those that need NFKC normalisation or a fitted model."""

from quire.plans.shared_sql import (
    clean_text_sql,
    nearest,
    nonzero_embeddings_sql,
    windows,
)

_RELEVANT_CHUNKS = (
    "(SELECT DISTINCT question_id, chunk_id FROM judgments WHERE grade >= 1)"
)


def _top_hits_sql(top_k: int) -> str:
    return f"""(SELECT run_id, question_id, chunk_id, min(hit_rank) AS rank FROM run_hits
                WHERE hit_rank BETWEEN 1 AND {top_k} GROUP BY ALL)"""


def _question_metrics_sql(hits: str, relevant: str, id_column: str) -> str:
    """Build a subquery for the hit flag, recall and reciprocal rank of each run and scored question."""
    return f"""(
        SELECT run_id, question_id, (count(rank) > 0)::INT AS hit, count(rank) / count(*) AS recall,
               coalesce(1 / min(rank), 0) AS reciprocal
        FROM (SELECT run_id, question_id, {id_column} FROM experiment_runs, {relevant})
        LEFT JOIN {hits} USING (run_id, question_id, {id_column})
        GROUP BY ALL
    )"""


_CHUNK_SCORES = _question_metrics_sql(_top_hits_sql(5), _RELEVANT_CHUNKS, "chunk_id")
_MEAN_METRICS = "count(hit) AS n_questions, avg(hit) AS hit_rate, avg(recall) AS recall, avg(reciprocal) AS mrr"

RETRIEVAL_METRICS = f"""
    SELECT run_id, experiment, {_MEAN_METRICS} FROM experiment_runs LEFT JOIN {_CHUNK_SCORES} USING (run_id) GROUP BY ALL
"""

DOCUMENT_METRICS = f"""
    WITH relevant AS (SELECT DISTINCT question_id, doc_id FROM {_RELEVANT_CHUNKS} JOIN source_chunks USING (chunk_id)),
    hits AS (
        SELECT run_id, question_id, doc_id,
               row_number() OVER (PARTITION BY run_id, question_id ORDER BY min(hit_rank)) AS rank
        FROM run_hits JOIN source_chunks USING (chunk_id) GROUP BY run_id, question_id, doc_id QUALIFY rank <= 5
    )
    SELECT run_id, {_MEAN_METRICS}
    FROM experiment_runs LEFT JOIN {_question_metrics_sql("hits", "relevant", "doc_id")} USING (run_id) GROUP BY ALL
"""

GRADED_METRICS = f"""
    WITH grades AS (
        SELECT question_id, chunk_id, greatest(max(grade), 0) AS grade FROM judgments
        WHERE grade IS NOT NULL GROUP BY ALL
    ), ideals AS (
        SELECT question_id, sum(grade / log2(place + 1)) AS ideal
        FROM (SELECT *, row_number() OVER (PARTITION BY question_id ORDER BY grade DESC) AS place FROM grades)
        WHERE place <= 10 GROUP BY ALL HAVING ideal > 0
    ), gains AS (
        SELECT run_id, question_id, coalesce(lang, 'unknown') AS lang, count(grade) AS judged, count(rank) AS hits,
               coalesce(sum(grade / log2(rank + 1)), 0) / max(ideal) AS gain
        FROM (SELECT * FROM experiment_runs, eval_questions JOIN ideals USING (question_id))
        LEFT JOIN {_top_hits_sql(10)} USING (run_id, question_id) LEFT JOIN grades USING (question_id, chunk_id)
        GROUP BY ALL
    )
    SELECT run_id, lang, count(*) AS n_questions, avg(gain) AS ndcg, sum(judged) / nullif(sum(hits), 0) AS judged_share
    FROM gains GROUP BY ALL
"""

REPLY_GROUNDING = f"""
    WITH replies AS (
        SELECT DISTINCT run_id, question_id, lower(reply) AS reply FROM run_replies
        QUALIFY attempt = max(attempt) OVER (PARTITION BY run_id, question_id)
    ), grams AS (
        SELECT DISTINCT run_id, question_id, substr(reply, i, 3) AS gram
        FROM (SELECT *, unnest(range(1, length(reply) - 1)) AS i FROM replies)
    ), held AS (
        SELECT run_id, question_id, gram, chunk_id, rank
        FROM grams JOIN {_top_hits_sql(5)} USING (run_id, question_id) JOIN source_chunks USING (chunk_id)
        WHERE contains(lower(content), gram)
    ), cited AS (
        SELECT run_id, question_id, chunk_id AS cited_chunk_id FROM held GROUP BY run_id, question_id, chunk_id, rank
        QUALIFY row_number() OVER (PARTITION BY run_id, question_id ORDER BY count(*) DESC, rank) = 1
    )
    SELECT run_id, question_id, count(DISTINCT gram)::INT AS n_grams,
           count(DISTINCT gram) FILTER (rank IS NOT NULL) / count(DISTINCT gram) AS support, cited_chunk_id
    FROM grams LEFT JOIN held USING (run_id, question_id, gram) LEFT JOIN cited USING (run_id, question_id)
    GROUP BY ALL
"""

BASELINE_COMPARISON = f"""
    WITH scores AS MATERIALIZED {_CHUNK_SCORES},
    gains AS (
        SELECT r.run_id, baseline_run_id, own.reciprocal - base.reciprocal AS gain
        FROM experiment_runs r
        LEFT JOIN scores own ON own.run_id = r.run_id
        LEFT JOIN scores base ON base.run_id = baseline_run_id AND base.question_id = own.question_id
        WHERE baseline_run_id IN (SELECT run_id FROM experiment_runs)
    )
    SELECT run_id, baseline_run_id, count(*) FILTER (gain > 0) AS wins, count(*) FILTER (gain < 0) AS losses,
           count(*) FILTER (gain = 0) AS ties, round(avg(gain), 9) AS mean_gain,
           round(stddev_samp(gain) / sqrt(count(gain)), 9) AS std_error
    FROM gains GROUP BY ALL
"""

BEST_RUNS = f"""
    SELECT experiment, count(*) OVER (PARTITION BY experiment) AS n_candidates, run_id, mrr,
           top_k, max_chars, prompt_template, lead(run_id) OVER best_first AS runner_up_id
    FROM experiment_runs
    JOIN (SELECT run_id, round(coalesce(mrr, 0), 9) AS mrr FROM ({RETRIEVAL_METRICS})) USING (run_id)
    WHERE status = 'FINISHED'
    WINDOW best_first AS (PARTITION BY experiment ORDER BY mrr DESC, started_at, run_id)
    QUALIFY row_number() OVER best_first = 1
"""


def _chunk_size_metrics_sql(size: int) -> str:
    hits = nearest(
        nonzero_embeddings_sql("scored", "question"),
        "question_id",
        nonzero_embeddings_sql("cut", "content"),
        "doc_id, chunk_no",
    )
    return f"""(
        WITH cut AS MATERIALIZED {windows("texts", size, size // 5)},
        firsts AS (
            SELECT question_id, min(rank) FILTER (contains(content, expected_phrase)) AS rank
            FROM scored LEFT JOIN {hits} USING (question_id) LEFT JOIN cut USING (doc_id, chunk_no) GROUP BY ALL
        )
        SELECT {size} AS chunk_size, (SELECT count(*) FROM cut) AS n_chunks, count(*) AS n_questions,
               avg((rank IS NOT NULL)::INT) AS hit_rate, avg(coalesce(1 / rank, 0)) AS mrr
        FROM firsts
    )"""


CHUNK_SIZE_METRICS = f"""
    WITH texts AS MATERIALIZED (SELECT doc_id, {clean_text_sql("text")} AS text FROM doc_texts),
    scored AS (SELECT question_id, question, expected_phrase FROM eval_questions WHERE expected_phrase <> '')
    {" UNION ALL ".join(map(_chunk_size_metrics_sql, (250, 500, 1000)))}
"""

JUDGING_POOL = f"""
    SELECT question_id,
           row_number() OVER (PARTITION BY question_id ORDER BY count(*) DESC, min(rank), chunk_id)::INT AS priority,
           chunk_id, count(*) AS n_runs, min(rank) AS best_rank
    FROM {_top_hits_sql(5)} SEMI JOIN source_chunks USING (chunk_id)
    ANTI JOIN (SELECT * FROM judgments WHERE grade IS NOT NULL) USING (question_id, chunk_id)
    GROUP BY question_id, chunk_id QUALIFY priority <= 20
"""

CHUNK_RETRIEVAL_COUNTS = """
    SELECT chunk_id, doc_id, count(rank) AS n_searches, count(DISTINCT question_id) AS n_questions,
           count(rank) / greatest((SELECT count(DISTINCT (run_id, question_id)) FROM run_hits), 1) AS search_share,
           avg(rank) AS mean_rank
    FROM source_chunks
    LEFT JOIN (SELECT run_id, question_id, chunk_id, min(hit_rank) AS rank FROM run_hits GROUP BY ALL) USING (chunk_id)
    GROUP BY chunk_id, doc_id
"""

STALE_REPLIES = """
    SELECT run_id, question_id, count(DISTINCT h.chunk_id)::INT AS n_sources,
           count(DISTINCT c.chunk_id)::INT AS n_stale,
           (count(DISTINCT c.chunk_id) FILTER (change_type = 'delete'))::INT AS n_deleted,
           min(hit_rank) FILTER (c.chunk_id IS NOT NULL) AS best_stale_rank, min(committed_at) AS stale_since
    FROM run_hits h JOIN experiment_runs USING (run_id)
    LEFT JOIN chunk_changes c
      ON c.chunk_id = h.chunk_id AND change_type IN ('update_postimage', 'delete') AND committed_at > started_at
    GROUP BY ALL HAVING n_stale > 0
"""

ASSESSOR_AGREEMENT = """
    WITH latest AS (
        SELECT * FROM judgments WHERE assessor IS NOT NULL AND grade IS NOT NULL
        WINDOW newest_first AS (PARTITION BY assessor, question_id, chunk_id ORDER BY judged_at DESC, judgment_id DESC)
        QUALIFY row_number() OVER newest_first = 1
    ), comparisons AS (
        SELECT a.assessor, a.grade::DOUBLE AS own, b.grade::DOUBLE AS other
        FROM latest a JOIN latest b USING (question_id, chunk_id) WHERE a.assessor <> b.assessor
    ), chance AS (
        SELECT assessor, avg((a.own - b.other) ** 2) AS expected
        FROM comparisons a JOIN comparisons b USING (assessor) GROUP BY ALL
    )
    SELECT assessor, n_labels, count(own) AS n_comparisons, round(avg((own = other)::INT), 9) AS agreement,
           round(avg(own - other), 9) AS bias, round(1 - avg((own - other) ** 2) / nullif(expected, 0), 9) AS kappa
    FROM (SELECT assessor, count(*) AS n_labels FROM latest GROUP BY ALL)
    LEFT JOIN comparisons USING (assessor) LEFT JOIN chance USING (assessor)
    GROUP BY assessor, n_labels, expected
"""
