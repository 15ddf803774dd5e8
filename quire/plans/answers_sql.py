"""DuckDB SQL reference implementations of the context, prompt and answer jobs, assuming the offline models."""

from quire.plans.shared_sql import (
    PARSED_REQUESTS,
    PROMPT,
    contexts,
    first_line,
    nearest,
    nonzero_embeddings_sql,
)

_ENTRIES = nonzero_embeddings_sql("source_chunks", "content")
_HIT_TEXTS = "(SELECT hits.*, content FROM hits JOIN source_chunks USING (chunk_id))"

ANSWERS = f"""
    WITH hits AS {nearest(nonzero_embeddings_sql("eval_questions", "question"), "question_id", _ENTRIES, "chunk_id")}
    SELECT question_id, question, {first_line("context")} AS answer, coalesce(sources, '') AS sources,
           coalesce(length(context), 0)::INT AS context_chars, 'document_qa' AS chain, NULL::VARCHAR AS error
    FROM eval_questions LEFT JOIN {contexts(_HIT_TEXTS, "question_id")} USING (question_id)
"""

REPLAYED_ANSWERS = f"""
    WITH asked AS (SELECT request_id, folder, question, top_k FROM {PARSED_REQUESTS} WHERE error IS NULL),
    hits AS (
        SELECT request_id, chunk_id, score, rank
        FROM {nearest(nonzero_embeddings_sql("asked", "question"), "request_id", _ENTRIES, "chunk_id", 100, "q.folder = i.folder")}
        JOIN asked USING (request_id) WHERE rank <= top_k
    )
    SELECT request_id, {first_line("context")} AS answer, coalesce(sources, '') AS sources, score AS top_score
    FROM asked
    LEFT JOIN {contexts(_HIT_TEXTS, "request_id")} USING (request_id)
    LEFT JOIN (SELECT * FROM hits WHERE rank = 1) USING (request_id)
"""

_LOGGED_HITS = """(
    SELECT run_id, question_id, chunk_id, content, min(hit_rank) AS rank,
           CASE WHEN max_chars >= 1 THEN max_chars ELSE 4000 END AS budget
    FROM run_hits JOIN source_chunks USING (chunk_id) LEFT JOIN experiment_runs USING (run_id)
    WHERE content <> '' GROUP BY ALL
)"""
CONTEXTS = f"SELECT * FROM {contexts(_LOGGED_HITS, 'run_id, question_id', 'budget')}"

PASSAGES = """
    WITH positions AS (
        SELECT doc_id, chunk_no, coalesce(content, '') AS content FROM source_chunks
        QUALIFY chunk_id = max(chunk_id) OVER (PARTITION BY doc_id, chunk_no)
    ), selected AS (
        SELECT run_id, question_id, p.doc_id, p.chunk_no, p.content,
               min(hit_rank) FILTER (p.chunk_no = c.chunk_no) AS own_rank
        FROM run_hits JOIN source_chunks c USING (chunk_id)
        JOIN positions p ON p.doc_id = c.doc_id AND abs(p.chunk_no::BIGINT - c.chunk_no) <= 1
        WHERE hit_rank BETWEEN 1 AND 3 GROUP BY ALL
    )
    SELECT run_id, question_id, doc_id, min(chunk_no) AS first_no, max(chunk_no) AS last_no,
           min(own_rank) AS best_rank, string_agg(content, chr(10) ORDER BY chunk_no) AS text
    FROM (SELECT *, chunk_no - row_number() OVER (PARTITION BY run_id, question_id, doc_id ORDER BY chunk_no) AS gap
          FROM selected)
    GROUP BY run_id, question_id, doc_id, gap
"""

_PROMPTS = f"""(
    SELECT run_id, question_id, context, context IS NOT NULL AS has_context, {PROMPT} AS prompt
    FROM (SELECT run_id, prompt_template, question_id, question FROM experiment_runs, eval_questions)
    LEFT JOIN ({CONTEXTS}) USING (run_id, question_id)
)"""
PROMPTS = f"SELECT run_id, question_id, prompt, has_context FROM {_PROMPTS}"

COMPLETED_REPLIES = f"""
    WITH kept AS (
        SELECT run_id, question_id, arg_max(reply, attempt) AS earlier FROM run_replies
        WHERE reply IS NOT NULL AND error IS NULL GROUP BY ALL
    )
    SELECT run_id, question_id,
           CASE WHEN earlier IS NOT NULL THEN 'kept' WHEN length(prompt) > 1000 THEN 'failed'
                ELSE 'generated' END AS origin,
           CASE origin WHEN 'kept' THEN earlier WHEN 'generated' THEN {first_line("context")} END AS reply,
           CASE origin WHEN 'failed' THEN 'too_long' END AS error
    FROM {_PROMPTS} LEFT JOIN kept USING (run_id, question_id)
"""
