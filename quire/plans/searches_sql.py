"""DuckDB reference queries for the exact vector searches. Keyword search needs NFKC, which DuckDB lacks."""

from quire.plans.shared_sql import (
    REQUESTS,
    nearest_lists_sql,
    cosine,
    nearest,
    nonzero_embeddings_sql,
    valid_vectors_sql,
    windows,
)

_QUESTIONS = valid_vectors_sql("eval_questions")
_CHUNKS = valid_vectors_sql("source_chunks")
_SCORES = f"""(
    WITH q AS MATERIALIZED {_QUESTIONS}, c AS MATERIALIZED {_CHUNKS}
    SELECT question_id, chunk_id, doc_id, {cosine("q.v", "c.v")} AS score FROM q, c
)"""
_PROBED_SCORES = f"""(
    SELECT question_id, chunk_id, list_id, scores.score, probes.rank AS probe
    FROM {_SCORES} scores
    JOIN {nearest_lists_sql(_CHUNKS, "chunk_id")} USING (chunk_id)
    JOIN {nearest_lists_sql(_QUESTIONS, "question_id", 32)} probes USING (question_id, list_id)
)"""
_RECENT_IN_FOLDER = (
    "q.folder = i.folder AND i.updated_at >= q.requested_at - INTERVAL 2160 HOURS"
)

NEAREST_CHUNKS = f"""
    SELECT question_id, rank, chunk_id, score FROM {nearest(_QUESTIONS, "question_id", _CHUNKS, "chunk_id")}
"""

FILTERED_HITS = f"""
    SELECT request_id, rank, chunk_id, score
    FROM {nearest(valid_vectors_sql(REQUESTS), "request_id", _CHUNKS, "chunk_id", on=_RECENT_IN_FOLDER)}
"""

PROBED_HITS = f"""
    SELECT question_id, row_number() OVER (PARTITION BY question_id ORDER BY score DESC, chunk_id)::INT AS rank,
           chunk_id, list_id, score
    FROM {_PROBED_SCORES} WHERE probe <= 4 QUALIFY rank <= 5
"""

_PASSAGES = nonzero_embeddings_sql(
    windows("(SELECT doc_id, text FROM documents)"), "content"
)
BEST_PASSAGES = f"""
    SELECT item_id, rank, doc_id, chunk_no, score
    FROM {nearest(nonzero_embeddings_sql("benchmark", "text"), "item_id", _PASSAGES, "doc_id, chunk_no")}
"""

CLOSE_CHUNKS = f"SELECT * FROM {_SCORES} WHERE score >= 0.7"

BEST_DOCUMENTS = f"""
    SELECT question_id, row_number() OVER (PARTITION BY question_id ORDER BY score DESC, doc_id)::INT AS rank,
           doc_id, chunk_id, score
    FROM (SELECT * FROM {_SCORES}
          QUALIFY row_number() OVER (PARTITION BY question_id, doc_id ORDER BY score DESC, chunk_id) = 1)
    QUALIFY rank <= 5
"""

DIVERSE_HITS = f"""
    WITH RECURSIVE candidates AS MATERIALIZED (
        SELECT question_id, chunk_id, score, rank, v
        FROM {nearest(_QUESTIONS, "question_id", _CHUNKS, "chunk_id", 20)} JOIN {_CHUNKS} USING (chunk_id)
    ), picks AS (
        SELECT question_id, [chunk_id] AS picked FROM candidates WHERE rank = 1
        UNION ALL
        SELECT question_id, list_append(picked, first(chunk_id ORDER BY gain DESC, chunk_id))
        FROM (SELECT question_id, picked, c.chunk_id, round(c.score - max({cosine("c.v", "p.v")}), 6) AS gain
              FROM picks JOIN candidates c USING (question_id) JOIN candidates p USING (question_id)
              WHERE len(picked) < 5 AND list_contains(picked, p.chunk_id) AND NOT list_contains(picked, c.chunk_id)
              GROUP BY question_id, picked, c.chunk_id, c.score)
        GROUP BY question_id, picked
    )
    SELECT question_id, len(picked)::INT AS rank, chunk_id, score
    FROM picks JOIN candidates USING (question_id) WHERE chunk_id = picked[-1]
"""

PROBE_RECALL = f"""
    WITH settings AS (SELECT unnest([1, 2, 4, 8, 16, 32]) AS n_probe),
    exact_hits AS (SELECT question_id, list(chunk_id) AS ids FROM ({NEAREST_CHUNKS}) GROUP BY ALL),
    probed AS (
        SELECT n_probe, question_id, list(chunk_id ORDER BY score DESC, chunk_id)[:5] AS ids, count(*) AS scanned
        FROM settings JOIN {_PROBED_SCORES} ON probe <= n_probe GROUP BY ALL
    )
    SELECT n_probe, count(e.ids) AS n_questions,
           sum(coalesce(len(list_intersect(e.ids, p.ids)), 0) / len(e.ids)) / n_questions AS recall,
           sum(coalesce(scanned, 0)) / nullif(n_questions * (SELECT count(*) FROM {_CHUNKS}), 0) AS scanned_share
    FROM settings LEFT JOIN exact_hits e ON true LEFT JOIN probed p USING (n_probe, question_id)
    GROUP BY n_probe
"""
