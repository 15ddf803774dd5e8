"""DuckDB reference queries for the request log jobs, except those that need NFKC, sketches or clustering."""

from quire.plans.shared_sql import (
    PARSED_REQUESTS,
    REQUESTS,
    nearest_lists_sql,
    nearest,
    valid_vectors_sql,
)

QUESTION_TABLE = f"""
    SELECT request_id, folder, requested_at, question, top_k, n_history, error FROM {PARSED_REQUESTS}
"""

SEARCH_TEXTS = f"""
    WITH turns AS (
        SELECT request_id, session_id, row_number() OVER conversation AS turn_no, question AS with_0,
               lag(question, 1) OVER conversation || chr(10) || with_0 AS with_1,
               lag(question, 2) OVER conversation || chr(10) || with_1 AS with_2,
               lag(question, 3) OVER conversation || chr(10) || with_2 AS with_3
        FROM {PARSED_REQUESTS} WHERE error IS NULL
        WINDOW conversation AS (PARTITION BY session_id, CASE WHEN session_id IS NULL THEN request_id END
                                ORDER BY requested_at, request_id)
    )
    SELECT request_id, session_id, turn_no::INT AS turn_no,
           CASE WHEN length(with_3) <= 1000 THEN 3 WHEN length(with_2) <= 1000 THEN 2
                WHEN length(with_1) <= 1000 THEN 1 ELSE 0 END AS n_earlier,
           [with_0, with_1, with_2, with_3][n_earlier + 1] AS search_text
    FROM turns
"""

_TOP_HITS = nearest(
    valid_vectors_sql(REQUESTS),
    "request_id",
    valid_vectors_sql("source_chunks"),
    "chunk_id",
    1,
    "q.folder = i.folder",
)
CONTENT_GAPS = f"""
    SELECT folder, count(*) AS n_requests, count(*) FILTER (coalesce(score, -1) < 0.6) AS n_gaps,
           avg(score) AS mean_best,
           first(request_id ORDER BY score NULLS FIRST, request_id)
               FILTER (coalesce(score, -1) < 0.6) AS worst_request_id
    FROM {valid_vectors_sql(REQUESTS)} LEFT JOIN {_TOP_HITS} USING (request_id) WHERE folder IS NOT NULL GROUP BY folder
"""


def _js_divergence_sql(p: str, q: str) -> str:
    kl_terms = [
        f"CASE WHEN {prob} = 0 THEN 0 ELSE {prob} * log2(2 * {prob} / ({p} + {q})) END"
        for prob in (p, q)
    ]
    return f"sum({' + '.join(kl_terms)}) / 2"


QUESTION_DRIFT = f"""
    WITH asked AS (
        SELECT date_trunc('week', make_timestamp(epoch_us(requested_at)))::DATE AS week_start, list_id, count(*) AS n
        FROM {nearest_lists_sql(valid_vectors_sql(REQUESTS), "request_id")} JOIN {REQUESTS} USING (request_id) GROUP BY ALL
    ), corpus AS (
        SELECT list_id, count(*) AS m FROM {nearest_lists_sql(valid_vectors_sql("source_chunks"), "chunk_id")} GROUP BY ALL
    ), shares AS (
        SELECT week_start, list_id, n, coalesce(n, 0) / sum(n) OVER (PARTITION BY week_start) AS own,
               coalesce(m, 0) / sum(m) OVER (PARTITION BY week_start) AS indexed
        FROM (SELECT DISTINCT week_start, index_centroids.list_id FROM asked, index_centroids)
        LEFT JOIN asked USING (week_start, list_id) LEFT JOIN corpus USING (list_id)
    )
    SELECT week_start, sum(n)::BIGINT AS n_requests, first(list_id ORDER BY own DESC, list_id) AS top_list_id,
           {_js_divergence_sql("own", "indexed")} AS vs_corpus, {_js_divergence_sql("own", "earlier")} AS vs_previous
    FROM (SELECT *, lag(own) OVER (PARTITION BY list_id ORDER BY week_start) AS earlier FROM shares)
    GROUP BY week_start
"""

ACCESS_VIOLATIONS = f"""
    SELECT request_id, user_id, folder, requested_at, max(valid_to) FILTER (valid_to <= requested_at) AS expired_at,
           CASE WHEN user_id IS NULL THEN 'anonymous' WHEN bool_or(valid_to <= requested_at) THEN 'expired'
                WHEN bool_or(valid_from > requested_at) THEN 'not_yet' ELSE 'never_granted' END AS reason
    FROM {REQUESTS}
    LEFT JOIN (FROM folder_access WHERE valid_to IS NULL OR valid_to > valid_from) USING (user_id, folder)
    WHERE status_code = 200 AND folder IS NOT NULL
    GROUP BY request_id, user_id, folder, requested_at
    HAVING count(*) FILTER (valid_from <= requested_at AND (valid_to IS NULL OR valid_to > requested_at)) = 0
"""
