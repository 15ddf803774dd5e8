"""DuckDB batch reference queries for the final output tables of the streaming jobs."""

from quire.plans.evaluations_sql import BEST_RUNS
from quire.plans.shared_sql import (
    PARSED_REQUESTS,
    PROMPT,
    REQUESTS,
    nearest_lists_sql,
    contexts,
    first_line,
    merged_chunks_sql,
    nearest,
    valid_vectors_sql,
)

_ENTRIES = valid_vectors_sql("(SELECT * FROM source_chunks WHERE content <> '')")

SERVED_ANSWERS = f"""
    WITH requests AS {PARSED_REQUESTS},
    asked AS (SELECT * FROM requests WHERE error IS NULL),
    hits AS (
        SELECT request_id, rank, chunk_id, content
        FROM {nearest(valid_vectors_sql("asked"), "request_id", _ENTRIES, "chunk_id", on="q.folder = i.folder")}
        JOIN source_chunks USING (chunk_id)
    )
    SELECT request_id, {first_line("context")} AS answer,
           CASE WHEN error IS NULL THEN coalesce(sources, '') END AS sources,
           CASE WHEN error IS NOT NULL THEN 'bad_request' END AS error
    FROM requests LEFT JOIN {contexts("hits", "request_id")} USING (request_id)
"""

PROMOTED_ANSWERS = f"""
    WITH deployed AS (
        SELECT best.* FROM ({BEST_RUNS}) best JOIN experiment_runs USING (run_id)
        ORDER BY mrr DESC, started_at, run_id LIMIT 1
    ), settings AS (
        SELECT max(run_id) AS run_id, max(prompt_template) AS prompt_template,
               coalesce(max(top_k) FILTER (top_k >= 1), 5) AS depth,
               coalesce(max(max_chars) FILTER (max_chars >= 1), 4000) AS budget
        FROM deployed
    ), requests AS {PARSED_REQUESTS},
    asked AS (SELECT * FROM requests WHERE error IS NULL),
    hits AS (
        SELECT request_id, rank, chunk_id, content, budget
        FROM {nearest(valid_vectors_sql("asked"), "request_id", _ENTRIES, "chunk_id", 2**31 - 1, on="q.folder = i.folder")}
        JOIN settings ON rank <= depth JOIN source_chunks USING (chunk_id)
    )
    SELECT request_id, run_id, CASE WHEN error IS NULL THEN {PROMPT} END AS prompt, {first_line("context")} AS answer,
           CASE WHEN error IS NULL THEN coalesce(sources, '') END AS sources,
           CASE WHEN error IS NOT NULL THEN 'bad_request' END AS error
    FROM settings, requests LEFT JOIN {contexts("hits", "request_id", "budget")} USING (request_id)
"""

SYNCED_INDEX = f"""
    WITH entries AS MATERIALIZED {valid_vectors_sql(merged_chunks_sql())}
    SELECT chunk_id, folder, commit_version, list_id, score AS similarity
    FROM entries LEFT JOIN {nearest_lists_sql("(FROM entries)", "chunk_id")} USING (chunk_id)
"""

HOURLY_TRAFFIC = f"""
    SELECT to_timestamp(floor(epoch(requested_at) / 3600) * 3600) AS hour_start,
           coalesce(folder, 'unknown') AS folder, count(*) AS n_requests,
           count(*) FILTER (status_code = 429) AS n_throttled, count(*) FILTER (status_code >= 500) AS n_failed,
           count(*) FILTER (logged_at > requested_at + INTERVAL 10 MINUTES) AS n_late,
           (coalesce(sum(prompt_tokens), 0) + coalesce(sum(completion_tokens), 0))::BIGINT AS tokens,
           max(latency_ms) AS max_latency_ms
    FROM {REQUESTS} GROUP BY ALL
"""

USER_VISITS = f"""
    WITH paused AS (
        SELECT *, requested_at - INTERVAL 30 MINUTES
                  > lag(requested_at) OVER (PARTITION BY user_id ORDER BY requested_at) AS is_new
        FROM {REQUESTS} WHERE user_id IS NOT NULL
    )
    SELECT user_id, min(requested_at) AS started_at, max(requested_at) AS ended_at, count(*) AS n_requests,
           count(*) FILTER (status_code >= 400) AS n_errors
    FROM (SELECT *, count(*) FILTER (is_new) OVER (PARTITION BY user_id ORDER BY requested_at) AS visit FROM paused)
    GROUP BY user_id, visit
"""
