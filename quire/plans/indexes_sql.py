"""DuckDB SQL equivalents of the embedding and index jobs, except those with implementation-defined clustering."""

from quire.plans.shared_sql import (
    nearest_lists_sql,
    embed_text_sql,
    merged_chunks_sql,
    nearest,
    nonzero_embeddings_sql,
    valid_vectors_sql,
)

CHUNK_VECTORS = f"""
    SELECT chunk_id, array_to_string(v::INT[], ',') AS vector, norm FROM {embed_text_sql("source_chunks", "content")}
"""

INDEX_SYNC_REPORT = f"""
    SELECT chunk_id,
           CASE WHEN o.norm IS NULL THEN 'inserted' WHEN n.norm IS NULL THEN 'deleted'
                WHEN o.content = n.content THEN 'unchanged' ELSE 'updated' END AS status,
           n.folder, sha256(n.content) AS content_hash, n.norm
    FROM {nonzero_embeddings_sql("source_chunks", "content")} o
    FULL JOIN {nonzero_embeddings_sql(merged_chunks_sql(), "content")} n USING (chunk_id)
"""

INDEXED_VECTORS = f"""
    SELECT chunk_id,
           CASE WHEN embedding IS NULL THEN 'missing' WHEN len(embedding) <> 64 THEN 'wrong_dim'
                WHEN len(list_filter(embedding, lambda x: isfinite(x))) < 64 THEN 'not_finite'
                WHEN len(list_filter(embedding, lambda x: x = 0)) = 64 THEN 'zero' ELSE 'indexed' END AS status,
           list_id, score AS similarity
    FROM source_chunks LEFT JOIN {nearest_lists_sql(valid_vectors_sql("source_chunks"), "chunk_id")} USING (chunk_id)
"""


def _unit_vectors_sql(table: str, id_column: str) -> str:
    norms = f"SELECT {id_column}, v, sqrt(list_sum(list_transform(v, lambda x: x * x))) AS norm FROM {table}"
    return f"(SELECT {id_column}, list_transform(v, lambda x: x / norm) AS v FROM ({norms}) WHERE norm > 0)"


def _kmeans_iteration_sql(number: int) -> str:
    assignments = nearest(
        "(FROM units)", "chunk_id", f"(FROM centroids_{number})", "list_id", 1
    )
    return f"""sums_{number} AS MATERIALIZED (
        SELECT list_id, list(total ORDER BY i) AS v, max(n) AS n_members
        FROM (SELECT list_id, i, sum(x) AS total, count(*) AS n
              FROM (SELECT list_id, generate_subscripts(v, 1) AS i, unnest(v) AS x
                    FROM {assignments} JOIN units USING (chunk_id))
              GROUP BY ALL)
        GROUP BY ALL
    ), centroids_{number + 1} AS MATERIALIZED (
        SELECT list_id, coalesce(moved.v, kept.v) AS v
        FROM centroids_{number} kept LEFT JOIN {_unit_vectors_sql(f"sums_{number}", "list_id")} moved USING (list_id)
    )"""


REFINED_CENTROIDS = f"""
    WITH units AS MATERIALIZED {_unit_vectors_sql(valid_vectors_sql("source_chunks"), "chunk_id")},
    centroids_0 AS MATERIALIZED {_unit_vectors_sql(valid_vectors_sql("index_centroids", "centroid"), "list_id")},
    {", ".join(map(_kmeans_iteration_sql, range(10)))}
    SELECT list_id, (generate_subscripts(c.v, 1) - 1)::INT AS position, unnest(c.v) AS value,
           coalesce(n_members, 0) AS n_members
    FROM centroids_10 c LEFT JOIN sums_9 USING (list_id)
"""

COMPACTED_INDEX = f"""
    WITH entries AS MATERIALIZED {valid_vectors_sql(merged_chunks_sql())}
    SELECT chunk_id, folder, list_id
    FROM entries LEFT JOIN {nearest_lists_sql("(FROM entries)", "chunk_id")} USING (chunk_id)
"""

ROLLBACK_REPORT = f"""
    SELECT chunk_id,
           CASE WHEN l.v IS NULL THEN 'restored' WHEN t.v IS NULL THEN 'removed'
                WHEN t.content IS DISTINCT FROM l.content OR t.folder IS DISTINCT FROM l.folder
                  OR t.v <> l.v THEN 'reverted' ELSE 'kept' END AS action,
           t.folder, sha256(t.content) AS content_hash
    FROM {valid_vectors_sql(merged_chunks_sql("commit_version <= 20"))} t FULL JOIN {valid_vectors_sql(merged_chunks_sql())} l USING (chunk_id)
"""


def _hits_for_dim_sql(dim: int) -> str:
    questions = nonzero_embeddings_sql("eval_questions", "question", dim)
    chunks = nonzero_embeddings_sql("source_chunks", "content", dim)
    return f"""(SELECT question_id, list(chunk_id ORDER BY rank) AS ids, max(score) AS score
                FROM {nearest(questions, "question_id", chunks, "chunk_id")} GROUP BY ALL)"""


MODEL_COMPARISON = f"""
    SELECT question_id, o.ids[1] AS old_top, n.ids[1] AS new_top, o.score AS old_score, n.score AS new_score,
           coalesce(len(list_intersect(o.ids, n.ids)), 0)::INT AS n_shared
    FROM eval_questions
    LEFT JOIN {_hits_for_dim_sql(256)} o USING (question_id) LEFT JOIN {_hits_for_dim_sql(1024)} n USING (question_id)
"""
