"""DuckDB SQL fragments shared by the reference queries of several jobs.

The queries favor simplicity and use brute-force cross joins. They are meant
for validating the jobs on small tables, not for running at scale.
"""

REQUESTS = "(SELECT DISTINCT ON (request_id) * FROM chat_requests)"

PARSED_REQUESTS = f"""(
    WITH bodies AS (
        SELECT *, CASE WHEN json_valid(payload) THEN payload END AS body FROM {REQUESTS}
    ), checked AS (
        SELECT *, CASE WHEN json_type(body) IS DISTINCT FROM 'OBJECT' THEN 'bad_json'
                       WHEN json_type(body, '$.query') IS DISTINCT FROM 'VARCHAR'
                         OR (body ->> '$.query') = '' THEN 'no_query' END AS error
        FROM bodies
    )
    SELECT *,
           CASE WHEN error IS NULL THEN body ->> '$.query' END AS question,
           CASE WHEN error IS NOT NULL THEN NULL
                WHEN json_type(body, '$.top_k') IN ('BIGINT', 'UBIGINT')
                 AND TRY_CAST(body ->> '$.top_k' AS INT) BETWEEN 1 AND 100 THEN (body ->> '$.top_k')::INT
                ELSE 5 END AS top_k,
           CASE WHEN error IS NULL THEN coalesce(json_array_length(body, '$.history'), 0)::INT END AS n_history
    FROM checked
)"""


def valid_vectors_sql(table: str, column: str = "embedding") -> str:
    """Return SQL that filters ``table`` to rows with a valid stored vector and adds that vector as ``v``."""
    return f"""(
        SELECT *, {column}::DOUBLE[] AS v FROM {table}
        WHERE len({column}) = 64
          AND len(list_filter({column}, lambda x: isfinite(x))) = 64
          AND len(list_filter({column}, lambda x: x <> 0)) > 0
    )"""


def cosine(left: str, right: str) -> str:
    """Return SQL for the cosine similarity of two vectors, rounded to six decimal places."""
    squared_norm_product = (
        f"list_dot_product({left}, {left}) * list_dot_product({right}, {right})"
    )
    return f"round(list_dot_product({left}, {right}) / sqrt({squared_norm_product}), 6)"


def clean_text_sql(text: str) -> str:
    normalized = rf"regexp_replace(regexp_replace({text}, '\r\n?', chr(10), 'g'), '[ \t\x{{a0}}\x{{3000}}]+', ' ', 'g')"
    lines = f"list_transform(string_split({normalized}, chr(10)), lambda line: trim(line, ' '))"
    return f"nullif(array_to_string(list_filter({lines}, lambda line: line <> ''), chr(10)), '')"


def windows(table: str, size: int = 500, overlap: int = 100) -> str:
    """Return SQL that splits each ``text`` in ``table`` into fixed-size, overlapping chunks."""
    step = size - overlap
    return f"""(
        SELECT * EXCLUDE (text, i), i::INT AS chunk_no, (i * {step})::INT AS char_start,
               substr(text, i * {step} + 1, {size}) AS content
        FROM (SELECT *, unnest(range(greatest(ceil((length(text) - {size}) / {step}), 0)::BIGINT + 1)) AS i
              FROM {table} WHERE text <> '')
    )"""


def embed_text_sql(table: str, text: str, dim: int = 256) -> str:
    """Return SQL that adds the offline model's embedding of ``text`` (``v``) and its ``norm`` to ``table``."""
    return f"""(
        WITH input AS MATERIALIZED (SELECT *, md5({text}) AS text_key FROM {table}),
        letters AS (
            SELECT DISTINCT text_key, string_split(lower({text}), '') AS c FROM input WHERE {text} <> ''
        ), grams AS (
            SELECT DISTINCT text_key, md5(concat(a, b, d)) AS digest
            FROM (SELECT text_key, len(c) AS n, generate_subscripts(c, 1) AS i,
                         unnest(c) AS a, unnest(c[2:]) AS b, unnest(c[3:]) AS d FROM letters)
            WHERE i <= greatest(n - 2, 1)
        ), sums AS (
            SELECT text_key, bucket, sum(sign)::DOUBLE AS total
            FROM (SELECT text_key, ('0x' || digest[1:7])::BIGINT % {dim} AS bucket,
                         CASE WHEN digest[8] < '8' THEN 1 ELSE -1 END AS sign FROM grams
                  UNION ALL SELECT text_key, unnest(range({dim})), 0 FROM letters)
            GROUP BY ALL
        ), vectors AS (
            SELECT text_key, list(total ORDER BY bucket) AS v, sqrt(sum(total * total)) AS norm
            FROM sums GROUP BY ALL
        )
        SELECT * EXCLUDE (text_key) FROM input LEFT JOIN vectors USING (text_key)
    )"""


def nonzero_embeddings_sql(table: str, text: str, dim: int = 256) -> str:
    """Return SQL for the rows of ``table`` whose ``text`` has a non-zero embedding ``v``."""
    return f"(SELECT * FROM {embed_text_sql(table, text, dim)} WHERE norm > 0)"


def nearest(
    queries: str, query_id: str, items: str, item_id: str, k: int = 5, on: str = "true"
) -> str:
    """Return SQL for the top ``k`` items per query, with ``score`` and ``rank``.

    The join condition ``on`` can reference the queries as ``q`` and the items as ``i``.
    """
    item_columns = ", ".join(f"i.{name}" for name in item_id.split(", "))
    return f"""(
        WITH q AS MATERIALIZED {queries}, i AS MATERIALIZED {items}
        SELECT *, row_number() OVER (PARTITION BY {query_id} ORDER BY score DESC, {item_id})::INT AS rank
        FROM (SELECT q.{query_id}, {item_columns}, {cosine("q.v", "i.v")} AS score FROM q JOIN i ON {on})
        QUALIFY rank <= {k}
    )"""


def nearest_lists_sql(vectors: str, id_column: str, n: int = 1) -> str:
    return nearest(
        vectors,
        id_column,
        valid_vectors_sql("index_centroids", "centroid"),
        "list_id",
        n,
    )


def contexts(hits: str, group_key: str, max_chars: str = "4000") -> str:
    """Return SQL that aggregates hits (``rank, chunk_id, content``) into ``context``, ``sources`` and ``truncated``."""
    return f"""(
        SELECT {group_key}, string_agg(left(content, {max_chars}), chr(10) || chr(10) ORDER BY rank) AS context,
               string_agg(chunk_id::VARCHAR, ',' ORDER BY rank) AS sources,
               bool_or(length(content) > {max_chars}) AS truncated
        FROM (SELECT * FROM {hits}
              WINDOW so_far AS (PARTITION BY {group_key} ORDER BY rank)
              QUALIFY row_number() OVER so_far = 1 OR sum(length(content) + 2) OVER so_far - 2 <= {max_chars})
        GROUP BY {group_key}
    )"""


PROMPT = r"""coalesce(array_to_string(list_transform(
    regexp_extract_all(coalesce(prompt_template, '{context}' || chr(10) || chr(10) || '{question}'),
                       '(?s)\{context\}|\{question\}|.'),
    lambda part: CASE part WHEN '{context}' THEN coalesce(context, '')
                           WHEN '{question}' THEN coalesce(question, '') ELSE part END
), ''), '')"""


def first_line(text: str) -> str:
    return rf"nullif(regexp_extract({text}, '[^\n]+'), '')"


def merged_chunks_sql(condition: str = "true") -> str:
    """Return SQL for the chunk table after applying the upserts and deletes that match ``condition``."""
    return f"""(
        WITH deciding AS (
            SELECT * FROM chunk_changes
            WHERE change_type IN ('insert', 'update_postimage', 'delete') AND {condition}
            QUALIFY row_number() OVER (PARTITION BY chunk_id ORDER BY commit_version DESC, change_id DESC) = 1
        )
        SELECT chunk_id, doc_id, chunk_no, folder, lang, content, embedding, updated_at, 0 AS commit_version
        FROM source_chunks ANTI JOIN deciding USING (chunk_id)
        UNION ALL
        SELECT chunk_id, doc_id, chunk_no, folder, lang, content, embedding, committed_at, commit_version
        FROM deciding WHERE change_type <> 'delete'
    )"""
