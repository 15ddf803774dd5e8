"""DuckDB SQL equivalents of the cleaning, chunking and chunk table jobs."""

from quire.plans.shared_sql import (
    clean_text_sql,
    cosine,
    embed_text_sql,
    merged_chunks_sql,
    valid_vectors_sql,
    windows,
)

_WHITESPACE_CHARS = r" \t\r\n\x{a0}\x{3000}"
_SENTENCES = (
    r"regexp_extract_all(text, '[^.!?。！？\n]*[.!?。！？\n]+|[^.!?。！？\n]+')"
)

CLEANED_TEXTS = f"""
    SELECT *, length(text)::INT AS n_chars
    FROM (SELECT doc_id, folder, lang, {clean_text_sql("text")} AS text FROM doc_texts) WHERE text IS NOT NULL
"""

FIXED_CHUNKS = (
    f"SELECT doc_id, chunk_no, char_start, content, folder FROM {windows('doc_texts')}"
)

SENTENCE_CHUNKS = f"""
    WITH RECURSIVE pieces AS MATERIALIZED (
        SELECT doc_id, generate_subscripts(cut, 1) AS i, unnest(cut) AS piece
        FROM (SELECT doc_id, flatten(list_transform({_SENTENCES}, lambda s:
                  list_transform(range(0, length(s), 500), lambda p: substr(s, p + 1, 500)))) AS cut
              FROM doc_texts)
    ), packed AS (
        SELECT doc_id, i, piece, 0 AS chunk_no, 0::BIGINT AS start, length(piece) AS filled
        FROM pieces WHERE i = 1
        UNION ALL
        SELECT n.doc_id, n.i, n.piece, chunk_no + (filled + length(n.piece) > 500)::INT, start + length(p.piece),
               CASE WHEN filled + length(n.piece) > 500 THEN 0 ELSE filled END + length(n.piece)
        FROM packed p JOIN pieces n ON n.doc_id = p.doc_id AND n.i = p.i + 1
    )
    SELECT doc_id, chunk_no, min(start)::INT AS char_start, string_agg(piece, '' ORDER BY i) AS content
    FROM packed GROUP BY doc_id, chunk_no
"""

SEPARATOR_CHUNKS = r"""
    WITH RECURSIVE texts AS MATERIALIZED (
        SELECT doc_id, regexp_replace(text, '\r\n?', chr(10), 'g') AS text FROM doc_texts WHERE text <> ''
    ), cuts AS (
        SELECT doc_id, -1 AS chunk_no, 0::BIGINT AS start, 50::BIGINT AS size, 'none' AS boundary FROM texts
        UNION ALL
        SELECT doc_id, chunk_no + 1, next_start,
               CASE WHEN is_last THEN 500 ELSE 100 + coalesce(paragraph, line, sentence, word, 400) END,
               CASE WHEN is_last THEN 'end' WHEN paragraph > 0 THEN 'paragraph' WHEN line > 0 THEN 'line'
                    WHEN sentence > 0 THEN 'sentence' WHEN word > 0 THEN 'word' ELSE 'hard' END
        FROM (SELECT doc_id, chunk_no, start + size - 50 AS next_start,
                     length(text) - next_start <= 500 AS is_last,
                     substr(text, next_start + 101, 400) AS reach,
                     nullif(length(regexp_extract(reach, '(?s)^.*\n\n')), 0) AS paragraph,
                     nullif(length(regexp_extract(reach, '(?s)^.*\n')), 0) AS line,
                     nullif(length(regexp_extract(reach, '(?s)^.*[.!?。！？]')), 0) AS sentence,
                     nullif(length(regexp_extract(reach, '(?s)^.*[ \x{3000}、]')), 0) AS word
              FROM cuts JOIN texts USING (doc_id) WHERE boundary <> 'end')
    )
    SELECT doc_id, chunk_no, start::INT AS char_start, substr(text, start + 1, size) AS content, boundary
    FROM cuts JOIN texts USING (doc_id) WHERE chunk_no >= 0
"""

TOKEN_CHUNKS = f"""
    WITH pieces AS (
        SELECT doc_id, generate_subscripts(cut, 1) AS i, unnest(cut) AS piece
        FROM (SELECT doc_id, regexp_extract_all(text, '(?s)[A-Za-z0-9]+|.') AS cut FROM doc_texts)
    ), tokens AS (
        SELECT doc_id, stop - length(piece) AS start, stop, count(*) OVER (PARTITION BY doc_id) AS total,
               row_number() OVER (PARTITION BY doc_id ORDER BY i) - 1 AS number
        FROM (SELECT *, (sum(length(piece)) OVER (PARTITION BY doc_id ORDER BY i))::BIGINT AS stop FROM pieces)
        WHERE regexp_matches(piece, '[^{_WHITESPACE_CHARS}]')
    ), spans AS (
        SELECT doc_id, chunk_no::INT AS chunk_no, count(*)::INT AS n_tokens, min(start) AS start, max(stop) AS stop
        FROM (SELECT *, unnest([number // 224 - 1, number // 224]) AS chunk_no FROM tokens)
        WHERE number < chunk_no * 224 + 256 AND (chunk_no = 0 OR chunk_no > 0 AND chunk_no * 224 + 32 < total)
        GROUP BY ALL
    )
    SELECT doc_id, chunk_no, n_tokens, start::INT AS char_start, substr(text, start + 1, stop - start) AS content
    FROM spans JOIN doc_texts USING (doc_id)
"""

TOPIC_CHUNKS = f"""
    WITH sentences AS (
        SELECT doc_id, len(cut) AS n, generate_subscripts(cut, 1) AS i, unnest(cut) AS sentence
        FROM (SELECT doc_id, {_SENTENCES} AS cut FROM ({CLEANED_TEXTS}))
    ), vectors AS MATERIALIZED {embed_text_sql("sentences", "sentence")},
    cuts AS (
        SELECT doc_id, i, 1 AS is_cut
        FROM (SELECT b.doc_id, b.i, b.n, CASE WHEN a.norm * b.norm = 0 THEN 0 ELSE {cosine("a.v", "b.v")} END AS score
              FROM vectors a JOIN vectors b ON a.doc_id = b.doc_id AND a.i + 1 = b.i)
        QUALIFY row_number() OVER (PARTITION BY doc_id ORDER BY score, i) <= (n - 1) // 8
    ), placed AS (
        SELECT *, count(is_cut) OVER so_far AS chunk_no, sum(length(sentence)) OVER so_far - length(sentence) AS start
        FROM sentences LEFT JOIN cuts USING (doc_id, i) WINDOW so_far AS (PARTITION BY doc_id ORDER BY i)
    )
    SELECT doc_id, chunk_no::INT AS chunk_no, min(start)::INT AS char_start, count(*)::INT AS n_sentences,
           string_agg(sentence, '' ORDER BY i) AS content
    FROM placed GROUP BY ALL
"""

SAVED_CHUNKS = """
    SELECT chunk_id, doc_id, chunk_no, folder, lang, content, updated_at, len(embedding)::INT AS dim
    FROM source_chunks
"""

CHUNK_AUDIT = f"""
    SELECT doc_id, count(*) AS n_chunks, count(*) - count(DISTINCT chunk_no) AS n_repeated,
           greatest(max(chunk_no)::BIGINT + 1, 0) - count(DISTINCT chunk_no) FILTER (chunk_no >= 0) AS n_missing,
           count(*) FILTER (regexp_full_match(coalesce(content, ''), '[{_WHITESPACE_CHARS}]*')) AS n_blank,
           count(*) FILTER (length(content) > 4000) AS n_oversized,
           count(*) FILTER (chunk_id NOT IN (SELECT chunk_id FROM {valid_vectors_sql("source_chunks")})) AS n_bad_vectors,
           n_repeated + n_missing + n_blank + n_oversized + n_bad_vectors = 0 AS sound
    FROM source_chunks GROUP BY doc_id
"""

MERGED_CHUNKS = f"SELECT * EXCLUDE (embedding) FROM {merged_chunks_sql()}"

CHUNK_HISTORY = """
    WITH states AS (
        SELECT chunk_id, 0 AS step, 0 AS version, updated_at AS since,
               struct_pack(doc_id, chunk_no, folder, lang, content) AS state
        FROM source_chunks
        UNION ALL
        SELECT chunk_id, dense_rank() OVER (ORDER BY commit_version), commit_version, committed_at,
               CASE WHEN change_type <> 'delete' THEN struct_pack(doc_id, chunk_no, folder, lang, content) END
        FROM chunk_changes WHERE change_type IN ('insert', 'update_postimage', 'delete')
        QUALIFY row_number() OVER (PARTITION BY chunk_id, commit_version ORDER BY change_id DESC) = 1
    ), ended AS (
        SELECT *, (SELECT min(step) FROM states later
                   WHERE later.chunk_id = own.chunk_id AND later.step > own.step
                     AND later.state IS DISTINCT FROM own.state) AS end_step
        FROM states own WHERE state IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY chunk_id, end_step ORDER BY step) = 1
    )
    SELECT ended.chunk_id, row_number() OVER (PARTITION BY ended.chunk_id ORDER BY ended.step)::INT AS revision,
           unnest(ended.state), ended.version AS from_version, ending.version AS to_version,
           ended.since AS valid_from, ending.since AS valid_to
    FROM ended LEFT JOIN states ending ON ending.chunk_id = ended.chunk_id AND ending.step = end_step
"""
