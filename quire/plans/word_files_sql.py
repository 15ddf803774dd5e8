"""DuckDB reference queries for the Word file jobs. Jobs that parse file contents cannot be expressed in SQL."""

WORD_FILE_LISTING = """
    SELECT path, CASE WHEN len(parts) > 1 THEN parts[1] END AS folder, octet_length(content) AS length,
           date_trunc('second', modification_time) AS modification_time, sha256(content) AS content_hash
    FROM (SELECT *, string_split(path, '/') AS parts FROM word_files)
    WHERE ends_with(lower(path), '.docx') AND NOT starts_with(parts[-1], '~$') AND octet_length(content) > 0
      AND len(list_filter(parts, lambda part: part[1] IN ('_', '.'))) = 0
"""
