"""Benchmark contamination detection with a prefix-filtered set join, using only DataFrame operations.

Each benchmark window is a set of word shingles ordered by ascending corpus frequency. A document that contains
the window contains all of its shingles, so the prefix filter needs only the rarest one (Chaudhuri, Ganti and
Kaushik, 2006). For each match, the shingle's offset in the window gives a candidate start position. Candidates
that pass the length and position filters are verified against the document's words.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    array_sort,
    arrays_zip,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    greatest,
    inline,
    isnotnull,
    least,
    lit,
    posexplode,
    posexplode_outer,
    regexp_count,
    regexp_extract_all,
    sha2,
    size,
    struct,
    transform,
    translate,
    unhex,
    xxhash64,
)

from quire.llm.frames import ROW_ID, attach, join_lookup, save, with_row_ids
from quire.operators.skew import broadcast_if_small

# Matches runs of ASCII alphanumerics and non-ASCII characters.
_WORD_PATTERN = r"[0-9A-Za-z\x{80}-\x{10FFFF}]+"


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 10,
    *,
    shingle_words: int = 3,
) -> DataFrame:
    """Find every occurrence in ``docs`` of ``window_words`` consecutive words from a benchmark item.

    ``benchmark`` has columns ``item_id`` and ``text``. Matching ignores ASCII case. An item shorter than
    ``window_words`` forms a single window, and an item with no words is ignored.

    Adds ``n_words``, ``n_hit`` (words covered by any match), ``item_ids`` (sorted and distinct) and
    ``contaminated``. Null or empty text has zero words. An item with a null id counts as contamination but is
    omitted from ``item_ids``. See :mod:`quire.llm` for duplicate rows, null ids and column name collisions.

    The result does not depend on ``shingle_words``.
    """
    if window_words < 1 or shingle_words < 1:
        raise ValueError("window_words and shingle_words must be positive")
    docs = with_row_ids(docs)
    texts = docs.select(ROW_ID, "text")
    windows = save(_build_benchmark_windows(benchmark, window_words), "windows")
    hits = save(
        _verify_candidates(
            texts,
            save(_candidates(texts, windows, shingle_words), "candidates"),
            windows,
        ),
        "hits",
    )

    preceding_rows = (
        Window.partitionBy(ROW_ID)
        .orderBy("start", "stop")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    n_new_words = greatest(
        col("stop") - greatest("start", F.max("stop").over(preceding_rows)), lit(0)
    )
    coverage = (
        hits.withColumn("new", n_new_words)
        .groupBy(ROW_ID)
        .agg(F.sum("new").alias("n_hit"))
    )
    matched_items = (
        join_lookup(
            hits.select(ROW_ID, "window").distinct(),
            windows.select("window", "item_id"),
            ["window"],
        )
        .groupBy(ROW_ID)
        .agg(array_sort(collect_set("item_id")).alias("item_ids"))
    )
    n_words = regexp_count(coalesce("text", lit("")), lit(_WORD_PATTERN)).cast("long")
    output_columns = {
        "n_hit": coalesce("n_hit", lit(0)),
        "item_ids": coalesce("item_ids", array()),
        "contaminated": isnotnull("n_hit"),
    }
    contamination = save(coverage.join(matched_items, ROW_ID), "contamination")
    return (
        attach(docs.withColumn("n_words", n_words), contamination)
        .withColumns(output_columns)
        .drop(ROW_ID)
    )


def _extract_words(text: str) -> Column:
    lowercased = translate(
        coalesce(text, lit("")), string.ascii_uppercase, string.ascii_lowercase
    )
    return regexp_extract_all(lowercased, lit(_WORD_PATTERN), 0).alias("words")


def _window_digest(words: Column) -> Column:
    """Return the SHA-256 digest of a word sequence, for use as a fixed-width join key."""
    return unhex(sha2(array_join(words, " "), 256)).alias("window")


def _runs(words: str, length: int) -> Column:
    """Return the n-gram starting at each word as a struct, padded with nulls past the end of the array."""
    return arrays_zip(
        *(F.slice(words, i + 1, size(words)).alias(f"w{i}") for i in range(length))
    )


def _shingle_hash(run: str, length: int) -> Column:
    """Hash the first ``length`` words of an n-gram struct. Null fields do not affect the hash."""
    return xxhash64(*(f"{run}.w{i}" for i in range(length)))


def _build_benchmark_windows(benchmark: DataFrame, length: int) -> DataFrame:
    ngrams = benchmark.select("item_id", _extract_words("text")).select(
        "item_id", posexplode(_runs("words", length))
    )
    words = array_compact(array(*(f"col.w{i}" for i in range(length))))
    valid_ngrams = ngrams.filter(f"pos = 0 OR col.w{length - 1} IS NOT NULL")
    return valid_ngrams.select(
        "item_id", words.alias("words"), _window_digest(words)
    ).distinct()


def _candidates(texts: DataFrame, windows: DataFrame, shingle_words: int) -> DataFrame:
    """Return the word spans in each document that contain a window's rarest shingle at the expected offset."""
    shingles = save(
        windows.select(
            "window",
            size("words").alias("length"),
            posexplode(_runs("words", shingle_words)),
        )
        .filter(f"pos = 0 OR pos + {shingle_words} <= length")
        .select(
            "window",
            "length",
            col("pos").alias("offset"),
            _shingle_hash("col", shingle_words).alias("shingle"),
        ),
        "window_shingles",
    )
    # Shorter document shingles are needed only when a window has fewer than shingle_words words.
    widths = [
        row[0]
        for row in shingles.select(least("length", lit(shingle_words)))
        .distinct()
        .collect()
    ]
    shingle_hashes = explode(
        array(*(_shingle_hash("col", width) for width in widths or [shingle_words]))
    )
    doc_shingles = (
        texts.select(ROW_ID, _extract_words("text"))
        .select(
            ROW_ID,
            size("words").alias("n_words"),
            _runs("words", shingle_words).alias("runs"),
        )
        .select(ROW_ID, "n_words", posexplode_outer("runs"))
        .select(ROW_ID, "n_words", "pos", shingle_hashes.alias("shingle"))
    )
    vocabulary = save(shingles.select("shingle").distinct(), "shingles")
    matches = save(
        join_lookup(doc_shingles, vocabulary, ["shingle"]), "shingle_matches"
    )
    frequencies = save(
        matches.groupBy("shingle").agg(count("*").alias("frequency")), "frequencies"
    )

    sort_key = struct(
        coalesce("frequency", lit(0)).alias("frequency"), "shingle", "offset"
    )
    prefixes = (
        join_lookup(shingles, frequencies, ["shingle"], "left")
        .groupBy("window", "length")
        .agg(F.min(sort_key).alias("rarest"))
        .filter("rarest.frequency > 0")
        .select("rarest.shingle", "rarest.offset", "length")
        .distinct()
    )
    return (
        join_lookup(matches, save(prefixes, "prefixes"), ["shingle"])
        .filter(
            "length <= n_words AND offset <= pos AND length - offset <= n_words - pos"
        )
        .selectExpr(ROW_ID, "pos - offset AS start", "length")
        .groupBy(ROW_ID)
        .agg(collect_set(struct("start", "length")).alias("spans"))
    )


def _verify_candidates(
    texts: DataFrame, candidates: DataFrame, windows: DataFrame
) -> DataFrame:
    """Return the candidate spans that exactly match a benchmark window."""

    def hash_span(span: Column) -> Column:
        digest = _window_digest(F.slice("words", span.start + 1, span["length"]))
        return struct(
            span.start.alias("start"),
            (span.start + span["length"]).alias("stop"),
            digest,
        )

    candidate_docs = texts.join(
        broadcast_if_small(candidates.select(ROW_ID)), ROW_ID, "left_semi"
    ).join(candidates, ROW_ID)
    # Explode a single-element array so the optimiser does not re-tokenize the text for every span.
    tokenized = candidate_docs.select(
        ROW_ID, "spans", explode(array(_extract_words("text"))).alias("words")
    )
    spans = tokenized.select(ROW_ID, inline(transform("spans", hash_span)))
    return join_lookup(
        spans, save(windows.select("window").distinct(), "window_names"), ["window"]
    )
