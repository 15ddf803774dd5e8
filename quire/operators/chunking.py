"""Document cleaning and chunking.

Every chunker replaces the ``text`` column with one row per chunk (zero-based ``chunk_no`` and
``char_start``, plus ``content``) and keeps the other columns. None of them shuffles. Each scans the
text with one regular expression, because ``substring`` counts code points from the start on every
call, which would make chunking quadratic in the document length.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    lit,
    posexplode,
    regexp_extract,
    regexp_replace,
    right,
    when,
)

from quire.functions.text import (
    WHITESPACE,
    SENTENCE_TERMINATORS,
    has_text,
    extract_matches,
    sentences,
    tidy,
)
from quire.models.base import Embedder
from quire.operators.inference import repartition_for_model, neighbour_similarities

# Separators in priority order: name, pattern and width in code points.
SEPARATORS = (
    ("paragraph", "\n\n", 2),
    ("line", "\n", 1),
    ("sentence", "[.!?。！？]", 1),
    ("word", "[ \N{IDEOGRAPHIC SPACE}、]", 1),
)

_TOKEN_AND_GAP = f"(?:[A-Za-z0-9]++|.)[{WHITESPACE}]*+"
_PIECES_PER_GROUP = 128


def clean_text(documents: DataFrame) -> DataFrame:
    """Normalize whitespace in ``text`` and drop blank documents."""
    return documents.filter(has_text("text")).withColumn("text", tidy("text"))


def chunk_fixed(documents: DataFrame, size: int = 500, overlap: int = 100) -> DataFrame:
    """Split text into sliding windows of ``size`` code points that overlap by ``overlap``.

    Stops at the first window that reaches the end of the text.
    """
    validate_overlap(size, overlap)
    step = size - overlap
    other_cols = _non_text_columns(documents)
    windows = extract_matches("text", f"(?=(.{{1,{size}}}+)).{{1,{step}}}+", 1)
    return (
        documents.select(*other_cols, posexplode(windows).alias("chunk_no", "content"))
        .filter(f"chunk_no = 0 OR length(content) > {overlap}")
        .select(
            *other_cols, "chunk_no", expr(f"chunk_no * {step} AS char_start"), "content"
        )
    )


def chunk_sentences(documents: DataFrame, size: int = 500) -> DataFrame:
    """Pack whole sentences into chunks of at most ``size`` code points, splitting longer sentences at ``size``.

    Chunks are not trimmed and do not overlap, so concatenating them reproduces the original text.
    """
    validate_overlap(size, 0)
    longest_fit = rf".{{1,{size}}}(?:\z|(?<=[{SENTENCE_TERMINATORS}])(?![{SENTENCE_TERMINATORS}]))"
    pieces = documents.withColumn(
        "text", extract_matches("text", f"{longest_fit}|.{{{size}}}+")
    )
    return _explode_pieces(
        pieces,
        "transform(text, piece -> struct(piece AS content, length(piece) AS advance))",
    )


def chunk_by_separators(
    documents: DataFrame, size: int = 500, overlap: int = 50, min_size: int = 100
) -> DataFrame:
    """Split text into chunks of at most ``size``, ending each at the highest-priority separator past ``min_size``.

    Consecutive chunks overlap by ``overlap`` code points. ``boundary`` is the separator name, ``hard``
    for a split without a separator, or ``end`` for the last chunk. Line endings are normalized to
    LF first, and offsets refer to the normalized text.
    """
    if not 0 <= overlap <= min_size <= size - 2:
        raise ValueError("need 0 <= overlap <= min_size <= size - 2")

    def build_piece_pattern(prefix_len: int) -> str:
        """Build a regex for the part of a chunk after its overlapping prefix of ``prefix_len`` code points."""
        min_len = min_size - prefix_len
        max_len = size - prefix_len
        split_patterns = [
            f".{{{min_len},{max_len - width}}}{pattern}"
            for _, pattern, width in SEPARATORS
        ]
        return "|".join([rf".{{1,{max_len}}}+\z", *split_patterns, f".{{{max_len}}}+"])

    pattern = rf"\A(?:{build_piece_pattern(0)})|{build_piece_pattern(overlap)}"
    pieces = documents.withColumn(
        "text", extract_matches(regexp_replace("text", "\r\n?", "\n"), pattern)
    )
    # The pieces do not overlap. Each chunk takes its overlap from the preceding ``lookback`` pieces.
    lookback = math.ceil(overlap / (min_size - overlap + 1))
    preceding_text = f"array_join(slice(text, greatest(i - {lookback}, 0) + 1, least(i, {lookback})), '')"
    chunks = _explode_pieces(
        pieces,
        f"""transform(text, (piece, i) -> struct(
                concat(right({preceding_text}, {overlap}), piece) AS content,
                length(piece) - if(i = 0, {overlap}, 0) AS advance,
                i = size(text) - 1 AS is_last))""",
    )
    boundary = when(col("is_last"), "end")
    for kind, separator, width in SEPARATORS:
        ends_with = right("content", lit(width)).rlike(separator)
        boundary = boundary.when(
            ends_with & (F.length("content") >= min_size + width), kind
        )
    return chunks.withColumn("boundary", boundary.otherwise("hard")).drop("is_last")


def chunk_by_tokens(
    documents: DataFrame, size: int = 256, overlap: int = 32
) -> DataFrame:
    """Split text into sliding windows of at most ``size`` tokens that overlap by ``overlap``, adding ``n_tokens``.

    A token is a run of ASCII letters and digits, or any other non-whitespace code point.
    A window runs from the start of its first token to the end of its last.
    """
    validate_overlap(size, overlap)
    step = size - overlap
    # A window is ``n_strides`` full strides of ``step`` tokens plus the first ``remainder`` tokens of the next.
    n_strides, remainder = divmod(size, step)
    strides = documents.withColumns(
        {
            "_indent": F.length(regexp_extract("text", f"[{WHITESPACE}]*+", 0)),
            "text": extract_matches(
                "text", f"(?![{WHITESPACE}])(?:{_TOKEN_AND_GAP}){{1,{step}}}+"
            ),
        }
    )
    tail = f"regexp_extract(get(text, i + {n_strides}), '(?s)(?:{_TOKEN_AND_GAP}){{0,{remainder}}}+', 0)"
    windows = _explode_pieces(
        strides,
        f"""transform(text, (stride, i) -> struct(
                trim(TRAILING '{WHITESPACE}' FROM concat_ws('', slice(text, i + 1, {n_strides}), {tail})) AS content,
                length(stride) AS advance,
                i + {n_strides} + 1 < size(text) AS is_full))""",
    )
    n_tokens = f"if(is_full, {size}, regexp_count(content, '(?s){_TOKEN_AND_GAP}'))"
    return (
        windows.withColumns(
            {"n_tokens": expr(n_tokens), "char_start": expr("char_start + _indent")}
        )
        .filter(f"chunk_no = 0 OR n_tokens > {overlap}")
        .drop("is_full", "_indent")
    )


def chunk_by_topic_shift(
    documents: DataFrame, embedder: Embedder, boundaries_per_cut: int = 8
) -> DataFrame:
    """Split each document where adjacent sentences have the lowest embedding similarity.

    One in every ``boundaries_per_cut`` sentence boundaries becomes a split point, the earliest on ties.
    Chunks have no size limit, include ``n_sentences`` and concatenate to the original text.
    """
    if boundaries_per_cut < 1:
        raise ValueError("boundaries_per_cut must be positive")
    segmented = repartition_for_model(documents, embedder).withColumn(
        "text", sentences("text")
    )
    least_similar = f"""slice(sort_array(transform(_scores, (score, i) -> struct(score, i + 1 AS cut))),
                        1, size(_scores) DIV {boundaries_per_cut})"""
    pieces = (
        segmented.withColumn("_scores", neighbour_similarities("text", embedder))
        .withColumn("_cuts", expr(f"sort_array({least_similar}.cut)"))
        .withColumn(
            "text",
            expr(
                """zip_with(array_prepend(_cuts, 0), array_append(_cuts, size(text)),
                               (first, after) -> slice(text, first + 1, after - first))"""
            ),
        )
        .drop("_scores", "_cuts")
    )
    return _explode_pieces(
        pieces,
        """transform(text, stretch -> struct(
               size(stretch) AS n_sentences,
               array_join(stretch, '') AS content,
               length(array_join(stretch, '')) AS advance))""",
    ).filter("n_sentences > 0")


def validate_overlap(size: int, overlap: int) -> None:
    if not 0 <= overlap < size:
        raise ValueError(
            f"need 0 <= overlap < size, got overlap {overlap} and size {size}"
        )


def _explode_pieces(documents: DataFrame, pieces_sql: str) -> DataFrame:
    """Explode the array expression ``pieces_sql`` into one row per struct, replacing ``text``.

    ``char_start`` is the cumulative ``advance`` of the preceding pieces. It is summed across groups of pieces
    and then within each group, which stays cheap for long documents and avoids a window function's shuffle.
    """
    other_cols = _non_text_columns(documents)
    group_size = _PIECES_PER_GROUP
    groups = f"transform(sequence(0, size(_pieces), {group_size}), i -> slice(_pieces, i + 1, {group_size}))"
    groups_with_offsets = _start_offsets_sql(
        "_groups", "0", "aggregate(item.advance, 0, (total, one) -> total + one)"
    )
    pieces_with_offsets = _start_offsets_sql(
        "_group.item", "_group.start", "item.advance"
    )
    return (
        documents.select(*other_cols, expr(f"{pieces_sql} AS _pieces"))
        .select(*other_cols, expr(f"if(_pieces IS NULL, NULL, {groups}) AS _groups"))
        .select(
            *other_cols,
            expr(f"posexplode({groups_with_offsets}) AS (_group_no, _group)"),
        )
        .select(
            *other_cols,
            "_group_no",
            expr(f"posexplode({pieces_with_offsets}) AS (_piece_no, _piece)"),
        )
        .select(
            *other_cols,
            expr(f"_group_no * {group_size} + _piece_no AS chunk_no"),
            expr("_piece.start AS char_start"),
            "_piece.item.*",
        )
        .drop("advance")
    )


def _start_offsets_sql(items: str, offset: str, length: str) -> str:
    """Build SQL pairing each array ``item`` with its ``start``: ``offset`` plus the ``length`` of all earlier items."""
    sums = f"aggregate({items}, array({offset}), (sums, item) -> array_append(sums, element_at(sums, -1) + {length}))"
    return f"zip_with({items}, slice({sums}, 1, size({items})), (item, start) -> struct(item, start))"


def _non_text_columns(documents: DataFrame) -> list[str]:
    return [name for name in documents.columns if name != "text"]
