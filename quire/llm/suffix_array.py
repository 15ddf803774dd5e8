"""Exact substring deduplication using a suffix array built by prefix doubling.

One row per byte would shuffle hundreds of times the corpus size, so the suffix array is sparse. Suffixes
start at content-defined anchors, which have the same relative positions in every copy of a string, so no
duplicates are missed:

1. Rank each anchor by its leading bytes.
2. Sort pairs of an anchor's rank and the rank 1, 2, 4, ... anchors ahead, then rerank. A suffix is
   excluded from later rounds once it is unique, or once its rank covers all the anchors that two copies
   of a repeated string are guaranteed to share.
3. The remaining tied suffixes form the suffix array intervals that contain all duplicates. Compare their
   surrounding text to find the exact byte boundaries of each duplicate.

Repeated word sequences are found with the same algorithm, after encoding each word as a fixed-width code.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable
from dataclasses import dataclass
from functools import reduce
from itertools import pairwise
from typing import ClassVar

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    expr,
    floor,
    greatest,
    isnotnull,
    isnull,
    lit,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from quire.llm import arrays
from quire.llm.frames import (
    ROW_ID,
    attach,
    join_lookup,
    map_batches,
    map_small_groups,
    batched_udf,
    save,
    with_struct_fields,
    with_row_ids,
)
from quire.llm.ranking import rank_ties

# Periodic text has an anchor in every period. Cap ranking at this many anchors; window comparison handles the rest.
_MAX_DEPTH = 8
_WORD_SYMBOLS = 2
_WORD_SPANS_COLUMN = "_quire_runs"
_DIGEST_COLUMNS = ["digest_high", "digest_low"]
_SPAN_SCHEMA = f"{ROW_ID} long, start long, stop long"
_RESULT_SCHEMA = "n_bytes long, n_removed long, spans array<struct<start: long, stop: long>>, kept binary, kept_text string"


def remove_repeated_bytes(
    docs: DataFrame,
    min_bytes: int = 400,
    *,
    min_words: int | None = None,
    report_words: int | None = None,
    compare_rows: int = 500,
) -> DataFrame:
    """Remove every substring of at least ``min_bytes`` UTF-8 bytes that occurs more than once in the corpus.

    All occurrences are removed, including the first. They may overlap or be in the same document, but never
    cross document boundaries. Adds ``n_bytes``, ``n_removed``, ``spans`` (the maximal removed spans), ``kept``
    (the remaining bytes) and ``kept_text`` (the remaining text, excluding partially removed characters).
    Nothing is removed from null, empty or short texts. Repeated rows count as duplicates. See
    :mod:`quire.llm` for the handling of null ids and column name conflicts.

    If ``min_words`` is set, repeated sequences of that many words are also removed, from the first word to
    the last, regardless of byte length. Words are split on ASCII whitespace, which may differ between
    occurrences. Both byte and word duplicates are detected on the original input.

    If ``report_words`` is set, adds ``n_repeated_words``, the number of words in each text that belong to a
    repeated sequence of that many words. This does not affect what is removed.

    Each task compares about ``compare_rows`` tied suffixes at a time; this does not affect the result.
    """
    if min_bytes < 2:
        raise ValueError("min_bytes must be at least 2")
    if min_words is not None and min_words < 1:
        raise ValueError("min_words must be positive")
    if report_words is not None and report_words < 1:
        raise ValueError("report_words must be positive")
    samplers = {"spans": _ByteSampler(min_bytes)}
    docs = with_row_ids(docs)
    if min_words:
        samplers[_WORD_SPANS_COLUMN] = _WordSampler(min_words * _WORD_SYMBOLS)
    texts = docs.select(ROW_ID, "text")
    for name, sampler in samplers.items():
        docs = attach(
            docs,
            save(
                _find_repeated_spans(texts, sampler, compare_rows).toDF(ROW_ID, name),
                "repeats",
            ),
        )
    if report_words:
        word_spans = _find_repeated_spans(
            texts, _WordSampler(report_words * _WORD_SYMBOLS), compare_rows
        )
        counts = save(
            word_spans.select(ROW_ID, _count_words("spans").alias("n_repeated_words")),
            "repeated_words",
        )
        docs = attach(docs, counts).withColumn(
            "n_repeated_words", coalesce("n_repeated_words", lit(0))
        )
    return with_struct_fields(
        docs, batched_udf(_remove_spans, _RESULT_SCHEMA)("text", *samplers)
    ).drop(ROW_ID, _WORD_SPANS_COLUMN)


def _find_repeated_spans(
    texts: DataFrame, sampler: _ByteSampler, compare_rows: int
) -> DataFrame:
    """Return the ``spans`` of repeated symbols for each text that has any. Spans may overlap."""
    suffixes = map_batches(
        texts, sampler.suffixes, f"{ROW_ID} long, anchor int, depth int, head long"
    )
    spans = _resolve_exact_spans(
        texts, _run_prefix_doubling(suffixes), sampler, compare_rows
    )
    return spans.groupBy(ROW_ID).agg(
        collect_list(struct("start", "stop")).alias("spans")
    )


def _count_words(spans: str) -> Column:
    """Count the whole words covered by spans of word symbols, without double-counting overlaps."""

    def add_span(acc: Column, span: Column) -> Column:
        start = greatest(ceil(span["start"] / _WORD_SYMBOLS), acc["stop"])
        stop = greatest(floor(span["stop"] / _WORD_SYMBOLS), start)
        return struct((acc["words"] + stop - start).alias("words"), stop.alias("stop"))

    return aggregate(
        sort_array(spans), expr("struct(0L AS words, 0L AS stop)"), add_span
    )["words"]


def _run_prefix_doubling(suffixes: DataFrame) -> DataFrame:
    """Return the suffixes that tie on their first ``depth`` anchors, with their suffix array ``interval``."""
    id_cols = [ROW_ID, "anchor"]
    ranked = rank_ties(suffixes, ["head"], id_cols)
    prefix_len = 1
    finished = []
    while True:
        interval = xxhash64("rank", lit(prefix_len)).alias("interval")
        finished.append(
            ranked.filter(f"depth <= {prefix_len}").select(*id_cols, interval)
        )
        pending = ranked.filter(f"depth > {prefix_len}")
        if pending.isEmpty():
            return reduce(DataFrame.unionByName, finished)
        # Clamp the final offset so that no rank covers more than `depth` anchors.
        tail_anchor_expr = (
            f"anchor + least({prefix_len}, depth - {prefix_len}) AS further"
        )
        tails = ranked.selectExpr(ROW_ID, "anchor AS further", "rank AS tail")
        pairs = pending.selectExpr(
            *id_cols, "depth", "rank AS head", tail_anchor_expr
        ).join(tails, [ROW_ID, "further"])
        ranked = rank_ties(pairs.drop("further"), ["head", "tail"], id_cols)
        prefix_len = 2 * prefix_len


def _resolve_exact_spans(
    texts: DataFrame, tied_suffixes: DataFrame, sampler: _ByteSampler, compare_rows: int
) -> DataFrame:
    """Return spans whose union covers exactly the repeated bytes.

    A suffix's context is the text covered by all windows that selected its anchor. Contexts inside a duplicate
    match in full, so only those at its boundaries are fetched, once per distinct context, and compared
    window by window.
    """
    anchors = tied_suffixes.groupBy(ROW_ID).agg(
        collect_list(struct("anchor", "interval")).alias("tied")
    )
    digest_schema = ", ".join(f"{name} long" for name in _DIGEST_COLUMNS)
    contexts = map_batches(
        texts.join(anchors, ROW_ID),
        sampler.contexts,
        f"{_SPAN_SCHEMA}, interval long, {digest_schema}",
    )
    contexts = save(contexts, "contexts")
    duplicate_contexts = rank_ties(
        contexts.drop("interval"), _DIGEST_COLUMNS, [ROW_ID, "start"]
    )

    distinct_contexts = contexts.groupBy("interval", *_DIGEST_COLUMNS).agg(
        count("*").alias("copies"),
        *(F.first(name).alias(name) for name in (ROW_ID, "start", "stop")),
    )
    distinct_contexts = save(
        distinct_contexts.drop(*_DIGEST_COLUMNS), "distinct_contexts"
    )
    unresolved = distinct_contexts.groupBy("interval").agg(
        count("*").alias("members"), F.min("copies").alias("fewest")
    )
    unresolved = save(
        unresolved.filter("members > 1 AND fewest = 1").drop("fewest"),
        "undecided_intervals",
    )
    n_buckets = ceil(col("members") / compare_rows)
    group_key = xxhash64("interval", pmod(xxhash64(ROW_ID, "start"), n_buckets)).alias(
        "group"
    )
    spans_to_fetch = (
        join_lookup(distinct_contexts, unresolved, ["interval"])
        .groupBy(ROW_ID)
        .agg(
            collect_list(
                struct("start", "stop", group_key, (n_buckets > 1).alias("split"))
            ).alias("wanted")
        )
    )
    schema = f"{ROW_ID} long, start long, group long, split boolean, context binary"
    fetched = map_batches(texts.join(spans_to_fetch, ROW_ID), sampler.fetch, schema)
    compared = save(
        map_small_groups(
            fetched, "group", sampler.compare, f"{_SPAN_SCHEMA}, {digest_schema}"
        ),
        "compared",
    )

    span_dfs = [duplicate_contexts, compared.filter(isnull(_DIGEST_COLUMNS[0]))]
    unmatched = compared.filter(isnotnull(_DIGEST_COLUMNS[0]))
    if not unmatched.isEmpty():
        span_dfs.append(rank_ties(unmatched, _DIGEST_COLUMNS, [ROW_ID, "start"]))
    return reduce(
        DataFrame.unionByName, [df.select(ROW_ID, "start", "stop") for df in span_dfs]
    )


@dataclass(frozen=True)
class _ByteSampler:
    """Executor-side sampling and comparison for windows of ``length`` symbols, where each symbol is a byte."""

    length: int
    symbol_bytes: ClassVar[int] = 1

    @property
    def gap(self) -> int:
        """Maximum distance in bytes between consecutive anchors."""
        return max(1, self.length // 3)

    @property
    def gram(self) -> int:
        """Size in bytes of the n-grams that are hashed to select anchors."""
        return min(8, self.gap)

    @property
    def choosing(self) -> int:
        """Size in bytes of the winnowing window that selects one anchor."""
        return self.gap + self.gram - 1

    @property
    def reach(self) -> int:
        """Minimum distance between the first and last anchors determined solely by a window's bytes."""
        return self.length - self.choosing - self.gap + 1

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the byte buffer to search for duplicates and the offsets of the texts within it."""
        return arrays.to_utf8_buffer(texts)

    def anchors(self, data: np.ndarray, offsets: np.ndarray) -> arrays.Anchors:
        ngram_hashes = arrays.sliding_uint64(data) << np.uint64(64 - 8 * self.gram)
        ngram_hashes *= arrays.HASH_MULTIPLIER
        return arrays.winnow(ngram_hashes, offsets, self.gap, self.choosing)

    def suffixes(self, batch: pa.RecordBatch) -> pa.RecordBatch:
        """Return each anchor that has a successor, with its initial rank and the anchor count within ``reach``."""
        data, offsets = self.encode(batch["text"])
        text_idx, position, _, _ = self.anchors(data, offsets)
        indices = np.flatnonzero(
            (text_idx[:-1] == text_idx[1:])
            & (position + self.gap <= offsets[text_idx + 1])[:-1]
        )
        head = (
            arrays.hash_slices(
                data, position[indices], position[indices] + self.gap
            ).view(np.int64)
            + np.diff(position)[indices]
        )
        # Pad between texts so that, if a text ends within `reach`, the depth refers to an anchor it does not have.
        padded_position = position + text_idx * self.length
        depth = np.minimum(
            np.searchsorted(padded_position, padded_position[indices] + self.reach)
            - indices,
            _MAX_DEPTH,
        )
        anchor = indices - np.searchsorted(text_idx, text_idx[indices])
        row_ids = batch[ROW_ID].take(text_idx[indices])
        return pa.record_batch(
            {
                ROW_ID: row_ids,
                "anchor": np.int32(anchor),
                "depth": np.int32(depth),
                "head": head,
            }
        )

    def contexts(self, batch: pa.RecordBatch) -> pa.RecordBatch:
        """Return the span covered by each tied suffix's windows, excluding windows that contain a unique suffix."""
        data, offsets = self.encode(batch["text"])
        anchors = self.anchors(data, offsets)
        anchor, interval = (
            field.to_numpy() for field in batch["tied"].flatten().flatten()
        )
        text_idx = arrays.segment_ids(arrays.value_lengths(batch["tied"]))
        indices = np.searchsorted(anchors.text, text_idx) + anchor
        unique_positions = np.append(np.delete(anchors.position, indices), len(data))
        next_unique = unique_positions[
            np.searchsorted(unique_positions, anchors.position[indices])
        ]
        # A window that extends to this limit contains all the bytes that made that suffix unique.
        stop_limit = next_unique + self.reach + self.choosing
        stop = np.minimum.reduce(
            [
                anchors.stop[indices] - 1 + self.length,
                stop_limit - 1,
                offsets[text_idx + 1],
            ]
        )
        has_full_window = stop - anchors.first[indices] >= self.length
        text_idx, start, stop = (
            text_idx[has_full_window],
            anchors.first[indices][has_full_window],
            stop[has_full_window],
        )
        view = memoryview(data)
        digests = _digest_columns(
            view[lo:hi] for lo, hi in zip(start.tolist(), stop.tolist())
        )
        span_cols = {
            ROW_ID: batch[ROW_ID].take(text_idx),
            "start": start - offsets[text_idx],
            "stop": stop - offsets[text_idx],
        }
        return pa.record_batch(
            {**span_cols, "interval": interval[has_full_window], **digests}
        )

    def fetch(self, batch: pa.RecordBatch) -> pa.RecordBatch:
        data, offsets = self.encode(batch["text"])
        start, stop, group, is_split = batch["wanted"].flatten().flatten()
        text_idx = arrays.segment_ids(arrays.value_lengths(batch["wanted"]))
        ranges = zip(
            offsets[text_idx] + start.to_numpy(), offsets[text_idx] + stop.to_numpy()
        )
        context = pa.array([data[lo:hi].tobytes() for lo, hi in ranges], pa.binary())
        row_ids = batch[ROW_ID].take(text_idx)
        return pa.record_batch(
            {
                ROW_ID: row_ids,
                "start": start,
                "group": group,
                "split": is_split,
                "context": context,
            }
        )

    def compare(self, batch: pa.RecordBatch) -> pa.RecordBatch:
        """Return the span of each context's windows that occur more than once in its group.

        If an interval is split across groups, each group also emits its distinct windows with their
        digests, so that duplicates can be matched across groups.
        """
        row_ids, starts, is_split, contexts = (
            batch[name].to_pylist() for name in (ROW_ID, "start", "split", "context")
        )
        group_starts = np.flatnonzero(
            arrays.is_run_start(batch["group"].to_numpy())
        ).tolist()
        spans = []
        digest_batches = []
        length = self.length
        for group_indices in (
            range(*bounds) for bounds in pairwise([*group_starts, len(batch)])
        ):
            windows = {
                i: _sliding_windows(
                    contexts[i], length * self.symbol_bytes, self.symbol_bytes
                )
                for i in group_indices
            }
            counts = Counter(
                window for row_windows in windows.values() for window in row_windows
            )
            for i, row_windows in windows.items():
                if match_offsets := [
                    offset
                    for offset, window in enumerate(row_windows, starts[i])
                    if counts[window] > 1
                ]:
                    spans.append(
                        (row_ids[i], match_offsets[0], match_offsets[-1] + length)
                    )
            if is_split[group_indices[0]]:
                span_by_window = {
                    window: (row_ids[i], offset, offset + length)
                    for i, row_windows in windows.items()
                    for offset, window in enumerate(row_windows, starts[i])
                }
                digest_batches.append(
                    pa.record_batch(
                        _span_columns(list(span_by_window.values()))
                        | _digest_columns(span_by_window)
                    )
                )
        null_digests = dict.fromkeys(_DIGEST_COLUMNS, pa.nulls(len(spans), pa.int64()))
        return pa.concat_batches(
            [pa.record_batch(_span_columns(spans) | null_digests), *digest_batches]
        )


class _WordSampler(_ByteSampler):
    """Word-level sampler that uses the two halves of each word's hash as symbols, giving words a fixed width.

    Anchors are at most half a window apart, so duplicates are guaranteed to share just one suffix, and
    ranking takes a single sort.
    """

    symbol_bytes = 4
    gram = 1

    @property
    def gap(self) -> int:
        return self.length // 2

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words = arrays.TokenizedTexts.split(texts)
        return words.hashes().view(np.uint32), words.bounds * _WORD_SYMBOLS

    def anchors(self, data: np.ndarray, offsets: np.ndarray) -> arrays.Anchors:
        return arrays.winnow(
            data * arrays.HASH_MULTIPLIER, offsets, self.gap, self.choosing
        )


def _sliding_windows(context: bytes, length: int, step: int) -> list[bytes]:
    return [
        context[start : start + length]
        for start in range(0, len(context) - length + 1, step)
    ]


def _span_columns(spans: list[tuple[int, int, int]]) -> dict[str, np.ndarray]:
    return dict(
        zip((ROW_ID, "start", "stop"), np.array(spans, np.int64).reshape(-1, 3).T)
    )


def _digest_columns(buffers: Iterable[bytes | memoryview]) -> dict[str, np.ndarray]:
    digest_halves = np.frombuffer(
        b"".join(map(xxhash.xxh3_128_digest, buffers)), np.int64
    )
    return dict(zip(_DIGEST_COLUMNS, digest_halves.reshape(-1, 2).T))


def _word_span_offsets(texts: pa.Array, runs: pa.Array) -> list[np.ndarray]:
    """Convert spans of word symbols to start and stop byte offsets of whole words in the space-joined texts."""
    data, offsets = arrays.to_utf8_buffer(texts, b" ")
    word_starts, word_stops = (
        np.flatnonzero(np.diff(arrays.IS_WHITESPACE[data], prepend=True))
        .reshape(-1, 2)
        .T
    )
    base_idx = np.repeat(
        np.searchsorted(word_starts, offsets[:-1]), arrays.value_lengths(runs)
    )
    start, stop = (field.to_numpy() for field in runs.flatten().flatten())
    first = base_idx + (start + _WORD_SYMBOLS - 1) // _WORD_SYMBOLS
    last = base_idx + stop // _WORD_SYMBOLS - 1
    return [word_starts[first[first <= last]], word_stops[last[first <= last]]]


def _remove_spans(
    texts: pa.Array, spans: pa.Array, runs: pa.Array | None = None
) -> pa.Array:
    """Merge each text's byte ``spans`` and word ``runs``, then remove them from the text."""
    data, offsets = arrays.to_utf8_buffer(texts)
    text_idx = arrays.segment_ids(arrays.value_lengths(spans))
    # Pad by one position between texts so that spans from adjacent texts are not merged.
    padded_offsets = offsets + np.arange(len(offsets))
    endpoints = [
        field.to_numpy() + padded_offsets[text_idx]
        for field in spans.flatten().flatten()
    ]
    start, stop = np.sort(
        endpoints
        if runs is None
        else np.hstack([endpoints, _word_span_offsets(texts, runs)])
    )
    is_new_span = np.ones(len(start), bool)
    is_new_span[1:] = start[1:] > stop[:-1]
    text_idx = np.searchsorted(padded_offsets, start[is_new_span], "right") - 1
    start, stop = (
        start[is_new_span] - text_idx,
        stop[np.roll(is_new_span, -1)] - text_idx,
    )

    def drop_ranges(start: np.ndarray, stop: np.ndarray) -> pa.Array:
        split_points = np.sort(np.concatenate([offsets, start, stop]))
        keep_mask = np.searchsorted(
            start, split_points[:-1], "right"
        ) == np.searchsorted(stop, split_points[:-1], "right")
        kept_offsets = arrays.lengths_to_offsets(np.diff(split_points) * keep_mask)[
            np.searchsorted(split_points, offsets)
        ]
        return arrays.to_binaries(
            data[np.repeat(keep_mask, np.diff(split_points))], kept_offsets
        )

    is_continuation = np.append(data & 0xC0 == 0x80, False)
    char_start = start
    char_stop = stop
    for _ in range(3):
        char_start = char_start - is_continuation[char_start]
        char_stop = char_stop + is_continuation[char_stop]
    kept_bytes = drop_ranges(start, stop)
    merged_spans = arrays.to_structs(
        start=start - offsets[text_idx], stop=stop - offsets[text_idx]
    )
    return arrays.to_structs(
        n_bytes=np.diff(offsets),
        n_removed=np.diff(offsets) - arrays.value_lengths(kept_bytes),
        spans=arrays.to_lists(
            merged_spans, np.searchsorted(text_idx, np.arange(len(offsets)))
        ),
        kept=kept_bytes,
        kept_text=drop_ranges(char_start, char_stop).view(pa.string()),
    )
