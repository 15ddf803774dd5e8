"""Deduplicate word sequences using prefix-partitioned suffix trees, keeping the first occurrence.

Each window of words selects an anchor based only on its content. Identical windows therefore select the
same anchor, and the tree only needs the suffixes that start at anchors:

1. Filter out suffixes whose first few words are unique, since these are shallow leaves.
2. Partition the rest by variable-length prefix: a prefix shared by too many suffixes is extended by one
   word, and small partitions are combined into groups that fit in memory (Mansour et al., 2011).
3. Build each group's subtrees in one task. Leaves under a deep internal node match to the right of their
   anchors; extending the match as far left as possible gives a maximal repeat.

A prefix that remains too frequent is extended to the full window. It is then the deep node itself, and its
first leaf is found with an aggregation, so no single task has to hold all of its suffixes.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    desc,
    isnotnull,
    isnull,
    lit,
    pmod,
    struct,
    xxhash64,
)

from quire.llm import arrays
from quire.llm.arrays import TokenizedTexts
from quire.llm.frames import (
    ROW_ID,
    attach,
    map_batches,
    batched_udf,
    save,
    with_struct_fields,
    with_row_ids,
)
from quire.llm.ranking import rank_ties
from quire.operators.skew import get_broadcast_row_limit

# Each suffix represents ``windows`` windows starting at word ``start``. ``lead`` counts its words before the anchor.
_SUFFIX_SCHEMA = f"{ROW_ID} long, start long, windows long, lead long, words binary"
_RUN_SCHEMA = f"{ROW_ID} long, start long, windows long"
_CORPUS_ORDER = [(ROW_ID, "ascending"), ("start", "ascending")]
_RESULT_SCHEMA = "n_words long, n_removed long, kept_text string"


def remove_repeated_words(
    docs: DataFrame, min_words: int = 20, *, group_rows: int = 50_000
) -> DataFrame:
    """Remove each word covered by a window of ``min_words`` words that also starts earlier in the corpus.

    Words are split on ASCII whitespace and compared without normalization. Occurrences are ordered by
    document id, then by position. Adds ``n_words``, ``n_removed`` and ``kept_text`` (the remaining words
    joined by spaces). Null and empty texts have no words. For duplicate rows, the first keeps its text.
    See :mod:`quire.llm` for the handling of null ids and column name conflicts.

    Each task holds about ``group_rows`` suffixes at a time; this does not affect the result.
    """
    if min_words < 1:
        raise ValueError("min_words must be positive")
    processor = _WindowProcessor(min_words)
    docs = with_row_ids(docs)
    texts = docs.select(ROW_ID, "text")
    seeds = map_batches(texts, processor.seeds, f"{ROW_ID} long, anchor int, seed long")
    shared_anchors = (
        rank_ties(seeds, ["seed"], [ROW_ID, "anchor"])
        .groupBy(ROW_ID)
        .agg(collect_list("anchor").alias("shared"))
    )
    suffixes = save(
        map_batches(
            texts.join(shared_anchors, ROW_ID), processor.suffixes, _SUFFIX_SCHEMA
        ),
        "suffixes",
    )

    partitioner = _PrefixPartitioner.choose(suffixes, processor.seed, group_rows)
    keyed_suffixes = suffixes.withColumn(
        "group", batched_udf(partitioner.group, "long")("words", "lead")
    )
    groups = keyed_suffixes.filter(isnotnull("group")).groupBy("group")
    runs = groups.applyInArrow(
        lambda group: processor.later_windows(group), _RUN_SCHEMA
    ).withColumn("weight", lit(1))
    if partitioner.outgrow_seed:
        hot_suffixes = save(keyed_suffixes.filter(isnull("group")), "frequent_suffixes")
        windows = map_batches(
            hot_suffixes,
            processor.whole_windows,
            f"{ROW_ID} long, start long, words binary",
            by="words",
        )
        first_occurrences = windows.groupBy("words").agg(
            F.min(struct(ROW_ID, "start")).alias("leaf")
        )
        # Count all of these windows as duplicates, then cancel out each first occurrence with a weight of -1.
        runs = runs.unionByName(
            hot_suffixes.selectExpr(ROW_ID, "start", "windows", "1 AS weight")
        )
        runs = runs.unionByName(
            first_occurrences.selectExpr("leaf.*", "1L AS windows", "-1 AS weight")
        )
    run_struct = struct("start", "windows", "weight")
    runs_by_doc = save(
        runs.groupBy(ROW_ID).agg(collect_list(run_struct).alias("_quire_runs")),
        "repeats",
    )
    result_col = batched_udf(processor.cut, _RESULT_SCHEMA)("text", "_quire_runs")
    return with_struct_fields(attach(docs, runs_by_doc), result_col).drop(
        ROW_ID, "_quire_runs"
    )


@dataclass(frozen=True)
class _PrefixPartitioner:
    """Partitions suffixes into ``groups`` by their first non-oversized prefix of ``shortest`` to ``seed`` words."""

    seed: int
    shortest: int
    oversized: np.ndarray
    outgrow_seed: bool
    groups: int

    @classmethod
    def choose(
        cls, suffixes: DataFrame, seed_length: int, group_rows: int
    ) -> _PrefixPartitioner:
        """Estimate which prefixes exceed a quarter of a group. Sampling error only affects group balance."""
        stride = math.ceil(group_rows / 128)
        broadcast_limit = get_broadcast_row_limit(suffixes.sparkSession)

        def hash_prefixes(batch: pa.RecordBatch) -> pa.RecordBatch:
            hashes = _prefix_hashes(batch["words"], batch["lead"], seed_length)
            return pa.record_batch(
                {
                    "length": np.tile(np.arange(1, seed_length + 1), len(batch)),
                    "prefix": hashes.ravel(),
                }
            )

        sample = suffixes.filter(
            pmod(xxhash64(ROW_ID, "start"), lit(stride)) == 0
        ).select("words", "lead")
        prefix_counts = (
            map_batches(sample, hash_prefixes, "length long, prefix long", by="words")
            .groupBy("length", "prefix")
            .count()
        )
        oversized = prefix_counts.filter(col("count") * stride * 4 > group_rows)
        oversized = (
            oversized.orderBy(desc("length")).limit(broadcast_limit + 1).toArrow()
        )
        lengths = oversized["length"].to_numpy()
        # If there are too many oversized prefixes to send to the executors, skip the shortest lengths entirely.
        min_length = int(lengths[-1]) + 1 if len(oversized) > broadcast_limit else 1
        n_groups = max(
            math.ceil(suffixes.count() / group_rows),
            suffixes.sparkSession.sparkContext.defaultParallelism,
        )
        return cls(
            seed_length,
            min_length,
            np.sort(oversized["prefix"].to_numpy()),
            bool((lengths == seed_length).any()),
            n_groups,
        )

    def group(self, words: pa.Array, anchor_offsets: pa.Array) -> pa.Array:
        """Return the group id of each suffix, or null if even its full seed is too frequent."""
        hashes = _prefix_hashes(words, anchor_offsets, self.seed)
        is_eligible = np.searchsorted(self.oversized, hashes) == np.searchsorted(
            self.oversized, hashes, "right"
        )
        is_eligible[:, : self.shortest - 1] = False
        return pa.array(
            hashes[np.arange(len(hashes)), is_eligible.argmax(axis=1)] % self.groups,
            mask=~is_eligible.any(axis=1),
        )


def _prefix_hashes(
    texts: pa.Array, anchor_offsets: pa.Array, max_length: int
) -> np.ndarray:
    """Return one row per suffix with the hashes of its prefixes of 1 to ``max_length`` words."""
    words = TokenizedTexts.split(texts)
    anchor = (words.bounds[:-1] + anchor_offsets.to_numpy())[:, None]
    stops = words.starts[anchor + np.arange(1, max_length + 1)]
    return arrays.hash_slices(words.data, words.starts[anchor], stops).view(np.int64)


def _build_tree(
    symbols: np.ndarray,
    starts: np.ndarray,
    lengths: np.ndarray,
    step: int,
    max_depth: int,
) -> np.ndarray:
    """Build a trie top-down over sequences of ``lengths`` symbols, read from ``starts`` in direction ``step``.

    Row ``d`` of the result holds the id of each leaf's ancestor at depth ``d``. The id is -1 below the
    leaf's last internal node, where its path is unique and no further symbols are read.
    """
    nodes = np.full((max_depth + 1, len(starts)), -1, np.int32)
    nodes[0] = 0
    leaves = np.arange(len(starts))
    for depth in range(max_depth):
        leaves = leaves[lengths[leaves] > depth]
        edges = (
            nodes[depth, leaves].astype(np.int64) << 32
            | symbols[starts[leaves] + step * depth]
        )
        _, child_ids, leaf_counts = np.unique(
            edges, return_inverse=True, return_counts=True
        )
        is_internal = leaf_counts[child_ids] > 1
        leaves = leaves[is_internal]
        nodes[depth + 1, leaves] = child_ids[is_internal]
    return nodes


@dataclass(frozen=True)
class _WindowProcessor:
    """Executor-side processing for windows of ``length`` words."""

    length: int

    @property
    def seed(self) -> int:
        """Number of words, starting at an anchor, contained in every window that selected that anchor."""
        return math.ceil(self.length / 4)

    def _anchors(
        self, texts: pa.Array
    ) -> tuple[TokenizedTexts, np.ndarray, arrays.Anchors]:
        words = TokenizedTexts.split(texts)
        seed_hashes = words.hashes(self.seed)
        return (
            words,
            seed_hashes,
            arrays.winnow(
                seed_hashes, words.bounds, self.length - self.seed + 1, self.length
            ),
        )

    def seeds(self, batch: pa.RecordBatch) -> pa.RecordBatch:
        _, seed_hashes, (text_idx, position, _, _) = self._anchors(batch["text"])
        anchor = np.int32(
            np.arange(len(text_idx)) - np.searchsorted(text_idx, text_idx)
        )
        return pa.record_batch(
            {
                ROW_ID: batch[ROW_ID].take(text_idx),
                "anchor": anchor,
                "seed": seed_hashes[position].view(np.int64),
            }
        )

    def suffixes(self, batch: pa.RecordBatch) -> pa.RecordBatch:
        words, _, anchors = self._anchors(batch["text"])
        text_idx = arrays.segment_ids(arrays.value_lengths(batch["shared"]))
        indices = np.sort(
            np.searchsorted(anchors.text, text_idx)
            + batch["shared"].flatten().to_numpy()
        )
        start = anchors.first[indices]
        stop = anchors.stop[indices]
        run_cols = {
            ROW_ID: batch[ROW_ID].take(text_idx),
            "start": start - words.bounds[text_idx],
            "windows": stop - start,
        }
        context_cols = {
            "lead": anchors.position[indices] - start,
            "words": words.text(start, stop - 1 + self.length),
        }
        return pa.record_batch(run_cols | context_cols)

    def whole_windows(self, batch: pa.RecordBatch) -> pa.RecordBatch:
        """Deduplicate the suffixes in ``batch``, keeping the first occurrence, and expand them into windows."""
        batch = batch.sort_by(_CORPUS_ORDER)
        batch = batch.take(
            np.unique(batch["words"].dictionary_encode().indices, return_index=True)[1]
        )
        words = TokenizedTexts.split(batch["words"])
        counts = batch["windows"].to_numpy()
        word_idx = arrays.concat_ranges(words.bounds[:-1], counts)
        start = arrays.concat_ranges(batch["start"].to_numpy(), counts)
        row_ids = batch[ROW_ID].take(arrays.segment_ids(counts))
        return pa.record_batch(
            {
                ROW_ID: row_ids,
                "start": start,
                "words": words.text(word_idx, word_idx + self.length),
            }
        )

    def later_windows(self, group: pa.Table) -> pa.Table:
        """Return the runs of windows in a group's subtrees that duplicate an earlier window."""
        group = group.sort_by(_CORPUS_ORDER)
        words = TokenizedTexts.split(group["words"].combine_chunks())
        start, n_windows, anchor_offsets = (
            group[name].to_numpy() for name in ("start", "windows", "lead")
        )
        symbols = words.codes()
        anchor = words.bounds[:-1] + anchor_offsets
        right_tree = _build_tree(
            symbols, anchor, words.bounds[1:] - anchor, 1, self.length
        )
        left_tree = _build_tree(
            symbols, anchor - 1, anchor_offsets, -1, self.length - self.seed
        )
        duplicate_mask = np.zeros((len(group), self.length + 2), np.int8)
        for depth in range(self.seed, self.length + 1):
            left_depth = self.length - depth
            window_idx = anchor_offsets - left_depth
            leaves = np.flatnonzero(
                (right_tree[depth] >= 0)
                & (left_tree[left_depth] >= 0)
                & (window_idx < n_windows)
            )
            match_keys = (
                right_tree[depth, leaves].astype(np.int64) << 32
                | left_tree[left_depth, leaves]
            )
            duplicates = np.delete(leaves, np.unique(match_keys, return_index=True)[1])
            duplicate_mask[duplicates, window_idx[duplicates] + 1] = 1
        transitions = np.diff(duplicate_mask)
        (leaf, run_start), (_, run_stop) = np.nonzero(transitions == 1), np.nonzero(
            transitions == -1
        )
        return pa.table(
            {
                ROW_ID: group[ROW_ID].take(leaf),
                "start": start[leaf] + run_start,
                "windows": run_stop - run_start,
            }
        )

    def cut(self, texts: pa.Array, runs: pa.Array) -> pa.Array:
        words = TokenizedTexts.split(texts)
        start, n_windows, weight = (
            field.to_numpy() for field in runs.flatten().flatten()
        )
        start = start + np.repeat(words.bounds[:-1], arrays.value_lengths(runs))
        total_words = words.bounds[-1]
        duplicate_starts = np.flatnonzero(
            arrays.span_coverage(total_words, start, start + n_windows, weight)
        )
        keep_mask = (
            arrays.span_coverage(
                total_words, duplicate_starts, duplicate_starts + self.length
            )
            == 0
        )
        lengths = np.diff(words.starts)
        data = words.data[np.repeat(keep_mask, lengths)]
        offsets = arrays.lengths_to_offsets(lengths * keep_mask)[words.bounds]
        has_words = np.diff(offsets) > 0
        kept_text = arrays.to_binaries(
            np.delete(data, offsets[1:][has_words] - 1),
            offsets - arrays.lengths_to_offsets(has_words),
        )
        n_words = np.diff(words.bounds)
        n_removed = np.diff(arrays.lengths_to_offsets(~keep_mask)[words.bounds])
        return arrays.to_structs(
            n_words=n_words, n_removed=n_removed, kept_text=kept_text.view(pa.string())
        )
