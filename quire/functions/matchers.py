"""Executor-side matchers that score a block of queries against a block of items and keep the best matches."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from quire.functions.vectors import (
    MILLION,
    cosine_millionths,
    from_millionths,
    to_millionths,
    to_unit_matrix,
)

# Approximate number of score matrix cells that a task holds in memory at once.
_CELLS_PER_SLICE = 2**21
# Subtracted from the approximate score of a filtered-out pair so that it ranks below any cosine similarity.
_EXCLUDED_PENALTY = np.float32(4)
# Duplicate vectors are only worth pruning when their count exceeds k by more than this.
_MAX_EXTRA_DUPLICATES = 64

# Row indices into the query block, row indices into the item block, and scores in millionths.
Pairs = tuple[np.ndarray, np.ndarray, np.ndarray]


@dataclass(frozen=True)
class PairFilter:
    """Allows a pair if ``compare(item[item_column], query[query_column])`` is true. Neither value may be null."""

    item_column: str
    compare: np.ufunc
    query_column: str

    def admits(self, queries: pa.Table, items: pa.Table) -> np.ndarray:
        """Return a mask of allowed pairs, with one row per query and one column per item."""
        item_values = items[self.item_column].to_numpy()
        query_values = queries[self.query_column].to_numpy()
        if item_values.dtype == query_values.dtype and item_values.dtype.kind == "M":
            # NumPy compares integers several times faster than datetimes.
            item_values = item_values.view(np.int64)
            query_values = query_values.view(np.int64)
        return self.compare(item_values, query_values[:, None])


@dataclass(frozen=True)
class CosineMatcher:
    """Finds each query's ``k`` nearest items or, if ``threshold`` is set, all items scoring at or above it.

    The output includes ``query_fields`` and ``item_fields``, and ties are broken by lowest ``item_id``. ``own_k``
    names a column with a per-query limit, capped at ``k``. If ``group`` is set, a query matches at most one item
    per value of that column.
    """

    dim: int
    query_fields: Sequence[str]
    item_fields: Sequence[str]
    item_id: Sequence[str]
    allow: PairFilter | None = None
    k: int = 1
    own_k: str | None = None
    group: str | None = None
    threshold: float | None = None

    def __post_init__(self) -> None:
        if self.k < 1:
            raise ValueError("k must be positive")

    def __call__(self, queries: pa.Table, items: pa.Table) -> list[pa.RecordBatch]:
        items = items.sort_by([(name, "ascending") for name in self.item_id])
        limits = (
            np.minimum(queries[self.own_k].to_numpy(), self.k)
            if self.own_k
            else np.full(len(queries), self.k)
        )
        left = to_unit_matrix(queries["embedding"], self.dim)
        right = to_unit_matrix(items["embedding"], self.dim)
        # Sort queries with a large k, or the same matches, next to each other so that they slow down few slices.
        order = np.lexsort((left.sum(axis=1), limits))
        all_queries = queries.drop_columns("embedding").take(order)
        left = left[order]
        limits = limits[order]
        distinct = self._first_of_equal_queries(all_queries, left, limits)
        queries = all_queries.take(distinct)
        left = left[distinct]
        limits = limits[distinct]
        items = items.drop_columns("embedding")
        if self.group is None and self.threshold is None:
            keep_mask = self._needed_copies(queries, items, right)
            items = items.filter(keep_mask)
            right = right[keep_mask]
        groups = (
            items[self.group].combine_chunks().dictionary_encode("encode").indices
            if self.group
            else None
        )
        right_f32 = right.astype(np.float32)

        matches = []
        for query_slice in iter_query_slices(len(left), len(right)):
            # Single precision is twice as fast, and accurate enough to prune nearly every item.
            approx_scores = left[query_slice].astype(np.float32) @ right_f32.T
            if self.allow:
                approx_scores -= (
                    ~self.allow.admits(queries[query_slice], items) * _EXCLUDED_PENALTY
                )
            candidates = self._contenders(approx_scores, limits[query_slice].max())
            scores = cosine_millionths(left[query_slice], right[candidates])
            if self.allow:
                np.putmask(
                    scores,
                    approx_scores.take(candidates, axis=1) < -_EXCLUDED_PENALTY / 2,
                    -np.inf,
                )
            if self.threshold is None:
                labels = None if groups is None else groups.to_numpy()[candidates]
                rows, columns, values = top_k_per_row(
                    scores, limits[query_slice], labels
                )
            else:
                rows, columns = np.nonzero(scores >= to_millionths(self.threshold))
                values = scores[rows, columns]
            matches.append((rows + query_slice.start, candidates[columns], values))
        rows, columns, values = (np.concatenate(part) for part in zip(*matches))
        repeats = np.diff(distinct, append=len(all_queries))[rows]
        rows = np.repeat(
            distinct[rows] + repeats - np.cumsum(repeats), repeats
        ) + np.arange(repeats.sum())
        expanded = (rows, np.repeat(columns, repeats), np.repeat(values, repeats))
        return _build_pair_batches(
            all_queries.select(self.query_fields),
            items.select(self.item_fields),
            [expanded],
        )

    def _first_of_equal_queries(
        self, queries: pa.Table, vectors: np.ndarray, limits: np.ndarray
    ) -> np.ndarray:
        """Return the index of the first row in each run of identical queries. Only these rows are scored."""
        differs = (vectors[1:] != vectors[:-1]).any(axis=1) | (
            limits[1:] != limits[:-1]
        )
        if self.allow:
            filter_values = queries[self.allow.query_column].to_numpy()
            differs |= filter_values[1:] != filter_values[:-1]
        return np.flatnonzero(np.append(True, differs))

    def _needed_copies(
        self, queries: pa.Table, items: pa.Table, vectors: np.ndarray
    ) -> np.ndarray:
        """Return a mask of items to keep, pruning vectors outranked by ``k`` earlier duplicates for every query."""
        as_bytes = pa.Array.from_buffers(
            pa.binary(vectors.strides[0]), len(vectors), [None, pa.py_buffer(vectors)]
        )
        labels = as_bytes.dictionary_encode().indices.to_numpy()
        keep_mask = np.ones(len(vectors), bool)
        head_size = self.k + _MAX_EXTRA_DUPLICATES
        for label in np.flatnonzero(np.bincount(labels) > head_size):
            head, tail = np.split(np.flatnonzero(labels == label), [head_size])
            keep_mask[tail] = False
            if self.allow:
                queries_below_k = queries.filter(
                    self.allow.admits(queries, items.take(head)).sum(axis=1) < self.k
                )
                for query_slice in iter_query_slices(len(queries_below_k), len(tail)):
                    keep_mask[tail] |= self.allow.admits(
                        queries_below_k[query_slice], items.take(tail)
                    ).any(axis=0)
        return keep_mask

    def _contenders(self, approx_scores: np.ndarray, k: int) -> np.ndarray:
        """Return the columns that are candidates for any row, allowing for the worst-case float32 error."""
        n_rows, n_columns = approx_scores.shape
        n_buckets = max(128, 4 * k)
        if self.threshold is not None:
            thresholds = np.full(n_rows, self.threshold, np.float32)
        elif self.group or n_columns < 2 * n_buckets:
            return np.arange(n_columns)
        else:
            # The k-th highest bucket maximum in a row is a lower bound on the row's k-th best score.
            buckets = approx_scores[:, : n_columns - n_columns % n_buckets].reshape(
                n_rows, -1, n_buckets
            )
            thresholds = np.maximum(
                np.partition(buckets.max(axis=1), -k, axis=1)[:, -k], -1
            )
        is_candidate = (
            approx_scores >= (thresholds - _float32_error_bound(self.dim))[:, None]
        ).any(axis=0)
        return np.flatnonzero(is_candidate) if is_candidate.any() else np.arange(1)


@dataclass(frozen=True)
class TermMatcher:
    """Finds each question's top ``k`` chunks, scored by the sum of ``rarity * weight`` over shared terms.

    Questions are passed as ``question_id, term, rarity`` rows. Each chunk has a ``terms`` array of
    ``term, weight`` structs.
    """

    k: int

    def __post_init__(self) -> None:
        if self.k < 1:
            raise ValueError("k must be positive")

    def __call__(self, queries: pa.Table, chunks: pa.Table) -> list[pa.RecordBatch]:
        queries = queries.sort_by([("question_id", "ascending"), ("term", "ascending")])
        questions, terms = (
            queries[name].combine_chunks().dictionary_encode()
            for name in ("question_id", "term")
        )
        query_idx = questions.indices.to_numpy()
        term_idx = terms.indices.to_numpy()
        idf = queries["rarity"].to_numpy()

        chunks = chunks.sort_by("chunk_id")
        chunk_terms = chunks["terms"].combine_chunks()
        chunk_term_idx = (
            pc.index_in(chunk_terms.flatten().field("term"), terms.dictionary)
            .fill_null(-1)
            .to_numpy()
        )
        term_order = np.argsort(chunk_term_idx, kind="stable")
        offsets = np.searchsorted(
            chunk_term_idx[term_order], np.arange(len(terms.dictionary) + 1)
        )
        chunk_idx = chunk_terms.value_parent_indices().to_numpy()[term_order]
        weights = chunk_terms.flatten().field("weight").to_numpy()[term_order]

        matches = []
        for query_slice in iter_query_slices(len(questions.dictionary), len(chunks)):
            sums = np.zeros((query_slice.stop - query_slice.start, len(chunks)))
            for row in range(
                *np.searchsorted(query_idx, [query_slice.start, query_slice.stop])
            ):
                postings = slice(offsets[term_idx[row]], offsets[term_idx[row] + 1])
                sums[query_idx[row] - query_slice.start][chunk_idx[postings]] += (
                    idf[row] * weights[postings]
                )
            scores = np.where(sums > 0, to_millionths(sums), -np.inf)
            rows, columns, values = top_k_per_row(scores, np.full(len(sums), self.k))
            matches.append((rows + query_slice.start, columns, values))
        return _build_pair_batches(
            pa.table({"question_id": questions.dictionary}),
            chunks.select(["chunk_id"]),
            matches,
        )


def iter_query_slices(n_queries: int, n_items: int) -> Iterator[slice]:
    """Yield query slices that keep the score matrix against ``n_items`` items reasonably small."""
    step = max(16, _CELLS_PER_SLICE // n_items)
    return (
        slice(start, min(start + step, n_queries))
        for start in range(0, n_queries, step)
    )


def may_reach_threshold(
    vectors: np.ndarray, thresholds: np.ndarray, items: pa.Table
) -> np.ndarray:
    """Return a mask of the float32 unit ``vectors`` for which some item may score at or above their threshold."""
    right = to_unit_matrix(items["embedding"], vectors.shape[1]).astype(np.float32)
    max_scores = [
        (right @ vectors[rows].T).max(axis=0)
        for rows in iter_query_slices(len(vectors), len(right))
    ]
    return np.concatenate(
        [np.zeros(0), *max_scores]
    ) >= thresholds - _float32_error_bound(vectors.shape[1])


def top_k_per_row(
    scores: np.ndarray, limits: np.ndarray, groups: np.ndarray | None = None
) -> Pairs:
    """Return the top ``limits[row]`` finite scores of each row in descending order. Modifies ``scores`` in place.

    Ties of any size are broken by lowest column index. If ``groups`` is given (one label per column), each row
    selects at most one column per group.
    """
    rows = np.arange(len(scores))
    columns = []
    values = []
    for _ in range(max(1, min(limits.max(), scores.shape[1]))):
        best_columns = scores.argmax(axis=1)
        columns.append(best_columns)
        values.append(scores[rows, best_columns])
        scores[
            (
                (rows, best_columns)
                if groups is None
                else groups == groups[best_columns, None]
            )
        ] = -np.inf
    columns = np.stack(columns, axis=1)
    values = np.stack(values, axis=1)
    keep_mask = np.isfinite(values) & (np.arange(values.shape[1]) < limits[:, None])
    return np.nonzero(keep_mask)[0], columns[keep_mask], values[keep_mask]


def _float32_error_bound(dim: int) -> np.float32:
    """Return the maximum difference between a float32 cosine similarity and the rounded score."""
    return np.float32((dim + 4) * 2.0**-23 + 2 / MILLION)


def _build_pair_batches(
    queries: pa.Table, items: pa.Table, matches: Sequence[Pairs]
) -> list[pa.RecordBatch]:
    rows, columns, scores = (np.concatenate(part) for part in zip(*matches))
    arrays = [
        *queries.take(rows).columns,
        *items.take(columns).columns,
        from_millionths(scores),
    ]
    return pa.table(
        arrays, [*queries.column_names, *items.column_names, "score"]
    ).to_batches()
