import random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from quire.llm.arrays import lengths_to_offsets, winnow
from quire.llm.ranking import rank_ties
from quire.llm.suffix_array import remove_repeated_bytes
from quire.llm.suffix_trees import remove_repeated_words
from tests.llm import plain
from tests.llm.corpora import (
    sort_in_corpus_order,
    documents,
    sort_rows,
    make_edge_case_documents,
    collect_sorted_columns,
    with_null_and_duplicate_ids,
)
from tests.support import create_df, collect_tuples


def check_byte_deduplication(spark, rows, min_bytes, **options):
    result_df = remove_repeated_bytes(documents(spark, rows), min_bytes, **options)
    expected = plain.without_repeated_bytes(
        sort_in_corpus_order(rows), min_bytes, options.get("min_words")
    )
    assert collect_sorted_columns(
        result_df, "doc_id", "n_bytes", "n_removed", "spans", "kept", "kept_text"
    ) == sort_rows(expected)


def check_repetition_report(spark, rows, report_words, **options):
    result_df = remove_repeated_bytes(
        documents(spark, rows), report_words=report_words, **options
    )
    deduplicated = plain.without_repeated_bytes(rows, 400, options.get("min_words"))
    expected = [
        (*count_row, kept)
        for count_row, (*_, kept, _) in zip(
            plain.count_repeated_ngram_words(rows, report_words), deduplicated
        )
    ]
    assert collect_sorted_columns(
        result_df, "doc_id", "n_repeated_words", "kept"
    ) == sort_rows(expected)


def check_word_deduplication(spark, rows, min_words, **options):
    result_df = remove_repeated_words(documents(spark, rows), min_words, **options)
    expected = plain.without_repeated_words(sort_in_corpus_order(rows), min_words)
    assert collect_sorted_columns(
        result_df, "doc_id", "n_words", "n_removed", "kept_text"
    ) == sort_rows(expected)


def make_two_symbol_texts(symbols, seed):
    """Return random two-symbol documents, in which repeats of every length near the threshold occur by chance."""
    rng = random.Random(seed)
    return [
        (doc_id, "".join(rng.choices(symbols, [3, 1], k=rng.randrange(120))))
        for doc_id in range(60)
    ]


@given(
    st.lists(st.lists(st.integers(0, 3), max_size=30), max_size=5),
    st.integers(1, 6),
    st.integers(0, 3),
)
def test_winnow_selects_leftmost_minimum_hash_per_window(
    texts, window_size, extra_length
):
    hashes = np.array(sum(texts, []), np.uint64) << np.uint64(32)
    offsets = lengths_to_offsets([len(text) for text in texts])
    anchors = winnow(hashes, offsets, window_size, window_size + extra_length)
    window_starts = [
        i
        for start, stop in zip(offsets, offsets[1:])
        for i in range(start, stop - window_size - extra_length + 1)
    ]
    selected = [
        (i, position)
        for _, position, start, stop in zip(*anchors)
        for i in range(start, stop)
    ]
    assert selected == [
        (i, i + hashes[i : i + window_size].argmin()) for i in window_starts
    ]


def test_ties_across_partitions_get_same_rank(spark, split_everything):
    keys = [5] * 300 + [i // 2 for i in range(20, 120)] + list(range(1000, 1100))
    df = create_df(spark, enumerate(keys), "row long, key long")
    rank_by_row = dict(
        collect_tuples(rank_ties(df, ["key"], ["row"]).select("row", "rank"))
    )
    assert sorted(rank_by_row) == list(range(400))
    key_rank_pairs = sorted({(keys[row], rank) for row, rank in rank_by_row.items()})
    assert len(key_rank_pairs) == 51 and [rank for _, rank in key_rank_pairs] == sorted(
        set(rank_by_row.values())
    )


def test_byte_deduplication(spark):
    check_byte_deduplication(spark, make_edge_case_documents(), 400)


def test_byte_deduplication_with_null_and_duplicate_ids_on_large_input_plans(
    spark, split_everything
):
    rows = [
        (doc_id, text and text[:700]) for doc_id, text in make_edge_case_documents(1)
    ]
    check_byte_deduplication(
        spark, with_null_and_duplicate_ids(rows), 60, compare_rows=3
    )


@pytest.mark.parametrize("length", [2, 23])
def test_byte_deduplication_near_threshold(spark, length):
    check_byte_deduplication(
        spark, make_two_symbol_texts("aé", length), length, compare_rows=20
    )


def test_byte_deduplication_with_min_words_on_large_input_plans(
    spark, split_everything
):
    rows = [
        (doc_id, text and text[:500]) for doc_id, text in make_edge_case_documents(1)
    ]
    check_byte_deduplication(
        spark, with_null_and_duplicate_ids(rows), 400, min_words=51, compare_rows=3
    )


@pytest.mark.parametrize("min_words", [1, 13])
def test_byte_deduplication_near_min_words_threshold(spark, min_words):
    rows = make_two_symbol_texts(["a ", "é\n\t"], min_words)
    rows += [
        (100 + doc_id, f" only{doc_id} {text.replace(' ', '  ')}end{doc_id}")
        for doc_id, text in rows[:9]
    ]
    check_byte_deduplication(spark, rows, 40, min_words=min_words, compare_rows=20)


@pytest.mark.parametrize("rows", [[], [(1, None), (2, ""), (3, " \n")]])
def test_byte_deduplication_with_min_words_handles_empty_and_blank_input(spark, rows):
    check_byte_deduplication(spark, rows, 400, min_words=51)


def test_repetition_report_with_null_and_duplicate_ids_on_large_input_plans(
    spark, split_everything
):
    rows = [
        (doc_id, text and text[:700]) for doc_id, text in make_edge_case_documents(1)
    ]
    check_repetition_report(
        spark, with_null_and_duplicate_ids(rows), 51, compare_rows=3
    )


def test_report_and_removal_thresholds_are_independent(spark):
    check_repetition_report(
        spark,
        make_two_symbol_texts(["a ", "é\n\t"], 16),
        16,
        min_words=22,
        compare_rows=20,
    )


def test_word_deduplication(spark):
    check_word_deduplication(spark, make_edge_case_documents(), 20)


def test_word_deduplication_with_null_and_duplicate_ids_on_large_input_plans(
    spark, split_everything
):
    check_word_deduplication(
        spark,
        with_null_and_duplicate_ids(make_edge_case_documents(1)),
        20,
        group_rows=40,
    )


@pytest.mark.parametrize(
    "length, group_rows", [(1, 50_000), (13, 50_000), (13, 400), (20, 100)]
)
def test_word_deduplication_near_threshold(spark, length, group_rows):
    check_word_deduplication(
        spark,
        make_two_symbol_texts(["a ", "b\n"], length),
        length,
        group_rows=group_rows,
    )


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]])
def test_deduplication_handles_empty_and_null_input(spark, rows):
    check_byte_deduplication(spark, rows, 400)
    check_word_deduplication(spark, rows, 20)
