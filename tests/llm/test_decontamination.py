import random

import pytest

from quire.llm import decontamination, frames
from quire.llm.decontamination import find_contamination
from tests.llm import plain
from tests.llm.corpora import (
    documents,
    edited,
    sort_rows,
    make_edge_case_documents,
    collect_sorted_columns,
    prose,
    with_null_and_duplicate_ids,
)
from tests.support import get_physical_plan

ITEMS_SCHEMA = "item_id long, text string"


def benchmark(rows):
    rng = random.Random(4)
    source_docs = rng.sample(
        [text.split(" ") for _, text in rows if text and len(text.split(" ")) > 60], 14
    )
    excerpts = [
        " ".join(words[start : start + size])
        for words, start, size in zip(source_docs, [0, 20] * 7, range(3, 45, 3))
    ]
    extra_texts = [
        edited(rng, excerpts[-1], 2),
        prose(rng, 30),
        "TWO, words!",
        "X",
        "àb",
        "ha " * 12,
    ]
    extra_texts.append(" ".join(source_docs[0][-10:]))
    edge_case_items = [
        (3, excerpts[3]),
        (3, excerpts[5]),
        (None, "form feed nbsp　wide"),
        (98, None),
        (99, "?!"),
    ]
    return [*enumerate(excerpts + extra_texts), *edge_case_items]


def check_decontamination(spark, rows, items, **options):
    result_df = find_contamination(
        documents(spark, rows), documents(spark, items, ITEMS_SCHEMA), **options
    )
    expected = plain.contamination(rows, items, 10)
    assert collect_sorted_columns(
        result_df, "doc_id", "n_words", "n_hit", "item_ids", "contaminated"
    ) == sort_rows(expected)
    return result_df


def test_finds_all_matches_without_python_udfs(spark, monkeypatch):
    def capture_plan_and_save(df, label):
        plans.append(get_physical_plan(df))
        return frames.save(df, label)

    plans = []
    monkeypatch.setattr(decontamination, "save", capture_plan_and_save)
    plans.append(
        get_physical_plan(
            check_decontamination(
                spark, make_edge_case_documents(), benchmark(make_edge_case_documents())
            )
        )
    )
    assert not any(
        operator in plan
        for plan in plans
        for operator in ("Python", "InArrow", "Cartesian", "NestedLoop")
    )


def test_handles_null_and_duplicate_ids_with_large_input_plans(spark, split_everything):
    check_decontamination(
        spark,
        with_null_and_duplicate_ids(make_edge_case_documents(1)),
        benchmark(make_edge_case_documents(1)),
        shingle_words=2,
    )


@pytest.mark.parametrize(
    "rows, items", [([], [(1, "some words")]), ([(1, "some words"), (2, None)], [])]
)
def test_empty_tables(spark, rows, items):
    check_decontamination(spark, rows, items)


def test_processes_long_fully_contaminated_text_in_linear_time(spark):
    check_decontamination(spark, [(1, "ha " * 100_000)], [(1, "ha " * 12)])
