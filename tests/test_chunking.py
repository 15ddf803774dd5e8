"""Property-based and edge-case tests for the chunkers."""

import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from quire.models.offline import HashingEmbedder
from quire.operators import chunking
from tests import brute_force as plain
from tests.support import assert_rows, create_df, collect_tuples

TEXTS = st.lists(
    st.text("ab1 .。、\n\r\t𠮷\xa0\N{IDEOGRAPHIC SPACE}", max_size=400),
    min_size=30,
    max_size=30,
)
SIZES = st.integers(1, 24).flatmap(
    lambda size: st.tuples(st.just(size), st.integers(0, size - 1))
)
hypothesis_settings = settings(
    max_examples=8, deadline=None, derandomize=True, database=None
)


def documents(spark, texts):
    return create_df(spark, enumerate([*texts, None]), "doc_id int, text string")


def enumerate_chunks(texts, chunker):
    return [
        (doc_id, n, *chunk)
        for doc_id, text in enumerate(texts)
        for n, chunk in enumerate(chunker(text))
    ]


@hypothesis_settings
@given(TEXTS)
def test_clean_text_is_idempotent(spark, texts):
    expected = [
        (doc_id, plain.clean(text))
        for doc_id, text in enumerate(texts)
        if plain.clean(text)
    ]
    cleaned_df = chunking.clean_text(documents(spark, texts))
    assert_rows(cleaned_df.union(chunking.clean_text(cleaned_df)), expected * 2)


@hypothesis_settings
@given(TEXTS, SIZES)
def test_fixed_windows(spark, texts, sizes):
    def reference_chunker(text):
        return [
            (n * (sizes[0] - sizes[1]), chunk)
            for n, chunk in enumerate(plain.windows(text, *sizes))
        ]

    assert_rows(
        chunking.chunk_fixed(documents(spark, texts), *sizes),
        enumerate_chunks(texts, reference_chunker),
    )


@hypothesis_settings
@given(TEXTS, st.integers(1, 24))
def test_sentences_are_packed_greedily(spark, texts, size):
    def reference_chunker(text):
        chunks = []
        for sentence in re.findall("[^.。\n]*[.。\n]+|[^.。\n]+", text):
            for segment in plain.windows(sentence, size, 0):
                fits = chunks and len(chunks[-1] + segment) <= size
                chunks.append(chunks.pop() + segment if fits else segment)
        return [(len("".join(chunks[:n])), chunk) for n, chunk in enumerate(chunks)]

    assert_rows(
        chunking.chunk_sentences(documents(spark, texts), size),
        enumerate_chunks(texts, reference_chunker),
    )


@hypothesis_settings
@given(TEXTS, st.integers(0, 6), st.integers(0, 4), st.integers(2, 12))
def test_separators_are_tried_in_priority_order(
    spark, texts, overlap, min_stride, search_width
):
    min_size = overlap + min_stride
    size = overlap + min_stride + search_width

    def reference_chunker(text):
        text, start = re.sub("\r\n?", "\n", text), 0
        while len(text) - start > size:
            window = text[start + min_size : start + size]
            matches = [
                (re.match(f"(?s).*{pattern}", window), kind)
                for kind, pattern, _ in chunking.SEPARATORS
            ]
            length, kind = next(
                ((min_size + match.end(), kind) for match, kind in matches if match),
                (size, "hard"),
            )
            yield start, text[start : start + length], kind
            start += length - overlap
        if text:
            yield start, text[start:], "end"

    assert_rows(
        chunking.chunk_by_separators(documents(spark, texts), size, overlap, min_size),
        enumerate_chunks(texts, reference_chunker),
    )


@hypothesis_settings
@given(TEXTS, SIZES)
def test_token_windows(spark, texts, sizes):
    def reference_chunker(text):
        tokens = list(
            re.finditer("[a-z0-9]+|[^ \t\r\n\xa0\N{IDEOGRAPHIC SPACE}]", text)
        )
        return [
            (w[0].start(), text[w[0].start() : w[-1].end()], len(w))
            for w in plain.windows(tokens, *sizes)
        ]

    assert_rows(
        chunking.chunk_by_tokens(documents(spark, texts), *sizes),
        enumerate_chunks(texts, reference_chunker),
    )


def test_splits_at_topic_shift(spark):
    first_topic = "annual leave rules." * 5
    second_topic = "経費の精算について。" * 4
    chunks_df = chunking.chunk_by_topic_shift(
        documents(spark, [first_topic + second_topic, "one", ""]), HashingEmbedder()
    )
    assert_rows(
        chunks_df,
        [
            (0, 0, 0, 5, first_topic),
            (0, 1, len(first_topic), 4, second_topic),
            (1, 0, 0, 1, "one"),
        ],
    )


@pytest.mark.parametrize(
    "chunker",
    [
        chunking.chunk_fixed,
        chunking.chunk_sentences,
        chunking.chunk_by_separators,
        chunking.chunk_by_tokens,
    ],
)
def test_large_document_is_chunked_without_truncation(spark, chunker):
    text = "".join(f"文{n}𠮷 word。" for n in range(250_000))
    chunks = sorted(
        collect_tuples(
            chunker(documents(spark, [text])).select(
                "chunk_no", "char_start", "content"
            )
        )
    )
    assert [chunk[0] for chunk in chunks] == list(range(len(chunks)))
    assert all(text.startswith(content, start) for _, start, content in chunks)
    assert chunks[-1][1] + len(chunks[-1][2]) == len(text)


@pytest.mark.parametrize(
    "chunker",
    [chunking.chunk_fixed, chunking.chunk_by_separators, chunking.chunk_by_tokens],
)
@pytest.mark.parametrize("overlap", [-1, 500])
def test_rejects_invalid_overlap(spark, chunker, overlap):
    with pytest.raises(ValueError, match="overlap"):
        chunker(documents(spark, []), 500, overlap)
