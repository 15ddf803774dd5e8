import random
import sys
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from quire.llm import bpe
from quire.llm.bit_packing import PackedTokenDataset, pack_ids, unpack_ids
from quire.llm.jobs import BYTE_TOKENIZER, WORD_TOKENIZER
from quire.llm.token_counts import count_document_tokens, scan_token_files
from quire.llm.tokenizing import TextEncoder, tokenizer_path
from tests.llm.corpora import (
    sort_in_corpus_order,
    documents,
    sort_rows,
    make_edge_case_documents,
    collect_sorted_columns,
    with_null_and_duplicate_ids,
)
from tests.support import collect_tuples

FRAGMENTS = [
    "'",
    "'s",
    "'ll",
    "r",
    "e",
    " ",
    "  ",
    "\n",
    "\x1c",
    "\x85",
    "　",
    "a",
    "7",
    "!",
    ".",
    ",",
    "é",
    "́",
    "Σ",
]
SPECIALS = ["<|endoftext|>", "<|endof", "text|>", " Word.", " É,", "..", "'S"]
TEXTS = st.lists(
    st.none()
    | st.lists(st.sampled_from(FRAGMENTS + SPECIALS) | st.text(max_size=2)).map("".join)
)


@pytest.fixture(scope="module")
def byte_tokenizers():
    path = tokenizer_path(BYTE_TOKENIZER)
    return bpe.BytePairTokenizer.from_file(path), Tokenizer.from_file(str(path))


@pytest.fixture(scope="module")
def word_encoders():
    return [
        TextEncoder.from_file(tokenizer_path(WORD_TOKENIZER), by_word=by_word)
        for by_word in (True, False)
    ]


def reference_token_ids(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


@settings(max_examples=500, deadline=None)
@given(TEXTS)
def test_bpe_encode_matches_reference_tokenizer(byte_tokenizers, texts):
    tokenizer, reference = byte_tokenizers
    assert tokenizer.encode(pa.array(texts, pa.string())).to_pylist() == [
        reference_token_ids(reference, text) for text in texts
    ]


def test_bpe_encodes_all_unicode_planes_and_very_long_words(byte_tokenizers):
    tokenizer, reference = byte_tokenizers
    code_points = [*range(0x3000), *range(0xE000, sys.maxunicode, 61)]
    texts = [f"a{chr(code_point)}'s" for code_point in code_points]
    texts += ["=" * 20_001, "".join(random.Random(0).choices("abet", k=50_000))]
    assert tokenizer.encode(pa.array(texts)).to_pylist() == [
        reference_token_ids(reference, text) for text in texts
    ]


@pytest.mark.parametrize(
    "symbols", ["abcdefghijklmnopqrstuvwxyz", "aeo", "-=_*.", "01", "ÃÂ", "\n \xa0"]
)
def test_bpe_encodes_long_words_with_many_simultaneous_merges(byte_tokenizers, symbols):
    (tokenizer, reference), rng = byte_tokenizers, random.Random(symbols)
    texts = [
        "".join(
            rng.choice([*symbols, symbols]) * rng.choice(repeat_counts)
            for _ in range(n_runs)
        )
        for repeat_counts in ([1], [1, 2, 3], [1, 1, 2, 5, 63, 64, 129, 700])
        for n_runs in (9, 200, 2000)
    ]
    assert tokenizer.encode(pa.array(texts)).to_pylist() == [
        reference_token_ids(reference, text) for text in texts
    ]


@settings(deadline=None)
@given(st.lists(st.lists(st.integers(0, 300) | st.integers(50_200, 50_300))))
def test_bpe_decode_matches_reference_tokenizer(byte_tokenizers, token_ids):
    tokenizer, reference = byte_tokenizers
    expected = [reference.decode(ids, skip_special_tokens=False) for ids in token_ids]
    assert (
        tokenizer.decode(pa.array(token_ids, pa.list_(pa.int32()))).to_pylist()
        == expected
    )


def test_bpe_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        bpe.BytePairTokenizer.from_file(tokenizer_path(WORD_TOKENIZER))


@pytest.mark.parametrize(
    "rows",
    [with_null_and_duplicate_ids(make_edge_case_documents()), []],
    ids=["odd", "empty"],
)
def test_dataframe_encode_decode_round_trip(spark, byte_tokenizers, rows):
    (tokenizer, reference), docs_df = byte_tokenizers, documents(spark, rows)
    expected = sort_rows(
        (doc_id, reference_token_ids(reference, text), text or "")
        for doc_id, text in rows
    )
    for result_df in (
        bpe.round_trip(docs_df, tokenizer),
        bpe.decode(bpe.encode(docs_df, tokenizer), tokenizer),
    ):
        assert collect_sorted_columns(result_df, "doc_id", "ids", "decoded") == expected


@settings(max_examples=300, deadline=None)
@given(TEXTS)
def test_per_word_and_whole_text_encoding_match_reference(word_encoders, texts):
    for encoder in word_encoders:
        expected = [
            [*reference_token_ids(encoder.tokenizer, text), 2] for text in texts
        ]
        ids, counts = encoder.encode(pa.array(texts, pa.string()), 2)
        assert (ids.tolist(), counts.tolist()) == (
            sum(expected, []),
            [len(expected_ids) for expected_ids in expected],
        )


@given(
    st.integers(1, 32).flatmap(
        lambda bit_width: st.tuples(
            st.just(bit_width), st.lists(st.integers(0, 2**bit_width - 1))
        )
    )
)
def test_pack_ids_round_trips_at_exact_bit_width(case):
    bit_width, ids = case
    packed = pack_ids(np.array(ids, np.int64), bit_width)
    assert packed == sum(
        token_id << bit_width * i for i, token_id in enumerate(ids)
    ).to_bytes((len(ids) * bit_width + 7) // 8, "little")
    assert unpack_ids(packed, bit_width, len(ids)).tolist() == ids


def test_pack_ids_rejects_id_exceeding_bit_width():
    with pytest.raises(ValueError, match="3 bits"):
        pack_ids(np.array([8]), 3)


@pytest.mark.parametrize(
    "rows, end_id",
    [
        (make_edge_case_documents(), 2),
        (with_null_and_duplicate_ids(make_edge_case_documents()), 100_000),
        ([], 2),
    ],
    ids=["16", "17", "empty"],
)
def test_packed_dataset_supports_sequential_and_random_access(
    spark, split_everything, tmp_path, word_encoders, rows, end_id
):
    dataset, rows = PackedTokenDataset(
        spark, str(tmp_path / "odd name 100%")
    ), sort_in_corpus_order(rows)
    dataset.write(documents(spark, rows), word_encoders[0], end_id, block_ids=1001)
    token_ids = [
        np.array(
            [*reference_token_ids(word_encoders[0].tokenizer, text), end_id], "<u4"
        )
        for _, text in rows
    ]
    rows_with_offsets = zip(rows, accumulate(map(len, token_ids), initial=0), token_ids)
    expected = [
        (row[0], offset, len(ids), ids.tobytes())
        for row, offset, ids in rows_with_offsets
    ]
    assert sort_rows(collect_tuples(dataset.documents())) == sort_rows(expected)
    token_stream = [token_id for ids in token_ids for token_id in ids]
    for start, stop in [
        (0, 1),
        (995, 2010),
        (77, 90_000),
        (len(token_stream) - 3, len(token_stream) + 5),
    ]:
        assert dataset.tokens(start, stop).tolist() == token_stream[start:stop]
    with pytest.raises(FileExistsError):
        dataset.write(documents(spark, rows), word_encoders[0], end_id)


@pytest.mark.parametrize("dtype, block_ids", [("<u2", 2**22), ("<u4", 5)])
def test_counts_document_tokens_across_block_boundaries(
    spark, split_everything, tmp_path, dtype, block_ids
):
    doc_lengths_by_file = {
        "a b%.bin": [3, 0, 0, 42, 4, 5, 1, 0],
        "open.bin": [4, 13],
        "no_end.bin": [17],
        "empty.bin": [0],
    }
    expected = []
    for filename, lengths in doc_lengths_by_file.items():
        # A read misaligned by one byte would find the end id across two adjacent 0x0200 ids.
        np.array(
            [token_id for length in lengths for token_id in [*[0x0200] * length, 2]][
                :-1
            ],
            dtype,
        ).tofile(tmp_path / filename)
        starts = accumulate((length + 1 for length in lengths), initial=0)
        file_rows = [
            (filename, i, start, length, i < len(lengths) - 1)
            for i, (start, length) in enumerate(zip(starts, lengths))
        ]
        expected += file_rows if lengths[-1] else file_rows[:-1]
    result = collect_tuples(
        count_document_tokens(spark, str(tmp_path), 2, dtype, block_ids=block_ids)
    )
    assert sorted((file.rpartition("/")[2], *rest) for file, *rest in result) == sorted(
        expected
    )


def test_token_scan_handles_edge_case_listings_and_rejects_truncated_files(
    spark, tmp_path
):
    assert count_document_tokens(spark, str(tmp_path), 2).isEmpty()
    np.array([9, 2], "<u2").tofile(tmp_path / "one.bin")
    path = f"file:{tmp_path}/one.bin"
    schema = "file string, length long"
    listing_df = documents(
        spark, [(path, 4), (path, 4), (None, 4), (path, None)], schema
    )
    assert collect_tuples(scan_token_files(listing_df, 2)) == [(path, 0, 0, 1, True)]
    with pytest.raises(Exception, match="middle of an id"):
        scan_token_files(documents(spark, [(path, 3)], schema), 2)
